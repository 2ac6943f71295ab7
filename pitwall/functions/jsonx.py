"""Checks on JSON text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


_END = "end of text"  # a key that follows the checked text


def is_json(c: Column | str) -> Column:
    """True when the text is one well-formed JSON value with nothing but white space around it.

    ``from_json``, ``parse_json``, ``get_json_object`` and ``json_tuple`` ignore what follows the first value, and
    the last two answer a truncated document with NULLs. So the text is checked as a field of an object that
    another field follows: both must be there, and no more. The check reads the text once and builds no value.
    """
    wrapped = F.concat(F.lit('{"value":'), _col(c), F.lit(f',"{_END}":0}}'))
    return F.coalesce(F.json_object_keys(wrapped) == F.array(F.lit("value"), F.lit(_END)), F.lit(False))


def is_json_object(c: Column | str) -> Column:
    """True when the text is JSON (see :func:`is_json`) whose value is an object."""
    return F.coalesce(_col(c).rlike(r"^\s*\{"), F.lit(False)) & is_json(c)


def json_object_or_null(c: Column | str) -> Column:
    """The text itself when it is a JSON object, else NULL."""
    c = _col(c)
    return F.when(is_json_object(c), c)


def is_json_array(c: Column | str) -> Column:
    """True when the text is JSON (see :func:`is_json`) whose value is an array."""
    return F.coalesce(_col(c).rlike(r"^\s*\["), F.lit(False)) & is_json(c)
