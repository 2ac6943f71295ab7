"""Typed conversion of text fields that keeps what does not fit: the rescued-data column.

A landed file gives every field as text. ``rescue_cast`` binds the text columns to a
declared schema by exact (case-sensitive) name and converts them. A value that does not
convert becomes NULL and its original text is kept in one JSON column, together with any
non-empty column the schema does not declare and the path of the file it came from. No
row is ever dropped for a bad value, and clean rows carry a NULL rescue column.

Everything is one projection of built-in expressions: no shuffle, no Python, and the
JSON object is written by ``to_json`` over a struct whose NULL fields are left out.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

RESCUED_COLUMN = "_rescued_data"
FILE_PATH_KEY = "_file_path"

_INTEGER = r"^[+-]?[0-9]+\z"
_DECIMAL = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\z"


def as_struct_type(schema: T.StructType | str) -> T.StructType:
    return schema if isinstance(schema, T.StructType) else T.StructType.fromDDL(schema)


_EXPONENT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"


def convert_text(text: Column, data_type: T.DataType, exponents: bool = False) -> Column:
    """Text to ``data_type``; NULL unless the whole text (blanks trimmed) is a valid literal.

    Integers must be plain digits with an optional sign and in range; fractional types
    accept decimal notation only, so '$1,234.50', '12,5' and '1e5' do not convert. With
    ``exponents`` the last does, as it is a number in JSON.
    """
    if isinstance(data_type, T.StringType):
        return text
    trimmed = F.trim(text)
    if isinstance(data_type, (T.ByteType, T.ShortType, T.IntegerType, T.LongType)):
        return F.when(trimmed.rlike(_INTEGER), trimmed.try_cast(data_type))
    if isinstance(data_type, (T.FloatType, T.DoubleType, T.DecimalType)):
        return F.when(trimmed.rlike(_EXPONENT if exponents else _DECIMAL), trimmed.try_cast(data_type))
    if isinstance(data_type, (T.StructType, T.ArrayType, T.MapType)):
        return F.from_json(text, data_type)
    return trimmed.try_cast(data_type)


def _exact(columns: Sequence[str], name: str, case_sensitive: bool) -> str | None:
    for c in columns:
        if c == name or (not case_sensitive and c.lower() == name.lower()):
            return c
    return None


def rescue_cast(
    df: DataFrame,
    schema: T.StructType | str,
    file_path: Column | str,
    *,
    passthrough: Sequence[str] = (),
    rescued_column: str = RESCUED_COLUMN,
    case_sensitive: bool = True,
    fault_column: str | None = None,
    header: Mapping[str, str] | None = None,
) -> DataFrame:
    """Convert text columns to ``schema``, rescuing what does not fit.

    ``df`` holds the fields as text under their names in the file, in file order, plus
    ``passthrough`` columns (such as lineage) that are carried over untouched. Output:
    the declared columns in schema order, ``rescued_column``, then ``passthrough``.
    With ``fault_column`` a boolean is added that is true when a declared field failed
    (an undeclared value alone is not a fault). ``header`` gives the names in the file of
    columns that are called otherwise in ``df``.
    """
    schema = as_struct_type(schema)
    path = F.col(file_path) if isinstance(file_path, str) else file_path
    raw = [c for c in df.columns if c not in passthrough]
    named = {c: (header or {}).get(c, c) for c in raw}
    column_of = {name: c for c, name in reversed(named.items())}
    bound = {f.name: column_of.get(_exact(list(named.values()), f.name, case_sensitive)) for f in schema.fields}
    bound_raw = {v for v in bound.values() if v is not None}

    typed, failed = {}, {}
    for f in schema.fields:
        src = bound[f.name]
        if src is None:
            typed[f.name] = F.lit(None).cast(f.dataType)
            continue
        text = df[src]
        value = convert_text(text, f.dataType)
        typed[f.name] = value
        if not isinstance(f.dataType, T.StringType):
            failed[src] = text.isNotNull() & (text != F.lit("")) & value.isNull()

    pieces, any_rescued = [], []
    for c in raw:
        text = df[c]
        if c in failed:
            cond = failed[c]
        elif c in bound_raw:
            continue
        else:
            cond = text.isNotNull() & (text != F.lit(""))
        pieces.append(F.when(cond, text).alias(named[c]))
        any_rescued.append(cond)

    fault = F.lit(False)
    for cond in failed.values():
        fault = fault | cond
    rescued_any = F.lit(False)
    for cond in any_rescued:
        rescued_any = rescued_any | cond
    rescued = F.when(
        rescued_any,
        F.to_json(F.struct(*pieces, path.alias(FILE_PATH_KEY)), {"ignoreNullFields": "true"}),
    )
    out = [typed[f.name].alias(f.name) for f in schema.fields]
    out.append(rescued.alias(rescued_column))
    out += [df[c] for c in passthrough]
    if fault_column:
        out.append(fault.alias(fault_column))
    return df.select(*out)


def recover_rescued(
    key: str, data_type: T.DataType | str = "string", rescued_column: str = RESCUED_COLUMN
) -> Column:
    """The value rescued under ``key`` converted to ``data_type`` (NULL when absent)."""
    text = F.get_json_object(F.col(rescued_column), f"$['{key}']")
    if isinstance(data_type, str):
        data_type = T.StructType.fromDDL(f"v {data_type}").fields[0].dataType
    return convert_text(text, data_type)


# Money text: optional '$', digits or 1-3 digits followed by ',ddd' groups, optional fraction.
MONEY_PATTERN = r"^\$?([0-9]+|[0-9]{1,3}(,[0-9]{3})+)(\.[0-9]+)?\z"


def repair_money(text: Column) -> Column:
    """A rescued money text such as '$1,234.50' as a DOUBLE; NULL for any other text."""
    return F.when(text.rlike(MONEY_PATTERN), F.regexp_replace(text, r"[$,]", "").cast("double"))

