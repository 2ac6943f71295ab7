"""Date, time and path expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

RACE_TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss z"
MICROS_PER_DAY = 86_400_000_000
# A lap or session time: minutes ':' two-digit seconds '.' three-digit milliseconds.
LAP_TIME_PATTERN = r"^([0-9]+):([0-9]{2})\.([0-9]{3})\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def race_timestamp(date: Column | str, time: Column | str) -> Column:
    """Date text and time text joined by a space, read as 'yyyy-MM-dd HH:mm:ss' in UTC
    whatever the session time zone.

    NULL when either part is NULL or the text does not parse; never raises.
    """
    text = F.concat(_col(date), F.lit(" "), _col(time), F.lit(" UTC"))
    return F.try_to_timestamp(text, F.lit(RACE_TIMESTAMP_FORMAT))


def micros_to_date(c: Column | str) -> Column:
    """UTC calendar date of epoch microseconds, by integer day arithmetic (floor division,
    so -1 is 1969-12-31), independent of the session time zone."""
    c = _col(c)
    whole_days = c - F.pmod(c, F.lit(MICROS_PER_DAY))
    return F.date_from_unix_date((whole_days / F.lit(MICROS_PER_DAY)).cast("int"))


def file_name(path: Column | str) -> Column:
    """The text after the last '/' of a path."""
    return F.regexp_extract(_col(path), r"([^/]*)\z", 1)


def lap_time_millis(c: Column | str) -> Column:
    """'m:ss.SSS' lap time text to milliseconds (BIGINT); NULL for any other text."""
    c = _col(c)
    ok = c.rlike(LAP_TIME_PATTERN)
    minutes = F.regexp_extract(c, LAP_TIME_PATTERN, 1).try_cast("bigint")
    seconds = F.regexp_extract(c, LAP_TIME_PATTERN, 2).cast("bigint")
    millis = F.regexp_extract(c, LAP_TIME_PATTERN, 3).cast("bigint")
    return F.when(ok, F.try_add(F.try_multiply(minutes, F.lit(60000)), seconds * 1000 + millis))
