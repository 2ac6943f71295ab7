"""Column expressions built only from Spark's built-in functions (JVM-side, codegen-friendly)."""
from pitwall.functions.jsonx import is_json_object, json_object_or_null
from pitwall.functions.temporal import (
    file_name,
    lap_time_millis,
    micros_to_date,
    race_timestamp,
)

__all__ = [
    "file_name",
    "is_json_object",
    "json_object_or_null",
    "lap_time_millis",
    "micros_to_date",
    "race_timestamp",
]
