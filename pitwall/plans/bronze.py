"""Generic bronze landing: files of any supported format into a typed table with rescue
and file lineage, replacing the table's previous content."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pitwall.operators.lineage import with_file_lineage
from pitwall.sources.delimited import FILE_MODIFIED, FILE_PATH
from pitwall.sources.read_files import read_files
from pitwall.tables.sinks import write_and_read


def land_files(
    spark: SparkSession,
    path: str,
    out_path: str,
    format: str | None = None,
    schema: str | None = None,
    sep: str = ",",
    schema_hints: str | None = None,
) -> DataFrame:
    """Read ``path`` with ``read_files`` (declared or inferred types, rescue column), add
    ``file_modification_time``, ``source_file`` and ``ingestion_time``, and overwrite
    ``out_path``. Returns the table as written."""
    df = read_files(spark, path, format, schema=schema, sep=sep, schema_hints=schema_hints)
    landed = with_file_lineage(df, path=FILE_PATH, modified=FILE_MODIFIED).drop(FILE_PATH, FILE_MODIFIED)
    return write_and_read(landed, out_path)
