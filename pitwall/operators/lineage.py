"""Run audit columns and file lineage."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitwall.functions.temporal import file_name


def with_audit_columns(df: DataFrame, data_source: str = "", env: str = "prod") -> DataFrame:
    """Append ``data_source``, ``ingestion_date`` (query start, equal on all rows) and ``env``."""
    return df.withColumns(
        {
            "data_source": F.lit(data_source),
            "ingestion_date": F.current_timestamp(),
            "env": F.lit(env),
        }
    )


def with_file_lineage(
    df: DataFrame,
    path: Column | str | None = None,
    modified: Column | str | None = None,
) -> DataFrame:
    """Append ``file_modification_time``, ``source_file`` (file name) and ``ingestion_time``.

    By default the values come from the hidden ``_metadata`` column of a file scan; a
    landed table that already carries its file path and time passes those columns.
    """
    path_col = F.col("_metadata.file_path") if path is None else (F.col(path) if isinstance(path, str) else path)
    mod_col = (
        F.col("_metadata.file_modification_time")
        if modified is None
        else (F.col(modified) if isinstance(modified, str) else modified)
    )
    return df.withColumns(
        {
            "file_modification_time": mod_col.cast("timestamp"),
            "source_file": file_name(path_col),
            "ingestion_time": F.current_timestamp(),
        }
    )
