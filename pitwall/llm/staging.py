"""Intermediate tables in the shared working folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from pitwall.session import workspace


def stage(frame: DataFrame, name: str) -> DataFrame:
    """Write ``frame`` once and read it back, so later steps neither repeat nor lose its work."""
    path = workspace(frame.sparkSession, name)
    frame.write.option("compression", "zstd").parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)
