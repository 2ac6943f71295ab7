"""A landing folder: one Parquet dataset per table, named ``<table>.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def landing_path(root: str, table: str) -> str:
    return f"{root.rstrip('/')}/{table}.parquet"


def read_landing(spark: SparkSession, root: str, table: str, schema: str | None = None) -> DataFrame:
    """Read one landed table. With ``schema`` the declared types are enforced (no inference)."""
    reader = spark.read
    if schema:
        reader = reader.schema(schema)
    return reader.parquet(landing_path(root, table))
