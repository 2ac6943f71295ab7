"""Dataset writes."""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def file_system(spark: SparkSession, path: str):
    """Hadoop's file system for ``path``, and its path class."""
    hadoop = spark._jvm.org.apache.hadoop.fs
    return hadoop.Path(path).getFileSystem(spark._jsc.hadoopConfiguration()), hadoop.Path


def overwrite_parquet(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> str:
    """Replace the dataset at ``path`` (all partitions), one folder per partition value.

    The new dataset is written beside the old one and takes its place when complete, so a
    failed write leaves the old one readable. What was replaced is kept, under
    ``<path>.replaced-<id>``, for the owner to delete.
    """
    path, run = path.rstrip("/"), uuid.uuid4().hex
    writer = df.write
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(f"{path}.new-{run}")
    files, at = file_system(df.sparkSession, path)
    if files.exists(at(path)) and not files.rename(at(path), at(f"{path}.replaced-{run}")):
        raise OSError(f"cannot move the old dataset away from {path}")
    if not files.rename(at(f"{path}.new-{run}"), at(path)):
        raise OSError(f"cannot move the new dataset to {path}")
    df.sparkSession.catalog.refreshByPath(path)
    return path


def overwrite_partitions(df: DataFrame, path: str, partition_by: Sequence[str]) -> None:
    """Replace the partitions of the dataset at ``path`` that ``df`` has rows for, and no others.

    Rows are gathered by partition first, so each has few files, and a large one is split over tasks.
    """
    rows = df.hint("rebalance", *partition_by)
    rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*partition_by).parquet(path)
    df.sparkSession.catalog.refreshByPath(path)


def write_and_read(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> DataFrame:
    """Overwrite ``path`` and return the dataset as read back, in the written column order.

    The schema is that of ``df``, so an empty dataset reads back as one.
    """
    overwrite_parquet(df, path, partition_by)
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)


# ---- Catalog tables -----------------------------------------------------------------

def create_table_as(df: DataFrame, name: str, path: str | None = None) -> None:
    """Create and fill a catalog table from a query (fails if it exists)."""
    writer = df.write.format("parquet").mode("errorifexists")
    if path:
        writer = writer.option("path", path)
    writer.saveAsTable(name)


def replace_table(df: DataFrame, name: str, path: str | None = None) -> None:
    """Replace a catalog table's rows and schema (not atomic: drop, then write)."""
    writer = df.write.format("parquet").mode("overwrite")
    if path:
        writer = writer.option("path", path)
    writer.saveAsTable(name)


def create_table(spark, name: str, schema: str, path: str | None = None) -> None:
    """Create an empty Parquet table with the given columns, unless it exists."""
    location = f" LOCATION '{path}'" if path else ""
    spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({schema}) USING parquet{location}")


def drop_table(spark, name: str) -> None:
    spark.sql(f"DROP TABLE IF EXISTS {name}")


def insert_rows(spark, name: str, rows: DataFrame, columns: Sequence[str] | None = None) -> None:
    """Append ``rows`` to a catalog table, by position or into the listed ``columns``.

    Values are cast to the table's types first, so text such as '2024-01-31' is accepted
    for a DATE column; columns left out are NULL.
    """
    target = spark.table(name).schema
    names = list(columns) if columns is not None else [f.name for f in target.fields][: len(rows.columns)]
    if len(names) != len(rows.columns):
        raise ValueError(f"{len(rows.columns)} values for {len(names)} columns")
    given = dict(zip(names, rows.columns))
    aligned = rows.select(
        *[
            (F.col(given[f.name]).cast(f.dataType) if f.name in given else F.lit(None).cast(f.dataType)).alias(f.name)
            for f in target.fields
        ]
    )
    aligned.write.insertInto(name)
