"""A results dataset partitioned by race, in which each delivery replaces the races that it contains."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.tables.sinks import overwrite_partitions

STORED = "result_id BIGINT, driver_id BIGINT, constructor_id BIGINT, points DOUBLE, position STRING, delivery INT, race_id BIGINT"
COLUMNS = ["result_id", "race_id", "driver_id", "constructor_id", "points", "position", "delivery"]


def load_delivery(results: DataFrame, path: str, delivery: int) -> None:
    """Replace the races of ``results`` in the dataset at ``path`` and leave all others as they are."""
    names = {"resultId": "result_id", "raceId": "race_id", "driverId": "driver_id", "constructorId": "constructor_id"}
    rows = results.select(*names, "points", "position").withColumnsRenamed(names).withColumn("delivery", F.lit(delivery))
    overwrite_partitions(rows, path, ["race_id"])


def read_results(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(STORED).parquet(path).select(*COLUMNS)
