"""Ids in the racing tables that point to nothing, and would silently drop out of joins."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.sources.landing import read_landing

# id column: the table that holds it, and those that refer to it
REFERENCES = {
    "circuitId": ("circuits", ["races"]),
    "raceId": ("races", ["results", "pit_stops", "lap_times", "qualifying"]),
    "driverId": ("drivers", ["results", "pit_stops", "lap_times", "qualifying"]),
    "constructorId": ("constructors", ["results", "qualifying"]),
}


def count_unknown(rows: DataFrame, column: str, known: DataFrame) -> DataFrame:
    """One row with the number of ``rows``, and of those whose ``column`` is null or not among the ids of ``known``.

    Rows are counted per id before the join, so an id that most of them have is one row of it.
    """
    counts = rows.groupBy(F.col(column).alias("id")).agg(F.count(F.lit(1)).alias("n"))
    ids = known.select(F.col(column).alias("id"), F.lit(True).alias("known")).distinct()
    unknown = F.col("id").isNotNull() & F.col("known").isNull()
    total = lambda of: F.coalesce(F.sum(F.when(of, F.col("n"))), F.lit(0)).cast("bigint")
    return counts.join(ids, "id", "left").agg(
        total(F.lit(True)).alias("total_rows"), total(F.col("id").isNull()).alias("null_rows"),
        total(unknown).alias("unknown_rows"), F.count_if(unknown).alias("unknown_ids"),
    )


def racing_reference_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows, null ids and unknown ids of every id column that refers to another racing table."""
    found = [
        count_unknown(read_landing(spark, source_dir, table), column, read_landing(spark, source_dir, owner))
        .select(F.lit(table).alias("table_name"), F.lit(column).alias("column_name"), "*")
        for column, (owner, tables) in REFERENCES.items()
        for table in tables
    ]
    return reduce(DataFrame.union, found)


RACING_REFERENCE_CHECK_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{table}' AS table_name, '{column}' AS column_name, count(*) AS total_rows,
       count(*) FILTER ({column} IS NULL) AS null_rows,
       count(*) FILTER ({column} NOT IN (SELECT {column} FROM {owner})) AS unknown_rows,
       count(DISTINCT {column}) FILTER ({column} NOT IN (SELECT {column} FROM {owner})) AS unknown_ids
FROM {table}"""
    for column, (owner, tables) in REFERENCES.items()
    for table in tables
)
