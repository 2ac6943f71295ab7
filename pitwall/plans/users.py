"""User landing: bronze table with first-touch date and file lineage, and file-level counts.

``shop_users`` holds user rows as landed from Parquet files, with each row's file path
(``source_file``) and file modification time (``file_modified``).
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall import schemas
from pitwall.functions.temporal import micros_to_date
from pitwall.operators.lineage import with_file_lineage
from pitwall.operators.rescue import RESCUED_COLUMN
from pitwall.session import workspace
from pitwall.sources.files import path_query
from pitwall.sources.landing import read_landing
from pitwall.sources.read_files import read_files
from pitwall.tables.sinks import create_table_as, drop_table, write_and_read

BRONZE_COLUMNS = [
    "user_id", "user_first_touch_timestamp", "email", "first_touch_date",
    "file_modification_time", "source_file", "ingestion_time",
]


def users_bronze_frame(spark: SparkSession, source_dir: str) -> DataFrame:
    users = read_landing(spark, source_dir, "shop_users").withColumnRenamed("source_file", "_path")
    users = users.withColumn("first_touch_date", micros_to_date("user_first_touch_timestamp"))
    return with_file_lineage(users, path="_path", modified="file_modified").select(*BRONZE_COLUMNS)


def users_bronze(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """Create or replace the users bronze table."""
    return write_and_read(users_bronze_frame(spark, source_dir), out_dir or workspace(spark, "bronze", "users"))


def read_user_files(spark: SparkSession, path: str) -> DataFrame:
    """A folder of Parquet user files as one table, with every column that any file has.

    ``email`` is NULL for files without it, and there even if no file has it.
    """
    found = read_files(spark, path, "parquet", schema_hints=schemas.USERS)
    return found.select("user_id", "user_first_touch_timestamp", "email", RESCUED_COLUMN)


def rows_per_file(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows per source file name in the users bronze table."""
    return users_bronze_frame(spark, source_dir).groupBy("source_file").agg(F.count(F.lit(1)).alias("total"))


ROWS_PER_FILE_SQL = """
SELECT regexp_extract(source_file, '([^/]*)$', 1) AS source_file, count(*)::BIGINT AS total
FROM shop_users GROUP BY 1
"""


def first_touch_daily(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct users per calendar day of first touch (UTC)."""
    return users_bronze_frame(spark, source_dir).groupBy("first_touch_date").agg(
        F.count_distinct("user_id").alias("users")
    )


FIRST_TOUCH_DAILY_SQL = """
SELECT make_timestamp(user_first_touch_timestamp)::DATE AS first_touch_date, count(DISTINCT user_id)::BIGINT AS users
FROM shop_users GROUP BY 1
"""

LANDINGS = {"users": "shop_users", "sales": "purchases_raw", "events": "event_envelopes"}


def landed_file_inventory(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every landed file of the three landings: dataset, path, modification time, rows.

    Each landing is reduced to one row per file before the union, so only per-file
    partial aggregates cross the shuffle.
    """
    parts = [
        read_landing(spark, source_dir, table)
        .groupBy(F.col("source_file").alias("path"))
        .agg(F.max("file_modified").alias("modification_time"), F.count(F.lit(1)).alias("row_count"))
        .select(F.lit(name).alias("dataset"), "path", "modification_time", "row_count")
        for name, table in LANDINGS.items()
    ]
    return reduce(DataFrame.unionByName, parts)


LANDED_FILE_INVENTORY_SQL = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS dataset, source_file AS path, max(file_modified)::TIMESTAMP AS modification_time, "
    f"count(*)::BIGINT AS row_count FROM {table} GROUP BY source_file"
    for name, table in LANDINGS.items()
)


def users_table_from_path(spark: SparkSession, folder: str, name: str = "users_from_path") -> DataFrame:
    """Create the catalog table ``name`` from a query over the Parquet files in ``folder``.

    A table of that name is dropped first. The new one has its own copy of the rows, in a
    folder of this run, so later changes in ``folder`` do not show.
    """
    drop_table(spark, name)
    create_table_as(path_query(spark, "parquet", folder), name, workspace(spark, "catalog", name))
    return spark.table(name)
