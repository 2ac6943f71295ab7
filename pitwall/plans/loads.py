"""Load-once ingestion of landed user and envelope files into versioned raw tables.

A landed table carries each row's file path (``source_file``); a run loads the rows of
every file no earlier run loaded. The jobs below create the target and run the load
twice over the same input: the second run finds nothing new and inserts nothing.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from pitwall.session import workspace
from pitwall.sources.landing import read_landing
from pitwall.tables.incremental import copy_into, load_folder
from pitwall.tables.versioned import SchemaMismatchError, VersionedTable

USER_TARGET = "user_id STRING, user_first_touch_timestamp BIGINT"
USER_COLUMNS = ["user_id", "user_first_touch_timestamp", "email"]
ENVELOPE_COLUMNS = ["key", "offset", "partition", "timestamp", "topic", "value"]


def load_users(table: VersionedTable, users: DataFrame) -> dict:
    """One load run of landed user rows: new files only, ``email`` added by schema merge."""
    return copy_into(table, users, "source_file", columns=USER_COLUMNS, merge_schema=True)


def load_user_files(table: VersionedTable, folder: str, skip_corrupt_files: bool = False) -> dict:
    """One load run over a folder of user files: new files only, ``email`` added by schema merge."""
    return load_folder(table, folder, USER_COLUMNS, merge_schema=True, skip_corrupt_files=skip_corrupt_files)


def load_report(spark: SparkSession, runs: Sequence[dict]) -> DataFrame:
    """The counters of successive load runs, one row each."""
    counters = ["num_affected_rows", "num_inserted_rows", "num_skipped_corrupt_files"]
    rows = [(i, *[run[c] for c in counters]) for i, run in enumerate(runs, 1)]
    return spark.createDataFrame(rows, "run INT, " + ", ".join(f"{c} BIGINT" for c in counters))


def load_envelopes(table: VersionedTable, envelopes: DataFrame) -> dict:
    """One load run of landed envelope rows (raw, not decoded): new files only."""
    return copy_into(table, envelopes, "source_file", columns=ENVELOPE_COLUMNS)


def users_table(spark: SparkSession, out_dir: str | None = None) -> VersionedTable:
    """A new raw users table with the two starting columns."""
    return VersionedTable.create(spark, out_dir or workspace(spark, "tables", "users_raw"), USER_TARGET)


def envelopes_table(spark: SparkSession, out_dir: str | None = None) -> VersionedTable:
    """A new raw envelopes table without columns: it takes the schema of its first load."""
    return VersionedTable.create(spark, out_dir or workspace(spark, "tables", "envelopes_raw"))


def users_incremental_load(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """User files loaded exactly once each into a table that gains ``email`` by schema merge."""
    table = users_table(spark, out_dir)
    landing = read_landing(spark, source_dir, "shop_users")
    load_users(table, landing)
    load_users(table, landing)
    return table.read().select(*USER_COLUMNS)


USERS_INCREMENTAL_LOAD_SQL = "SELECT user_id, user_first_touch_timestamp, email FROM shop_users"


def users_load_schema_check(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """Loading files with an ``email`` column into a two-column table is refused.

    The refusal happens before any write: the target stays empty and records no file.
    """
    table = VersionedTable.create(spark, out_dir or workspace(spark, "tables", "users_strict"), USER_TARGET)
    try:
        copy_into(table, read_landing(spark, source_dir, "shop_users"), "source_file", columns=USER_COLUMNS)
    except SchemaMismatchError as err:
        if "email" not in err.columns:
            raise
    else:
        raise RuntimeError("a load with a column the target lacks was not refused")
    return table.read()


USERS_LOAD_SCHEMA_CHECK_SQL = (
    "SELECT user_id, user_first_touch_timestamp FROM shop_users WHERE false"
)


def events_incremental_load(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """Envelope files loaded exactly once each into a raw table that starts without columns."""
    table = envelopes_table(spark, out_dir)
    landing = read_landing(spark, source_dir, "event_envelopes")
    load_envelopes(table, landing)
    load_envelopes(table, landing)
    return table.read().select(*ENVELOPE_COLUMNS)


EVENTS_INCREMENTAL_LOAD_SQL = 'SELECT key, "offset", "partition", "timestamp", topic, value FROM event_envelopes'
