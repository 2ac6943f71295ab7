"""Member table maintained by upserts from change batches, with history and snapshots.

``member_feed`` holds the initial member list (batch 0) and the change batches (1, 2,
...) with status 'new', 'update' or 'delete'. The member table is a versioned table:
version 0 creates it, version 1 inserts batch 0, and each later batch is one MERGE.
Each merge reads the previous version from storage, so lineage is cut at every batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall import schemas
from pitwall.session import workspace
from pitwall.sources.landing import read_landing
from pitwall.tables.merge import WhenMatched, WhenNotMatched, merge_into
from pitwall.tables.sinks import create_table, drop_table, insert_rows, replace_table, write_and_read
from pitwall.tables.versioned import SchemaMismatchError, VersionedTable

MEMBER_COLUMNS = ["id", "first_name", "email", "sign_up_date", "status"]

# Status values are compared exactly: 'Update' or 'update ' change nothing.
MATCHED = [
    WhenMatched("update", "s.status = 'update'", {"email": "s.email", "status": "s.status"}),
    WhenMatched("delete", "s.status = 'delete'"),
]


def _inserts(with_country: bool) -> list[WhenNotMatched]:
    cols = MEMBER_COLUMNS + (["country"] if with_country else [])
    return [WhenNotMatched({c: f"s.{c}" for c in cols}, "s.status = 'new'")]


def _feed(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_landing(spark, source_dir, "member_feed")


def _batches(feed: DataFrame) -> dict[int, int]:
    """Row count per batch number: a handful of counters, not data. A batch's count bounds
    its de-duplicated change set, which decides whether the merge broadcasts it."""
    rows = feed.groupBy("batch").agg(F.count(F.lit(1)).alias("n")).collect()
    return dict(sorted((r["batch"], r["n"]) for r in rows if r["batch"] is not None))


def create_members(spark: SparkSession, source_dir: str, root: str) -> VersionedTable:
    """Version 0: the empty table; version 1: the batch 0 rows."""
    table = VersionedTable.create(spark, root, schemas.MEMBERS)
    initial = _feed(spark, source_dir).where(F.col("batch") == 0).select(*MEMBER_COLUMNS)
    table.append(initial, operation="WRITE", parameters={"batch": "0"})
    return table


def apply_batches(
    spark: SparkSession, source_dir: str, table: VersionedTable, with_country: bool = False
) -> list[dict]:
    """Merge every change batch in order; returns each merge's counters."""
    feed = _feed(spark, source_dir)
    cols = MEMBER_COLUMNS + (["country"] if with_country else [])
    out = []
    for b, rows in _batches(feed).items():
        if b == 0:
            continue
        source = feed.where(F.col("batch") == b).select(*cols)
        metrics = merge_into(
            table, source, ["id"], MATCHED, _inserts(with_country), evolve_schema=with_country,
            parameters={"batch": str(b)},
        )
        out.append({"batch": b, **metrics})
    return out


def _run(spark: SparkSession, source_dir: str, out_dir: str | None, with_country: bool = False) -> VersionedTable:
    root = out_dir or workspace(spark, "tables", "members")
    table = create_members(spark, source_dir, root)
    apply_batches(spark, source_dir, table, with_country)
    return table


def member_merge(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """The member table after every change batch was merged in order."""
    return _run(spark, source_dir, out_dir).read().select(*MEMBER_COLUMNS)


def member_merge_metrics(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """Per merge batch: rows updated, deleted, inserted and their total, from the audit rows."""
    history = _run(spark, source_dir, out_dir).history()
    return history.where(F.col("operation") == "MERGE").select(
        F.col("parameters")["batch"].cast("int").alias("batch"),
        "num_affected_rows", "num_updated_rows", "num_deleted_rows", "num_inserted_rows",
    )


def member_history(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """Version history: one row per write with its operation and row counts."""
    history = _run(spark, source_dir, out_dir).history()
    return history.select(
        F.col("version").cast("bigint").alias("version"), "operation", "num_affected_rows", "rows_after"
    )


def member_snapshot(
    spark: SparkSession, source_dir: str, version: int = 1, out_dir: str | None = None
) -> DataFrame:
    """The member table as it was right after ``version``."""
    return _run(spark, source_dir, out_dir).read(version).select(*MEMBER_COLUMNS)


def member_merge_evolving(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """The upsert whose inserts also assign ``country``, added to the target on request."""
    table = _run(spark, source_dir, out_dir, with_country=True)
    return table.read().select(*MEMBER_COLUMNS, "country")


def member_merge_strict(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """An insert assigning the unknown ``country`` without schema evolution is refused.

    The refusal happens before anything is written, so the table read afterwards is the
    batch 0 rows and no version was added.
    """
    root = out_dir or workspace(spark, "tables", "members_strict")
    table = create_members(spark, source_dir, root)
    feed = _feed(spark, source_dir)
    first = [b for b in _batches(feed) if b > 0][:1]
    before = table.latest_version()
    for b in first:
        source = feed.where(F.col("batch") == b).select(*MEMBER_COLUMNS, "country")
        try:
            merge_into(table, source, ["id"], MATCHED, _inserts(True), evolve_schema=False)
        except SchemaMismatchError as err:
            if "country" not in err.columns:
                raise
        else:
            raise RuntimeError("merge assigning an unknown column was not refused")
    if table.latest_version() != before:
        raise RuntimeError("a refused merge added a version")
    return table.read().select(*MEMBER_COLUMNS)


FEED_COLUMNS = (
    "id BIGINT, first_name STRING, email STRING, sign_up_date DATE, status STRING, country STRING, batch INT"
)


def member_feed_table(spark: SparkSession, source_dir: str, name: str = "member_feed_rows") -> DataFrame:
    """Keep the whole feed in the catalog table ``name``, every distinct row once.

    The table starts anew, takes each batch with its dates as text, and is then replaced by its
    own rows without repeats. These are written first, since a table can't be overwritten while
    it is read. Each run has its own folders, so an earlier run's files are never in the way.
    """
    feed = _feed(spark, source_dir).withColumn("sign_up_date", F.col("sign_up_date").cast("string"))
    columns = [c.split()[0] for c in FEED_COLUMNS.split(", ")]
    drop_table(spark, name)
    create_table(spark, name, FEED_COLUMNS, workspace(spark, "catalog", name))
    for row in feed.select("batch").distinct().orderBy("batch").collect():
        insert_rows(spark, name, feed.where(F.col("batch").eqNullSafe(F.lit(row.batch))).select(*columns), columns)
    once = write_and_read(spark.table(name).distinct(), workspace(spark, "catalog", "distinct"))
    replace_table(once, name, workspace(spark, "catalog", name))
    return spark.table(name)


MEMBER_FEED_TABLE_SQL = """
SELECT DISTINCT id, first_name, email, sign_up_date, status, country, batch FROM member_feed
"""
