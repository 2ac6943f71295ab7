"""Every state that the rows of the member table ever had, worked out from the change batches at once."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pitwall.plans.members import MEMBER_COLUMNS
from pitwall.sources.landing import read_landing

CONFLICT = "several different rows of one batch would change the same member"


def member_events(rows: DataFrame) -> DataFrame:
    """What each batch did to each id: ``id, born, batch, kind, email, status`` and the next two events.

    ``kind`` is 'add', 'set' or 'end'. ``born`` is the batch of the last 'add'. Rows are first summed
    per id and batch, so an id never has more events than there are batches. Whether an
    id is in the table follows from the last batch that adds or removes it whatever was there before; one that has both
    a 'new' and a 'delete' row turns it round.
    """
    later = F.col("batch") > 0
    update, delete = later & (F.col("status") == "update"), later & (F.col("status") == "delete")
    batches = rows.where("id is not null").groupBy("id", "batch").agg(
        F.count_if(~later | (F.col("status") == "new")).cast("boolean").alias("adds"),
        F.count_if(delete).cast("boolean").alias("removes"),
        F.count_if(update | delete).alias("changes"),
        F.max(F.when(update, F.struct("email", "status"))).alias("new"),
    )
    in_order = Window.partitionBy("id").orderBy("batch")
    turns = batches.withColumn("turns", F.count_if(F.col("adds") & F.col("removes")).over(in_order))
    settled = F.when(F.col("adds") != F.col("removes"), F.col("adds").cast("int") + F.col("turns"))
    after = (F.coalesce(F.last(settled, ignorenulls=True).over(in_order), F.lit(0)) + F.col("turns")) % 2 == 1
    known = turns.withColumn("after", after).withColumn("before", F.lag("after", 1, False).over(in_order))
    kind = (
        F.when(~F.col("before"), F.when(F.col("adds"), "add"))
        .when(F.col("changes") > 1, F.raise_error(F.lit(CONFLICT)).cast("string"))
        .when(F.col("removes"), "end")
        .when(F.col("new").isNotNull(), "set")
    )
    events = known.select("id", "batch", kind.alias("kind"), "new.email", "new.status").where("kind is not null")
    value = F.struct("kind", "email", "status")
    changed = events.withColumn("same", F.lag(value).over(in_order).eqNullSafe(value) & (F.col("kind") == "set")).where("not same")
    return changed.select(
        "id", "batch", "kind", "email", "status",
        F.last(F.when(F.col("kind") == "add", F.col("batch")), ignorenulls=True).over(in_order).alias("born"),
        F.lag("kind").over(in_order).alias("last_kind"),
        F.lead("batch").over(in_order).alias("next"),
        F.lead("batch", 2).over(in_order).alias("second_next"),
        F.lead(value).over(in_order).alias("next_value"),
    ).where("kind <> 'end'")


def versions(feed: DataFrame) -> DataFrame:
    """All states of all member rows, each with the batch that began it and the one that ended it.

    ``feed`` has the member columns and ``batch``: the first list is batch 0, and later ones hold
    changes, merged by the rules of the member table. Rows that share an id, or have none, each
    keep their own states. An update that changes no value begins no state. A batch in which
    different rows would change one member raises an error.
    """
    first = feed.where("batch = 0").select(*MEMBER_COLUMNS, "batch")
    rows = first.union(feed.where("batch > 0").select(*MEMBER_COLUMNS, "batch").dropDuplicates())
    events = member_events(rows).select(F.struct("*").alias("e"))
    inserted = rows.where("batch = 0 or status = 'new'")
    joined = inserted.join(events, (F.col("id") == F.col("e.id")) & (F.col("batch") == F.col("e.born")), "left")

    own = F.struct("email", "status")
    added = F.coalesce(F.col("e.kind") == "add", F.lit(True))
    repeats = F.struct("e.email", "e.status").eqNullSafe(own) & (F.col("e.last_kind") == "add")  # the first update changes nothing
    next_repeats = added & (F.col("e.next_value.kind") == "set") & F.struct("e.next_value.email", "e.next_value.status").eqNullSafe(own)
    states = joined.where("id is null or e.id is not null").where(added | ~repeats)
    return states.select(
        "id", "first_name", F.when(added, F.col("email")).otherwise(F.col("e.email")).alias("email"), "sign_up_date",
        F.when(added, F.col("status")).otherwise(F.col("e.status")).alias("status"),
        F.coalesce("e.batch", "batch").cast("int").alias("valid_from"),
        F.when(next_repeats, F.col("e.second_next")).otherwise(F.col("e.next")).cast("int").alias("valid_to"),
    )


def member_versions(spark: SparkSession, source_dir: str) -> DataFrame:
    """The member table's whole past: filter on ``valid_from`` and ``valid_to`` to see it after any batch."""
    return versions(read_landing(spark, source_dir, "member_feed"))
