"""Connected components of a graph held as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitwall.llm.staging import stage


def _stars(edges: DataFrame, larger_only: bool) -> DataFrame:
    """Link each node's neighbours (all, or the smaller ones and itself) to the least among them."""
    both = edges if larger_only else edges.union(edges.select("b", "a"))
    least = both.groupBy("a").agg(F.min("b").alias("least"))
    least = least.select(F.col("a").alias("centre"), F.least("a", "least").alias("least"))
    joined = both.join(least, F.col("a") == F.col("centre"))
    if larger_only:  # neighbours of a are all smaller: link them and a itself
        linked = joined.select(F.col("b").alias("a"), F.col("least").alias("b")).union(least.select("centre", "least"))
    else:
        linked = joined.where(F.col("b") > F.col("a")).select(F.col("b").alias("a"), F.col("least").alias("b"))
    return linked.where("a <> b").distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """``node, component`` for every node of ``edges`` (a, b): the least node that it is linked to.

    Each round links all of a node's neighbours to the least of them, first the larger ones and
    then the smaller ones, so that components become stars in few rounds. Rounds are written to
    the shared folder; nothing but two sums comes to the driver. Loops and nulls are ignored.
    """
    current = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a <> b")
    current, before = stage(current.distinct(), "components"), None
    while True:
        sums = current.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if sums == before:
            break
        before = sums
        current = stage(_stars(_stars(current, larger_only=False), larger_only=True), "components")
    stars = current.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return stars.union(stars.select("component", "component").distinct())
