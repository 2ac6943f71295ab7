"""Fold key/value rows into one map value."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def rows_to_map(
    df: DataFrame, key: Column, value: Column, prefer: Column, name: str = "map"
) -> DataFrame:
    """One row holding a map of ``key`` to ``value``; NULL keys are left out.

    Where several rows give one key, the row with the smallest ``prefer`` wins. Keys are
    first reduced by a grouped aggregation, so the final single-row fold only sees one
    entry per distinct key: use it for lookup tables whose key set is bounded.
    """
    per_key = (
        df.select(key.alias("k"), value.alias("v"), prefer.alias("p"))
        .where(F.col("k").isNotNull())
        .groupBy("k")
        .agg(F.min_by("v", "p").alias("v"))
    )
    return per_key.agg(
        F.map_from_entries(F.collect_list(F.struct("k", "v"))).alias(name)
    )
