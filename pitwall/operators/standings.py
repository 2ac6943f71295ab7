"""Season summaries and standings over race-result rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def exact_points() -> Column:
    """The sum of ``points``, added as decimals so that equal totals are equal in any order."""
    return F.sum(F.col("points").cast("decimal(20,6)")).cast("double")


def season_totals(rows: DataFrame, keys: Sequence[str], season: str = "race_year") -> DataFrame:
    """Points and number of distinct races per season and ``keys`` (NULL keys are groups)."""
    return rows.groupBy(season, *keys).agg(
        exact_points().alias("total_points"),
        F.count_distinct("race_name").alias("number_of_races"),
    )


def season_rank(
    df: DataFrame, order: Sequence[str] = ("total_points",), season: str = "race_year"
) -> DataFrame:
    """Add ``rank``: 1 + rows of the season strictly ahead, every key descending, NULL last.

    Ties share a rank and the next rank skips. Rows are aggregates (one per driver or
    constructor and season), so each season's window stays small however large the
    results table grows.
    """
    window = Window.partitionBy(season).orderBy(*[F.desc_nulls_last(c) for c in order])
    return df.withColumn("rank", F.rank().over(window))


def standings(
    rows: DataFrame, keys: Sequence[str], tiebreak: str = "wins", season: str = "race_year"
) -> DataFrame:
    """Points, wins, entries and yearly rank per season and ``keys``.

    ``wins`` counts results whose text position is exactly '1'; ``entries`` counts every
    row of the group. Ranking is by points, then ``tiebreak`` ('wins', or 'entries' for
    the figures that break ties on the number of entries).
    """
    if tiebreak not in ("wins", "entries"):
        raise ValueError(f"tiebreak must be 'wins' or 'entries', not {tiebreak!r}")
    totals = rows.groupBy(season, *keys).agg(
        exact_points().alias("total_points"),
        F.count_if(F.col("position") == F.lit("1")).alias("wins"),
        F.count(F.lit(1)).alias("entries"),
    )
    return season_rank(totals, ("total_points", tiebreak), season)
