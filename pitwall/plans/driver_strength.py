"""Compare drivers of all seasons by who finished ahead of whom."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pitwall.session import workspace
from pitwall.sources.landing import read_landing
from pitwall.tables.sinks import write_and_read

PASSED_ON = 0.85
TOLERANCE = 1e-4
STEPS = 5  # steps between two looks at the error


def placings(results: DataFrame) -> DataFrame:
    """``race, driver_id, place``: each driver's best place in each race. Repeated rows change nothing."""
    placed = results.where("positionOrder is not null")
    return placed.groupBy(F.col("raceId").alias("race"), F.col("driverId").alias("driver_id")).agg(F.min("positionOrder").alias("place"))


def pass_on(placed: DataFrame, drivers: DataFrame) -> DataFrame:
    """One step: every driver hands part of ``term`` to those who beat them, a share for each time.

    In a race, a driver gains the shares of all who finished behind. That is a running sum from the
    last place up, so no pairs of drivers are made.
    """
    behind = Window.partitionBy("race").orderBy(F.desc("place")).rangeBetween(Window.unboundedPreceding, -1)
    share = F.when(F.col("beaten") > 0, PASSED_ON * F.col("term") / F.col("beaten"))
    gains = placed.join(drivers, "driver_id").withColumn("gain", F.sum(share).over(behind))
    summed = gains.groupBy("driver_id").agg(
        F.coalesce(F.sum("gain"), F.lit(0.0)).alias("gained"),
        *[F.first(c).alias(c) for c in ("races", "beaten", "term", "score")],
    )
    return summed.select(
        "driver_id", "races", "beaten", F.col("term").alias("last_term"), F.col("gained").alias("term"),
        (F.col("score") + F.col("gained")).alias("score"),
    )


def strength(results: DataFrame) -> DataFrame:
    """``driver_id, races, score`` for every driver with a place; scores add up to 1.

    A driver's score is a small equal part and what beaten drivers pass on. It is
    the sum of a series whose terms are the steps of ``pass_on``. Once each term is
    about the same multiple of the last one for all drivers, the rest of the series is known within
    bounds, and is added at once. Steps are written to the shared folder; only sums reach
    the driver process.
    """
    spark = results.sparkSession
    root = workspace(spark, "driver_strength")
    placed = write_and_read(placings(results), f"{root}/placings")
    ahead = F.rank().over(Window.partitionBy("race").orderBy("place")) - 1
    drivers = placed.withColumn("ahead", ahead).groupBy("driver_id").agg(
        F.count(F.lit(1)).alias("races"), F.sum("ahead").alias("beaten"), F.lit(1.0).alias("term"), F.lit(1.0).alias("score")
    )
    drivers, rest, block = write_and_read(drivers, f"{root}/steps-0"), None, 0
    while rest is None:
        for _ in range(STEPS):
            drivers = pass_on(placed, drivers)
        block += 1
        drivers = write_and_read(drivers, f"{root}/steps-{block}")
        ratio = F.when(F.col("last_term") > 0, F.col("term") / F.col("last_term")).when(F.col("term") > 0, F.lit(1.0))
        seen = drivers.agg(
            F.min(ratio).alias("low"), F.max(ratio).alias("high"), F.max(F.col("term") / F.col("score")).alias("part"),
            F.sum("term").alias("left"), F.min("score").alias("least"), F.sum("score").alias("total"),
        ).first()
        rest = _rest(seen)
    total = seen["total"] + rest * seen["left"] if seen["total"] else 1.0
    return drivers.select("driver_id", "races", ((F.col("score") + rest * F.col("term")) / total).alias("score"))


def _rest(seen) -> float | None:
    """How many times the last term is still to come, or None while that is uncertain."""
    if not seen["left"] or seen["left"] * PASSED_ON / (1 - PASSED_ON) <= TOLERANCE * seen["least"]:
        return 0.0
    if seen["high"] < 1:
        low, high = (r / (1 - r) for r in (seen["low"], seen["high"]))
        if (high - low) * seen["part"] <= TOLERANCE:
            return (low + high) / 2
    return None


def driver_strength(spark: SparkSession, source_dir: str) -> DataFrame:
    """The strength of all drivers with a place in any race."""
    return strength(read_landing(spark, source_dir, "results"))
