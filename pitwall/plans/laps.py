"""Per-race and per-driver statistics from pit stops, lap times, qualifying and results."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pitwall import schemas
from pitwall.functions.temporal import lap_time_millis
from pitwall.sources.landing import read_landing


SLOWEST_PIT_STOPS_SQL = """
WITH stops AS (
  SELECT * EXCLUDE ("time", duration), milliseconds / 1000 AS seconds,
         milliseconds / (SELECT avg(milliseconds) FROM pit_stops) AS times_mean
  FROM pit_stops WHERE milliseconds IS NOT NULL)
SELECT * FROM stops ORDER BY milliseconds DESC, raceId, driverId, stop, lap LIMIT 50
"""


def slowest_pit_stops(spark: SparkSession, source_dir: str, rows: int = 50) -> DataFrame:
    """The longest pit stops of all races, in seconds and as a multiple of the mean stop."""
    view = f"pit_stops_{uuid.uuid4().hex}"
    read_landing(spark, source_dir, "pit_stops", schemas.PIT_STOPS).createOrReplaceTempView(view)
    try:
        return spark.sql(f"""
            SELECT * EXCEPT (time, duration), milliseconds / 1000 AS seconds,
                   (SELECT avg(milliseconds) / 1000 FROM {view}) AS mean, seconds / mean AS times_mean
            FROM {view} WHERE milliseconds IS NOT NULL
            ORDER BY milliseconds DESC, raceId, driverId, stop, lap LIMIT {int(rows)}
        """).drop("mean")
    finally:
        spark.catalog.dropTempView(view)


def pit_stop_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stop count, total and longest stop (ms) per race and driver."""
    stops = read_landing(spark, source_dir, "pit_stops", schemas.PIT_STOPS)
    return stops.groupBy(F.col("raceId").alias("race_id"), F.col("driverId").alias("driver_id")).agg(
        F.count(F.lit(1)).alias("stops"),
        F.sum("milliseconds").cast("bigint").alias("total_ms"),
        F.max("milliseconds").alias("longest_ms"),
    )


PIT_STOP_SUMMARY_SQL = """
SELECT raceId AS race_id, driverId AS driver_id, count(*)::BIGINT AS stops,
       sum(milliseconds)::BIGINT AS total_ms, max(milliseconds) AS longest_ms
FROM pit_stops GROUP BY ALL
"""


def fastest_laps(spark: SparkSession, source_dir: str) -> DataFrame:
    """The fastest lap of each race and every driver who set it (earliest such lap).

    The per-race minimum is a partial aggregation (safe with one huge race); the join
    back to lap rows is on (race, time), which spreads even a dominant race over many keys.
    """
    laps = read_landing(spark, source_dir, "lap_times", schemas.LAP_TIMES).select(
        "raceId", "driverId", "lap", "milliseconds"
    ).where(F.col("raceId").isNotNull() & F.col("milliseconds").isNotNull())
    best = laps.groupBy("raceId").agg(F.min("milliseconds").alias("milliseconds"))
    return (
        laps.join(best, ["raceId", "milliseconds"], "left_semi")
        .groupBy("raceId", "driverId")
        .agg(F.min("lap").alias("lap"), F.min("milliseconds").alias("milli_seconds"))
        .select(
            F.col("raceId").alias("race_id"), F.col("driverId").alias("driver_id"), "lap", "milli_seconds"
        )
    )


FASTEST_LAPS_SQL = """
WITH best AS (SELECT raceId, min(milliseconds) AS ms FROM lap_times
              WHERE raceId IS NOT NULL AND milliseconds IS NOT NULL GROUP BY raceId)
SELECT l.raceId AS race_id, l.driverId AS driver_id, min(l.lap) AS lap, any_value(l.milliseconds) AS milli_seconds
FROM lap_times l JOIN best b ON l.raceId = b.raceId AND l.milliseconds = b.ms
GROUP BY l.raceId, l.driverId
"""


def lap_time_stats(spark: SparkSession, source_dir: str) -> DataFrame:
    """Laps, mean and best lap time per race and driver, counting repeated lines once.

    Two shuffles. Rows are first clustered by (race, driver, lap): a key fine enough that
    even one driver with a huge share of the laps spreads over many tasks. Within that
    clustering repeated lines are dropped and each lap is reduced to a count, sum and
    minimum of its times. Only those per-lap partials cross the second shuffle, to
    (race, driver).
    """
    laps = read_landing(spark, source_dir, "lap_times", schemas.LAP_TIMES)
    per_lap = (
        laps.repartition("raceId", "driverId", "lap")
        .dropDuplicates()
        .groupBy("raceId", "driverId", "lap")
        .agg(
            F.count("milliseconds").alias("timed"),
            F.sum("milliseconds").alias("total"),
            F.min("milliseconds").alias("best"),
        )
    )
    return per_lap.groupBy(F.col("raceId").alias("race_id"), F.col("driverId").alias("driver_id")).agg(
        F.count("lap").alias("laps"),
        F.try_divide(F.sum("total"), F.sum("timed")).alias("mean_ms"),
        F.min("best").alias("best_ms"),
    )


LAP_TIME_STATS_SQL = """
SELECT raceId AS race_id, driverId AS driver_id, count(DISTINCT lap)::BIGINT AS laps,
       avg(milliseconds) AS mean_ms, min(milliseconds) AS best_ms
FROM (SELECT DISTINCT * FROM lap_times) GROUP BY ALL
"""


def qualifying_best_times(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each qualifying entry's best valid session time (ms) and the session that gave it.

    On equal times the later session is named.
    """
    q = read_landing(spark, source_dir, "qualifying", schemas.QUALIFYING)
    q = q.withColumns({f"{s}_ms": lap_time_millis(s) for s in ("q1", "q2", "q3")})
    best = F.least("q1_ms", "q2_ms", "q3_ms")
    session = (
        F.when(F.col("q3_ms") == best, "q3").when(F.col("q2_ms") == best, "q2").when(F.col("q1_ms") == best, "q1")
    )
    return q.select(
        F.col("qualifyId").alias("qualify_id"), F.col("raceId").alias("race_id"),
        F.col("driverId").alias("driver_id"), best.alias("best_ms"), session.alias("best_session"),
    )


def _ms_sql(c: str) -> str:
    pat = r"^([0-9]+):([0-9]{2})\.([0-9]{3})$"
    return (
        f"CASE WHEN regexp_full_match({c}, '{pat}') THEN "
        f"regexp_extract({c}, '{pat}', 1)::BIGINT * 60000 + regexp_extract({c}, '{pat}', 2)::BIGINT * 1000 "
        f"+ regexp_extract({c}, '{pat}', 3)::BIGINT END"
    )


QUALIFYING_BEST_TIMES_SQL = f"""
WITH t AS (SELECT qualifyId, raceId, driverId, {_ms_sql('q1')} AS a, {_ms_sql('q2')} AS b, {_ms_sql('q3')} AS c
           FROM qualifying),
m AS (SELECT *, least(a, b, c) AS best FROM t)
SELECT qualifyId AS qualify_id, raceId AS race_id, driverId AS driver_id, best AS best_ms,
       CASE WHEN c = best THEN 'q3' WHEN b = best THEN 'q2' WHEN a = best THEN 'q1' END AS best_session
FROM m
"""


def driver_career_wins(spark: SparkSession, source_dir: str) -> DataFrame:
    """Career starts, wins, points and seasons per driver id; repeated result rows count once."""
    results = read_landing(spark, source_dir, "results", schemas.RESULTS).select(
        "resultId", "raceId", "driverId", "points", "position"
    )
    races = read_landing(spark, source_dir, "races", schemas.RACES).select("raceId", "year")
    distinct_results = results.dropDuplicates(["resultId"])
    return (
        distinct_results.join(races, "raceId", "left")
        .groupBy(F.col("driverId").alias("driver_id"))
        .agg(
            F.count(F.lit(1)).alias("starts"),
            F.count_if(F.col("position") == F.lit("1")).alias("wins"),
            F.sum("points").alias("total_points"),
            F.count_distinct("year").alias("seasons"),
        )
    )


DRIVER_CAREER_WINS_SQL = """
WITH r AS (SELECT DISTINCT ON (resultId) * FROM results)
SELECT r.driverId AS driver_id, count(DISTINCT r.resultId)::BIGINT AS starts,
       count(DISTINCT r.resultId) FILTER (WHERE r.position = '1')::BIGINT AS wins,
       sum(r.points) AS total_points, count(DISTINCT ra.year)::BIGINT AS seasons
FROM r LEFT JOIN races ra ON r.raceId = ra.raceId GROUP BY r.driverId
"""


def stint_pace(spark: SparkSession, source_dir: str) -> DataFrame:
    """Laps, mean and best lap time (ms) of each stint between a driver's pit stops.

    A stop on a lap ends the stint with that lap. Lap times and stops are reduced to one row per
    lap before the laps of a driver's race come together, so repeated lines never do.
    """
    key = ["raceId", "driverId", "lap"]
    laps = read_landing(spark, source_dir, "lap_times", schemas.LAP_TIMES).select(
        *key, "milliseconds", F.lit(True).alias("driven"), F.lit(False).alias("stopped")
    )
    stops = read_landing(spark, source_dir, "pit_stops", schemas.PIT_STOPS).select(
        *key, F.lit(None).cast("int").alias("milliseconds"), F.lit(False).alias("driven"), F.lit(True).alias("stopped")
    )
    per_lap = (
        laps.unionByName(stops)
        .dropna(subset=key)
        .groupBy(*key)
        .agg(F.min("milliseconds").alias("ms"), F.max("driven").alias("driven"), F.max("stopped").alias("stopped"))
    )
    before = Window.partitionBy("raceId", "driverId").orderBy("lap").rowsBetween(Window.unboundedPreceding, -1)
    stint = F.coalesce(F.count_if("stopped").over(before), F.lit(0)) + 1
    return (
        per_lap.withColumn("stint", stint.cast("int"))
        .where("driven")
        .groupBy(F.col("raceId").alias("race_id"), F.col("driverId").alias("driver_id"), "stint")
        .agg(
            F.min("lap").alias("first_lap"), F.max("lap").alias("last_lap"), F.count(F.lit(1)).alias("laps"),
            F.avg("ms").alias("mean_ms"), F.min("ms").alias("best_ms"),
        )
    )


STINT_PACE_SQL = """
WITH l AS (SELECT raceId, driverId, lap, min(milliseconds) AS ms FROM lap_times
           WHERE raceId IS NOT NULL AND driverId IS NOT NULL AND lap IS NOT NULL GROUP BY ALL),
s AS (SELECT DISTINCT raceId, driverId, lap FROM pit_stops),
n AS (SELECT l.*, (SELECT count(*) FROM s WHERE s.raceId = l.raceId AND s.driverId = l.driverId AND s.lap < l.lap) + 1 AS stint
      FROM l)
SELECT raceId AS race_id, driverId AS driver_id, stint::INTEGER AS stint, min(lap) AS first_lap, max(lap) AS last_lap,
       count(*)::BIGINT AS laps, avg(ms) AS mean_ms, min(ms) AS best_ms
FROM n GROUP BY raceId, driverId, stint
"""


def race_lap_chart(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each driver's elapsed time, place and gap to the leader after every lap of a race.

    Repeated lines are reduced to one row per lap first. Without a time for every lap so far
    there is no elapsed time, and no place.
    """
    key = ["raceId", "driverId", "lap"]
    times = read_landing(spark, source_dir, "lap_times", schemas.LAP_TIMES).dropna(subset=key)
    laps = times.groupBy(*key).agg(F.min("milliseconds").alias("ms"))
    so_far = Window.partitionBy("raceId", "driverId").orderBy("lap").rowsBetween(Window.unboundedPreceding, 0)
    raced = F.when(F.col("lap") >= 1, F.col("ms"))
    elapsed = F.when(F.count(raced).over(so_far) == F.col("lap"), F.sum(raced).over(so_far))
    after_lap = Window.partitionBy("raceId", "lap")
    timed = laps.withColumn("elapsed_ms", F.when(F.col("lap") >= 1, elapsed))
    place = F.rank().over(after_lap.orderBy(F.asc_nulls_last("elapsed_ms")))
    return timed.select(
        F.col("raceId").alias("race_id"), F.col("driverId").alias("driver_id"), "lap", "elapsed_ms",
        F.when(F.col("elapsed_ms").isNotNull(), place).alias("place"),
        (F.col("elapsed_ms") - F.min("elapsed_ms").over(after_lap)).alias("gap_ms"),
    )


RACE_LAP_CHART_SQL = """
WITH laps AS (SELECT raceId, driverId, lap, min(milliseconds) AS ms FROM lap_times
              WHERE raceId IS NOT NULL AND driverId IS NOT NULL AND lap IS NOT NULL GROUP BY ALL),
timed AS (SELECT a.raceId, a.driverId, a.lap, CASE WHEN a.lap >= 1 AND count(b.ms) = a.lap THEN sum(b.ms)::BIGINT END AS elapsed_ms
          FROM laps a LEFT JOIN laps b ON a.raceId = b.raceId AND a.driverId = b.driverId AND b.lap BETWEEN 1 AND a.lap
          GROUP BY a.raceId, a.driverId, a.lap)
SELECT raceId AS race_id, driverId AS driver_id, lap, elapsed_ms,
       CASE WHEN elapsed_ms IS NOT NULL THEN rank() OVER (PARTITION BY raceId, lap ORDER BY elapsed_ms NULLS LAST) END::INTEGER AS place,
       elapsed_ms - min(elapsed_ms) OVER (PARTITION BY raceId, lap) AS gap_ms
FROM timed
"""
