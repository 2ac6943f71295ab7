"""Racing analytics: the presentation race-results table, season standings and summaries.

Every job takes ``(spark, source_dir)``, where ``source_dir`` is a landing folder holding
the raw racing tables (``results``, ``races``, ``circuits``, ``drivers``, ``constructors``).
``results`` is the fact table; the three dimension tables have a fixed size and ``races``
grows slowly, so Spark's size-checked broadcast joins keep the star join free of shuffles.
The ``*_SQL`` constants state the same results in SQL over the raw tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pitwall import schemas
from pitwall.functions.temporal import race_timestamp
from pitwall.operators.profile import numeric_profile
from pitwall.operators.standings import season_rank, season_totals as _season_totals, standings
from pitwall.session import workspace
from pitwall.sources.landing import read_landing
from pitwall.tables.sinks import write_and_read

RACE_RESULT_COLUMNS = [
    "race_year", "race_name", "race_date", "circuit_location", "circuit_name", "driver_id",
    "driver_name", "driver_nationality", "constructor_name", "grid", "fastest_lap",
    "race_time", "points", "position",
]


def race_results_frame(spark: SparkSession, source_dir: str) -> DataFrame:
    """Results joined to races, circuits, drivers and constructors (all inner joins)."""
    results = read_landing(spark, source_dir, "results", schemas.RESULTS).select(
        "raceId", "driverId", "constructorId", "grid", "fastestLap", F.col("time").alias("race_time"),
        "points", "position",
    )
    races = read_landing(spark, source_dir, "races", schemas.RACES).select(
        "raceId", "circuitId", F.col("year").alias("race_year"), F.col("name").alias("race_name"),
        race_timestamp("date", "time").alias("race_date"),
    )
    circuits = read_landing(spark, source_dir, "circuits", schemas.CIRCUITS).select(
        "circuitId", F.col("location").alias("circuit_location"), F.col("name").alias("circuit_name")
    )
    drivers = read_landing(spark, source_dir, "drivers", schemas.DRIVERS).select(
        "driverId",
        F.concat(F.col("name.forename"), F.lit(" "), F.col("name.surname")).alias("driver_name"),
        F.col("nationality").alias("driver_nationality"),
    )
    constructors = read_landing(spark, source_dir, "constructors", schemas.CONSTRUCTORS).select(
        "constructorId", F.col("name").alias("constructor_name")
    )
    race_circuits = races.join(circuits, "circuitId")
    joined = (
        results.join(race_circuits, "raceId")
        .join(drivers, "driverId")
        .join(constructors, "constructorId")
    )
    return joined.select(
        "race_year", "race_name", "race_date", "circuit_location", "circuit_name",
        F.col("driverId").alias("driver_id"), "driver_name", "driver_nationality",
        "constructor_name", "grid", F.col("fastestLap").alias("fastest_lap"), "race_time",
        "points", "position",
    )


RACE_RESULTS_SQL = """
SELECT r.year::INTEGER AS race_year, r.name AS race_name,
       try_strptime(r.date || ' ' || r.time, '%Y-%m-%d %H:%M:%S')::TIMESTAMP AS race_date,
       c.location AS circuit_location, c.name AS circuit_name, res.driverId AS driver_id,
       d.name.forename || ' ' || d.name.surname AS driver_name, d.nationality AS driver_nationality,
       k.name AS constructor_name, res.grid, res.fastestLap AS fastest_lap, res.time AS race_time,
       res.points, res.position
FROM results res
JOIN races r ON res.raceId = r.raceId
JOIN circuits c ON r.circuitId = c.circuitId
JOIN drivers d ON res.driverId = d.driverId
JOIN constructors k ON res.constructorId = k.constructorId
"""


def race_results(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """Build and overwrite the presentation race-results dataset; returns it as written."""
    path = out_dir or workspace(spark, "presentation", "race_results")
    return write_and_read(race_results_frame(spark, source_dir), path)


def _default_season(rr: DataFrame) -> int | None:
    return rr.agg(F.max("race_year")).first()[0]


def race_classification(
    spark: SparkSession, source_dir: str, season: int | None = None, race_name: str | None = None
) -> DataFrame:
    """One race's rows of the race-results table, highest points first (NULL points last).

    Without parameters, the alphabetically last race name of the latest season is shown.
    """
    rr = race_results_frame(spark, source_dir)
    if season is None:
        season = _default_season(rr)
    if race_name is None:
        race_name = rr.where(F.col("race_year") == season).agg(F.max("race_name")).first()[0]
    return rr.where((F.col("race_year") == F.lit(season)) & (F.col("race_name") == F.lit(race_name))).orderBy(
        F.desc_nulls_last("points")
    )


RACE_CLASSIFICATION_SQL = f"""
WITH rr AS ({RACE_RESULTS_SQL}),
y AS (SELECT max(race_year) AS y FROM rr),
n AS (SELECT max(race_name) AS n FROM rr, y WHERE race_year = y.y)
SELECT rr.* FROM rr, y, n WHERE rr.race_year = y.y AND rr.race_name = n.n
"""


def season_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Points and number of distinct races per season and driver name."""
    return _season_totals(race_results_frame(spark, source_dir), ["driver_name"])


SEASON_TOTALS_SQL = f"""
SELECT race_year, driver_name, sum(points) AS total_points,
       count(DISTINCT race_name)::BIGINT AS number_of_races
FROM ({RACE_RESULTS_SQL}) GROUP BY race_year, driver_name
"""


def season_totals_ranked(spark: SparkSession, source_dir: str) -> DataFrame:
    """Season totals with each driver name's rank in the season by points."""
    return season_rank(_season_totals(race_results_frame(spark, source_dir), ["driver_name"]))


SEASON_TOTALS_RANKED_SQL = f"""
SELECT *, (rank() OVER (PARTITION BY race_year ORDER BY total_points DESC NULLS LAST))::INTEGER AS rank
FROM ({SEASON_TOTALS_SQL})
"""

DRIVER_KEYS = ["driver_name", "driver_nationality", "constructor_name"]


def driver_standings(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """Season driver standings ranked by points then wins; overwrites the presentation dataset."""
    df = standings(race_results_frame(spark, source_dir), DRIVER_KEYS, tiebreak="wins")
    return write_and_read(df, out_dir or workspace(spark, "presentation", "driver_standings"))


def driver_standings_entries_tiebreak(spark: SparkSession, source_dir: str) -> DataFrame:
    """Driver standings ranked by points then number of entries."""
    return standings(race_results_frame(spark, source_dir), DRIVER_KEYS, tiebreak="entries")


def constructor_standings(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """Season constructor standings ranked by points then wins; overwrites the presentation dataset."""
    df = standings(race_results_frame(spark, source_dir), ["constructor_name"], tiebreak="wins")
    return write_and_read(df, out_dir or workspace(spark, "presentation", "constructor_standings"))


def constructor_standings_entries_tiebreak(spark: SparkSession, source_dir: str) -> DataFrame:
    """Constructor standings ranked by points then number of entries."""
    return standings(race_results_frame(spark, source_dir), ["constructor_name"], tiebreak="entries")


def _standings_sql(keys: str, tiebreak: str) -> str:
    return f"""
SELECT *, (rank() OVER (PARTITION BY race_year ORDER BY total_points DESC NULLS LAST, {tiebreak} DESC))::INTEGER AS rank
FROM (SELECT race_year, {keys}, sum(points) AS total_points,
             count(*) FILTER (WHERE position = '1')::BIGINT AS wins, count(*)::BIGINT AS entries
      FROM ({RACE_RESULTS_SQL}) GROUP BY ALL)
"""


DRIVER_STANDINGS_SQL = _standings_sql("driver_name, driver_nationality, constructor_name", "wins")
DRIVER_STANDINGS_ENTRIES_TIEBREAK_SQL = _standings_sql(
    "driver_name, driver_nationality, constructor_name", "entries"
)
CONSTRUCTOR_STANDINGS_SQL = _standings_sql("constructor_name", "wins")
CONSTRUCTOR_STANDINGS_ENTRIES_TIEBREAK_SQL = _standings_sql("constructor_name", "entries")


def driver_season_summary(
    spark: SparkSession, source_dir: str, season: int | None = None, driver_name: str | None = None
) -> DataFrame:
    """One driver's season in one row: total points and number of distinct races.

    Exactly one row, even when nothing matches. Without parameters the top scorer of the
    latest season is looked up (ties to the smallest name).
    """
    rr = race_results_frame(spark, source_dir)
    if season is None:
        season = _default_season(rr)
    if driver_name is None:
        top = (
            rr.where((F.col("race_year") == F.lit(season)) & F.col("driver_name").isNotNull())
            .groupBy("driver_name")
            .agg(F.sum("points").alias("p"))
            .orderBy(F.desc_nulls_last("p"), "driver_name")
            .first()
        )
        driver_name = top[0] if top else None
    match = (F.col("race_year") == F.lit(season)) & (F.col("driver_name") == F.lit(driver_name))
    return rr.where(match).agg(
        F.sum("points").alias("total_points"),
        F.count_distinct("race_name").alias("number_of_races"),
    )


DRIVER_SEASON_SUMMARY_SQL = f"""
WITH rr AS ({RACE_RESULTS_SQL}),
y AS (SELECT max(race_year) AS y FROM rr),
d AS (SELECT driver_name AS d FROM rr, y WHERE race_year = y.y AND driver_name IS NOT NULL
      GROUP BY driver_name ORDER BY sum(points) DESC NULLS LAST, driver_name LIMIT 1)
SELECT sum(points) AS total_points, count(DISTINCT race_name)::BIGINT AS number_of_races
FROM rr, y, d WHERE rr.race_year = y.y AND rr.driver_name = d.d
"""


def season_result_stats(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per season: result rows, named rows, distinct races, and mean, sum and max of points."""
    return race_results_frame(spark, source_dir).groupBy("race_year").agg(
        F.count(F.lit(1)).alias("result_rows"),
        F.count("race_name").alias("named_rows"),
        F.count_distinct("race_name").alias("distinct_races"),
        F.avg("points").alias("mean_points"),
        F.sum("points").alias("sum_points"),
        F.max("points").alias("max_points"),
    )


SEASON_RESULT_STATS_SQL = f"""
SELECT race_year, count(*)::BIGINT AS result_rows, count(race_name)::BIGINT AS named_rows,
       count(DISTINCT race_name)::BIGINT AS distinct_races, avg(points) AS mean_points,
       sum(points) AS sum_points, max(points) AS max_points
FROM ({RACE_RESULTS_SQL}) GROUP BY race_year
"""


def constructor_lineups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per season and constructor: sorted distinct driver names and the number of entries.

    The name list is bounded by the fixed-size drivers table, and partial aggregation
    removes repeats before the shuffle.
    """
    return race_results_frame(spark, source_dir).groupBy("race_year", "constructor_name").agg(
        F.array_sort(F.collect_set("driver_name")).alias("drivers"),
        F.count(F.lit(1)).alias("entries"),
    )


CONSTRUCTOR_LINEUPS_SQL = f"""
SELECT race_year, constructor_name,
       coalesce(list_sort(list(DISTINCT driver_name) FILTER (WHERE driver_name IS NOT NULL)), []) AS drivers,
       count(*)::BIGINT AS entries
FROM ({RACE_RESULTS_SQL}) GROUP BY race_year, constructor_name
"""

PROFILED_RESULT_COLUMNS = ["number", "grid", "laps", "points", "positionOrder", "rank"]


def results_column_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count, mean, sample standard deviation, min and max of the numeric result columns."""
    results = read_landing(spark, source_dir, "results", schemas.RESULTS)
    return numeric_profile(results, PROFILED_RESULT_COLUMNS)


RESULTS_COLUMN_PROFILE_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{c}' AS column_name, count("{c}")::BIGINT AS n, avg("{c}")::DOUBLE AS mean,
       stddev_samp("{c}")::DOUBLE AS stddev, min("{c}")::DOUBLE AS min, max("{c}")::DOUBLE AS max
FROM results"""
    for c in PROFILED_RESULT_COLUMNS
)


def race_winners(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row per winning result (position exactly '1'), repeated result rows once.

    Race, driver and constructor details are attached where known (left joins), so a win
    by a driver missing from the drivers table still counts. The position filter reaches
    the scan, so only winning rows are de-duplicated and joined.
    """
    results = read_landing(spark, source_dir, "results", schemas.RESULTS).select(
        "resultId", "raceId", "driverId", "constructorId", "points", "position"
    )
    wins = results.where(F.col("position") == F.lit("1")).dropDuplicates(["resultId"])
    races = read_landing(spark, source_dir, "races", schemas.RACES).select(
        "raceId", F.col("year").alias("race_year"), F.col("name").alias("race_name")
    )
    drivers = read_landing(spark, source_dir, "drivers", schemas.DRIVERS).select(
        "driverId", F.concat(F.col("name.forename"), F.lit(" "), F.col("name.surname")).alias("driver_name")
    )
    constructors = read_landing(spark, source_dir, "constructors", schemas.CONSTRUCTORS).select(
        "constructorId", F.col("name").alias("constructor_name")
    )
    joined = (
        wins.join(races, "raceId", "left").join(drivers, "driverId", "left").join(constructors, "constructorId", "left")
    )
    return joined.select(
        F.col("raceId").alias("race_id"), "race_year", "race_name", F.col("driverId").alias("driver_id"),
        "driver_name", "constructor_name", "points",
    )


RACE_WINNERS_SQL = """
WITH w AS (SELECT DISTINCT ON (resultId) * FROM results WHERE position = '1')
SELECT w.raceId AS race_id, r.year AS race_year, r.name AS race_name, w.driverId AS driver_id,
       d.name.forename || ' ' || d.name.surname AS driver_name, k.name AS constructor_name, w.points
FROM w LEFT JOIN races r ON w.raceId = r.raceId
LEFT JOIN drivers d ON w.driverId = d.driverId
LEFT JOIN constructors k ON w.constructorId = k.constructorId
"""


def championship_after_round(spark: SparkSession, source_dir: str) -> DataFrame:
    """The drivers' table after every round: running points and wins, and the rank by both.

    A driver stands in the table from the first round with a result of theirs on. Results are
    reduced to one row per driver and round first; a season's rounds, which are few, then fill
    the rounds that a driver missed, so no more rows are made than are returned.
    """
    results = read_landing(spark, source_dir, "results", schemas.RESULTS).select(
        "resultId", "raceId", F.col("driverId").alias("driver_id"), "points", "position"
    )
    races = read_landing(spark, source_dir, "races", schemas.RACES).select(
        "raceId", F.col("year").alias("race_year"), "round"
    ).where(F.col("race_year").isNotNull() & F.col("round").isNotNull())
    scored = (
        results.dropDuplicates(["resultId"])
        .join(races, "raceId")
        .groupBy("race_year", "round", "driver_id")
        .agg(
            F.sum(F.coalesce("points", F.lit(0)).cast("decimal(20,6)")).alias("points"),
            F.count_if(F.col("position") == F.lit("1")).alias("wins"),
        )
    )
    rounds = scored.groupBy("race_year").agg(F.collect_set("round").alias("rounds"))
    debuts = scored.groupBy("race_year", "driver_id").agg(F.min("round").alias("debut"))
    listed = debuts.join(rounds, "race_year").select(
        "race_year",
        F.explode(F.filter("rounds", lambda r: r >= F.col("debut"))).alias("round"),
        "driver_id",
        F.lit(0).cast("decimal(20,6)").alias("points"),
        F.lit(0).cast("bigint").alias("wins"),
    )
    per_round = scored.unionByName(listed).groupBy("race_year", "round", "driver_id").agg(
        F.sum("points").alias("points"), F.sum("wins").alias("wins")
    )
    so_far = Window.partitionBy("race_year", "driver_id").orderBy("round").rowsBetween(Window.unboundedPreceding, 0)
    table = per_round.select(
        "race_year", "round", "driver_id", F.col("points").cast("double").alias("round_points"),
        F.sum("points").over(so_far).alias("total"), F.sum("wins").over(so_far).alias("wins"),
    )
    ahead = Window.partitionBy("race_year", "round").orderBy(F.desc("total"), F.desc("wins"))
    return table.select(
        "race_year", "round", "driver_id", "round_points", F.col("total").cast("double").alias("total_points"),
        "wins", F.rank().over(ahead).alias("rank"),
    )


CHAMPIONSHIP_AFTER_ROUND_SQL = """
WITH scored AS (
  SELECT ra.year AS race_year, ra.round AS round, r.driverId AS driver_id,
         sum(coalesce(r.points, 0)::DECIMAL(20, 6)) AS points, count(*) FILTER (r.position = '1') AS wins
  FROM (SELECT DISTINCT ON (resultId) * FROM results) r JOIN races ra ON r.raceId = ra.raceId
  WHERE ra.year IS NOT NULL AND ra.round IS NOT NULL GROUP BY ALL),
so_far AS (
  SELECT k.race_year, k.round, s.driver_id, coalesce(sum(s.points) FILTER (s.round = k.round), 0) AS round_points,
         sum(s.points) AS total_points, sum(s.wins)::BIGINT AS wins
  FROM (SELECT DISTINCT race_year, round FROM scored) k
  JOIN scored s ON s.race_year = k.race_year AND s.round <= k.round GROUP BY ALL)
SELECT race_year, round, driver_id, round_points::DOUBLE AS round_points, total_points::DOUBLE AS total_points, wins,
       rank() OVER (PARTITION BY race_year, round ORDER BY total_points DESC, wins DESC)::INTEGER AS rank
FROM so_far
"""
