"""Hourly event counts, kept up to date while envelope files arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.plans.events import DECODED_SQL, DELIVERY_KEY, decoded_events_stream, parse_variant
from pitwall.streaming.file_table import stream_files_to_parquet

HOUR = 3_600_000_000
COUNTS = "hour_start TIMESTAMP, event_name STRING, events BIGINT"


def timed_events(decoded: DataFrame) -> DataFrame:
    """Queue position, UTC hour and name of every event whose time can be read."""
    payload = F.col("json_variant_value")
    at = F.try_variant_get(payload, "$.event_timestamp", "bigint")
    fields = parse_variant(decoded).select(*DELIVERY_KEY, at.alias("at"), F.try_variant_get(payload, "$.event_name", "string").alias("event_name"))
    hour = F.timestamp_micros(F.try_subtract("at", F.pmod("at", F.lit(HOUR))))
    # An event without an hour has nothing to explode. (The optimizer would move a filter on the
    # hour below the parse, parsing every payload three times.)
    known = F.explode(F.when(hour.isNotNull(), F.array(hour)))
    return fields.select(*DELIVERY_KEY, known.alias("hour_start"), "event_name")


def count_hours(events: DataFrame) -> DataFrame:
    return events.groupBy("hour_start", "event_name").agg(F.count(F.lit(1)).alias("events"))


def refresh_hourly_events(spark: SparkSession, landing: str, root: str) -> None:
    """Count the events of files in ``landing`` that earlier refreshes of ``root`` have not read.

    The stream remembers the queue position of every event, with no time limit, so a record sent
    again counts once however late it comes. Each micro-batch adds its own counts as a few rows, and
    writes the same ones again if it is repeated after a failure. On a large table use the RocksDB state store, which keeps
    the positions on disk.
    """
    new = timed_events(decoded_events_stream(spark, landing)).dropDuplicates(DELIVERY_KEY)
    stream_files_to_parquet(spark, new, root, count_hours)


def read_hourly_events(spark: SparkSession, root: str) -> DataFrame:
    """``hour_start, event_name, events`` over everything counted so far."""
    counts = spark.read.schema(COUNTS).parquet(f"{root}/data")
    return counts.groupBy("hour_start", "event_name").agg(F.sum("events").alias("events"))


HOURLY_EVENTS_SQL = f"""
WITH once AS (SELECT DISTINCT ON (topic, "partition", "offset") CASE WHEN json_valid(decoded_value) THEN decoded_value END AS j
              FROM ({DECODED_SQL})),
fields AS (SELECT TRY_CAST(json_extract_string(j, '$.event_timestamp') AS BIGINT) AS t, json_extract_string(j, '$.event_name') AS event_name
           FROM once)
SELECT date_trunc('hour', make_timestamp(t)) AS hour_start, event_name, count(*) AS events
FROM fields WHERE t IS NOT NULL GROUP BY ALL
"""
