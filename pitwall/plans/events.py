"""Message-queue event envelopes: decode, flatten, type, explode, quarantine and roll up.

The envelope table is the largest input. Every step here is a narrow, per-row
transformation (no shuffle) except the de-duplication of redelivered envelopes and the
final roll-ups, which shuffle on their keys after map-side partial aggregation, so the
one account that sends a tenth of all records never lands in a single task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pitwall import schemas
from pitwall.functions.codecs import is_strict_base64, strict_base64_text
from pitwall.functions.jsonx import is_json, is_json_object
from pitwall.functions.temporal import micros_to_date
from pitwall.session import workspace
from pitwall.operators.rescue import RESCUED_COLUMN
from pitwall.sources.landing import read_landing
from pitwall.sources.read_files import read_files
from pitwall.streaming.file_table import MAX_FILE_AGE, stream_files_to_parquet
from pitwall.tables.sinks import write_and_read

ENVELOPE_COLUMNS = ["key", "offset", "partition", "timestamp", "topic", "value"]
DECODED_ENVELOPE = ["decoded_key", "offset", "partition", "timestamp", "topic"]
# Redelivered envelopes repeat the same queue position.
DELIVERY_KEY = ["topic", "partition", "offset"]


def envelopes(spark: SparkSession, source_dir: str, extra: tuple[str, ...] = ()) -> DataFrame:
    return read_landing(spark, source_dir, "event_envelopes").select(*ENVELOPE_COLUMNS, *extra)


def decode_envelopes(raw: DataFrame) -> DataFrame:
    """Decode base64 key and value to UTF-8 text (NULL when not valid base64)."""
    return raw.select(
        strict_base64_text("key").alias("decoded_key"), "offset", "partition", "timestamp", "topic",
        strict_base64_text("value").alias("decoded_value"),
    )


def _decoded(spark: SparkSession, source_dir: str) -> DataFrame:
    return decode_envelopes(envelopes(spark, source_dir))


def events_decoded(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """Land the raw envelopes as a table, then create or replace the decoded events table."""
    root = out_dir or workspace(spark, "events")
    raw = write_and_read(envelopes(spark, source_dir), f"{root}/raw_envelopes")
    return write_and_read(decode_envelopes(raw), f"{root}/decoded_events")


def _decode_sql(c: str) -> str:
    return (
        f"CASE WHEN regexp_full_match({c}, '[A-Za-z0-9+/]*={{0,2}}') AND length({c}) % 4 = 0 "
        f"THEN decode(from_base64({c})) END"
    )


DECODED_SQL = f"""
SELECT {_decode_sql('key')} AS decoded_key, "offset", "partition", "timestamp", topic,
       {_decode_sql('value')} AS decoded_value
FROM event_envelopes
"""
EVENTS_DECODED_SQL = DECODED_SQL

FLATTENED_FIELDS = ["device", "traffic_source", "geo", "items"]


def flatten_payload(decoded: DataFrame) -> DataFrame:
    """Envelope plus top-level payload fields as text (objects and arrays as JSON text).

    Text fields of ``from_json`` keep nested values as JSON text. The check and the parse are
    their own projection, read by the next one.
    """
    ddl = ", ".join(f"{f} STRING" for f in FLATTENED_FIELDS)
    parsed = decoded.select(
        *DECODED_ENVELOPE, is_json_object("decoded_value").alias("__object"), F.from_json("decoded_value", ddl).alias("__fields")
    )
    return parsed.select(*DECODED_ENVELOPE, *[F.when(F.col("__object"), F.col(f"__fields.{f}")).alias(f) for f in FLATTENED_FIELDS])


def events_flattened(spark: SparkSession, source_dir: str) -> DataFrame:
    """Envelope plus device, traffic source, geo and items as text."""
    return flatten_payload(_decoded(spark, source_dir))


_VALID_OBJECT_SQL = (
    "coalesce(CASE WHEN json_valid(decoded_value) THEN json_type(decoded_value) END = 'OBJECT', false)"
)
EVENTS_FLATTENED_SQL = f"""
SELECT decoded_key, "offset", "partition", "timestamp", topic,
       {', '.join(f"CASE WHEN {_VALID_OBJECT_SQL} THEN json_extract_string(decoded_value, '$.{f}') END AS {f}" for f in FLATTENED_FIELDS)}
FROM ({DECODED_SQL})
"""


def typed_payload(text: Column) -> Column:
    """The payload as a typed struct; a field of another type is NULL and the others stay."""
    return F.from_json(text, schemas.EVENT_PAYLOAD)


def parse_payload(decoded: DataFrame) -> DataFrame:
    """Envelope plus ``value``, the payload as a typed struct (NULL unless a JSON object)."""
    text = F.col("decoded_value")
    return decoded.select(*DECODED_ENVELOPE, F.when(is_json_object(text), typed_payload(text)).alias("value"))


def events_struct(spark: SparkSession, source_dir: str) -> DataFrame:
    """Decoded envelopes with the payload parsed once into a typed struct."""
    return parse_payload(_decoded(spark, source_dir))


def explode_items(events: DataFrame, keep_empty: bool = False) -> DataFrame:
    """One row per element of ``value.items`` with the item count and the whole array.

    ``keep_empty`` keeps events without items as one row with a NULL item.
    """
    items = F.col("value.items")
    # posexplode_outer numbers the elements; the extra row it makes for a NULL or empty
    # array is the only one without a position. (A plain explode would make the
    # optimizer add a size filter below the parse, parsing every payload twice.)
    rows = events.select(
        "decoded_key",
        F.array_size(items).alias("number_elements_in_array"),
        F.posexplode_outer(items).alias("__pos", "item_in_array"),
        items.alias("items"),
    )
    if not keep_empty:
        rows = rows.where(F.col("__pos").isNotNull())
    return rows.drop("__pos")


def event_items(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """Create the exploded items table: one row per purchased item of each event."""
    df = explode_items(events_struct(spark, source_dir))
    return write_and_read(df, out_dir or workspace(spark, "events", "event_items"))


def event_items_outer(spark: SparkSession, source_dir: str) -> DataFrame:
    """Item rows per event, keeping events without items as one row with a NULL item."""
    return explode_items(events_struct(spark, source_dir), keep_empty=True)


_PAYLOAD_DUCK = (
    '{"device":"VARCHAR","ecommerce":{"purchase_revenue_in_usd":"DOUBLE","total_item_quantity":"BIGINT",'
    '"unique_items":"BIGINT"},"event_name":"VARCHAR","event_previous_timestamp":"BIGINT",'
    '"event_timestamp":"BIGINT","geo":{"city":"VARCHAR","state":"VARCHAR"},'
    '"items":[{"coupon":"VARCHAR","item_id":"VARCHAR","item_name":"VARCHAR",'
    '"item_revenue_in_usd":"DOUBLE","price_in_usd":"DOUBLE","quantity":"BIGINT"}],'
    '"traffic_source":"VARCHAR","user_first_touch_timestamp":"BIGINT","user_id":"VARCHAR"}'
)
EVENTS_STRUCT_SQL = f"""
SELECT decoded_key, "offset", "partition", "timestamp", topic,
       CASE WHEN {_VALID_OBJECT_SQL} THEN from_json(decoded_value, '{_PAYLOAD_DUCK}') END AS value
FROM ({DECODED_SQL})
"""
EVENT_ITEMS_SQL = f"""
SELECT decoded_key, len(value.items)::INTEGER AS number_elements_in_array,
       unnest(value.items) AS item_in_array, value.items AS items
FROM ({EVENTS_STRUCT_SQL}) WHERE len(value.items) > 0
"""
EVENT_ITEMS_OUTER_SQL = f"""
{EVENT_ITEMS_SQL}
UNION ALL
SELECT decoded_key, len(value.items)::INTEGER, NULL, value.items
FROM ({EVENTS_STRUCT_SQL}) WHERE value.items IS NULL OR len(value.items) = 0
"""


def parse_variant(decoded: DataFrame) -> DataFrame:
    """Envelope plus the payload as VARIANT; NULL when the text is not valid JSON."""
    return decoded.select(*DECODED_ENVELOPE, F.when(is_json("decoded_value"), F.try_parse_json("decoded_value")).alias("json_variant_value"))


def events_variant(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """Create the variant events table (payload kept schemaless as VARIANT)."""
    df = parse_variant(_decoded(spark, source_dir))
    return write_and_read(df, out_dir or workspace(spark, "events", "events_variant"))


def variant_fields(variants: DataFrame) -> DataFrame:
    """Typed fields read by path from the VARIANT payload; NULL where absent or not convertible."""
    v = F.col("json_variant_value")
    return variants.select(
        "decoded_key",
        F.try_variant_get(v, "$.event_name", "string").alias("event_name"),
        F.try_variant_get(v, "$.geo.city", "string").alias("city"),
        F.try_variant_get(v, "$.ecommerce.purchase_revenue_in_usd", "double").alias("purchase_revenue_in_usd"),
        F.try_variant_get(v, "$.event_timestamp", "bigint").alias("event_timestamp"),
        F.array_size(F.try_variant_get(v, "$.items", "array<variant>")).alias("item_count"),
    )


def events_variant_fields(spark: SparkSession, source_dir: str) -> DataFrame:
    """Event name, city, revenue, event time and item count read from the VARIANT payload."""
    return variant_fields(parse_variant(_decoded(spark, source_dir)))


EVENTS_VARIANT_FIELDS_SQL = f"""
SELECT decoded_key,
       json_extract_string(j, '$.event_name') AS event_name,
       json_extract_string(j, '$.geo.city') AS city,
       TRY_CAST(json_extract_string(j, '$.ecommerce.purchase_revenue_in_usd') AS DOUBLE) AS purchase_revenue_in_usd,
       TRY_CAST(json_extract_string(j, '$.event_timestamp') AS BIGINT) AS event_timestamp,
       CASE WHEN json_type(j, '$.items') = 'ARRAY' THEN json_array_length(j, '$.items')::INTEGER END AS item_count
FROM (SELECT decoded_key, CASE WHEN json_valid(decoded_value) THEN decoded_value END AS j FROM ({DECODED_SQL}))
"""


def event_payload_schema(spark: SparkSession, source_dir: str) -> DataFrame:
    """Schema description of the event payloads, per topic.

    ``payload_schema`` merges the schemas of every valid payload of the topic (a
    distributed aggregate over the whole table); ``sample_schema`` is the schema of one
    sample document, the payload of the topic's earliest queue position.
    """
    decoded = _decoded(spark, source_dir)
    variant = F.when(is_json("decoded_value"), F.try_parse_json("decoded_value"))
    return (
        decoded.where(variant.isNotNull())
        .groupBy("topic")
        .agg(
            F.count(F.lit(1)).alias("payloads"),
            F.schema_of_variant_agg(variant).alias("payload_schema"),
            F.min_by("decoded_value", F.struct("partition", "offset")).alias("sample"),
        )
        .select(
            "topic", "payloads", "payload_schema",
            F.schema_of_variant(F.try_parse_json("sample")).alias("sample_schema"),
        )
    )


QUARANTINE_COLUMNS = [*ENVELOPE_COLUMNS, "source_file"]


def quarantine_reason(key_ok: Column, value_ok: Column, is_object: Column) -> Column:
    """The first failed check of an envelope, or NULL when it passes them all."""
    return (
        F.when(F.col("key").isNull() | ~key_ok, "bad_key")
        .when(F.col("value").isNull(), "null_value")
        .when(~value_ok, "bad_base64")
        .when(~is_object, "bad_json")
    )


def checked_envelopes(raw: DataFrame) -> DataFrame:
    """Every envelope with ``reason`` (NULL when it passes) and, for good ones, the
    decoded key and typed payload.

    Each check runs once: the base64 checks are one projection, the decode the next, and the reason and outputs a third that reads those results. Spark does not
    inline an expensive expression that a later projection reads twice.
    """
    flags = raw.select(
        *QUARANTINE_COLUMNS,
        is_strict_base64("key").alias("__key_ok"),
        is_strict_base64("value").alias("__value_ok"),
    )
    parsed = flags.select(
        *QUARANTINE_COLUMNS, "__key_ok", "__value_ok",
        F.when(F.col("__value_ok"), F.unbase64("value").cast("string")).alias("__text"),
    )
    reason = quarantine_reason(F.col("__key_ok"), F.col("__value_ok"), is_json_object("__text"))
    checked = parsed.select("*", reason.alias("reason"))
    good = F.col("reason").isNull()
    return checked.select(
        F.when(good, "good").otherwise("quarantine").alias("quality"),
        *[F.when(~good, F.col(c)).alias(c) if c in ("key", "value", "source_file") else F.col(c) for c in QUARANTINE_COLUMNS],
        "reason",
        F.when(good, F.unbase64("key").cast("string")).alias("decoded_key"),
        F.when(good, typed_payload(F.col("__text"))).alias("typed_value"),
    )


def split_quarantine(checked: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(good typed events, quarantined envelopes with their reason) from checked rows."""
    bad = checked.where(F.col("quality") == "quarantine").select(*QUARANTINE_COLUMNS, "reason")
    good = checked.where(F.col("quality") == "good").select(
        *DECODED_ENVELOPE, F.col("typed_value").alias("value")
    )
    return good, bad


def events_quarantine(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the quarantine table and keep the good rows flowing to the typed events table.

    One scan, one parse and one write: the checked rows are written once, partitioned by
    quality; ``quality=quarantine`` is the quarantine table (original columns and reason)
    and ``quality=good`` is the typed events table.
    """
    root = out_dir or workspace(spark, "events", "checked")
    checked = checked_envelopes(envelopes(spark, source_dir, ("source_file",)))
    _, bad = split_quarantine(write_and_read(checked, root, ["quality"]))
    return bad


EVENTS_QUARANTINE_SQL = f"""
SELECT * FROM (
  SELECT key, "offset", "partition", "timestamp", topic, value, source_file,
    CASE WHEN key IS NULL OR NOT (regexp_full_match(key, '[A-Za-z0-9+/]*={{0,2}}') AND length(key) % 4 = 0) THEN 'bad_key'
         WHEN value IS NULL THEN 'null_value'
         WHEN NOT (regexp_full_match(value, '[A-Za-z0-9+/]*={{0,2}}') AND length(value) % 4 = 0) THEN 'bad_base64'
         WHEN NOT coalesce(CASE WHEN json_valid(decode(from_base64(value)))
                                THEN json_type(decode(from_base64(value))) END = 'OBJECT', false) THEN 'bad_json'
    END AS reason
  FROM event_envelopes) WHERE reason IS NOT NULL
"""


FINALIZE = "finalize"


def finalized_events(spark: SparkSession, source_dir: str) -> DataFrame:
    """Typed events whose ``event_name`` is exactly 'finalize'.

    A light path lookup on the decoded text keeps only candidate purchases before the full
    parse; the typed check after it decides.
    """
    decoded = _decoded(spark, source_dir)
    candidates = decoded.where(F.get_json_object("decoded_value", "$.event_name") == F.lit(FINALIZE))
    return parse_payload(candidates).where(F.col("value.event_name") == F.lit(FINALIZE))


def finalized_purchases(events: DataFrame, **fields: Column) -> DataFrame:
    """Purchase events with redelivered envelopes once.

    Only the delivery key and ``fields`` cross the de-duplication shuffle, never the
    whole payload.
    """
    return events.select(*DELIVERY_KEY, *[c.alias(n) for n, c in fields.items()]).dropDuplicates(DELIVERY_KEY)


def daily_event_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    """Purchases and revenue per UTC event day and traffic source."""
    purchases = finalized_purchases(
        finalized_events(spark, source_dir),
        event_date=micros_to_date("value.event_timestamp"),
        traffic_source=F.col("value.traffic_source"),
        revenue=F.col("value.ecommerce.purchase_revenue_in_usd"),
    )
    return purchases.groupBy("event_date", "traffic_source").agg(
        F.count(F.lit(1)).alias("purchases"), F.sum("revenue").alias("revenue")
    )


_FINALIZED_SQL = f"""
SELECT DISTINCT ON (topic, "partition", "offset") *
FROM ({EVENTS_STRUCT_SQL}) WHERE value.event_name = 'finalize'
"""
DAILY_EVENT_REVENUE_SQL = f"""
SELECT make_timestamp(value.event_timestamp)::DATE AS event_date, value.traffic_source AS traffic_source,
       count(*)::BIGINT AS purchases, sum(value.ecommerce.purchase_revenue_in_usd) AS revenue
FROM ({_FINALIZED_SQL}) GROUP BY ALL
"""


def item_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    """Units, revenue and order count per item over finalized purchases.

    Lines are first summed per (item, event), so the per-item step needs no distinct
    aggregate: each partial row is one order.
    """
    purchases = finalized_purchases(finalized_events(spark, source_dir), items=F.col("value.items"))
    lines = purchases.select(*DELIVERY_KEY, F.explode("items").alias("item"))
    per_order = lines.groupBy(F.col("item.item_id").alias("item_id"), *DELIVERY_KEY).agg(
        F.sum("item.quantity").alias("units"), F.sum("item.item_revenue_in_usd").alias("revenue")
    )
    return per_order.groupBy("item_id").agg(
        F.sum("units").alias("units"), F.sum("revenue").alias("revenue"), F.count(F.lit(1)).alias("orders")
    )


ITEM_REVENUE_SQL = f"""
SELECT item.item_id AS item_id, sum(item.quantity)::BIGINT AS units, sum(item.item_revenue_in_usd) AS revenue,
       count(DISTINCT (topic, "partition", "offset"))::BIGINT AS orders
FROM (SELECT topic, "partition", "offset", unnest(value.items) AS item FROM ({_FINALIZED_SQL}))
GROUP BY ALL
"""


SESSION_GAP_MINUTES = 30


def sessions(clicks: DataFrame, gap_minutes: int = SESSION_GAP_MINUTES) -> DataFrame:
    """Visits of each ``user_id``: events with no pause longer than the gap between them.

    ``clicks`` has ``user_id``, ``at`` (microseconds), ``purchase`` (boolean) and ``revenue``.
    Events within one slot as long as the gap always share a visit, so they are first summed per
    user and slot. Only these sums are put in order, and a user has no more of them than slots
    passed, however many events one account sends.
    """
    gap = gap_minutes * 60_000_000
    # Rounds down for times before 1970 too.
    slot = F.expr(f"at div {gap} - if(at % {gap} < 0, 1, 0)")
    slots = clicks.groupBy("user_id", slot.alias("slot")).agg(
        F.min("at").alias("first"), F.max("at").alias("last"), F.count(F.lit(1)).alias("events"),
        F.count_if("purchase").alias("purchases"), F.sum(F.when(F.col("purchase"), F.col("revenue"))).alias("revenue"),
    )
    in_order = Window.partitionBy("user_id").orderBy("slot")
    pause = F.try_subtract(F.col("first"), F.lag("last").over(in_order))
    # No pause is known for the first slot, nor for one too long for a BIGINT.
    opened = slots.withColumn("opens", F.coalesce(pause > gap, F.lit(True)))
    numbered = opened.withColumn("visit", F.count_if("opens").over(in_order))
    return numbered.groupBy("user_id", "visit").agg(
        F.timestamp_micros(F.min("first")).alias("session_start"), F.timestamp_micros(F.max("last")).alias("session_end"),
        F.sum("events").alias("events"), F.sum("purchases").alias("purchases"),
        F.coalesce(F.sum("revenue"), F.lit(0.0)).alias("revenue"),
    ).drop("visit")


def user_sessions(spark: SparkSession, source_dir: str, gap_minutes: int = SESSION_GAP_MINUTES) -> DataFrame:
    """Each user's visits with length, events, purchases and revenue; redelivered envelopes count once."""
    clicks = events_struct(spark, source_dir).select(
        *DELIVERY_KEY, F.col("value.user_id").alias("user_id"), F.col("value.event_timestamp").alias("at"),
        F.coalesce(F.col("value.event_name") == F.lit(FINALIZE), F.lit(False)).alias("purchase"),
        F.col("value.ecommerce.purchase_revenue_in_usd").alias("revenue"),
    )
    known = clicks.dropDuplicates(DELIVERY_KEY).where(F.col("user_id").isNotNull() & F.col("at").isNotNull())
    return sessions(known, gap_minutes)


USER_SESSIONS_SQL = f"""
WITH c AS (
  SELECT DISTINCT ON (topic, "partition", "offset") value.user_id AS user_id, value.event_timestamp AS t,
         coalesce(value.event_name = 'finalize', false) AS purchase, value.ecommerce.purchase_revenue_in_usd AS revenue
  FROM ({EVENTS_STRUCT_SQL}) WHERE value.user_id IS NOT NULL AND value.event_timestamp IS NOT NULL),
o AS (SELECT *, coalesce(t - lag(t) OVER (PARTITION BY user_id ORDER BY t) > 1800000000, true) AS opens FROM c),
n AS (SELECT *, sum(opens::INTEGER) OVER (PARTITION BY user_id ORDER BY t) AS visit FROM o)
SELECT user_id, make_timestamp(min(t)) AS session_start, make_timestamp(max(t)) AS session_end,
       count(*)::BIGINT AS events, count(*) FILTER (purchase)::BIGINT AS purchases,
       coalesce(sum(revenue) FILTER (purchase), 0)::DOUBLE AS revenue
FROM n GROUP BY user_id, visit
"""


# ---- Envelope files read straight from a landing folder -----------------------------

def read_envelope_files(spark: SparkSession, path: str, landing_root: str | None = None) -> DataFrame:
    """Envelope JSON files with an inferred schema and a rescue column (empty on clean input)."""
    df = read_files(spark, path, "json", schema_hints=schemas.ENVELOPE, file_path_root=landing_root)
    return df.select(*ENVELOPE_COLUMNS, RESCUED_COLUMN)


def decoded_events_stream(spark: SparkSession, landing: str) -> DataFrame:
    """A stream of decoded envelopes from the JSON files arriving in ``landing``."""
    raw = (
        spark.readStream.schema(schemas.ENVELOPE)
        .option("recursiveFileLookup", True)
        .option("maxFileAge", MAX_FILE_AGE)
        .json(landing)
    )
    return decode_envelopes(raw)


def refresh_decoded_events(spark: SparkSession, landing: str, root: str) -> int:
    """One refresh of the streaming decoded-events table at ``root``: reads only files the
    table's checkpoint has not seen. Returns the envelopes read."""
    return stream_files_to_parquet(spark, decoded_events_stream(spark, landing), root)


DECODED_SCHEMA = (
    "decoded_key STRING, offset BIGINT, partition BIGINT, timestamp BIGINT, topic STRING, decoded_value STRING"
)


def read_decoded_events(spark: SparkSession, root: str) -> DataFrame:
    """The rows committed so far to the streaming decoded-events table at ``root``."""
    return spark.read.schema(DECODED_SCHEMA).parquet(f"{root}/data").drop("batch")
