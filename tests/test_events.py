import pytest
from collections import Counter

from expected import assert_same, duck, json_norm, norm
from pyspark.sql import functions as F
from pitwall.plans import events

FOLDERS = ["sf0.01", "odd"]


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize(
    "job,sql,json_cols",
    [
        (events.events_decoded, events.EVENTS_DECODED_SQL, ()),
        (events.events_flattened, events.EVENTS_FLATTENED_SQL, ("geo", "items")),
        (events.events_struct, events.EVENTS_STRUCT_SQL, ()),
        (events.event_items, events.EVENT_ITEMS_SQL, ()),
        (events.event_items_outer, events.EVENT_ITEMS_OUTER_SQL, ()),
        (events.events_variant_fields, events.EVENTS_VARIANT_FIELDS_SQL, ()),
        (events.events_quarantine, events.EVENTS_QUARANTINE_SQL, ()),
        (events.daily_event_revenue, events.DAILY_EVENT_REVENUE_SQL, ()),
        (events.item_revenue, events.ITEM_REVENUE_SQL, ()),
    ],
    ids=lambda x: getattr(x, "__name__", None),
)
def test_matches_sql(spark, data_root, folder, job, sql, json_cols):
    src = f"{data_root}/{folder}"
    assert_same(job(spark, src), duck(src), sql, json_cols)


def test_flattened_text_exact(spark, sf_dir):
    """The extracted text equals the SQL engine's text, not only as JSON values."""
    assert_same(events.events_flattened(spark, sf_dir), duck(sf_dir), events.EVENTS_FLATTENED_SQL)


def _canon(text):
    # Numbers compare by value (619 equals 619.0), objects regardless of key order.
    return norm(json_norm(text))


def test_variant_keeps_payload(spark, sf_dir):
    df = events.events_variant(spark, sf_dir).select(
        "decoded_key", "offset", "partition", "topic", F.to_json("json_variant_value").alias("j")
    )
    got = Counter((r.decoded_key, r.offset, r.partition, r.topic, _canon(r.j)) for r in df.collect())
    con = duck(sf_dir)
    rows = con.execute(
        f"SELECT decoded_key, \"offset\", \"partition\", topic, CASE WHEN json_valid(decoded_value) "
        f"THEN decoded_value END FROM ({events.DECODED_SQL})"
    ).fetchall()
    want = Counter((a, b, c, d, _canon(e)) for a, b, c, d, e in rows)
    assert got == want


def test_payload_schema_covers_topics(spark, sf_dir):
    rows = events.event_payload_schema(spark, sf_dir).collect()
    topics = {r.topic for r in rows}
    con = duck(sf_dir)
    assert topics == {t for (t,) in con.execute("SELECT DISTINCT topic FROM event_envelopes").fetchall()} - {None} | (
        topics & {None}
    )
    for r in rows:
        assert r.payload_schema.startswith("OBJECT<") and "event_name" in r.payload_schema


def test_is_json_object(spark):
    from pitwall.functions.jsonx import is_json_object

    # Made-up payload texts: an object, a truncated one, an array, scalars, blanks.
    texts = ['{"a":1}', '{"a":{"b', "[1,2]", '"s"', "12", "  {\"x\": 1}  ", "", None, '{"a": [1, 2}', '{"a":1} x', '{"a":1}}', '{"a":1},"b":{}']
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r.ok for r in df.select(is_json_object("t").alias("ok")).collect()]
    assert got == [True, False, False, False, False, True, False, False, False, False, False, False]
