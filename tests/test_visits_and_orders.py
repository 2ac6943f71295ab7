"""Visits, orders and the catalog table: against SQL, and on small made-up rows."""

import json

import pytest
from expected import assert_same, duck

from pitwall.functions.jsonx import is_json_array
from pitwall.plans import events, members, sales

JOBS = [
    (events.user_sessions, events.USER_SESSIONS_SQL),
    (sales.sales_orders, sales.SALES_ORDERS_SQL),
    (members.member_feed_table, members.MEMBER_FEED_TABLE_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", JOBS, ids=[j[0].__name__ for j in JOBS])
def test_matches_sql(spark, data_root, folder, job, sql):
    src = f"{data_root}/{folder}"
    assert_same(job(spark, src), duck(src), sql)


def test_a_pause_of_exactly_the_gap_keeps_a_visit(spark):
    minute = 60_000_000
    rows = [("a", -minute, False, 9.0), ("a", 29 * minute, True, 2.5), ("a", 59 * minute, True, None), ("a", 89 * minute + 1, False, None), ("A", 0, True, None)]
    found = events.sessions(spark.createDataFrame(rows, "user_id string, at bigint, purchase boolean, revenue double"))
    visits = found.selectExpr("user_id", "unix_micros(session_start)", "unix_micros(session_end)", "events", "purchases", "revenue")
    assert sorted(tuple(r) for r in visits.collect()) == [
        ("A", 0, 0, 1, 1, 0.0), ("a", -minute, 59 * minute, 3, 2, 2.5), ("a", 89 * minute + 1, 89 * minute + 1, 1, 0, 0.0),
    ]


def test_json_arrays(spark):
    texts = ["[]", " [{}] ", '[1],"b":[2]', "[1", "{}", "3", "", None]
    frame = spark.createDataFrame([(t,) for t in texts], "t string")
    assert [r[0] for r in frame.select(is_json_array("t")).collect()] == [True, True] + [False] * 6


def test_orders_at_odds_are_set_aside(spark, scratch_dir):
    import datetime as dt

    item = json.dumps([{"item_id": "i", "quantity": 1.5, "price_in_usd": 2.0, "Coupon": "x"}])
    at = dt.datetime(2024, 1, 1)
    # Made-up sales lines: a repeated order, one with two emails, and one without a number.
    lines = [
        ("1", "a", "10", "1", "$1,000.50", "1", item, "C", "f1", at), ("1", "a", "10", "1", "$1,000.50", "1", item, "C", "f2", at),
        ("2", "a", "10", "1", "5", "1", "[", None, "f1", at), ("2", "b", "10", "1", "5", "1", "[", None, "f1", at),
        ("x", "a", "10", "1", "5", "1", "[]", None, "f1", at), ("3", None, "bad", None, None, None, "{}", None, "f1", at),
    ]
    columns = [*sales.SALES_COLUMNS, "coupon_code", "source_file"]
    frame = spark.createDataFrame(lines, ", ".join(f"{c} string" for c in columns) + ", file_modified timestamp")
    frame.write.parquet(f"{scratch_dir}/in/purchases_raw.parquet")
    orders = {r.order_id: r for r in sales.sales_orders(spark, f"{scratch_dir}/in", f"{scratch_dir}/out").collect()}
    assert sorted(orders) == [1, 3]
    assert (orders[1].purchase_revenue_in_usd, orders[1].coupon_code) == (1000.5, "C")
    assert [tuple(i) for i in orders[1]["items"]] == [(None, "i", None, 2.0, None)]
    assert orders[3]["items"] is None and orders[3].transaction_time is None
    aside = spark.read.parquet(f"{scratch_dir}/out/quarantine")
    assert sorted((r.reason, r.email) for r in aside.collect()) == [("conflict", "a"), ("conflict", "b"), ("no_order_id", "a")]
