"""Small made-up inputs with the results written out by hand."""

import base64
import gzip
import json
import os
from collections import Counter

import pytest
from pyspark.sql import functions as F
from pitwall.operators.standings import season_rank, season_totals
from pitwall.plans.events import checked_envelopes, decode_envelopes, flatten_payload, parse_payload, parse_variant, split_quarantine
from pitwall.plans.products import land_products
from pitwall.plans.sales import read_json_sales, refresh_json_sales
from pitwall.plans.users import users_table_from_path
from pitwall.sources.files import csv_with_header, with_line_breaks
from pitwall.sources.read_files import read_files
from pitwall.tables.sinks import overwrite_parquet, write_and_read
from pitwall.tables.versioned import VersionedTable


def envelope(offset, payload):
    text = payload if isinstance(payload, str) else json.dumps(payload)
    return ("a2V5", offset, 0, 0, "t", base64.b64encode(text.encode()).decode(), "f")


def test_one_odd_field_keeps_the_rest_of_a_payload(spark):
    odd = {"event_name": "finalize", "ecommerce": {"total_item_quantity": 1.5, "purchase_revenue_in_usd": 9.25}}
    rows = [envelope(1, odd), envelope(2, '{"event_name": "fin'), envelope(3, "[1]"), envelope(4, '{"device": "d"} x')]
    raw = spark.createDataFrame(rows, "key string, offset bigint, partition bigint, timestamp bigint, topic string, value string, source_file string")
    values = {r.offset: r.value for r in parse_payload(decode_envelopes(raw)).collect()}
    assert values[2] is None and values[3] is None and values[4] is None
    assert {r.offset: r.device for r in flatten_payload(decode_envelopes(raw)).collect()}[4] is None
    assert parse_variant(decode_envelopes(raw)).where("json_variant_value is not null").count() == 2
    assert (values[1].event_name, values[1].ecommerce.purchase_revenue_in_usd, values[1].ecommerce.total_item_quantity) == ("finalize", 9.25, None)
    good, bad = split_quarantine(checked_envelopes(raw))
    assert {r.offset: r.reason for r in bad.collect()} == {2: "bad_json", 3: "bad_json", 4: "bad_json"}
    assert [r.value.event_name for r in good.collect()] == ["finalize"]


def test_equal_totals_share_a_rank_in_any_order(spark):
    rows = [("a", p) for p in (0.1, 0.2, 0.3)] + [("b", p) for p in (0.3, 0.2, 0.1)] + [("c", 0.5)]
    frame = spark.createDataFrame([(2000, d, p, "r") for d, p in rows], "race_year int, driver string, points double, race_name string")
    ranked = season_rank(season_totals(frame.coalesce(1), ["driver"]))
    assert {r.driver: r["rank"] for r in ranked.collect()} == {"a": 1, "b": 1, "c": 3}


def write(folder, name, text):
    os.makedirs(os.path.dirname(f"{folder}/{name}"), exist_ok=True)
    with open(f"{folder}/{name}", "w", encoding="utf-8", newline="") as out:
        out.write(text)


def test_csv_files_lose_nothing(spark, scratch_dir):
    folder = f"{scratch_dir}/csv"
    write(folder, "a*b.csv", 'id|note|items\n1|"line\none"|"[{""a"": ""x|y""}]"\n')
    write(folder, "aXb.csv", "id|Note|note|items\n2|upper|lower|\n")
    write(folder, "long.csv", "id|note|items\n3|three|i|surplus\n")
    found = {r.id: r for r in read_files(spark, folder, sep="|", schema="id INT, note STRING, items STRING").collect()}
    assert len(found) == 3
    assert (found[1].note, found[1]["items"], found[1]._rescued_data) == ("line\none", '[{"a": "x|y"}]', None)
    assert found[2].note == "lower" and json.loads(found[2]._rescued_data)["Note"] == "upper"
    assert found[3].note == "three" and "surplus" in json.loads(found[3]._rescued_data)["_corrupt_record"]


def test_csv_without_header(spark, scratch_dir):
    write(scratch_dir, "plain.csv", "1,x\n2,'y,z'\n")
    rows = read_files(spark, scratch_dir, schema="_c0 INT, _c1 STRING", csv_options={"header": False, "quote": "'"}).collect()
    assert [(r._c0, r._c1) for r in rows] == [(1, "x"), (2, "y,z")]


def test_numbers_of_json_and_parquet_files(spark, scratch_dir):
    write(f"{scratch_dir}/json", "n.json", '{"v": 1.5E10}\n{"v": 2}\n')
    assert {(r.v, r._rescued_data) for r in read_files(spark, f"{scratch_dir}/json", schema="v DOUBLE").collect()} == {(1.5e10, None), (2.0, None)}
    out = f"{scratch_dir}/parquet"
    spark.createDataFrame([(12345678.5,), (0.0001,)], "v double").write.parquet(out)
    spark.createDataFrame([(1.0, "more")], "v double, w string").write.mode("append").parquet(out)
    assert {(r.v, r.w, r._rescued_data) for r in read_files(spark, out).collect()} == {(12345678.5, None, None), (0.0001, None, None), (1.0, "more", None)}


def test_odd_json_lines_keep_what_does_not_fit(spark, scratch_dir):
    # Made-up lines: a repeated one, NULL and empty fields, misfits, undeclared fields and broken text.
    lines = ['{"k": "a", "n": 1}', '{"k": "a", "n": 1}', '{"k": null, "n": null}', '{"n": ""}', "{}", "  ", '{"n": "x", "d": "$3", "more": 5}',
             '{"n": 1.0, "d": 1e3}', '{"K": "up", "n": " 7 ", "w": null, "e": ""}', "[]", '{"k": "a"} x']
    write(f"{scratch_dir}/in", "a b.json", "\n".join(lines))
    rows = read_files(spark, f"{scratch_dir}/in", schema="k STRING, n BIGINT, d DOUBLE", file_path_root=f"{scratch_dir}/in").collect()

    def kept(**fields):
        return json.dumps(fields | {"_file_path": "a b.json"}, separators=(",", ":"))

    nothing = (None, None, None, None)
    assert Counter((r.k, r.n, r.d, r._rescued_data) for r in rows) == Counter([
        ("a", 1, None, None), ("a", 1, None, None), nothing, nothing, nothing,
        (None, None, None, kept(n="x", d="$3", more="5")), (None, None, 1000.0, kept(n="1.0")), (None, 7, None, kept(K="up")),
        (None, None, None, kept(_corrupt_record="[]")), (None, None, None, kept(_corrupt_record='{"k": "a"} x')),
    ])
    assert {r._file_path for r in rows} == {"a b.json"}


def test_a_header_in_another_order_is_refused(spark, scratch_dir):
    write(scratch_dir, "c.csv", "location,name\nhere,me\n")
    with pytest.raises(Exception, match="(?i)header"):
        csv_with_header(spark, scratch_dir, "name STRING, location STRING").collect()


def test_overwrites_replace_only_when_complete(spark, scratch_dir):
    path = f"{scratch_dir}/my data"
    overwrite_parquet(spark.range(5), path)
    with pytest.raises(Exception, match="no good"):
        overwrite_parquet(spark.range(9).select(F.raise_error(F.lit("no good")).cast("bigint").alias("id")), path)
    assert spark.read.parquet(path).count() == 5
    assert write_and_read(spark.range(2), path).count() == 2
    assert write_and_read(spark.range(2).where("id > 5"), path).count() == 0


def test_product_prices(spark, scratch_dir):
    """Made-up products; one name holds a comma, quotes and a line break."""
    text = 'item_id,name,price\np1,"A ""b"",\nc", 3.5 \np2,"","$1,234.50"\np3," x ","12,5"\np4,,\np5,n,"  "\n'
    write(scratch_dir, "in/d/f 1.csv", text)
    found = land_products(spark, f"{scratch_dir}/in", f"{scratch_dir}/out").orderBy("item_id").collect()
    assert [(r.name, r.price, r.repaired_price, r.source_file) for r in found] == [
        ('A "b",\nc', 3.5, 3.5, "f 1.csv"), (None, None, 1234.5, "f 1.csv"), (" x ", None, None, "f 1.csv"),
        (None, None, None, "f 1.csv"), ("n", None, None, "f 1.csv"),
    ]
    assert json.loads(found[1]._rescued_data) == {"price": "$1,234.50", "_file_path": "d/f 1.csv"}


def test_compressed_and_marked_files_read_like_plain_ones(spark, scratch_dir):
    text = 'id,name\n1,"two\nlines"\n2,é\n'
    write(scratch_dir, "in/plain.csv", text)
    write(scratch_dir, "in/marked.csv", "\ufeff" + text)
    with gzip.open(f"{scratch_dir}/in/packed.csv.gz", "wt", encoding="utf-8") as packed:
        packed.write(text)
    for schema in (None, "id BIGINT, name STRING"):
        rows = read_files(spark, f"{scratch_dir}/in", schema=schema).collect()
        assert sorted((r.id, r.name, r._rescued_data) for r in rows) == [(1, "two\nlines", None)] * 3 + [(2, "é", None)] * 3


def test_only_files_with_broken_lines_are_read_whole(spark, scratch_dir):
    write(scratch_dir, "in/a.csv", 'id,name\n1,"x\ny"\n')
    write(scratch_dir, "in/b c.csv", 'id,name\n' + '2,"quoted, but on one line"\n' * 4000)
    assert {p.rsplit("/", 1)[1] for p in with_line_breaks(spark, f"{scratch_dir}/in")} == {"a.csv"}
    split = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "32k")
    try:
        rows = csv_with_header(spark, f"{scratch_dir}/in", "id INT, name STRING")
        assert rows.rdd.getNumPartitions() > 3 and rows.count() == 4001
        assert rows.where("id = 1").first().name == "x\ny"
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", split)


def test_parquet_files_may_store_a_column_in_different_types(spark, scratch_dir):
    folder = f"{scratch_dir}/in"
    for name, query in {"a": "1 as n, 'x' as t", "b": "cast(5000000000 as bigint) as n, 2 as t", "c": "'7' as n, 'y' as t", "d": "'no number' as n, 'z' as t"}.items():
        spark.sql(f"select {query}").write.parquet(f"{folder}/{name}")
    rows = read_files(spark, folder, "parquet", schema="n BIGINT, t STRING").orderBy("t").collect()
    assert [(r.n, r.t) for r in rows] == [(5000000000, "2"), (1, "x"), (7, "y"), (None, "z")]
    assert [json.loads(r._rescued_data)["n"] for r in rows if r._rescued_data] == ["no number"]
    inferred = read_files(spark, [f"{folder}/a", f"{folder}/b"], "parquet")
    assert dict(inferred.dtypes)["n"] == "bigint" and dict(inferred.dtypes)["t"] == "string"


def test_a_json_stream_rescues_misfits(spark, scratch_dir):
    """Made-up sales lines, in two arrivals."""
    landing, root = f"{scratch_dir}/landing", f"{scratch_dir}/table"
    write(scratch_dir, "landing/a.json", '{"order_id": 1, "unique_items": "2"}\n{"order_id": "x1", "coupon_code": "C", "email": ""}\n')
    assert refresh_json_sales(spark, landing, root) == 2
    write(scratch_dir, "landing/b.json", '{"order_id": 3} and more\n{"order_id": 9.50}\n')
    assert refresh_json_sales(spark, landing, root) == 2 and refresh_json_sales(spark, landing, root) == 0
    rows = read_json_sales(spark, root).collect()
    assert sorted((r.order_id or 0, r.unique_items) for r in rows) == [(0, None)] * 3 + [(1, 2)]
    rescued = sorted((json.loads(r._rescued_data) for r in rows if r._rescued_data), key=str)
    assert rescued == [
        {"_corrupt_record": '{"order_id": 3} and more', "_file_path": "b.json"},
        {"order_id": "9.50", "_file_path": "b.json"},
        {"order_id": "x1", "coupon_code": "C", "_file_path": "a.json"},
    ]


def test_a_table_from_a_path_keeps_its_rows(spark, scratch_dir):
    spark.range(3).write.parquet(f"{scratch_dir}/files")
    for _ in range(2):
        table = users_table_from_path(spark, f"{scratch_dir}/files", "from_path")
        assert table.count() == 3
    spark.range(5).write.mode("append").parquet(f"{scratch_dir}/files")
    assert spark.table("from_path").count() == 3
    spark.sql("DROP TABLE from_path")


def test_an_open_table_sees_versions_of_others(spark, scratch_dir):
    root = f"{scratch_dir}/a table %20"
    table = VersionedTable.create(spark, root, "id BIGINT")
    other = VersionedTable(spark, root)
    assert other.read().count() == 0
    os.makedirs(f"{root}/_history/version={table.latest_version() + 1}/_temporary")
    table.append(spark.range(3), operation="WRITE")
    assert other.read().count() == 3
