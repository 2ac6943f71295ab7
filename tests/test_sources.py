import json
import os

import pytest
from pyspark.sql import functions as F
from pitwall.sources import files as raw
from pitwall.sources.delimited import header_groups
from pitwall.sources.read_files import read_files


def _write(path, text):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as f:
        f.write(text)


def test_read_files_groups_headers_and_rescues(spark, scratch_dir):
    # Made-up sales files: one has an extra column, one a reordered header, one a bad number.
    _write(f"{scratch_dir}/s/a.csv", "order_id|email|qty\n1|a@x|2\n2|b@x|aaa\n")
    _write(f"{scratch_dir}/s/b.csv", "email|order_id|qty|coupon\nc@x|3|4|SAVE\n")
    df = read_files(
        spark, f"{scratch_dir}/s", "csv", sep="|", schema="order_id BIGINT, email STRING, qty INT",
        file_path_root=f"{scratch_dir}/s",
    )
    got = {r.order_id: r for r in df.collect()}
    assert got[3].email == "c@x" and got[3].qty == 4
    assert json.loads(got[3]._rescued_data) == {"coupon": "SAVE", "_file_path": "b.csv"}
    assert got[2].qty is None and json.loads(got[2]._rescued_data) == {"qty": "aaa", "_file_path": "a.csv"}
    assert got[1]._rescued_data is None
    inferred = read_files(spark, f"{scratch_dir}/s", sep="|")
    assert dict(inferred.dtypes)["qty"] == "string" and dict(inferred.dtypes)["order_id"] == "int"


def test_read_files_json_inferred_and_declared(spark, scratch_dir):
    # Made-up envelopes: a value that is not a number under a declared BIGINT, and a broken line.
    _write(f"{scratch_dir}/j/a.json", '{"k": "x", "n": 1}\n{"k": "y", "n": "zz", "extra": true}\n{"k": \n')
    df = read_files(spark, f"{scratch_dir}/j", schema="k STRING, n BIGINT")
    rows = sorted(df.collect(), key=lambda r: r._rescued_data or "")
    rescued = [json.loads(r._rescued_data) if r._rescued_data else None for r in rows]
    assert rescued[0] is None
    assert {"n": "zz", "extra": "true"}.items() <= rescued[2].items() or {"n": "zz", "extra": "true"}.items() <= rescued[1].items()
    assert any("_corrupt_record" in (r or {}) for r in rescued)


def test_file_inventory_skips_hidden_and_empty(spark, scratch_dir):
    _write(f"{scratch_dir}/inv/a file.csv", "x\n1\n")
    _write(f"{scratch_dir}/inv/_SUCCESS", "")
    _write(f"{scratch_dir}/inv/empty.csv", "")
    names = [r.path.rsplit("/", 1)[-1] for r in raw.file_inventory(spark, f"{scratch_dir}/inv").collect()]
    assert names == ["a file.csv"]


def test_csv_raw_keeps_header_row(spark, scratch_dir):
    _write(f"{scratch_dir}/r.csv", "a,b\n1,\n")
    rows = raw.csv_raw(spark, f"{scratch_dir}/r.csv").collect()
    assert [tuple(r) for r in rows] == [("a", "b"), ("1", None)]
    assert raw.path_query(spark, "csv", f"{scratch_dir}/r.csv").count() == 2
    assert raw.text_lines(spark, f"{scratch_dir}/r.csv").select(F.count("*")).first()[0] == 2


def test_bronze_landing_of_typed_csv(spark, scratch_dir):
    from pitwall.plans.bronze import land_files

    # Made-up goods: one price is written out in words.
    _write(f"{scratch_dir}/p/products.csv", "item_id,name,price\nK7,Kettle,31.9\nL2,Lamp,on request\n")
    df = land_files(spark, f"{scratch_dir}/p", f"{scratch_dir}/bronze", schema="item_id STRING, name STRING, price DOUBLE")
    rows = {r.item_id: r for r in df.collect()}
    assert df.columns == ["item_id", "name", "price", "_rescued_data", "file_modification_time", "source_file",
                          "ingestion_time"]
    assert rows["L2"].price is None and json.loads(rows["L2"]._rescued_data)["price"] == "on request"
    assert rows["K7"]._rescued_data is None and rows["K7"].source_file == "products.csv"


def test_catalog_tables(spark, scratch_dir):
    from pitwall.tables import sinks

    sinks.drop_table(spark, "people")
    sinks.create_table(spark, "people", "id INT, name STRING, joined DATE")
    # Made-up rows; the date arrives as text.
    rows = spark.createDataFrame([(1, "Ann", "2024-01-31")], "a int, b string, c string")
    sinks.insert_rows(spark, "people", rows)
    sinks.insert_rows(spark, "people", spark.createDataFrame([("Bo",)], "n string"), columns=["name"])
    got = sorted(spark.table("people").collect(), key=lambda r: r.name)
    assert str(got[0].joined) == "2024-01-31" and got[1].id is None
    sinks.replace_table(spark.table("people").where("id = 1"), "people_copy")
    assert spark.table("people_copy").count() == 1
    sinks.drop_table(spark, "people_copy")
    sinks.drop_table(spark, "people")


def test_sized_conf_scales_with_input():
    from pitwall.session import sized_conf

    small, big = sized_conf(1 << 30), sized_conf(100 << 40)
    assert small["spark.sql.shuffle.partitions"] == "200"
    assert int(big["spark.sql.shuffle.partitions"]) == (100 << 40) // (256 << 20)


@pytest.mark.parametrize("files", [2, 9])
def test_headers_of_few_and_many_files(spark, scratch_dir, files):
    paths = [f"{scratch_dir}/{i}.csv" for i in range(files)]
    for i, path in enumerate(paths):
        with open(path, "w", encoding="utf-8") as f:
            f.write(("\ufeffa|b\r\n" if i % 2 else 'b|"a|c"\n') + "1|2\n")
    groups = {names: sorted(found) for names, found in header_groups(spark, paths, "|")}
    assert groups == {("b", "a|c"): paths[::2], ("a", "b"): paths[1::2]}
