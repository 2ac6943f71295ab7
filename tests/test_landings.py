import pytest
from expected import assert_same, duck
from pyspark.sql import functions as F

from pitwall.operators.rescue import rescue_cast
from pitwall.plans import sales, users

FOLDERS = ["sf0.01", "odd"]


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize(
    "job,sql,json_cols",
    [
        (sales.recover_rescued_coupon, sales.RECOVER_RESCUED_COUPON_SQL, ()),
        (sales.repair_rescued_revenue, sales.REPAIR_RESCUED_REVENUE_SQL, ()),
        (sales.rescued_per_file, sales.RESCUED_PER_FILE_SQL, ()),
        (users.rows_per_file, users.ROWS_PER_FILE_SQL, ()),
        (users.first_touch_daily, users.FIRST_TOUCH_DAILY_SQL, ()),
        (users.landed_file_inventory, users.LANDED_FILE_INVENTORY_SQL, ()),
    ],
    ids=lambda x: getattr(x, "__name__", None),
)
def test_matches_sql(spark, data_root, folder, job, sql, json_cols):
    src = f"{data_root}/{folder}"
    assert_same(job(spark, src), duck(src), sql, json_cols)


@pytest.mark.parametrize("folder", FOLDERS)
def test_purchases_bronze(spark, data_root, folder):
    src = f"{data_root}/{folder}"
    df = sales.purchases_bronze(spark, src)
    assert df.columns == sales.BRONZE_COLUMNS
    cols = sales.BRONZE_COLUMNS[:-1]
    sql = f"SELECT {', '.join(cols)} FROM ({sales.SALES_TYPED_SQL})"
    assert_same(df.select(*cols), duck(src), sql, ("_rescued_data",))
    assert df.select(F.count_distinct("ingestion_time")).first()[0] == 1


@pytest.mark.parametrize("folder", FOLDERS)
def test_users_bronze(spark, data_root, folder):
    src = f"{data_root}/{folder}"
    df = users.users_bronze(spark, src)
    assert df.columns == users.BRONZE_COLUMNS
    sql = """SELECT user_id, user_first_touch_timestamp, email, make_timestamp(user_first_touch_timestamp)::DATE,
                    file_modified::TIMESTAMP, regexp_extract(source_file, '([^/]*)$', 1) FROM shop_users"""
    assert_same(df.drop("ingestion_time"), duck(src), sql)


def test_rescue_rules(spark):
    # Made-up sales lines: a currency sign, a comma decimal, an overflow, padded and empty fields,
    # an undeclared column and a header spelled in another case.
    rows = [
        ("1", "a@x", " 3 ", "$1,234.50", "", "f1", "ok"),
        ("99999999999", "b@x", "7", "12,5", None, "f1", ""),
        ("3", "c@x", "x", "10.25", "SAVE", "f2", None),
        ("4", "d@x", "5", "1e5", None, "f2", None),
    ]
    df = spark.createDataFrame(
        rows, "order_id string, Email string, qty string, revenue string, coupon string, path string, note string"
    )
    out = rescue_cast(
        df, "order_id INT, email STRING, qty INT, revenue DOUBLE", "path", passthrough=["path"],
        fault_column="fault",
    ).collect()
    import json

    r = [json.loads(x._rescued_data) if x._rescued_data else None for x in out]
    assert out[0].qty == 3 and out[0].revenue is None and out[0].email is None
    assert r[0] == {"Email": "a@x", "revenue": "$1,234.50", "note": "ok", "_file_path": "f1"}
    assert list(r[0]) == ["Email", "revenue", "note", "_file_path"]
    assert out[1].order_id is None and r[1]["order_id"] == "99999999999" and r[1]["revenue"] == "12,5"
    assert out[2].qty is None and r[2]["qty"] == "x" and r[2]["coupon"] == "SAVE"
    assert out[3].revenue is None and r[3]["revenue"] == "1e5"
    assert [x.fault for x in out] == [True, True, True, True]
