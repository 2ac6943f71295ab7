import os
import uuid

from pitwall.plans import events, sales


def _write(path, text, mtime=None):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as f:
        f.write(text)
    if mtime:
        os.utime(path, (mtime, mtime))


HEADER = "order_id|email|transactions_timestamp|total_item_quantity|purchase_revenue_in_usd|unique_items|items"


def test_sales_stream_reads_each_file_once(spark, scratch_dir):
    landing, root = f"{scratch_dir}/landing", f"{scratch_dir}/table"
    # Made-up sales files; the second carries an extra column and a bad number.
    _write(f"{landing}/a/000.csv", HEADER + "\n1|a@x|10|1|5.5|1|[]\n", mtime=1_700_000_000)
    table = sales.sales_streaming_table(spark, landing, root, max_files_per_refresh=1)
    assert table.refresh() == 1
    _write(f"{landing}/a/001.csv", HEADER + "|coupon_code\n2|b@x|aaa|1|6|1|[]|SAVE\n", mtime=1_700_000_100)
    # A file that arrives late with an older modification time is still read.
    _write(f"{landing}/a/002.csv", HEADER + "\n3|c@x|30|1|7|1|[]\n", mtime=1_600_000_000)
    assert table.refresh() == 2
    assert table.refresh() == 0
    rows = {r.order_id: r for r in table.read().collect()}
    assert sorted(rows) == [1, 2, 3]
    assert rows[2].transactions_timestamp is None and "SAVE" in rows[2]._rescued_data
    hist = table.history().orderBy("refresh").collect()
    assert [h.refresh for h in hist] == [1, 2, 3, 4]
    assert [h.num_output_rows for h in hist] == [1, 1, 1, 0] and hist[-1].file_path is None
    assert hist[0].file_path == "a/000.csv"


def _jobs_so_far(spark):
    """The number of the next Spark job."""
    context, group = spark.sparkContext, uuid.uuid4().hex
    context.setJobGroup(group, "count jobs")
    context.parallelize([1], 1).count()
    context.setLocalProperty("spark.jobGroup.id", None)
    return max(context.statusTracker().getJobIdsForGroup(group))


def test_a_file_takes_few_jobs(spark, scratch_dir):
    landing, root = f"{scratch_dir}/landing", f"{scratch_dir}/table"
    for i in range(3):  # made-up sales
        _write(f"{landing}/a b/{i}.csv", HEADER + f"\n{i}|a@x|10|1|5.5|1|[]\n", mtime=1_700_000_000 + i)
    table = sales.sales_streaming_table(spark, landing, root, max_files_per_refresh=1)
    before = _jobs_so_far(spark)
    assert table.refresh() == 3
    # For each file: its name, the look for line breaks in its fields, and its rows.
    assert _jobs_so_far(spark) - before - 1 <= 3 * 3
    hist = [tuple(r) for r in table.history().orderBy("refresh").collect()]
    assert hist == [(i + 1, f"a b/{i}.csv", 1, "COMPLETED") for i in range(3)]


def test_sales_stream_replayed_batch_adds_nothing_twice(spark, scratch_dir):
    landing, root = f"{scratch_dir}/landing", f"{scratch_dir}/table"
    _write(f"{landing}/000.csv", HEADER + "\n1|a@x|10|1|5.5|1|[]\n2|b@x|11|1|5.5|1|[]\n")
    table = sales.sales_streaming_table(spark, landing, root)
    table.refresh()
    # Forget that the last micro-batch finished, as after a crash right before its commit.
    commits = f"{root}/_checkpoint/commits"
    last = max(int(n) for n in os.listdir(commits) if n.isdigit())
    os.remove(f"{commits}/{last}")
    if os.path.exists(f"{commits}/.{last}.crc"):
        os.remove(f"{commits}/.{last}.crc")
    table.refresh()
    assert table.read().count() == 2
    assert [h.num_output_rows for h in table.history().collect()] == [2]


def test_decoded_events_stream_restarts(spark, scratch_dir):
    import base64
    import json

    landing, root = f"{scratch_dir}/landing", f"{scratch_dir}/table"

    def env(i, value):
        return json.dumps({"key": base64.b64encode(f"u{i}".encode()).decode(), "offset": i, "partition": 0,
                           "timestamp": i, "topic": "t", "value": value})

    # Made-up envelopes: a good payload and one whose value is not base64.
    good = base64.b64encode(b'{"event_name":"finalize"}').decode()
    _write(f"{landing}/000.json", env(1, good) + "\n" + env(2, "not base64!") + "\n")
    assert events.refresh_decoded_events(spark, landing, root) == 2
    _write(f"{landing}/001.json", env(3, good) + "\n")
    assert events.refresh_decoded_events(spark, landing, root) == 1
    assert events.refresh_decoded_events(spark, landing, root) == 0
    rows = {r.offset: r for r in events.read_decoded_events(spark, root).collect()}
    assert sorted(rows) == [1, 2, 3]
    assert rows[2].decoded_value is None and rows[1].decoded_key == "u1"


def test_dropping_a_table_drops_its_state(spark, scratch_dir):
    landing, root = f"{scratch_dir}/landing", f"{scratch_dir}/table"
    _write(f"{landing}/000.csv", HEADER + "\n1|a@x|10|1|5.5|1|[]\n")
    table = sales.sales_streaming_table(spark, landing, root)
    assert table.refresh() == 1
    table.drop()
    assert table.read().count() == 0
    assert sales.sales_streaming_table(spark, landing, root).refresh() == 1
    assert (table.read().count(), table.history().count()) == (1, 1)


def test_an_inferred_schema_is_kept(spark, scratch_dir):
    landing, root = f"{scratch_dir}/landing", f"{scratch_dir}/table"
    _write(f"{landing}/000.csv", "order_id|email\n1|a@x\n")
    schema = sales.inferred_sales_schema(spark, landing, root)
    assert schema.simpleString() == "struct<order_id:int,email:string>"
    _write(f"{landing}/001.csv", "order_id|email|coupon\nx2|b@x|SAVE\n")
    assert sales.inferred_sales_schema(spark, landing, root) == schema
    table = sales.sales_streaming_table(spark, landing, root, declared=schema)
    table.refresh()
    rows = {r.email: r for r in table.read().collect()}
    assert rows["a@x"].order_id == 1 and rows["b@x"].order_id is None
    assert "x2" in rows["b@x"]._rescued_data and "SAVE" in rows["b@x"]._rescued_data
