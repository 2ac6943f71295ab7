import pytest
from expected import assert_same, duck

from pitwall.plans import loads, members
from pitwall.tables.incremental import copy_into
from pitwall.tables.merge import MergeConflictError, merge_into
from pitwall.tables.versioned import SchemaMismatchError, TableError, VersionedTable

MEMBER_DDL = "id BIGINT, first_name STRING, email STRING, sign_up_date DATE, status STRING"


def _members(spark, rows):
    return spark.createDataFrame(rows, MEMBER_DDL)


def _table(spark, root, rows):
    t = VersionedTable.create(spark, root, MEMBER_DDL)
    t.append(_members(spark, rows))
    return t


def _merge(t, src, **kw):
    return merge_into(t, src, ["id"], members.MATCHED, members._inserts(False), **kw)


def test_merge_in_two_steps(spark, scratch_dir):
    """Made-up members; the second batch changes what the first one left."""
    import datetime as dt

    d = dt.date(2025, 7, 9)
    person = lambda i, status, mail=None: (i, f"p{i}", mail or f"p{i}@x", d, status)
    t = _table(spark, scratch_dir, [person(i, "current") for i in (10, 20, 30, 30, 40, 50, 60)])
    first = _merge(t, _members(spark, [person(30, "update", "both@x"), person(70, "new"), person(60, "delete"), person(10, "delete"), person(80, "delete")]))
    assert [first[f"num_{k}_rows"] for k in ("updated", "deleted", "inserted", "affected")] == [2, 2, 1, 5]
    second = _merge(t, _members(spark, [person(70, "delete"), person(10, "new"), person(20, "new"), person(40, "update", "m@x")]))
    assert [second[f"num_{k}_rows"] for k in ("updated", "deleted", "inserted", "affected")] == [1, 1, 1, 3]
    emails = lambda version: sorted((r.id, r.email) for r in t.read(version).collect())
    assert emails(1) == [(i, f"p{i}@x") for i in (10, 20, 30, 30, 40, 50, 60)]
    assert emails(2) == [(20, "p20@x"), (30, "both@x"), (30, "both@x"), (40, "p40@x"), (50, "p50@x"), (70, "p70@x")]
    assert emails(None) == [(10, "p10@x"), (20, "p20@x"), (30, "both@x"), (30, "both@x"), (40, "m@x"), (50, "p50@x")]
    assert [r.rows_after for r in t.history().orderBy("version").collect()] == [0, 7, 6, 6]


def test_merge_edge_rows(spark, scratch_dir):
    import datetime as dt

    d = dt.date(2024, 1, 1)
    t = _table(spark, scratch_dir, [(1, "a", "e", d, "current"), (None, "z", "e", d, "current")])
    src = _members(
        spark,
        [(None, "x", "e", d, "new"), (9, "u", "e", d, "delete"), (1, "a", "e", d, "new"), (1, "a", "E2", d, "Update")],
    )
    m = _merge(t, src)
    assert (m["num_updated_rows"], m["num_deleted_rows"], m["num_inserted_rows"]) == (0, 0, 1)
    got = sorted((r.id is None, r.first_name) for r in t.read().collect())
    assert got == [(False, "a"), (True, "x"), (True, "z")]


def test_merge_conflict_writes_nothing(spark, scratch_dir):
    import datetime as dt

    d = dt.date(2024, 1, 1)
    t = _table(spark, scratch_dir, [(1, "a", "e", d, "current")])
    src = _members(spark, [(1, "a", "x", d, "update"), (1, "a", "y", d, "update")])
    with pytest.raises(MergeConflictError):
        _merge(t, src)
    assert t.latest_version() == 1


def test_merge_empty_source_and_target(spark, scratch_dir):
    t = VersionedTable.create(spark, scratch_dir, MEMBER_DDL)
    m = _merge(t, _members(spark, []))
    assert m["num_affected_rows"] == 0 and t.read().count() == 0


def test_snapshot_missing_version(spark, scratch_dir):
    t = VersionedTable.create(spark, scratch_dir, MEMBER_DDL)
    with pytest.raises(TableError):
        t.read(7)


def test_copy_into_rules(spark, scratch_dir):
    t = VersionedTable.create(spark, scratch_dir, "a STRING")
    src = spark.createDataFrame([("x", 1, "f1"), ("y", 2, "f2")], "a string, b int, f string")
    with pytest.raises(SchemaMismatchError) as err:
        copy_into(t, src, "f")
    assert err.value.columns == ["b"] and t.latest_version() == 0
    r = copy_into(t, src.where("f = 'f1'"), "f", merge_schema=True)
    assert r["num_inserted_rows"] == 1
    r = copy_into(t, src, "f", merge_schema=True)
    assert r["num_inserted_rows"] == 1
    r = copy_into(t, src, "f", merge_schema=True)
    assert r == {"num_affected_rows": 0, "num_inserted_rows": 0, "num_skipped_corrupt_files": 0}
    assert sorted(tuple(x) for x in t.read().collect()) == [("x", 1), ("y", 2)]
    assert sorted(x.path for x in t.loaded_files().collect()) == ["f1", "f2"]


def test_schemaless_target_takes_first_schema(spark, scratch_dir):
    t = VersionedTable.create(spark, scratch_dir)
    copy_into(t, spark.createDataFrame([("x", "f1")], "a string, f string"), "f")
    assert t.schema().simpleString() == "struct<a:string>"


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_incremental_loads_match_input(spark, data_root, folder):
    src = f"{data_root}/{folder}"
    con = duck(src)
    assert_same(loads.users_incremental_load(spark, src), con, loads.USERS_INCREMENTAL_LOAD_SQL)
    assert_same(loads.events_incremental_load(spark, src), con, loads.EVENTS_INCREMENTAL_LOAD_SQL)
    df = loads.users_load_schema_check(spark, src)
    assert df.columns == ["user_id", "user_first_touch_timestamp"] and df.count() == 0


def _brute_force_members(con, with_country=False):
    """Apply the change batches row by row in plain Python."""
    cols = ["id", "first_name", "email", "sign_up_date", "status"] + (["country"] if with_country else [])
    rows = con.execute(f"SELECT {', '.join(cols)}, batch FROM member_feed").fetchall()
    target = [dict(zip(cols, r[:-1])) for r in rows if r[-1] == 0]
    if with_country:
        for t in target:
            t["country"] = None
    metrics = {}
    for b in sorted({r[-1] for r in rows if r[-1] is not None and r[-1] > 0}):
        src = {tuple(r[:-1]) for r in rows if r[-1] == b}
        src = [dict(zip(cols, r)) for r in src]
        out, upd, dele = [], 0, 0
        for t in target:
            hits = [x for x in src if x["id"] is not None and x["id"] == t["id"] and x["status"] in ("update", "delete")]
            assert len(hits) <= 1, "conflicting change rows"
            if not hits:
                out.append(t)
            elif hits[0]["status"] == "update":
                out.append({**t, "email": hits[0]["email"], "status": hits[0]["status"]})
                upd += 1
            else:
                dele += 1
        ids = {t["id"] for t in target}
        ins = [x for x in src if x["status"] == "new" and (x["id"] is None or x["id"] not in ids)]
        target = out + ins
        metrics[b] = (upd, dele, len(ins))
    return target, metrics


def _key(d, cols):
    return tuple(repr(d[c]) for c in cols)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_member_jobs(spark, data_root, folder, scratch_dir):
    src = f"{data_root}/{folder}"
    con = duck(src)
    cols = members.MEMBER_COLUMNS
    want, want_metrics = _brute_force_members(con)

    table = members.create_members(spark, src, scratch_dir)
    metrics = members.apply_batches(spark, src, table)
    got = [r.asDict() for r in table.read().select(*cols).collect()]
    assert sorted(_key(d, cols) for d in got) == sorted(_key(d, cols) for d in want)
    assert {m["batch"]: (m["num_updated_rows"], m["num_deleted_rows"], m["num_inserted_rows"]) for m in metrics} == want_metrics

    hist = table.history().orderBy("version").collect()
    assert [h.operation for h in hist] == ["CREATE TABLE", "WRITE"] + ["MERGE"] * len(want_metrics)
    assert hist[-1].rows_after == len(want)
    for h, m in zip(hist[2:], metrics):
        assert h.num_affected_rows == m["num_affected_rows"] == sum(want_metrics[m["batch"]])
    first = table.read(1).count()
    assert first == con.execute("SELECT count(*) FROM member_feed WHERE batch = 0").fetchall()[0][0]
    assert table.read(0).count() == 0

    want_c, _ = _brute_force_members(con, with_country=True)
    evolving = members.member_merge_evolving(spark, src)
    assert evolving.columns == cols + ["country"]
    ccols = cols + ["country"]
    got_c = [r.asDict() for r in evolving.collect()]
    assert sorted(_key(d, ccols) for d in got_c) == sorted(_key(d, ccols) for d in want_c)

    strict = members.member_merge_strict(spark, src)
    assert strict.count() == first


def test_failed_write_adds_no_version_and_records_no_file(spark, scratch_dir):
    from pyspark.sql import functions as F

    t = VersionedTable.create(spark, scratch_dir, "a STRING")
    good = spark.createDataFrame([("x", "f1")], "a string, f string")
    copy_into(t, good, "f")
    # A made-up failure in the middle of the write: the expression raises on one row.
    bad = spark.createDataFrame([("y", "f2"), ("boom", "f2")], "a string, f string").withColumn(
        "a", F.when(F.col("a") == "boom", F.raise_error(F.lit("made-up failure"))).otherwise(F.col("a"))
    )
    with pytest.raises(Exception):
        copy_into(t, bad, "f")
    fresh = VersionedTable(spark, scratch_dir)
    assert fresh.latest_version() == 1
    assert [r.a for r in fresh.read().collect()] == ["x"]
    assert [r.path for r in fresh.loaded_files().collect()] == ["f1"]


def test_a_folder_is_loaded_once(spark, scratch_dir):
    from pitwall.tables.incremental import CorruptFileError, load_folder

    landing = f"{scratch_dir}/in %20"
    spark.createDataFrame([("x",), ("y",)], "a string").coalesce(1).write.parquet(f"{landing}/1")
    t = VersionedTable.create(spark, f"{scratch_dir}/table")
    assert load_folder(t, landing)["num_inserted_rows"] == 2
    loaded = t.loaded_files().first().path
    # Made-up damage: the loaded file is not opened again, and a new one is no Parquet file.
    with open(loaded.removeprefix("file:"), "wb") as out:
        out.write(b"PAR1")
    assert load_folder(t, landing) == {"num_affected_rows": 0, "num_inserted_rows": 0, "num_skipped_corrupt_files": 0}
    with open(f"{landing}/broken.parquet", "wb") as out:
        out.write(b"PAR1 but nothing more PAR1")
    spark.createDataFrame([("z", 1)], "a string, b int").coalesce(1).write.parquet(f"{landing}/2")
    with pytest.raises(CorruptFileError):
        load_folder(t, landing, merge_schema=True)
    assert t.latest_version() == 1 and t.loaded_files().count() == 1
    found = load_folder(t, landing, merge_schema=True, skip_corrupt_files=True)
    assert (found["num_inserted_rows"], found["num_skipped_corrupt_files"]) == (1, 1)
    assert t.schema().simpleString() == "struct<a:string,b:int>" and t.loaded_files().count() == 2
