import pytest

from pitwall import schemas
from pitwall.plans import events, hourly_events, laps, racing, sales

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "MapInPandas", "FlatMapGroupsInPandas")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "job",
    [racing.race_results_frame, racing.season_totals, laps.lap_time_stats, laps.fastest_laps,
     events.events_struct, events.daily_event_revenue, events.item_revenue, sales.sales_bronze_frame],
    ids=lambda f: f.__name__,
)
def test_no_python_in_the_data_path(spark, sf_dir, job):
    plan = _plan(job(spark, sf_dir))
    assert not any(node in plan for node in PYTHON_NODES), plan


def test_star_join_broadcasts_and_prunes(spark, sf_dir):
    plan = _plan(racing.race_results_frame(spark, sf_dir))
    assert plan.count("BroadcastHashJoin") == 4 and "SortMergeJoin" not in plan
    # The results scan reads only the columns the presentation table needs.
    results_scan = [line for line in plan.splitlines() if "results.parquet" in line][0]
    assert "statusId" not in results_scan and "fastestLapSpeed" not in results_scan


def test_event_rollup_shuffles_only_narrow_columns(spark, sf_dir):
    plan = _plan(events.daily_event_revenue(spark, sf_dir))
    assert plan.count("Exchange hashpartitioning") == 2
    assert "ReadSchema: struct<offset:bigint,partition:bigint,topic:string,value:string>" in plan


def test_hourly_counts_parse_each_payload_once(spark, sf_dir):
    plan = _plan(hourly_events.timed_events(events.decode_envelopes(events.envelopes(spark, sf_dir))))
    assert (plan.count("unbase64("), plan.count("jsonObjectKeys("), plan.count("parseJson(")) == (1, 1, 1), plan


def test_json_fields_are_converted_once(spark, scratch_dir):
    spark.createDataFrame([("a", 1, 2, 3, "t", "b")], schemas.ENVELOPE).write.json(f"{scratch_dir}/in")
    plan = _plan(events.read_envelope_files(spark, f"{scratch_dir}/in"))
    assert plan.count(" as bigint)") == 3, plan  # offset, partition and timestamp


def test_winner_filter_reaches_the_scan(spark, sf_dir):
    plan = _plan(racing.race_winners(spark, sf_dir))
    scan = [line for line in plan.splitlines() if "results.parquet" in line][0]
    assert "PushedFilters: [IsNotNull(position), EqualTo(position,1)]" in scan


def test_lap_stats_shuffle_twice_on_fine_keys(spark, sf_dir):
    plan = _plan(laps.lap_time_stats(spark, sf_dir))
    lines = [line.strip() for line in plan.splitlines()]
    exchanges = [line for line in lines if "Exchange hashpartitioning" in line]
    assert len(exchanges) == 2
    assert "lap" in exchanges[-1]
    # In the printed tree a node's child is on the next line: the per-driver shuffle
    # carries per-lap partial aggregates, not raw rows.
    first = lines.index(exchanges[0])
    assert "HashAggregate" in lines[first + 1]
