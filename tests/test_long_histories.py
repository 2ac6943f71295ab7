"""Member states, driver strength and hourly counts against plain versions of the same rules."""

import datetime as dt
import json
import random
from base64 import b64encode
from collections import Counter

import numpy as np
import pytest

from pitwall.plans import driver_strength, hourly_events, member_versions, members
from pitwall.sources.landing import read_landing

FEED = "id bigint, first_name string, email string, sign_up_date date, status string, batch int"


def states_one_by_one(feed):
    """Apply batches in turn to a list of rows, each with its past states."""
    table = [{"row": r[:5], "from": 0} for r in feed if r[5] == 0]
    past = []
    for batch in sorted({r[5] for r in feed} - {0}):
        source = {r[:5] for r in feed if r[5] == batch}
        ids = {t["row"][0] for t in table} - {None}
        kept = []
        for t in table:
            changes = [s for s in source if s[0] is not None and s[0] == t["row"][0] and s[4] in ("update", "delete")]
            assert len(changes) < 2
            new = t["row"]
            if changes and changes[0][4] == "update":
                new = (*new[:2], changes[0][2], new[3], "update")
            if changes and (changes[0][4] == "delete" or new != t["row"]):
                past.append((*t["row"], t["from"], batch))
            if not changes or changes[0][4] == "update":
                kept.append(t if new == t["row"] else {"row": new, "from": batch})
        table = kept + [{"row": s, "from": batch} for s in source if s[4] == "new" and s[0] not in ids]
    return Counter(past + [(*t["row"], t["from"], None) for t in table])


def made_up_feed(seed):
    """Members that come, change and go, some of them several times, with repeated and unusual rows."""
    rng, day = random.Random(seed), dt.date(2024, 1, 1)
    feed = [(rng.choice([None, *range(12)]), rng.choice("ab"), rng.choice([None, "x", "y"]), day, rng.choice(["current", "update"]), 0) for _ in range(10)]
    for batch in range(1, 9):
        for member in [None, *range(16)]:
            change = rng.choice(["update", "update", "delete", "Update", None])
            for status in [change] + ["new"] * rng.choice([0, 0, 1, 2]):
                row = (member, rng.choice("ab"), rng.choice([None, "x", "y"]), day, status, batch)
                feed += [row] * rng.choice([1, 1, 2])
    return feed


@pytest.mark.parametrize("seed", range(4))
def test_states_of_made_up_members(spark, seed):
    feed = made_up_feed(seed)
    found = member_versions.versions(spark.createDataFrame(feed, FEED))
    assert Counter(tuple(r) for r in found.collect()) == states_one_by_one(feed)


def test_conflicting_changes_are_refused(spark):
    day = dt.date(2024, 1, 1)
    rows = [(1, "a", "x", day, "current", 0), (1, "a", "y", day, "update", 1), (1, "a", "z", day, "update", 1)]
    with pytest.raises(Exception, match="would change the same member"):
        member_versions.versions(spark.createDataFrame(rows, FEED)).collect()
    assert member_versions.versions(spark.createDataFrame(rows[1:], FEED)).count() == 0


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_states_give_the_table_after_every_batch(spark, data_root, folder, scratch_dir):
    src = f"{data_root}/{folder}"
    states = [tuple(r) for r in member_versions.member_versions(spark, src).collect()]
    table = members.create_members(spark, src, f"{scratch_dir}/members")
    for merge in [{"batch": 0, "version": 1}, *members.apply_batches(spark, src, table)]:
        b = merge["batch"]
        held = Counter(s[:5] for s in states if s[5] <= b and (s[6] is None or s[6] > b))
        assert held == Counter(tuple(r) for r in table.read(merge["version"]).select(*members.MEMBER_COLUMNS).collect())


def solved(results):
    """Scores by the equations themselves, over all pairs."""
    best = {}
    for race, driver, place in results:
        if place is not None:
            best[race, driver] = min(place, best.get((race, driver), place))
    drivers = sorted({d for _, d in best})
    at, n = {d: i for i, d in enumerate(drivers)}, len(drivers)
    beats = np.zeros((n, n))
    for race in {r for r, _ in best}:
        field = [(at[d], p) for (r, d), p in best.items() if r == race]
        for a, p in field:
            for b, q in field:
                beats[a, b] += p < q
    total = beats.sum(0)
    matrix = np.where(total > 0, beats / np.maximum(total, 1), 1 / max(n, 1))
    scores = np.linalg.solve(np.eye(n) - 0.85 * matrix, np.full(n, 0.15 / max(n, 1)))
    races = Counter(d for _, d in best)
    return {d: (races[d], scores[at[d]]) for d in drivers}


def check_strength(results):
    found = {r.driver_id: (r.races, r.score) for r in driver_strength.strength(results).collect()}
    expected = solved([tuple(r) for r in results.select("raceId", "driverId", "positionOrder").collect()])
    assert found.keys() == expected.keys()
    for driver, (races, score) in expected.items():
        assert found[driver] == (races, pytest.approx(score, rel=5e-4))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_strength_solves_its_equations(spark, data_root, folder):
    check_strength(read_landing(spark, f"{data_root}/{folder}", "results"))


@pytest.mark.parametrize("rows", [
    [],
    [(1, 1, 1)],
    [(1, 1, 1), (1, 2, 1), (1, 3, None)],
    [(1, 1, 1), (1, 2, 2), (2, 2, 1), (2, 1, 2), (3, 3, 1), (3, 1, 2)],  # two who beat each other in turn
    [(1, 1, 1), (1, 2, 2), (2, 2, 1), (2, 3, 2), (3, 3, 1), (3, 1, 2), (4, 4, 5), (4, 4, 2), (4, 5, 3)],  # a circle
])
def test_strength_of_few_drivers(spark, rows):
    check_strength(spark.createDataFrame(rows, "raceId bigint, driverId bigint, positionOrder bigint"))


def test_hours_count_records_once_however_late(spark, scratch_dir):
    hour = hourly_events.HOUR

    def land(name, *records):
        rows = []
        for offset, at, event in records:
            value = json.dumps({"event_timestamp": at, "event_name": event})
            rows.append((b64encode(b"u").decode(), offset, 0, 1, "t", b64encode(value.encode()).decode()))
        columns = "key string, offset bigint, partition bigint, timestamp bigint, topic string, value string"
        spark.createDataFrame(rows, columns).coalesce(1).write.json(f"{scratch_dir}/in/{name}")
        hourly_events.refresh_hourly_events(spark, f"{scratch_dir}/in", f"{scratch_dir}/out")
        found = hourly_events.read_hourly_events(spark, f"{scratch_dir}/out")
        return sorted(tuple(r) for r in found.selectExpr("unix_micros(hour_start)", "coalesce(event_name, '-')", "events").collect())

    # Made-up events; the second file repeats a record, and brings one from before 1970.
    assert land("a", (1, 900 * hour, "x"), (2, 901 * hour - 1, "x"), (None, 5, None)) == [(0, "-", 1), (900 * hour, "x", 2)]
    expected = [(-hour, "x", 1), (0, "-", 1), (900 * hour, "x", 3)]
    assert land("b", (2, 901 * hour - 1, "x"), (3, -1, "x"), (4, 900 * hour + 7, "x"), (None, 5, None), (5, "soon", "x")) == expected
    assert land("c", (4, 900 * hour + 7, "x")) == expected
    # A position that only had records without a usable time is still free.
    late = land("d", (5, 900 * hour, "x"), (6, None, "x"), (7, -(1 << 63), "x"), (None, 5, None))
    assert late == [(-hour, "x", 1), (0, "-", 1), (900 * hour, "x", 4)]
