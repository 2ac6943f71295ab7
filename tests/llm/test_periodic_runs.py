"""Periodic runs against a search of every period at every place, on texts made up for the tests."""

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from pitwall.llm.periodic_runs import find_periodic_runs, text_runs


def brute_runs(words):
    found = {}
    for period in range(1, len(words) // 4 + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            if end - start + period >= max(6, 4 * period):
                found.setdefault((start, end - start + period), period)
            start = end + 1
    return sorted((start, length, period) for (start, length), period in found.items())


def collapsed(words, runs):
    gone = {k for start, length, period in runs for k in range(start + period, start + length)}
    return " ".join(w for k, w in enumerate(words) if k not in gone)


def agree(texts):
    runs, left = text_runs(pa.array(texts, pa.string()))
    for text, own, rest in zip(texts, runs.to_pylist(), left.to_pylist(), strict=True):
        words = (text or "").split()
        want = brute_runs(words)
        assert [(r["start"], r["length"], r["period"]) for r in own] == want
        assert rest == collapsed(words, want)


def test_runs_of_planted_periods_match_brute_force():
    rng = np.random.default_rng(2)
    texts = []
    for k in range(120):
        words = [f"w{x}" for x in rng.integers(0, 2 + k, rng.integers(0, 30))]
        for _ in range(3):
            unit = [f"w{x}" for x in rng.integers(0, 2 + k % 7, rng.integers(1, 60))]
            words += (unit * 9)[: int(len(unit) * rng.uniform(3.5, 8))]
            words += [f"v{x}" for x in rng.integers(0, 3, rng.integers(0, 9))]
        texts.append("  ".join(words))
    agree(texts)


@settings(max_examples=60, deadline=None)
@given(st.lists(st.one_of(st.none(), st.text("ab \n", max_size=150)), max_size=6))
def test_texts_of_two_words_match_brute_force(texts):
    agree(texts)


def test_one_long_text_and_nested_repeats():
    inner = ["a", "a", "a", "a", "a", "a", "b"]
    agree([" ".join(inner * 40 + ["c"]), " ".join((inner * 5 + ["d"]) * 6), "x " * 3000])


def test_odd_rows(spark):
    rows = [(1, None, 7), (1, None, 7), (None, "", 7), (3, "é é é é é é\tend", 7), (4, "one", 7)]
    table = spark.createDataFrame(rows, "doc_id bigint, text string, runs int")
    found = {(r.doc_id, r.text): r for r in find_periodic_runs(table).collect()}
    assert len(found) == 4 and found[3, rows[3][1]].collapsed == "é end" and not found[1, None].runs
    assert find_periodic_runs(table.limit(0)).count() == 0
