"""Spelling groups against a comparison of all pairs, on words made up for the tests."""

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from pitwall.llm.spelling_variants import group_spellings

SCHEMA = "doc_id bigint, text string, word int"


def one_apart(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    return len(b) == len(a) + 1 and any(b[:k] + b[k + 1 :] == a for k in range(len(b)))


def brute_groups(counts, ratio=5):
    out = {}
    for word, n in counts.items():
        near = sorted((-m, other) for other, m in counts.items() if one_apart(word, other))
        form = near[0][1] if near and -near[0][0] >= ratio * n else None
        out[word] = [form, word, n, len(near), counts[form] if form else None]
    for word in out:
        while out[out[word][1]][0]:
            out[word][1] = out[out[word][1]][0]
    return {word: tuple(values) for word, values in out.items()}


def found(spark, counts):
    rows = [(k, " ".join([word] * n), 0) for k, (word, n) in enumerate(counts.items())]
    table = group_spellings(spark.createDataFrame(rows, SCHEMA).repartition(3), min_length=2, min_count=1)
    return {r.word: (r.form, r.root, r.n, r.n_near, r.form_n) for r in table.collect()}


def test_groups_match_all_pairs(spark):
    rng = np.random.default_rng(4)
    counts = {}
    while len(counts) < 400:
        letters = rng.choice(list("abé"), rng.integers(2, 7))
        counts["".join(letters)] = int(5 ** rng.uniform(0, 4))
    assert found(spark, counts) == brute_groups(counts)


@settings(max_examples=6, deadline=None)
@given(st.dictionaries(st.text("eÿ", min_size=2, max_size=5), st.integers(1, 60), min_size=1, max_size=30))
def test_repeated_letters_count_once(spark, counts):
    assert found(spark, counts) == brute_groups(counts)


def test_a_chain_leads_to_its_root(spark):
    words = ["aaaaaa" + "b" * k for k in range(5)]
    counts = {word: 6**k for k, word in enumerate(words)}
    assert {root for _, root, *_ in found(spark, counts).values()} == {words[-1]}


def test_lengths_counts_and_odd_rows(spark):
    texts = [None, "", "Letter letter LETTER lettér", "letter letter, two2words " * 2, "ÉTuDES " * 5, "short " * 9, "longer " * 4]
    table = spark.createDataFrame([(1, t, 5) for t in texts], SCHEMA)
    assert {r.word: (r.n, r.root) for r in group_spellings(table).collect()} == {"letter": (7, "letter"), "Études": (5, "Études")}
    assert group_spellings(table.limit(0)).count() == 0
