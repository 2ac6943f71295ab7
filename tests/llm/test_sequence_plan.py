"""Whole documents in few sequences, on texts and lengths made up for the tests."""

import zlib
from itertools import product

import numpy as np

from pitwall.llm.sequence_plan import best_filling, pack_whole, plan_sequences
from pitwall.llm.text_arrays import load_tokenizer, tokenizer_path


def sequences(counts):
    plan = plan_sequences(counts)
    held = np.zeros_like(counts)
    for filling, times in plan:
        assert sum(filling) < len(counts) and times > 0
        np.add.at(held, list(filling), times)
    assert (held == counts).all()
    return sum(times for _, times in plan)


def test_a_filling_is_the_best_of_all():
    rng = np.random.default_rng(1)
    for _ in range(30):
        lengths, most = rng.choice(np.arange(1, 40), 4, replace=False), rng.integers(1, 4, 4)
        prices = rng.random(4)
        filling = best_filling(lengths, prices, most, 60)
        powers = [[0, 1] if n == 1 else range(4) for n in most]  # 2 and 3 pieces both allow up to 1 + 2
        options = [np.array(x) for x in product(*powers) if np.dot(x, lengths) <= 60]
        assert sum(filling) <= 60
        assert np.isclose(sum(prices[list(lengths).index(x)] for x in filling), max(x @ prices for x in options))


def test_plans_hold_all_pieces_in_few_sequences():
    rng = np.random.default_rng(3)
    for pieces in (0, 1, 500, 60_000):
        lengths = np.minimum(1 + rng.exponential(200, pieces), 1024).astype(int)
        counts = np.bincount(lengths, minlength=1025)
        least = -(-lengths.sum() // 1024)
        assert least <= sequences(counts) <= 1.004 * least + 1
    assert sequences(np.bincount([300] * 9000, minlength=1025)) == 3000
    assert sequences(np.bincount([600] * 5000 + [424] * 5000, minlength=1025)) == 5000


def test_every_document_lies_whole_in_one_sequence(spark):
    path = tokenizer_path(None, "word_bpe_49k.json")
    rows = [(k, "token " * (37 * k % 250)) for k in range(300)] + [(900, "long text " * 400), (901, None), (None, ""), (7, "again"), (7, "again")]
    table = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id bigint, text string, piece string").repartition(5)
    pieces = pack_whole(table, path, capacity=256).toPandas()
    for doc_id, text in rows[:301]:
        if doc_id == 7:
            continue
        ids = np.array([*load_tokenizer(path).encode(text, add_special_tokens=False).ids, 1], "<u4")
        own = pieces[pieces.doc_id == doc_id].sort_values("piece")
        assert own.piece.tolist() == list(range(-(-len(ids) // 256))) and own.start.tolist() == list(range(0, len(ids), 256))
        assert own.ids_crc32.tolist() == [zlib.crc32(ids[s : s + 256].tobytes()) for s in own.start]
    assert len(pieces[pieces.doc_id == 7]) == 3 and len(pieces[pieces.doc_id.isna()]) == 1
    for _, own in pieces.sort_values("offset").groupby("sequence_id"):
        assert own.offset.tolist() == [0, *np.cumsum(own.length)[:-1]] and own.length.sum() <= 256
    assert pieces.sequence_id.nunique() <= 1.01 * pieces.length.sum() / 256 + 1
    assert pack_whole(table.limit(0), path).count() == 0
