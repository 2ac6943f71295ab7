"""Document operators on small tables made up for the tests."""

import zlib
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from pitwall.llm import line_dedup, mixing, near_duplicates, packing, quality_classifier, quality_rules, token_files
from pitwall.llm.components import connected_components
from pitwall.llm.text_arrays import load_tokenizer, tokenizer_path

SCHEMA = "doc_id bigint, text string, lang string, source string, copy_no int"
PROSE = [f"Sentence {a} tells of {b} and of {a} again in plain words." for a, b in zip("abcdefghij", "klmnopqrst", strict=True)]
LONG = " ".join(f"w{k % 977}x{k}" for k in range(30_000))


def docs(spark, rows):
    """(id, text) rows; ``copy_no`` stands for an extra column whose name an operator uses too."""
    return spark.createDataFrame([(i, t, "en", f"s{(i or 0) % 2}", 9) for i, t in rows], SCHEMA)


ODD = [(1, None), (2, ""), (3, " \n "), (3, " \n "), (None, "no id here"), (4, LONG), (5, "one"), (5, "one"), (6, "#\r\n#")]


def test_every_operator_takes_odd_and_empty_tables(spark):
    path = tokenizer_path(None, "word_bpe_49k.json")
    for rows in (ODD, []):
        table = docs(spark, rows)
        assert quality_rules.judge(table).count() == len(rows)
        assert line_dedup.deduplicate(table).count() == len(rows)
        assert near_duplicates.link_documents(table).count() == len(rows)
        assert quality_classifier.score(table, np.zeros(1 << quality_classifier.FEATURE_BITS)).where("score = 0.5").count() == len(rows)
        pieces = packing.pack(table, path)
        assert pieces.where("start = 0").count() == len(rows)


def test_repetition_counts_by_hand(spark):
    rows = [(1, "a b c d e f a b c d e"), (2, "x x x x x x"), (3, "l one\nl two\nl one\n\n\n$ |"), (4, "a b c d")]
    found = {r.doc_id: r for r in quality_rules.judge(docs(spark, rows)).collect()}
    assert [found[k].n_repeat_words for k in (1, 2, 3, 4)] == [10, 6, 0, 0]
    assert (found[3].n_words, found[3].word_chars, found[3].n_symbols, found[3].n_dup_lines) == (8, 14, 2, 1)
    assert [found[k].base_failed for k in (1, 2, 3, 4)] == [True] * 4


def test_a_strange_text_is_far_from_its_language(spark):
    rows = [(k, " ".join(f"{w} of the {w}s, and" for w in LONG.split()[40 * k : 40 * k + 40])) for k in range(40)]
    rows.append((99, " ".join(f"{w}&&&***" for w in LONG.split()[:200])))
    kept = {r.doc_id: r.kept for r in quality_rules.judge(docs(spark, rows)).collect()}
    assert not kept.pop(99) and all(kept.values())


def test_repeated_passages_are_cut_where_they_come_again(spark):
    passage = " ".join(PROSE[:5])
    rows = [(1, "First text begins here. " + passage), (2, "another start " + passage + " Then the end."), (3, passage), (4, PROSE[0])]
    found = {r.doc_id: r for r in line_dedup.deduplicate(docs(spark, rows)).collect()}
    assert found[1].text == rows[0][1] and found[4].text == PROSE[0]
    assert found[2].text == "another start Then the end." and found[3].text == ""
    span = found[2].removed[0]
    assert rows[1][1][span.start : span.end].strip() == passage


@pytest.mark.parametrize("prose", [False, True])
def test_passages_of_51_words_are_found_in_any_text(spark, prose):
    rng = np.random.default_rng(6)

    def words(count, sentences=False):
        drawn = [f"w{k:x}" for k in rng.integers(0, 4000, count)]
        return [w.capitalize() if sentences and k % 9 == 0 else w + "." if sentences and k % 9 == 8 else w for k, w in enumerate(drawn)]

    rows = []
    for k in range(300):
        passage = words(51)
        rows += [(2 * k + j, " ".join(words(50 + k % 90, prose) + passage + words(40 + k % 70, prose))) for j in (0, 1)]
    found = {r.doc_id: r for r in line_dedup.deduplicate(docs(spark, rows)).collect()}
    cut = [len(text.split()) - len(found[k].text.split()) for k, text in rows]
    assert not any(cut[::2])
    assert np.mean(np.array(cut[1::2]) > 25) >= 0.95 and max(cut) <= 51


def test_one_id_twice_is_one_document(spark):
    passage = " ".join(PROSE[:5])
    assert {r.text for r in line_dedup.deduplicate(docs(spark, [(1, passage)] * 2)).collect()} == {passage}


@pytest.mark.parametrize("block", [4, near_duplicates.BLOCK])
def test_near_duplicates_match_brute_force(spark, monkeypatch, block):
    monkeypatch.setattr(near_duplicates, "BLOCK", block)
    words = [f"w{k}" for k in range(60)]
    rng = np.random.default_rng(5)
    rows = []
    for k in range(60):
        text = list(words) if k < 45 else [f"v{k}_{j}" for j in range(30)]
        for at in rng.integers(0, len(text), rng.integers(0, 4)):
            text[at] = f"new{k}"
        rows.append((k, " ".join(text)))
    rows += [(70, "few words"), (71, "Few  words"), (72, "few"), (73, None)]
    sets = {i: frozenset(zip(*[(t or "").lower().split()[k:] for k in range(5)], strict=False)) or frozenset([tuple((t or "").lower().split())]) - {()} for i, t in rows}
    least = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                    least[a] = least[b] = min(least[a], least[b])
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicates.link_documents(docs(spark, rows)).collect()}
    assert found == {i: (len(sets[i]), least[i]) for i in sets}


def test_components_of_a_long_chain(spark):
    edges = spark.range(300).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b")).union(spark.createDataFrame([(900, 901), (5, 5)], "a bigint, b bigint"))
    found = {r.node: r.component for r in connected_components(edges).collect()}
    assert found == {k: 0 for k in range(301)} | {900: 900, 901: 900}


def test_classifier_tells_held_out_texts_apart(spark):
    rows = [(k, " ".join(PROSE[(k + j) % 10] for j in range(4)) if k % 3 else f"buy{k} !!! now{k} !!! " * 9) for k in range(300)]
    table = docs(spark, rows)
    weights = quality_classifier.fit_quality(table, table.select("doc_id", (F.col("doc_id") % 3 > 0).cast("int").alias("quality")))
    tested = quality_classifier.score(table, weights).where(quality_classifier.held_out())
    assert tested.count() > 40
    assert tested.where((F.col("score") >= 0.7) != (F.col("doc_id") % 3 > 0)).count() == 0


def test_mixing_follows_weights_and_repeats_itself(spark):
    table = docs(spark, [(k, "word " * 5) for k in range(4000)]).drop("copy_no")
    mixed = mixing.mix(table, {"s0": 3.0, "s1": 1.0})
    sizes = {r.source: r["count"] for r in mixed.groupBy("source").count().collect()}
    assert sizes["s0"] == pytest.approx(3000, rel=0.06) and sizes["s1"] == pytest.approx(1000, rel=0.1)
    assert mixing.mix(table, {"s0": 3.0, "s1": 1.0}).exceptAll(mixed).count() == 0
    assert mixing.mix(table, {"s1": 1.0}).where("source = 's0'").count() == 0


def test_packing_places_every_token_once(spark):
    path = tokenizer_path(None, "word_bpe_49k.json")
    rows = [(k, "token " * (37 * k % 900)) for k in range(200)] + [(900, LONG)]
    pieces = packing.pack(docs(spark, rows), path, window=256, open_windows=8).toPandas()
    for doc_id, text in rows:
        ids = np.array([*load_tokenizer(path).encode(text, add_special_tokens=False).ids, 2], "<u4")
        own = pieces[pieces.doc_id == doc_id].sort_values("start")
        assert own.start.tolist() == [0, *np.cumsum(own.length)[:-1]] and own.length.sum() == len(ids) == own.doc_tokens.iloc[0]
        assert own.ids_crc32.tolist() == [zlib.crc32(ids[s : s + n].tobytes()) for s, n in zip(own.start, own.length, strict=True)]
    for _, own in pieces.sort_values("offset").groupby("sequence_id"):
        assert own.offset.tolist() == [0, *np.cumsum(own.length)[:-1]] and own.length.sum() <= 256


def test_code_lengths_are_optimal_and_bounded():
    assert token_files.code_lengths(np.array([5, 0, 1, 1, 2])).tolist() == [1, 0, 3, 3, 2]
    lengths = token_files.code_lengths(np.array([2**k for k in range(30)]))
    assert lengths.max() == token_files.MAX_BITS and sum(2.0 ** -lengths.astype(float)) <= 1
    assert token_files.code_lengths(np.array([0, 4])).tolist() == [0, 1]


def test_token_files_round_trip(spark, scratch_dir):
    path = tokenizer_path(None, "byte_bpe_50k.json")
    for name, rows in (("some", [(3, "third text"), (1, LONG), (2, None), (7, "")]), ("none", [])):
        token_files.write_token_files(docs(spark, rows), f"{scratch_dir}/{name}", path)
        found = {r.doc_id: (r.start, r.n_tokens, r.ids_crc32) for r in token_files.read_token_files(spark, f"{scratch_dir}/{name}").collect()}
        start, want = 0, defaultdict(tuple)
        for doc_id, text in sorted(rows):
            ids = np.array([*load_tokenizer(path).encode(text or "", add_special_tokens=False).ids, 0], "<u4")
            want[doc_id] = (start, len(ids), zlib.crc32(ids.tobytes()))
            start += len(ids)
        assert found == want
