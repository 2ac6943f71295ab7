"""Every corpus operator, and the pipeline, on nulls, empty tables, repeated rows and clashing columns, all made up."""

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from pitwall.llm import (
    line_dedup,
    main_text,
    mixing,
    near_duplicates,
    packing,
    periodic_runs,
    quality_classifier,
    quality_rules,
    sequence_plan,
    spelling_variants,
    token_files,
    vector_dedup,
    warc,
)
from pitwall.llm.text_arrays import tokenizer_path

WORDS = tokenizer_path(None, "word_bpe_49k.json")
ROWS = [(1, None), (2, ""), (2, ""), (None, "no id"), (None, None), (3, "plain words " * 40), (4, "plain words " * 40)]
CLASHING = [
    "copy_no", "removed", "repeat_units", "repeat_doc", "repeat_digests", "score", "kept_id", "kept", "runs", "collapsed", "n_words",
    "mix_n", "mix_source", "n", "node", "component_id", "word", "length", "piece", "unit", "digest", "key", "label", "copies",
]


def documents(spark, rows):
    table = spark.createDataFrame([(i, t, "en", None if i == 4 else "s") for i, t in rows], "doc_id bigint, text string, lang string, source string")
    return table.select("*", *[F.lit(f"own {name}").alias(name) for name in CLASHING])


@pytest.fixture(params=[ROWS, []], ids=["odd", "empty"])
def table(request, spark):
    return documents(spark, request.param)


OPERATORS = {
    "rules": quality_rules.judge,
    "passages": line_dedup.deduplicate,
    "classifier": lambda t: quality_classifier.score(t, np.zeros(1 << quality_classifier.FEATURE_BITS)),
    "near duplicates": near_duplicates.link_documents,
    "periodic runs": periodic_runs.find_periodic_runs,
    "packing": lambda t: packing.pack(t, WORDS).where("start = 0"),
    "planned packing": lambda t: sequence_plan.pack_whole(t, WORDS),
    "main text": lambda t: main_text.extract(t.withColumnRenamed("text", "html").withColumn("text", F.lit(1))),
}


@pytest.mark.parametrize("name", OPERATORS)
def test_one_row_each_and_no_name_twice(table, name):
    found = OPERATORS[name](table)
    assert found.count() == table.count() and len(set(found.columns)) == len(found.columns)


def test_operators_that_choose_rows(table, spark, scratch_dir):
    mixed = mixing.mix(table)
    assert dict(mixed.dtypes)["copy_no"] == "int" and mixed.where("copy_no < 0").count() == 0
    kept = near_duplicates.keep_first(table)
    assert kept.columns == table.columns and kept.where("doc_id = 4").count() == 0
    assert kept.count() == (5 if table.count() else 0)
    assert spelling_variants.group_spellings(table).count() == 0
    token_files.write_token_files(table.where("doc_id is not null").dropDuplicates(["doc_id"]), scratch_dir, tokenizer_path(None, "byte_bpe_50k.json"))
    assert token_files.read_token_files(spark, scratch_dir).count() == (4 if table.count() else 0)


def test_pages_and_vectors(spark, scratch_dir):
    pages = spark.createDataFrame([(1, None, None, "x"), (None, "u", "<p>", "y")], "page_id bigint, url string, html string, digest string")
    vectors = spark.createDataFrame([(1, [1.0], 1, "x"), (2, [1.0], 1, "y"), (None, None, None, None)], "vec_id bigint, embedding array<float>, label int, node string")
    for rows in (2, 0):
        assert warc.read_chunks(warc.write_archives(warc.with_revisits(pages.limit(rows)), f"{scratch_dir}/{rows}")).count() == rows
    assert vector_dedup.link_vectors(vectors).where("component_id = 1 and n_links = 1").count() == 2
    assert vector_dedup.link_vectors(vectors.limit(0)).count() == 0


def landing(spark, folder, rows, labels):
    spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string, n_chars bigint").write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(labels, "doc_id bigint, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    return folder


def test_pipeline(spark, scratch_dir):
    rng = np.random.default_rng(2)
    rows = []
    for k in range(400):
        text = " ".join(f"w{x}" for x in rng.integers(0, 3000, 60)) if k % 4 else f"buy{k} !!! now{k} !!! " * 20
        rows.append((k, text, "en", f"s{k % 3}", len(text)))
    rows += [(1000 + k, *rows[4 * k + 1][1:]) for k in range(50)]
    labels = [(k, int(k % 4 > 0), 0) for k in range(400)]
    source = landing(spark, f"{scratch_dir}/some", rows, labels)
    docs = spark.read.parquet(f"{source}/documents.parquet")
    kept = []
    for name, step in corpus_pipeline.STAGES[:4]:
        docs = step(spark, docs, source)
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"], name
        kept.append({r.doc_id for r in docs.select("doc_id").collect()})
    good = {k for k in range(400) if k % 4}
    assert len(kept[0] & good) >= 0.98 * len(good) and len(kept[0] - good - set(range(1000, 1050))) <= 5
    assert kept[1] == kept[0] - set(range(1000, 1050)) and kept[2] == kept[1]
    pieces = corpus_pipeline.run(spark, source)
    assert {r.doc_id for r in pieces.select("doc_id").collect()} <= kept[1]


def test_pipeline_without_documents_or_labels(spark, scratch_dir):
    empty = landing(spark, f"{scratch_dir}/empty", [], [])
    assert corpus_pipeline.run(spark, empty).count() == 0 and quality_classifier.scored_documents(spark, empty).count() == 0
    unlabelled = landing(spark, f"{scratch_dir}/unlabelled", [(1, "text", "en", "s", 4)], [])
    with pytest.raises(ValueError, match="no labelled documents"):
        corpus_pipeline.run(spark, unlabelled)
