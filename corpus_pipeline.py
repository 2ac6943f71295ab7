"""From raw documents to packed training sequences, in five steps.

Each step takes ``(spark, docs, source_dir)``, with ``docs`` what the step before kept, and
returns a DataFrame. All but the last keep the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.llm import line_dedup, mixing, near_duplicates, packing, quality_classifier
from pitwall.llm.staging import stage
from pitwall.llm.text_arrays import tokenizer_path
from pitwall.sources.landing import read_landing


def keep_good(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts; it learns from the folder's ``labels``."""
    weights = quality_classifier.fit_quality(docs, read_landing(spark, source_dir, "labels"))
    scored = quality_classifier.score(docs, weights)
    return scored.where(F.col("score") >= quality_classifier.THRESHOLD).select(*docs.columns)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return near_duplicates.keep_first(docs)


def cut_repeats(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """The documents without passages that earlier ones have; ``n_chars`` follows the text."""
    cut = line_dedup.deduplicate(docs)
    return cut.withColumn("n_chars", F.char_length("text").cast("bigint")).select(*docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """The documents repeated to their sources' target shares, and shuffled."""
    return mixing.mix(docs).select(*docs.columns)


def pack_windows(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """The pieces of every document in training sequences."""
    return packing.pack(docs, tokenizer_path(None, "word_bpe_49k.json"))


STAGES = [
    ("quality classifier", keep_good),
    ("near duplicates", keep_one_of_each),
    ("repeated passages", cut_repeats),
    ("source mixing", mix_sources),
    ("packing", pack_windows),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Apply all steps to the ``documents`` of ``source_dir``, each written before the next begins."""
    docs = read_landing(spark, source_dir, "documents")
    for name, step in STAGES:
        docs = stage(step(spark, docs, source_dir), name.replace(" ", "-"))
    return docs
