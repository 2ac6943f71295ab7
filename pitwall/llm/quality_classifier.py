"""Quality scores from hashed word n-grams: logistic regression trained by follow-the-regularised-leader."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.llm.text_arrays import SPACES, hash_runs, mix, slices
from pitwall.sources.landing import read_landing

THRESHOLD = 0.7
FEATURE_BITS = 18
TRAINING_ROWS = 12_000  # most labelled documents that a model is fitted on
PASSES = 3

# Words, and runs of ASCII punctuation, are tokens of their own.
KINDS = np.full(256, 1, np.uint8)
KINDS[[c for c in range(33, 127) if not chr(c).isalnum()]] = 2
KINDS[SPACES > 0] = 0
REPEAT, LENGTH = np.uint64(0x5BD1E995), np.uint64(0x27D4EB2F)


def features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sparse rows (feature numbers, values, row begins): hashed words and word pairs.

    A word said again at once counts as the same token whatever it is, so that stuttering text
    is known by it. Every row has one constant feature first; an empty text has nothing else.
    Values are scaled so that a row's length is the same for short and long texts.
    """
    words, begins = hash_runs(texts, KINDS)
    counts = np.diff(begins)
    again = np.zeros(len(words), bool)
    for back in (1, 2):  # the second finds words with a full stop between them
        again[back:] |= words[back:] == words[:-back]
    pairs = np.where(again[:-1] & again[1:], REPEAT, mix(words[:-1] * np.uint64(3) + words[1:])) if len(words) else words
    words = np.where(again, REPEAT, words)
    sizes = np.where(counts > 0, 2 * counts - 1, 0) + 1
    rows = np.concatenate([[0], np.cumsum(sizes)])
    numbers = np.full(int(rows[-1]), LENGTH, np.uint64)
    shift = np.repeat(rows[:-1] + 1 - begins[:-1], counts)
    numbers[np.arange(len(words)) + shift] = words
    inner = np.ones(len(words), bool)
    inner[begins[1:][counts > 0] - 1] = False  # a text's last word begins no pair
    at = np.flatnonzero(inner)
    row = np.repeat(np.arange(len(counts)), counts)[at]
    numbers[at - begins[row] + rows[row] + 1 + counts[row]] = pairs[at]
    values = np.repeat(1 / np.sqrt(sizes), sizes)
    values[rows[:-1]] = 1.0
    return (numbers & np.uint64((1 << FEATURE_BITS) - 1)).astype(np.int64), values, rows


@dataclass
class FtrlModel:
    """Logistic regression with the per-feature state of FTRL-proximal."""

    alpha: float = 0.3
    beta: float = 1.0
    l1: float = 0.02
    l2: float = 0.1

    def __post_init__(self):
        self.z = np.zeros(1 << FEATURE_BITS)
        self.n = np.zeros(1 << FEATURE_BITS)

    def weights(self, at=slice(None)) -> np.ndarray:
        z, n = self.z[at], self.n[at]
        return np.where(np.abs(z) <= self.l1, 0.0, -(z - np.sign(z) * self.l1) / ((self.beta + np.sqrt(n)) / self.alpha + self.l2))

    def learn(self, numbers: np.ndarray, values: np.ndarray, label: int) -> None:
        at, which = np.unique(numbers, return_inverse=True)
        x = np.bincount(which, values)
        w = self.weights(at)
        g = (sigmoid(w @ x) - label) * x
        n = self.n[at]
        self.z[at] += g - (np.sqrt(n + g * g) - np.sqrt(n)) / self.alpha * w
        self.n[at] = n + g * g


def sigmoid(x):
    return 1 / (1 + np.exp(-np.clip(x, -35, 35)))


def train(examples: DataFrame, passes: int = PASSES) -> np.ndarray:
    """Weights fitted to ``examples`` (key, text, label) in the order of ``key``, in one task.

    Callers bound the number of rows. Without rows all weights are 0, which scores 0.5.
    """

    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model, rows = FtrlModel(), []
        for batch in batches:
            for first, texts in slices(batch.column(1)):
                numbers, values, begins = features(texts)
                labels = batch.column(2).slice(first, len(texts)).to_pylist()
                rows += [(numbers[a:b].astype(np.int32), values[a:b].astype(np.float32), y) for a, b, y in zip(begins, begins[1:], labels, strict=False)]
        for _ in range(passes):
            for numbers, values, label in rows:
                model.learn(numbers, values, label)
        yield pa.RecordBatch.from_arrays([pa.array([model.weights().astype("<f8").tobytes()])], ["weights"])

    ordered = examples.select("key", "text", "label").repartition(1).sortWithinPartitions("key")
    found = ordered.mapInArrow(fit, "weights binary").collect()  # no task runs without rows
    return np.frombuffer(found[0].weights, "<f8") if found else np.zeros(1 << FEATURE_BITS)


def score(documents: DataFrame, weights: np.ndarray) -> DataFrame:
    """Add ``score``, from 0 to 1, to ``documents`` (text and any others). A column ``score`` is replaced."""
    documents = documents.drop("score")
    shared = documents.sparkSession.sparkContext.broadcast(weights)  # 2 MB, whatever the corpus
    schema = documents.select("*", F.lit(0.0).alias("score")).schema
    text = documents.columns.index("text")

    def add_scores(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = [np.zeros(0)]
            for _, texts in slices(batch.column(text)):
                numbers, values, begins = features(texts)
                scores.append(sigmoid(np.add.reduceat(shared.value[numbers] * values, begins[:-1])))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(np.concatenate(scores))], [*batch.schema.names, "score"])

    return documents.mapInArrow(add_scores, schema)


def held_out() -> Column:
    """Documents that no model learns from: a quarter, by the checksum of the id."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2


def fit_quality(documents: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS) -> np.ndarray:
    """Weights learnt from ``labels`` (doc_id, quality) and the texts of those ``documents``.

    Uses at most ``rows`` labelled documents, picked by a hash of their id. Held-out documents
    and rows without an id or label are left out; of several labels for one id the lowest counts.
    Documents of which none can be learnt from are refused; an empty table gives weights of 0.
    """
    known = labels.where("doc_id is not null and quality is not null").where(~held_out())
    chosen = known.groupBy("doc_id").agg(F.min("quality").alias("label"))
    chosen = chosen.withColumn("key", F.xxhash64("doc_id")).orderBy("key", "doc_id").limit(rows)
    texts = documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")  # ``rows`` rows
    weights = train(texts)
    if not weights.any() and not documents.isEmpty():
        raise ValueError("no labelled documents to learn quality from")
    return weights


def scored_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """All documents with their quality score and the decision at 0.7.

    Null and empty texts are scored by the constant feature alone.
    """
    documents = read_landing(spark, source_dir, "documents").select(F.col("doc_id").cast("bigint"), "text")
    weights = fit_quality(documents, read_landing(spark, source_dir, "labels"))
    return score(documents, weights).select(
        "doc_id",
        F.coalesce(held_out(), F.lit(False)).alias("held_out"),
        "score",
        (F.col("score") >= THRESHOLD).cast("int").alias("predicted"),
    )
