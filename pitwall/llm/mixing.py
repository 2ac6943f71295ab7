"""Mix document sources to target weights by repeating and dropping whole documents at random."""

from __future__ import annotations

import math
from collections.abc import Iterator, Mapping

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.llm.staging import stage
from pitwall.sources.landing import read_landing

SMOOTHING = 0.7
SEED = 20240601


def poisson_steps(rate: float) -> list[float]:
    """P(X <= k) for k = 0, 1, ... of a Poisson variable, until it reaches 1 in double precision."""
    steps, total, k = [], 0.0, 0
    while rate > 0 and (total < 1 - 2**-53 and k <= rate + 40 * math.sqrt(rate) + 40):
        total = min(1.0, total + math.exp(k * math.log(rate) - rate - math.lgamma(k + 1)))
        steps.append(total)
        k += 1
    return steps


def repetition_rates(documents: DataFrame, weights: Mapping[str, float] | None = None, smoothing: float = SMOOTHING) -> DataFrame:
    """Mean number of copies per document of each source: ``source, size, share, rate``.

    ``share`` is the source's target share of all text, measured in characters. With
    ``weights`` shares are proportional to them, and sources without a weight get none.
    Otherwise they are proportional to ``size ** smoothing``, which lifts small sources. Rates
    keep the total size. Documents without a source are one source; empty sources have rate 1.
    """
    size = F.sum(F.coalesce(F.char_length("text"), F.lit(0)).cast("double"))
    sizes = stage(documents.groupBy("source").agg(size.alias("size")), "source-sizes")
    if weights is None:
        weighted = sizes.withColumn("weight", F.when(F.col("size") > 0, F.pow("size", F.lit(smoothing))).otherwise(0.0))
    else:
        given = documents.sparkSession.createDataFrame(list(weights.items()), "given string, weight double")
        matched = sizes.join(given, sizes.source.eqNullSafe(given.given), "left")
        weighted = matched.select("source", "size", F.when(F.col("size") > 0, F.coalesce("weight", F.lit(0.0))).otherwise(0.0).alias("weight"))
    totals = weighted.agg(F.sum("size").alias("size"), F.sum("weight").alias("weight")).first()
    share = F.try_divide("weight", F.lit(totals.weight))
    rate = F.when(F.col("size") > 0, F.coalesce(share * F.lit(totals.size) / F.col("size"), F.lit(0.0))).otherwise(1.0)
    return weighted.select("source", "size", share.alias("share"), rate.alias("rate"))


def mix(
    documents: DataFrame,
    weights: Mapping[str, float] | None = None,
    smoothing: float = SMOOTHING,
    seed: int = SEED,
) -> DataFrame:
    """Repeat each document a Poisson number of times with its source's mean, and shuffle all copies.

    The number is read off the Poisson distribution at a point that a hash of ``seed``, the
    document's id and its text gives, so a rerun or a recomputed task repeats it. Adds
    ``copy_no`` (from 0) to the columns of ``documents`` (doc_id, source, text and any others).
    A column ``copy_no`` is replaced. Documents with equal ids and texts get equal numbers. Rows are dealt to partitions and
    ordered within them by another hash.
    """

    def with_steps(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            yield pd.DataFrame({"__mix_source": frame.source, "__mix_steps": [poisson_steps(r) for r in frame.rate]})

    documents = documents.drop("copy_no")
    rates = repetition_rates(documents, weights, smoothing)
    steps = rates.select("source", "rate").mapInPandas(with_steps, "__mix_source string, __mix_steps array<double>")
    point = F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id", "text"), 11) / F.lit(float(1 << 53))
    copies = F.size(F.filter("__mix_steps", lambda step: step <= F.col("__mix_point")))
    counted = documents.withColumn("__mix_point", point).join(steps, documents.source.eqNullSafe(F.col("__mix_source")))
    repeated = counted.withColumn("__mix_n", copies).where("__mix_n > 0").select(
        *[documents[c] for c in documents.columns], F.explode(F.sequence(F.lit(0), F.col("__mix_n") - 1)).alias("copy_no")
    )
    order = F.xxhash64(F.lit(seed + 1), "doc_id", "copy_no", F.xxhash64("text"))
    return repeated.repartition(order).sortWithinPartitions(order)


def mixed_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """All documents, with small sources repeated more often than large ones."""
    return mix(read_landing(spark, source_dir, "documents"))
