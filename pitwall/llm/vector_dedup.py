"""Near-duplicate embeddings: neighbours in several sorted orders are compared, and what is close is united."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.llm.components import connected_components
from pitwall.llm.staging import stage
from pitwall.sources.landing import read_landing

MIN_COSINE = 0.93
WINDOW = 256  # vectors before and after each in sorted order that it is compared with, at least
KEY_BITS = 40  # random hashes to a sort key; enough to tell a billion vectors apart
MISSED = 0.005  # chance that a pair at the least cosine is not met in any pass
BLOCK = 1024  # vectors of a component compared at a time
SEED = 11

ROWS = "size int, label bigint, pass int, key bigint, node bigint, embedding array<float>"


def unit_vectors(column: pa.ListArray) -> np.ndarray:
    """The rows as a matrix of length-1 vectors in double precision."""
    matrix = column.flatten().to_numpy(zero_copy_only=False).astype(float).reshape(len(column), -1)
    matrix = matrix / np.abs(matrix).max(axis=1, keepdims=True)  # keeps squares in range
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def distinct_vectors(vectors: DataFrame) -> DataFrame:
    """``node, label, embedding, copies``: one row per label and vector, the node its least vec_id."""
    return vectors.where("usable").groupBy("key").agg(
        F.min("vec_id").alias("node"),
        F.first("label").alias("label"),
        F.first("embedding").alias("embedding"),
        F.count_distinct("vec_id").alias("copies"),
    )


def passes_needed(rows: Column, min_cosine: float) -> Column:
    """Sorted orders after which a pair at ``min_cosine`` among ``rows`` vectors has been met, but for a chance of ``MISSED``.

    A random hyperplane leaves a pair at angle x on one side with probability 1 - x / pi. As many vectors
    as a window holds share their first log2(rows / ``WINDOW``) hashes, so a pair that shares these is met.
    """
    hashes = F.greatest(F.log2(rows / WINDOW), F.lit(0.0))
    met = F.pow(F.lit(1 - math.acos(min_cosine) / math.pi), hashes)
    return F.when(hashes == 0, 1).otherwise(F.ceil(math.log(MISSED) / F.log1p(-met))).cast("int")


def spanning_edges(near: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Edges that connect the rows which the symmetric matrix ``near`` connects, one per row at most."""
    root = np.full(len(near), -1)
    for first in np.flatnonzero(near.any(axis=1)):
        if root[first] < 0:
            reached = np.array([first])
            while len(reached):
                root[reached] = first
                reached = np.flatnonzero(near[reached].any(axis=0) & (root < 0))
    at = np.flatnonzero((root >= 0) & (root != np.arange(len(root))))
    return root[at], at


def close_edges(rows: pa.Table, min_cosine: float) -> tuple[np.ndarray, np.ndarray]:
    """Edges that connect the ``rows`` of one label and pass whose cosine is ``min_cosine`` or more."""
    found = [(np.zeros(0, np.int64),) * 2]
    size, node = rows["size"].to_numpy(), rows["node"].to_numpy()
    label, number = rows["label"].to_numpy(), rows["pass"].to_numpy()
    cuts = np.flatnonzero(np.diff(size)) + 1
    for first, last in zip([0, *cuts], [*cuts, len(size)], strict=True):
        part = slice(first, last)
        matrix = unit_vectors(rows["embedding"].slice(first, last - first).combine_chunks())
        near = matrix @ matrix.T >= min_cosine
        near &= (label[part, None] == label[part]) & (number[part, None] == number[part])
        np.fill_diagonal(near, False)
        a, b = spanning_edges(near)
        found.append((node[part][a], node[part][b]))
    return tuple(np.concatenate(x) for x in zip(*found, strict=True))


def near_pairs(nodes: DataFrame, min_cosine: float) -> DataFrame:
    """Edges ``a, b`` that connect ``nodes`` (node, label, embedding) whose cosine is ``min_cosine`` or more.

    In each pass the vectors of a label are sorted by the sides of random hyperplanes that they lie
    on, one hyperplane after another, and each is compared with its neighbours in this order. The
    number of passes grows with the label, so that as few pairs are missed in a large label as in a small one.
    Tasks take stretches of the sorted rows, of even size however alike the vectors are. The ends
    of a stretch are compared with the beginning of the next one afterwards.
    """
    labels = nodes.groupBy("label").agg(passes_needed(F.count("*"), min_cosine).alias("passes"))

    def add_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, passes = batch.column(2).value_lengths().to_numpy(), batch.column(3).to_numpy()
            for size, count in np.unique(np.stack([sizes, passes]), axis=1).T.tolist():
                part = batch.filter(pa.array((sizes == size) & (passes == count)))
                normals = np.random.default_rng([SEED, size]).standard_normal((count * KEY_BITS, size))
                sides = (unit_vectors(part.column(2)) @ normals.T > 0).reshape(len(part), count, KEY_BITS)
                keys = (sides @ (1 << np.arange(KEY_BITS, dtype=np.int64)[::-1])).ravel()
                lists = pa.ListArray.from_arrays(pa.array(np.arange(len(part) + 1, dtype=np.int32) * count), pa.array(keys))
                yield pa.RecordBatch.from_arrays([*part.columns[:3], lists], ["node", "label", "embedding", "keys"])

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        task, seen, held = TaskContext.get().partitionId(), 0, None
        for batch in batches:
            for row in range(0, len(batch), WINDOW):
                new = pa.Table.from_batches([batch.slice(row, WINDOW)])
                if seen < WINDOW:
                    yield from with_edges(new.slice(0, WINDOW - seen), task - 1)
                seen += len(new)
                held = new if held is None else pa.concat_tables([held, new])
                yield from with_edges(held.slice(0, 0), None, *close_edges(held, min_cosine))
                held = held.slice(max(0, len(held) - WINDOW))
        if held is not None:
            yield from with_edges(held, task)

    def with_edges(ends: pa.Table, border: int | None, a: np.ndarray = (), b: np.ndarray = ()) -> list[pa.RecordBatch]:
        """Rows of edges, or of the vectors next to a border between tasks."""
        count = len(ends) + len(a)
        columns = [pa.array(x, pa.int64()) if len(x) else pa.nulls(count, pa.int64()) for x in (a, b)]
        columns.append(pa.array([border] * count, pa.int32()))
        columns += [pa.nulls(count, c.type) if len(a) else c.combine_chunks() for c in ends.columns]
        return pa.Table.from_arrays(columns, ["a", "b", "border", *ends.column_names]).to_batches()

    def compare(group: pa.Table) -> pa.Table:
        a, b = close_edges(group.sort_by([(name, "ascending") for name in order]), min_cosine)
        return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})

    order = ["size", "label", "pass", "key", "node"]
    keyed = nodes.select("node", "label", "embedding").join(labels, "label").select("node", "label", "embedding", "passes")
    keyed = keyed.mapInArrow(add_keys, "node bigint, label bigint, embedding array<float>, keys array<bigint>")
    keyed = keyed.select(F.size("embedding").alias("size"), "label", F.posexplode("keys").alias("pass", "key"), "node", "embedding")
    ordered = keyed.repartitionByRange(*order).sortWithinPartitions(*order)
    found = stage(ordered.mapInArrow(scan, f"a bigint, b bigint, border int, {ROWS}"), "vector-neighbours")
    borders = found.where("border is not null").drop("a", "b").groupBy("border").applyInArrow(compare, "a bigint, b bigint")
    return found.where("a is not null").select("a", "b").union(borders).distinct()


def deal(rows: DataFrame) -> DataFrame:
    """Deal ``rows`` (node, blocks, others) into blocks, and repeat each for every pair ``low, high`` that its block is in."""
    dealt = rows.withColumn("block", F.pmod(F.xxhash64("node"), F.col("blocks")))
    dealt = dealt.withColumn("other", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("blocks") - 1)))
    return dealt.withColumns({"low": F.least("block", "other"), "high": F.greatest("block", "other")})


def count_links(members: DataFrame, min_cosine: float) -> DataFrame:
    """``node, linked``: how many vectors of other nodes of its component each node is linked to.

    ``members`` has ``component, node, embedding, copies``. A component of more than ``BLOCK``
    nodes is dealt into blocks, and each pair of blocks is compared in a task of its own, so
    that counts are whole and memory is bounded.
    """
    sizes = members.groupBy("component").agg(F.ceil(F.count("*") / BLOCK).alias("blocks"))
    dealt = deal(members.join(sizes, "component"))

    def count(group: pa.Table) -> pa.Table:
        matrix, node = unit_vectors(group["embedding"].combine_chunks()), group["node"].to_numpy()
        copies, block = group["copies"].to_numpy(), group["block"].to_numpy()
        first = block == group["low"][0].as_py()
        sides = [(first, first)] if group["low"][0] == group["high"][0] else [(first, ~first), (~first, first)]
        counts = np.zeros(len(node), np.int64)
        for own, others in sides:
            near = matrix[own] @ matrix[others].T >= min_cosine
            counts[own] = near @ copies[others] - (copies[own] * near.diagonal() if own is others else 0)
        return pa.table({"node": node, "linked": counts})

    columns = ["component", "low", "high", "block", "node", "embedding", "copies"]
    parts = dealt.select(*columns).groupBy("component", "low", "high").applyInArrow(count, "node bigint, linked bigint")
    return parts.groupBy("node").agg(F.sum("linked").alias("linked"))


def link_vectors(vectors: DataFrame, min_cosine: float = MIN_COSINE) -> DataFrame:
    """Link ``vectors`` (vec_id, embedding, label) of one label that are nearly parallel.

    Returns per row ``vec_id, n_links, component_id, kept``. Equal vectors are grouped first
    and stand as one. Vectors that are null, empty, zero or hold null or non-finite components,
    and rows without a label or id, link with nothing. Rows with one id and equal vectors count
    as one vector.
    """
    number = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf"))
    usable = (
        F.col("vec_id").isNotNull() & F.col("label").isNotNull() & (F.size("embedding") > 0)
        & F.forall("embedding", number) & F.exists("embedding", lambda x: x != 0)
    )
    key = F.struct(F.xxhash64("label", "embedding").alias("x"), F.xxhash64("embedding", F.lit(SEED), "label").alias("y"))
    rows = vectors.select(
        F.col("vec_id").cast("bigint"), F.col("label").cast("bigint"), F.col("embedding").cast("array<float>")
    ).withColumns({"usable": F.coalesce(usable, F.lit(False)), "key": key})
    nodes = stage(distinct_vectors(rows), "vectors")
    components = stage(connected_components(near_pairs(nodes, min_cosine)), "vector-components")
    members = nodes.join(components, "node")
    linked = count_links(members.select("component", "node", "embedding", "copies"), min_cosine)
    found = nodes.select("key", "node", "copies").join(components, "node", "left").join(linked, "node", "left")
    found = found.select("key", (F.col("copies") - 1 + F.coalesce("linked", F.lit(0))).alias("n_links"), F.coalesce("component", "node").alias("component_id"))
    mine = rows.select("vec_id", F.when(F.col("usable"), F.col("key")).alias("key"))
    joined = mine.join(found, "key", "left")
    own = F.coalesce("component_id", "vec_id")
    return joined.select("vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), own.alias("component_id"), F.col("vec_id").eqNullSafe(own).alias("kept"))


def linked_vectors(spark: SparkSession, source_dir: str) -> DataFrame:
    """All embeddings with their links and component."""
    return link_vectors(read_landing(spark, source_dir, "embeddings"))
