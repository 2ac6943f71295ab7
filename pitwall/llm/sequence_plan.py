"""Pack whole documents into as few training sequences as possible, by a plan over their lengths."""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pitwall.llm.staging import stage
from pitwall.llm.text_arrays import slices, token_ids, tokenizer_path
from pitwall.sources.landing import read_landing

END_ID = 1
CAPACITY = 4096
PASSES = 4  # a configuration takes up one in so many pieces of a length at most
PRICED = 24  # pieces drawn in a step, whose lengths are priced
RARE = 16  # lengths with fewer pieces left are packed by best fit
SEED = 5
RISE = 0.5  # how fast the price of a length grows while it lags behind the others

Plan = list[tuple[tuple[int, ...], int]]  # lengths of the pieces in a sequence, longest first; number of such sequences

PIECES = "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint, task int, number bigint"


def best_filling(lengths: np.ndarray, prices: np.ndarray, most: np.ndarray, capacity: int) -> list[int]:
    """The pieces of greatest total price that fit into a sequence, up to ``most`` of each length.

    A knapsack recursion over 1, 2, 4 ... pieces of each length, for all rooms at once.
    """
    items = [(x, p, 1 << k) for x, p, n in zip(lengths.tolist(), prices.tolist(), most.tolist(), strict=True) for k in range(min(n, capacity // x).bit_length())]
    value = np.zeros(capacity + 1)
    taken = np.zeros((len(items), capacity + 1), bool)
    for item, (length, price, pieces) in enumerate(items):
        size = length * pieces
        if size <= capacity:
            better = value[: capacity + 1 - size] + price * pieces
            np.greater(better, value[size:], out=taken[item, size:])
            value[size:] = np.maximum(value[size:], better)
    filling, room = [], capacity
    for item in range(len(items) - 1, -1, -1):
        if taken[item, room]:
            filling += [items[item][0]] * items[item][2]
            room -= items[item][0] * items[item][2]
    return filling


def fractional_plan(counts: np.ndarray) -> dict[tuple[int, ...], float]:
    """Configurations, and how often to use each, that cover ``counts`` pieces of every length but for fractions.

    This is the covering linear program with one variable per way to fill a sequence. It is solved by
    multiplicative weights: a length's price begins at its share of a sequence and grows
    exponentially while fewer of its pieces are covered than of others. Each step draws some of the
    pieces left, adds the configuration of greatest price that their lengths allow, and uses it until one of
    them has had its share of this pass. Lengths with fewer than ``RARE`` pieces left take no part.
    """
    capacity = len(counts) - 1
    left = counts.astype(float)
    plan: Counter[tuple[int, ...]] = Counter()
    draws = np.random.default_rng(SEED)
    while left.max(initial=0) >= RARE:
        upto = np.cumsum(np.where(left >= RARE, left, 0))
        lengths = np.unique(np.searchsorted(upto, draws.random(PRICED) * upto[-1], side="right"))[::-1]
        share = left[lengths] / counts[lengths]
        prices = lengths / capacity * np.exp(RISE * (share - share.mean()))
        filling = best_filling(lengths, prices, left[lengths].astype(int), capacity)
        pieces = Counter(filling)
        times = min(min(left[x], max(counts[x] / PASSES, n)) / n for x, n in pieces.items())
        plan[tuple(sorted(filling, reverse=True))] += times
        for x, n in pieces.items():
            left[x] -= times * n
    return plan


def best_fit(left: np.ndarray) -> Plan:
    """Whole sequences for ``left`` pieces of every length: the longest first, each where least room stays."""
    capacity = len(left) - 1
    open_: list[list[list[int]]] = [[] for _ in range(capacity + 1)]  # by room
    rooms = np.zeros(capacity + 1, np.int64)
    for length in np.flatnonzero(left)[::-1].tolist():
        for _ in range(int(left[length])):
            found = np.flatnonzero(rooms[length:])[:1] if length <= capacity else []
            room = length + int(found[0]) if len(found) else capacity
            pieces = open_[room].pop() if len(found) else []
            rooms[room] -= len(found)
            pieces.append(length)
            open_[room - length].append(pieces)
            rooms[room - length] += 1
    return list(Counter(tuple(pieces) for bins in open_ for pieces in bins).items())


def plan_sequences(counts: np.ndarray) -> Plan:
    """Sequences that hold exactly ``counts[x]`` pieces of each length x, up to ``len(counts) - 1`` tokens each.

    The linear program's solution is rounded down. What that leaves, which is less than one sequence for each
    configuration however many pieces there are, is packed by best fit.
    """
    left = counts.astype(np.int64)
    plan: Plan = []
    for filling, times in fractional_plan(counts).items():
        whole = int(times + 1e-6)
        if whole:
            plan.append((filling, whole))
            np.subtract.at(left, list(filling), whole)
    return plan + best_fit(left)


class Places:
    """Where the pieces of each length go: the k-th piece of a length has its place in the plan."""

    def __init__(self, plan: Plan):
        rows = []
        sequence = 0
        taken: Counter[int] = Counter()
        for filling, times in plan:
            offset = 0
            for length in filling:
                rows.append((length, taken[length], sequence, offset))
                taken[length] += times
                offset += length
            sequence += times
        table = np.array(sorted(rows), np.int64).reshape(-1, 4)
        self.length, self.first, self.sequence, self.offset = table.T
        self.key = self.length * (1 << 48) + self.first

    def find(self, length: np.ndarray, number: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """``sequence_id`` and ``offset`` of the pieces with these lengths and numbers among their length."""
        at = np.searchsorted(self.key, length * (1 << 48) + number, side="right") - 1
        return self.sequence[at] + number - self.first[at], self.offset[at]


def cut_pieces(documents: DataFrame, tokenizer: str, end_id: int, capacity: int) -> DataFrame:
    """The pieces of all documents; ``number`` counts those of one length within a task."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        task, seen = TaskContext.get().partitionId(), np.zeros(capacity + 1, np.int64)
        for batch in batches:
            for row, texts in slices(batch.column(1)):
                ids, begins = token_ids(texts, tokenizer, end_id)
                pieces = -(-np.diff(begins) // capacity)
                owner = np.repeat(np.arange(len(texts)), pieces)
                piece = np.arange(len(owner)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
                start = piece * capacity
                length = np.minimum(begins[owner + 1] - begins[owner] - start, capacity)
                data = memoryview(ids.astype("<u4")).cast("B")
                crc = [zlib.crc32(data[4 * a : 4 * (a + n)]) for a, n in zip((begins[owner] + start).tolist(), length.tolist(), strict=True)]
                order = np.argsort(length, kind="stable")
                ranked = length[order]
                number = np.empty(len(length), np.int64)
                number[order] = np.arange(len(length)) - np.searchsorted(ranked, ranked) + seen[ranked]
                np.add.at(seen, length, 1)
                columns = [batch.column(0).take(pa.array(row + owner)), pa.array(piece.astype(np.int32)), pa.array(start), pa.array(length), pa.array(crc, pa.int64())]
                yield pa.RecordBatch.from_arrays([*columns, pa.array(np.full(len(owner), task, np.int32)), pa.array(number)], [f.split()[0] for f in PIECES.split(", ")])

    return documents.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(cut, PIECES)


def pack_whole(documents: DataFrame, tokenizer: str, end_id: int = END_ID, capacity: int = CAPACITY) -> DataFrame:
    """Place every document of ``documents`` (doc_id, text) whole in one sequence of ``capacity`` tokens.

    Returns a row per piece: ``doc_id, piece, start, length, ids_crc32, sequence_id, offset``. Only
    documents of more tokens are cut, into pieces of ``capacity`` and a rest. The driver plans on the number of pieces of
    each length, ``capacity`` numbers whatever the input, and every task looks up its pieces'
    places in the plan; pieces are told apart by counting those of a length, first within tasks and then over
    them. A null or empty text is its end token alone. Repeated rows and null ids are packed
    like others, other columns are ignored, and an empty table gives no rows.
    """
    pieces = stage(cut_pieces(documents, tokenizer, end_id, capacity), "pieces")
    by_task = pieces.groupBy("length", "task").agg(F.count("*").alias("n"))
    before = F.sum("n").over(Window.partitionBy("length").orderBy("task")) - F.col("n")
    by_task = stage(by_task.select("length", "task", "n", before.alias("before")), "piece-counts")
    counts = np.zeros(capacity + 1, np.int64)
    for length, n in by_task.groupBy("length").agg(F.sum("n")).collect():
        counts[length] = n
    places = documents.sparkSession.sparkContext.broadcast(Places(plan_sequences(counts)))
    out = "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint, sequence_id bigint, offset bigint"

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sequence, offset = places.value.find(batch.column(3).to_numpy(), batch.column(5).to_numpy())
            yield pa.RecordBatch.from_arrays([*batch.columns[:5], pa.array(sequence), pa.array(offset)], [f.split()[0] for f in out.split(", ")])

    numbered = pieces.join(by_task.drop("n"), ["length", "task"])
    return numbered.select("doc_id", "piece", "start", "length", "ids_crc32", (F.col("number") + F.col("before")).alias("number")).mapInArrow(place, out)


def planned_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """All documents in sequences of 4,096 tokens."""
    return pack_whole(read_landing(spark, source_dir, "documents"), tokenizer_path(None, "word_bpe_49k.json"))
