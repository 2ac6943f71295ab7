"""Pack tokenized documents into training windows of a fixed length."""

from __future__ import annotations

import zlib
from bisect import bisect_left, insort
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.llm.staging import stage
from pitwall.llm.text_arrays import slices, token_ids, tokenizer_path
from pitwall.sources.landing import read_landing

END_ID = 2
WINDOW = 4096
OPEN_WINDOWS = 256  # per partition: 4 MB of ids
MERGED_PARTITIONS = 32  # whose leftovers meet in one task: 128 MB of ids at most
ID_BITS = 33  # sequences of one partition

PIECES = (
    "doc_id bigint, start bigint, length bigint, ids_crc32 bigint, doc_tokens bigint,"
    " sequence_id bigint, offset bigint, ids binary, merge_group bigint"
)


class Window:
    """Pieces that share one sequence: (doc_id, start, doc_tokens, ids)."""

    def __init__(self):
        self.used, self.pieces = 0, []

    def add(self, doc_id, start: int, total: int, ids: np.ndarray) -> None:
        self.pieces.append((doc_id, start, total, ids))
        self.used += len(ids)

    def rows(self, sequence_id: int, group: int | None = None) -> Iterator[tuple]:
        """One row per piece; with ``group`` the rows carry their ids, to be packed again."""
        offset = 0
        for doc_id, start, total, ids in self.pieces:
            data = ids.astype("<u4").tobytes()
            yield doc_id, start, len(ids), zlib.crc32(data), total, sequence_id, offset, None if group is None else data, group
            offset += len(ids)


def pack_stream(documents: Iterator[tuple], window: int, open_windows: int) -> Iterator[tuple[Window, bool]]:
    """Best-fit packing of (doc_id, ids) with at most ``open_windows`` windows held.

    A document's full windows are cut off first. The rest goes to the open window that it
    fills best; when it fits none and no more may be opened, the fullest is given out.
    Yields (window, finished); those still open at the end come last, unfinished.
    """
    free: list[tuple[int, int]] = []  # (free tokens, key), ascending
    held: dict[int, Window] = {}
    next_key = 0
    for doc_id, ids in documents:
        total, start = len(ids), 0
        while total - start >= window:
            whole = Window()
            whole.add(doc_id, start, total, ids[start : start + window])
            yield whole, True
            start += window
        if start == total:
            continue
        rest = ids[start:].copy()
        at = bisect_left(free, (len(rest), -1))
        if at < len(free):
            _, key = free.pop(at)
        else:
            if len(free) == open_windows:
                yield held.pop(free.pop(0)[1]), True
            key, next_key = next_key, next_key + 1
            held[key] = Window()
        held[key].add(doc_id, start, total, rest)
        if held[key].used == window:
            yield held.pop(key), True
        else:
            insort(free, (window - held[key].used, key))
    for _, key in free:
        yield held.pop(key), False


def merge_leftovers(windows: list[Window], window: int) -> Iterator[Window]:
    """Fill windows to the last token by running the leftover pieces on, cutting where one is full.

    What remains at the very end is cut at powers of two, which need no padding.
    """
    current, room = Window(), window
    tail: list[tuple] = []
    for doc_id, start, total, ids in (piece for one in windows for piece in one.pieces):
        while len(ids):
            current.add(doc_id, start, total, ids[:room])
            taken = len(current.pieces[-1][3])
            ids, start, room = ids[taken:], start + taken, room - taken
            if not room:
                yield current
                current, room = Window(), window
    tail = current.pieces
    left = current.used
    while left:
        size = 1 << (left.bit_length() - 1)
        part = Window()
        while part.used < size:
            doc_id, start, total, ids = tail.pop(0)
            take = min(size - part.used, len(ids))
            part.add(doc_id, start, total, ids[:take])
            if take < len(ids):
                tail.insert(0, (doc_id, start + take, total, ids[take:]))
        left -= size
        yield part


def pack(
    documents: DataFrame,
    tokenizer: str,
    end_id: int = END_ID,
    window: int = WINDOW,
    open_windows: int = OPEN_WINDOWS,
) -> DataFrame:
    """Place every token of ``documents`` (doc_id, text) in exactly one sequence.

    Returns one row per piece: ``doc_id, start, length, ids_crc32, doc_tokens, sequence_id,
    offset``. Each partition packs its documents in one pass with a fixed number of open
    windows; the windows left open are merged afterwards, a fixed number of partitions to a
    task. A null or empty text is its end token alone. Repeated rows and null ids are packed
    like others. An empty table gives no rows.
    """

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        partition = TaskContext.get().partitionId()

        def encoded() -> Iterator[tuple]:
            for batch in batches:
                doc_ids = batch.column(0).to_pylist()
                for first, texts in slices(batch.column(1)):
                    ids, begins = token_ids(texts, tokenizer, end_id)
                    for row in range(len(texts)):
                        yield doc_ids[first + row], ids[begins[row] : begins[row + 1]]

        group = partition // MERGED_PARTITIONS
        rows: list[tuple] = []
        for number, (done, finished) in enumerate(pack_stream(encoded(), window, open_windows)):
            rows += done.rows((partition << ID_BITS) + number, None if finished else group)
            if len(rows) >= 20_000:
                yield as_batch(rows)
                rows = []
        yield as_batch(rows)

    def merge_group(pieces: pd.DataFrame) -> pd.DataFrame:
        group = int(pieces.merge_group.iloc[0])
        windows: dict[int, Window] = {}
        for row in pieces.sort_values(["sequence_id", "offset"]).itertuples():
            doc_id = None if pd.isna(row.doc_id) else int(row.doc_id)
            windows.setdefault(row.sequence_id, Window()).add(doc_id, row.start, row.doc_tokens, np.frombuffer(row.ids, "<u4"))
        first = (1 << 62) + (group << ID_BITS)
        rows = [r for n, one in enumerate(merge_leftovers(list(windows.values()), window)) for r in one.rows(first + n)]
        return as_batch(rows).to_pandas(integer_object_nulls=True)

    packed = stage(documents.select("doc_id", "text").mapInArrow(pack_partition, PIECES), "packed")
    merged = packed.where("merge_group is not null").groupBy("merge_group").applyInPandas(merge_group, PIECES)
    return packed.where("merge_group is null").union(merged).drop("ids", "merge_group")


def as_batch(rows: list[tuple]) -> pa.RecordBatch:
    names = ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset", "ids", "merge_group"]
    types = [pa.int64()] * 7 + [pa.binary(), pa.int64()]
    columns = zip(*rows, strict=True) if rows else [[]] * len(names)
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names)


def packed_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """All documents, packed into sequences of 4,096 tokens."""
    documents = read_landing(spark, source_dir, "documents").select(F.col("doc_id").cast("bigint"), "text")
    return pack(documents, tokenizer_path(None, "word_bpe_49k.json"))
