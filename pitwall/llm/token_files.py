"""Compressed files of token ids: Huffman-coded blocks that decode independently."""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pitwall.llm.staging import stage
from pitwall.llm.text_arrays import slices, token_ids, tokenizer_path
from pitwall.session import workspace
from pitwall.sources.landing import read_landing

END_ID = 0
MAX_BITS = 16  # longest code, so that one table of 65,536 entries decodes any
STEP = 256  # ids between two recorded bit offsets

TOKENS = "part bigint, block bigint, first bigint, doc_ids array<bigint>, sizes array<bigint>, ids binary"
BLOCKS = "part bigint, block bigint, first bigint, doc_ids array<bigint>, sizes array<bigint>, offsets array<bigint>, bits binary"
INDEX = "part bigint, doc_id bigint, first bigint, n_tokens bigint, ids_crc32 bigint"


def code_lengths(counts: np.ndarray, max_bits: int = MAX_BITS) -> np.ndarray:
    """Optimal code length per id, none over ``max_bits`` (package-merge); 0 for ids never used."""
    used = np.flatnonzero(counts)
    lengths = np.zeros(len(counts), np.uint8)
    if len(used) > 1 << max_bits:
        raise ValueError(f"{len(used)} ids need codes of more than {max_bits} bits")
    if len(used) <= 1:
        lengths[used] = 1
        return lengths
    order = used[np.argsort(counts[used], kind="stable")]
    weights = counts[order].astype(np.float64)
    merged, levels = weights, []
    for _ in range(max_bits - 1):
        pairs = merged[: len(merged) // 2 * 2].reshape(-1, 2).sum(axis=1)
        both = np.concatenate([weights, pairs])
        rank = np.argsort(both, kind="stable")
        levels.append(rank < len(weights))  # which entries of this level are single ids
        merged = both[rank]
    take = 2 * len(weights) - 2
    depth = np.zeros(len(weights), np.int64)
    for single in reversed(levels):
        ids = int(single[:take].sum())
        depth[:ids] += 1
        take = 2 * (take - ids)
    depth[:take] += 1
    lengths[order] = depth
    return lengths


def canonical_codes(lengths: np.ndarray) -> np.ndarray:
    """Codes in order of length, then id."""
    codes = np.zeros(len(lengths), np.uint32)
    order = np.lexsort((np.arange(len(lengths)), lengths))
    order = order[lengths[order] > 0]
    spans = np.uint64(1) << (np.uint64(MAX_BITS) - lengths[order].astype(np.uint64))
    begins = np.concatenate([[np.uint64(0)], np.cumsum(spans)[:-1]]) if len(order) else spans
    codes[order] = begins >> (np.uint64(MAX_BITS) - lengths[order].astype(np.uint64))
    return codes


def encode(ids: np.ndarray, lengths: np.ndarray, codes: np.ndarray) -> tuple[bytes, np.ndarray]:
    """The ids' bits, and the bit offset of every ``STEP``-th id."""
    if not len(ids):
        return b"", np.zeros(0, np.int64)
    size = lengths[ids].astype(np.int64)
    ends = np.cumsum(size)
    begins = ends - size
    shifted = codes[ids].astype(np.int64) << (24 - size - (begins & 7))
    out = np.zeros(int(ends[-1] + 7) // 8 + 3)
    for k in range(3):  # a code touches three bytes at most, and no two codes share a bit
        out += np.bincount((begins >> 3) + k, (shifted >> (16 - 8 * k)) & 255, len(out))
    return out.astype(np.uint8).tobytes(), begins[::STEP]


def decode(bits: bytes, offsets: np.ndarray, n: int, table: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The ``n`` ids; all stretches between recorded offsets are decoded side by side."""
    data = np.frombuffer(bits, np.uint8).astype(np.uint32)
    windows = (data[:-2] << 16) | (data[1:-1] << 8) | data[2:] if n else data
    at = np.array(offsets, np.int64)
    out = np.zeros((len(at), STEP), np.uint32)
    last = len(windows) - 1
    for k in range(STEP if n else 0):
        found = table[(windows[np.minimum(at >> 3, last)] >> (8 - (at & 7)).astype(np.uint32)) & 0xFFFF]
        out[:, k] = found
        at += lengths[found]
    return out.ravel()[:n]


def decoding_table(lengths: np.ndarray) -> np.ndarray:
    """The id whose code begins each possible run of ``MAX_BITS`` bits."""
    order = np.lexsort((np.arange(len(lengths)), lengths))
    order = order[lengths[order] > 0]
    table = np.repeat(order, 1 << (MAX_BITS - lengths[order].astype(np.int64)))
    return np.concatenate([table, np.zeros((1 << MAX_BITS) - len(table), table.dtype)]).astype(np.uint32)


def write_token_files(documents: DataFrame, folder: str, tokenizer: str, end_id: int = END_ID) -> None:
    """Write the ids of ``documents`` (doc_id, text) in ascending ``doc_id`` order.

    ``folder/blocks`` holds the coded blocks, each with its place (part, block), its documents'
    ids and token counts, and bit offsets to start decoding from. ``folder/codes`` holds each
    id's code length, from which the codes follow. Null texts count as empty: their end id
    alone. Documents with equal or null ids are kept, in the order of their texts' hashes.
    """

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        part, block, first = TaskContext.get().partitionId(), 0, 0
        for batch in batches:
            for row, texts in slices(batch.column(1)):
                ids, begins = token_ids(texts, tokenizer, end_id)
                columns = [[part], [block], [first], [batch.column(0).slice(row, len(texts)).to_pylist()], [np.diff(begins)], [ids.astype("<u4").tobytes()]]
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, [*[pa.int64()] * 3, pa.list_(pa.int64()), pa.list_(pa.int64()), pa.binary()], strict=True)], ["part", "block", "first", "doc_ids", "sizes", "ids"])
                block, first = block + 1, first + len(ids)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(0, np.int64)
        for batch in batches:
            for ids in batch.column(0):
                found = np.bincount(np.frombuffer(ids.as_buffer(), "<u4"))
                total = np.pad(total, (0, max(0, len(found) - len(total))))
                total[: len(found)] += found
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used, pa.int64()), pa.array(total[used], pa.int64())], ["id", "n"])

    def compress(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            coded = [encode(np.frombuffer(ids.as_buffer(), "<u4"), lengths, codes) for ids in batch.column(5)]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:5], pa.array([o for _, o in coded], pa.list_(pa.int64())), pa.array([b for b, _ in coded], pa.binary())],
                ["part", "block", "first", "doc_ids", "sizes", "offsets", "bits"],
            )

    spark = documents.sparkSession
    ordered = documents.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", F.xxhash64("text"))
    tokens = stage(ordered.mapInArrow(tokenize, TOKENS), "tokens")
    # one row per id of the vocabulary at most
    counted = tokens.select("ids").mapInArrow(count, "id bigint, n bigint").groupBy("id").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(max(counted["id"].to_pylist(), default=-1) + 1, np.int64)
    counts[counted["id"].to_numpy()] = counted["n"].to_numpy()
    lengths = code_lengths(counts)
    codes = canonical_codes(lengths)
    spark.createDataFrame([(lengths.tobytes(),)], "lengths binary").coalesce(1).write.parquet(f"{folder}/codes")
    tokens.mapInArrow(compress, BLOCKS).write.option("compression", "none").parquet(f"{folder}/blocks")


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Decode the files of :func:`write_token_files`: one row per document.

    Returns ``doc_id, start, n_tokens, ids_crc32``, with ``start`` the number of ids before
    the document over all files.
    """
    rows = spark.read.schema("lengths binary").parquet(f"{folder}/codes").collect()
    lengths = np.frombuffer(rows[0].lengths, np.uint8)
    table = decoding_table(lengths)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                part, _, first, doc_ids, sizes, offsets, bits = (column[row] for column in batch.columns)
                sizes = sizes.values.to_numpy()
                ids = decode(bits.as_buffer(), offsets.values.to_numpy(), int(sizes.sum()), table, lengths).astype("<u4")
                ends = np.cumsum(sizes)
                sums = [zlib.crc32(ids[end - size : end]) for end, size in zip(ends, sizes, strict=True)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(sizes), part.as_py()), pa.int64()), doc_ids.values, pa.array(first.as_py() + ends - sizes, pa.int64()), pa.array(sizes, pa.int64()), pa.array(sums, pa.int64())],
                    ["part", "doc_id", "first", "n_tokens", "ids_crc32"],
                )

    blocks = spark.read.schema(BLOCKS).parquet(f"{folder}/blocks")
    # one row per part file, so the running total stays small
    parts = blocks.groupBy("part").agg(F.sum(F.aggregate("sizes", F.lit(0).cast("bigint"), lambda a, b: a + b)).alias("total"))
    before = F.sum("total").over(Window.orderBy("part")) - F.col("total")
    begins = parts.select("part", before.alias("before"))
    documents = blocks.mapInArrow(read, INDEX)
    return documents.join(begins, "part").select("doc_id", (F.col("before") + F.col("first")).alias("start"), "n_tokens", "ids_crc32")


def encoded_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """All documents' ids, written to compressed files and read back from them."""
    folder = workspace(spark, "token-files")
    documents = read_landing(spark, source_dir, "documents").select(F.col("doc_id").cast("bigint"), "text")
    write_token_files(documents, folder, tokenizer_path(None, "byte_bpe_50k.json"))
    return read_token_files(spark, folder)
