"""Remove passages that repeat across documents, by hashes of their lines and sentences."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pitwall.llm.text_arrays import LOWER_VALUES, WORDS, buffers, find_runs, hash_spans, mix, slices
from pitwall.sources.landing import read_landing

MIN_UNIT_WORDS = 4  # shorter units are only compared together with a neighbour
MIN_PASSAGE_WORDS = 24  # whole units; the ends of a passage mostly lie in units that are cut
PLAIN_WORDS = 6  # after so many words without another sign, hashes begin units
SENTENCE_ENDS = np.isin(np.arange(256), [ord(c) for c in ".!?"])


class Units:
    """The lines, sentences and capitalised phrases of texts, as spans of their bytes.

    A unit begins with a text's or line's first word, after a full stop, question or exclamation
    mark, and at a capital letter (ASCII or Latin-1). Where ``PLAIN_WORDS`` words go by without such
    a sign, one word in four, picked by its hash, begins one too, which cuts text without
    punctuation. These places show in the words just before them, so a passage has the same units
    wherever it stands, but for its first words. The digest of a short unit also
    covers the unit before it, or after it at the beginning of a text.
    """

    def __init__(self, texts: pa.Array):
        self.data, self.begins = buffers(texts)
        starts, ends = find_runs(self.data, self.begins, WORDS)
        words = hash_spans(LOWER_VALUES[self.data], starts, ends)
        first = np.ones(len(starts), bool)
        if len(starts):
            lines = np.concatenate([[0], np.cumsum(self.data == 10)])
            initial = self.data[starts]
            second = self.data[np.minimum(starts + 1, len(self.data) - 1)]
            capital = (initial >= 65) & (initial <= 90) | (initial == 0xC3) & (second >= 0x80) & (second <= 0x9E)
            first[1:] = (lines[starts[1:]] > lines[ends[:-1]]) | SENTENCE_ENDS[self.data[ends[:-1] - 1]] | capital[1:]
            text_words = np.searchsorted(starts, self.begins[:-1])
            first[text_words[text_words < len(starts)]] = True
            places = np.arange(len(starts))
            plain = places - np.maximum.accumulate(np.where(first, places, 0)) >= PLAIN_WORDS
            first |= plain & (words % np.uint64(4) == 0)
        at = np.flatnonzero(first)
        after = np.append(at[1:], len(starts)) if len(at) else at
        self.sizes = after - at
        self.starts, self.ends = starts[at], ends[after - 1] if len(at) else at
        self.firsts = np.searchsorted(self.starts, self.begins)  # each text's first unit
        own = hash_spans(words, at, after)
        neighbour = np.arange(len(at)) - 1
        leading = self.firsts[:-1][np.diff(self.firsts) > 1]
        neighbour[leading] = leading + 1
        alone = self.firsts[:-1][np.diff(self.firsts) == 1]
        neighbour[alone] = alone
        joined = mix(own * np.uint64(3) + own[neighbour]) if len(at) else own
        self.digests = np.where(self.sizes < MIN_UNIT_WORDS, joined, own).view(np.int64)


def repeated_units(documents: DataFrame) -> DataFrame:
    """``doc_id, unit, digest`` of every unit that an earlier document, or place in it, has too.

    Each task keeps only the first of equal units for the global comparison, so a unit that
    a third of all documents hold makes one row per slice of text there.
    """

    def hash_units(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0).fill_null(np.iinfo(np.int64).min).to_numpy()
            for row, texts in slices(batch.column(1), 4 << 20):
                units = Units(texts)
                counts = np.diff(units.firsts)
                doc = np.repeat(ids[row : row + len(texts)], counts)
                number = np.arange(len(units.sizes)) - np.repeat(units.firsts[:-1], counts)
                digest = units.digests
                order = np.lexsort((number, doc, digest))
                doc, number, digest = doc[order], number[order], digest[order]
                new = np.ones(len(digest), bool)
                new[1:] = digest[1:] != digest[:-1]
                leader = np.maximum.accumulate(np.where(new, np.arange(len(new)), 0))
                known = (doc != doc[leader]) | (number != number[leader])
                held = new | known
                yield pa.RecordBatch.from_arrays([pa.array(doc[held]), pa.array(number[held]), pa.array(digest[held]), pa.array(known[held])], ["doc_id", "unit", "digest", "known"])

    hashed = documents.select("doc_id", "text").mapInArrow(hash_units, "doc_id bigint, unit bigint, digest bigint, known boolean")
    # units already known as repeats need no comparison, and are spread by a hash of their place
    spread = F.when(F.col("known"), F.xxhash64("doc_id", "unit")).otherwise(0)
    order = F.rank().over(Window.partitionBy("digest", spread).orderBy("doc_id", "unit"))
    return hashed.withColumn("order", order).where("known or order > 1").select("doc_id", "unit", "digest")


def passages(units: Units, text: int, repeated: np.ndarray, digests: np.ndarray, min_words: int) -> list[tuple[int, int]]:
    """Byte spans of one text to remove, given the numbers and digests of its repeated units.

    A passage is a run of repeated units with ``min_words`` words or more.
    """
    span = slice(units.firsts[text], units.firsts[text + 1])
    sizes, starts = units.sizes[span], units.starts[span]
    inside = repeated < len(sizes)
    repeated, digests = repeated[inside], digests[inside]
    repeated = repeated[units.digests[span][repeated] == digests]
    if not len(repeated):
        return []
    ends = np.append(starts, units.begins[text + 1])
    repeated = np.unique(repeated)
    found = []
    for run in np.split(repeated, np.flatnonzero(np.diff(repeated) > 1) + 1):
        first, last = run[0], run[-1] + 1
        if sizes[first:last].sum() >= min_words:
            found.append((int(ends[first]), int(ends[last])))
    return found


def deduplicate(documents: DataFrame, min_words: int = MIN_PASSAGE_WORDS) -> DataFrame:
    """Cut repeated passages of ``min_words`` words or more out of ``documents`` (doc_id, text, others).

    The occurrence in the document with the smallest ``doc_id`` stays, the first within a
    document. ``text`` is replaced by what is left of it, and ``removed`` lists the spans taken
    out, as character offsets in the original text. Units are compared without regard to the
    case of A-Z or to white space. No row is dropped: a text that is repeated whole becomes
    empty, and null texts stay null. Rows with one id and equal texts count as one document. Of
    documents without an id nothing is cut, and they come first in the order. A column ``removed``
    is replaced.
    """
    documents = documents.drop("removed")
    units = repeated_units(documents).where(F.col("doc_id") != np.iinfo(np.int64).min)
    repeats = units.groupBy(F.col("doc_id").alias("__repeat_doc")).agg(
        F.collect_list("unit").alias("__repeat_units"), F.collect_list("digest").alias("__repeat_digests")
    )
    joined = documents.join(repeats.hint("shuffle_hash"), documents.doc_id == repeats.__repeat_doc, "left").drop("__repeat_doc")
    spans = "array<struct<start:bigint,end:bigint>>"
    schema = documents.select("*", F.array().cast(spans).alias("removed")).schema
    column = documents.columns.index("text")
    span_type = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, texts in slices(batch.column(column)):
                part = batch.slice(row, len(texts))
                numbers, digests = part.column(batch.num_columns - 2), part.column(batch.num_columns - 1)
                out, removed = texts.to_pylist(), [[] for _ in range(len(texts))]
                units = Units(texts)
                for text in np.flatnonzero(numbers.is_valid().to_numpy(zero_copy_only=False)):
                    cuts = passages(units, text, numbers[text].values.to_numpy(), digests[text].values.to_numpy(), min_words)
                    if cuts:
                        begin, end = int(units.begins[text]), int(units.begins[text + 1])
                        edges = [begin, *(x for one in cuts for x in one), end]
                        pieces = [units.data[a:b].tobytes().decode() for a, b in zip(edges, edges[1:], strict=False)]
                        at = np.cumsum([0, *map(len, pieces)]).tolist()
                        out[text] = "".join(pieces[::2])
                        removed[text] = [{"start": at[k], "end": at[k + 1]} for k in range(1, len(pieces), 2)]
                columns = list(part.columns[:-2])
                columns[column] = pa.array(out, pa.string())
                yield pa.RecordBatch.from_arrays([*columns, pa.array(removed, span_type)], schema.names)

    return joined.mapInArrow(cut, schema)


def deduplicated_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """All documents without the passages that earlier ones have."""
    return deduplicate(read_landing(spark, source_dir, "documents"))
