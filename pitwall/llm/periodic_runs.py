"""Find stretches of words that repeat with a period, such as a phrase said over and over."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitwall.llm.text_arrays import BYTE_VALUES, WORDS, buffers, find_runs, hash_spans, mix, slices

MIN_REPEATS = 4  # a run holds its period so many times at least; the scales below rely on it
MIN_WORDS = 6
SMALL = 8  # shorter periods are found by comparing each word with the one so many places on
_ODD = np.uint64(0x9E3779B97F4A7C15)

RUNS = "array<struct<start:bigint,length:bigint,period:bigint>>"


def stretches(same: np.ndarray, shortest: int) -> tuple[np.ndarray, np.ndarray]:
    """Starts and lengths of the stretches of at least ``shortest`` true values."""
    edges = np.flatnonzero(np.diff(np.concatenate([[0], same.view(np.int8), [0]])))
    starts, lengths = edges[::2], edges[1::2] - edges[::2]
    long_enough = lengths >= shortest
    return starts[long_enough], lengths[long_enough]


def window_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """The least of every ``width`` values in a row; ``width`` is a power of two."""
    step = 1
    while step < width:
        values = np.minimum(values[:-step], values[step:])
        step *= 2
    return values


def synchronising_positions(names: np.ndarray, scale: int, periodic: np.ndarray) -> np.ndarray:
    """Positions picked by the hashes of the windows of ``scale`` words near them.

    ``names`` holds a hash for each window's first word. A position is picked if, of the windows
    that begin at it and at the next ``scale`` places, the first or the last has the least hash.
    That depends on the ``2 * scale`` words from it only, so equal contexts are picked alike.
    Windows in ``periodic`` regions take no part, which keeps such regions from being picked whole.
    """
    if len(names) <= scale:
        return np.zeros(0, np.int64)
    order = np.where(periodic[: len(names)], np.uint64(2**64 - 1), mix(names ^ np.uint64(scale)))
    first, last = order[:-scale], order[scale:]
    least = np.minimum(window_minimum(order, scale)[: len(first)], last)
    return np.flatnonzero(((first == least) | (last == least)) & (least < np.uint64(2**64 - 1)))


def common_length(sums: np.ndarray, powers: np.ndarray, at: np.ndarray, period: np.ndarray, backwards: bool) -> np.ndarray:
    """How many words from ``at`` on, or before it, equal those ``period`` places on, by bisection.

    ``sums`` and ``powers`` are of the words' polynomial hash.
    """
    low = np.zeros(len(at), np.int64)
    high = at.copy() if backwards else len(sums) - 1 - at - period
    while (low < high).any():
        middle = (low + high + 1) // 2
        begin, end = (at - middle, at) if backwards else (at, at + middle)
        equal = (sums[end] - sums[begin]) * powers[period] == sums[end + period] - sums[begin + period]
        low, high = np.where(equal, middle, low), np.where(equal, high, middle - 1)
    return low


def periodic_regions(words: np.ndarray) -> np.ndarray:
    """Rows (start, length, period) of all maximal stretches that hold their least period four times or more.

    ``words`` are 64-bit values. Periods under ``SMALL`` come from direct comparison. For those
    from ``scale`` to twice that, with ``scale`` a power of two, a stretch has a picked position in
    its first ``scale`` places, and the next place with the same context lies one period on. Both
    together propose the period, and the stretch is then followed to its ends.
    """
    found = [np.zeros((0, 3), np.int64)]
    for period in range(1, min(SMALL, len(words))):
        starts, lengths = stretches(words[:-period] == words[period:], (MIN_REPEATS - 1) * period)
        found.append(np.stack([starts, lengths + period, np.full(len(starts), period)], axis=1))
    powers = np.full(len(words) + 1, _ODD)
    powers[0] = 1
    powers = np.multiply.accumulate(powers)
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(words * powers[:-1], dtype=np.uint64)])
    names, scale = words, 1
    while MIN_REPEATS * scale <= len(words):
        contexts = mix(names[:-scale] * _ODD + names[scale:])  # of twice as many words
        if scale >= SMALL:
            inside = np.zeros(len(words) + 1, np.int64)
            for start, length, _ in (part[(part[:, 2] * MIN_REPEATS <= scale) & (part[:, 1] >= scale)].T for part in found):
                np.add.at(inside, start, 1)
                np.add.at(inside, start + length - scale + 1, -1)
            at = synchronising_positions(names, scale, np.cumsum(inside) > 0)
            at = at[np.argsort(contexts[at], kind="stable")]
            period = np.diff(at)
            pairs = (contexts[at[1:]] == contexts[at[:-1]]) & (period >= scale) & (period < 2 * scale)
            at, period = at[:-1][pairs], period[pairs]
            start = at - common_length(sums, powers, at, period, backwards=True)
            length = at + common_length(sums, powers, at, period, backwards=False) + period - start
            rows = np.stack([start, length, period], axis=1)[length >= MIN_REPEATS * period]
            found.append(np.unique(rows, axis=0))
        names, scale = contexts, 2 * scale
    rows = np.concatenate(found)
    rows = rows[np.lexsort((rows[:, 2], rows[:, 1], rows[:, 0]))]
    again = np.zeros(len(rows), bool)  # the same stretch under a multiple of its period
    again[1:] = (rows[1:, :2] == rows[:-1, :2]).all(axis=1)
    return rows[~again]


def collapse(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, owner: np.ndarray, kept: np.ndarray, rows: int) -> pa.Array:
    """The ``kept`` words of each of ``rows`` texts, joined by one space."""
    starts, ends, owner = starts[kept], ends[kept], owner[kept]
    follows = np.append(owner[1:] == owner[:-1], False) if len(owner) else owner.astype(bool)
    edges = np.zeros(len(data) + 2, np.int8)
    np.add.at(edges, starts, 1)
    np.add.at(edges, ends + follows, -1)
    held = np.cumsum(edges[:-1], dtype=np.int8)[: len(data)].astype(bool)
    out = data.copy()
    out[ends[follows]] = 32
    sizes = np.bincount(owner, weights=ends - starts + follows, minlength=rows).astype(np.int64)
    offsets = np.concatenate([[0], np.cumsum(sizes)])
    return pa.LargeStringArray.from_buffers(rows, pa.py_buffer(offsets), pa.py_buffer(out[held])).cast(pa.string())


def text_runs(texts: pa.Array, min_words: int = MIN_WORDS) -> tuple[pa.Array, pa.Array]:
    """``runs`` and ``collapsed`` of :func:`find_periodic_runs` for a column of texts."""
    data, begins = buffers(texts)
    starts, ends = find_runs(data, begins, WORDS)
    firsts = np.searchsorted(starts, begins)  # each text's first word
    owner = np.repeat(np.arange(len(texts)), np.diff(firsts))
    values = hash_spans(BYTE_VALUES[data], starts, ends)
    # a value of its own after each text keeps texts apart
    apart = mix(np.arange(1, len(texts) + 1, dtype=np.uint64) * _ODD)
    found = periodic_regions(np.insert(values, firsts[1:], apart))
    found = found[found[:, 1] >= min_words]
    text = np.searchsorted(firsts[1:] + np.arange(1, len(texts) + 1), found[:, 0], side="right")
    order = np.lexsort((found[:, 2], found[:, 0]))
    (start, length, period), text = found[order].T, text[order]
    start = start - text
    edges = np.zeros(len(values) + 1, np.int64)
    np.add.at(edges, start + period, 1)
    np.add.at(edges, start + length, -1)
    collapsed = collapse(data, starts, ends, owner, np.cumsum(edges)[:-1] == 0, len(texts))
    fields = [pa.array(x) for x in (start - firsts[text], length, period)]
    rows = pa.StructArray.from_arrays(fields, ["start", "length", "period"])
    offsets = np.searchsorted(text, np.arange(len(texts) + 1)).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), rows), collapsed


def find_periodic_runs(documents: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """Add ``runs`` and ``collapsed`` to ``documents`` (text and any others).

    A run is a stretch of words that holds its least period four times or more, has at least
    ``min_words`` words, and goes on in neither direction. ``runs`` lists start (word number from
    0), length and period, by start and then period. ``collapsed`` is the text with one period
    of each run left and its words joined by one space. Words lie between ASCII white space and
    are equal byte for byte. Null and empty texts have no runs and collapse to an empty text.
    Columns of the table called ``runs`` or ``collapsed`` are replaced. Each text is searched in
    one task, in memory proportional to the text, and nothing is shuffled.
    """
    documents = documents.drop("runs", "collapsed")
    schema = documents.select("*", F.array().cast(RUNS).alias("runs"), F.lit("").alias("collapsed")).schema
    column = documents.columns.index("text")

    def add_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, texts in slices(batch.column(column)):
                yield pa.RecordBatch.from_arrays([*batch.slice(row, len(texts)).columns, *text_runs(texts)], schema.names)

    return documents.mapInArrow(add_runs, schema)
