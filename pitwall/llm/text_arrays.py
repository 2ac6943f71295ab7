"""Whole-column text work on Arrow arrays: splitting, hashing and tokenizing without a Python step per word.

Every function takes an Arrow string column (nulls count as empty texts) and works on its
byte buffer with numpy. Columns are cut into slices of a megabyte first, so memory
does not depend on how many rows a batch holds.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 20
SPACES = np.zeros(256, np.uint8)
SPACES[[9, 10, 11, 12, 13, 32]] = 1

LETTERS = np.array([chr(c).isalpha() and c < 128 for c in range(256)])
MARKS = np.array([32 < c < 127 and not chr(c).isalnum() and chr(c) != "'" for c in range(256)])

# White space outside ASCII: texts that hold any are tokenized in one piece.
WIDE_SPACE = "[\u0085\u00a0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]"


def slices(texts: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[tuple[int, pa.Array]]:
    """(first row, slice) pairs of about ``max_bytes`` of text; one longer text is a slice of its own."""
    ends = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False), dtype=np.int64)
    first = 0
    while first < len(texts):
        before = ends[first - 1] if first else 0
        last = max(first + 1, int(np.searchsorted(ends, before + max_bytes, side="right")))
        yield first, texts.slice(first, last - first)
        first = last


def buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The column's bytes, and where each text begins in them (one more entry for the end)."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = texts.buffers()
    begins = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    content = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return content[begins[0] : begins[-1]], begins - begins[0]


def mix(values: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    values = values ^ (values >> np.uint64(33))
    values = values * np.uint64(0xFF51AFD7ED558CCD)
    values ^= values >> np.uint64(33)
    values *= np.uint64(0xC4CEB9FE1A85EC53)
    return values ^ (values >> np.uint64(33))


_BASE = 0x9E3779B97F4A7C17
BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))
LOWER_VALUES = BYTE_VALUES.copy()
LOWER_VALUES[65:91] = BYTE_VALUES[97:123]


_LOW = 1 << 12


def _powers(base: int, count: int) -> tuple[np.ndarray, np.ndarray]:
    """Tables whose products ``high[k >> 12] * low[k & 4095]`` are ``base ** k`` for k under ``count``."""
    low = np.full(_LOW, base, np.uint64)
    high = np.full(count // _LOW + 1, pow(base, _LOW, 1 << 64), np.uint64)
    low[0] = high[0] = 1
    return np.multiply.accumulate(low), np.multiply.accumulate(high)


def hash_spans(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hashes of the spans [start, end) of 64-bit ``values``, equal for equal spans wherever they lie."""
    low, high = _powers(_BASE, len(values))
    sums = np.zeros(len(values) + 1, np.uint64)
    np.multiply(values, np.outer(high, low).ravel()[: len(values)], out=sums[1:])
    np.cumsum(sums, out=sums)
    low, high = _powers(pow(_BASE, -1, 1 << 64), len(values))
    back = high[starts >> 12] * low[starts & (_LOW - 1)]
    return mix((sums[ends] - sums[starts]) * back + (ends - starts).astype(np.uint64))


def find_runs(data: np.ndarray, begins: np.ndarray, kinds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the runs of bytes of one kind; kind 0 separates and is left out."""
    if not len(data):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    kind = kinds[data]
    change = np.ones(len(data) + 1, bool)
    np.not_equal(kind[1:], kind[:-1], out=change[1:-1])
    change[begins] = True
    edges = np.flatnonzero(change)
    held = kind[edges[:-1]] > 0
    return edges[:-1][held], edges[1:][held]


def hash_runs(texts: pa.Array, kinds: np.ndarray, lower: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """64-bit hashes of each text's runs of bytes of one kind.

    ``kinds`` gives each byte value a kind. With ``lower`` the letters A-Z count as a-z. Returns
    the hashes in text order, and where each text's hashes begin (one more entry for the end).
    """
    hashes, counts = [np.zeros(0, np.uint64)], [np.zeros(1, np.int64)]
    for _, part in slices(texts):
        data, begins = buffers(part)
        starts, ends = find_runs(data, begins, kinds)
        hashes.append(hash_spans((LOWER_VALUES if lower else BYTE_VALUES)[data], starts, ends))
        counts.append(np.diff(np.searchsorted(starts, begins)))
    return np.concatenate(hashes), np.cumsum(np.concatenate(counts))


WORDS = (1 - SPACES).astype(np.uint8)


def hash_words(texts: pa.Array, lower: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the words between ASCII white space; see :func:`hash_runs`."""
    return hash_runs(texts, WORDS, lower)


def hash_shingles(words: np.ndarray, begins: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each text's windows of ``width`` words, repeats included.

    A text with fewer words, but at least one, has its whole word sequence as its only window.
    """
    counts = np.diff(begins)
    sums = np.zeros(max(0, len(words) - width + 1), np.uint64)
    for k in range(width):
        sums += words[k : k + len(sums)] * np.uint64(pow(_BASE, k + 1, 1 << 64))
    full = np.zeros(len(words), np.uint64)
    full[: len(sums)] = mix(sums)
    sizes = np.where(counts >= width, counts - width + 1, np.minimum(counts, 1))
    out = np.zeros(len(counts) + 1, np.int64)
    np.cumsum(sizes, out=out[1:])
    few = np.flatnonzero((counts > 0) & (counts < width))
    short = counts[few].astype(np.uint64)
    for k in range(width - 1):
        word = words[np.minimum(begins[few] + k, len(words) - 1)] if len(words) else short
        short = np.where(k < counts[few], mix(short * np.uint64(_BASE) + word), short)
    full[begins[few]] = short
    where = np.arange(out[-1]) + np.repeat(begins[:-1] - out[:-1], sizes)
    return full[where], out


@lru_cache(maxsize=4)
def load_tokenizer(path: str):
    """A tokenizer of the ``tokenizers`` library; special-token strings in a text are ordinary text."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # each Spark task has one core
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True
    return tokenizer


def tokenizer_path(path: str | None, name: str) -> str:
    """``path``, or the file ``name`` in the folder that TOKENIZER_DIR names."""
    return path or os.path.join(os.environ["TOKENIZER_DIR"], name)


class PieceIds:
    """Token ids of text pieces seen before, kept for the life of a Python worker.

    Pieces are known by 64-bit hashes. When ``capacity`` pieces are held, later new ones are
    encoded each time they come up, so memory stays bounded and the ids do not change.
    """

    def __init__(self, path: str, capacity: int = 1_500_000):
        self.tokenizer, self.capacity = load_tokenizer(path), capacity
        self.keys = np.zeros(0, np.uint64)
        self.firsts, self.sizes = np.zeros(0, np.int64), np.zeros(0, np.int32)
        self.flat = np.zeros(0, np.uint32)

    def look_up(self, keys: np.ndarray, strings) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """For distinct ``keys``: first positions and sizes in the third array, which holds the ids.

        ``strings(rows)`` gives the texts of those rows as an Arrow array.
        """
        at = np.minimum(np.searchsorted(self.keys, keys), max(0, len(self.keys) - 1))
        known = self.keys[at] == keys if len(self.keys) else np.zeros(len(keys), bool)
        new = np.flatnonzero(~known)
        encoded = [e.ids for e in self.tokenizer.encode_batch_fast(strings(new).to_pylist(), add_special_tokens=False)]
        sizes = np.fromiter(map(len, encoded), np.int32, len(encoded))
        ids = np.fromiter((i for one in encoded for i in one), np.uint32, int(sizes.sum()))
        new_firsts = np.cumsum(sizes, dtype=np.int64) - sizes + len(self.flat)
        flat = np.concatenate([self.flat, ids])
        firsts, lengths = np.zeros(len(keys), np.int64), np.zeros(len(keys), np.int64)
        firsts[known], lengths[known] = self.firsts[at[known]], self.sizes[at[known]]
        firsts[new], lengths[new] = new_firsts, sizes
        if len(self.keys) + len(new) <= self.capacity:
            order = np.argsort(keys[new])
            where = np.searchsorted(self.keys, keys[new][order])
            self.keys = np.insert(self.keys, where, keys[new][order])
            self.firsts = np.insert(self.firsts, where, new_firsts[order])
            self.sizes = np.insert(self.sizes, where, sizes[order])
            self.flat = flat
        return firsts, lengths, flat


piece_ids = lru_cache(maxsize=2)(PieceIds)


def token_ids(texts: pa.Array, path: str, end_id: int) -> tuple[np.ndarray, np.ndarray]:
    """Token ids of every text, each followed by ``end_id``, and where each text's ids begin.

    No token spans the start of a run of white space, or the end of a word that a punctuation
    mark follows, so texts are cut there and each distinct piece is encoded once. The ids equal those of encoding whole texts.
    """
    data, begins = buffers(texts)
    rows = len(begins) - 1
    space = SPACES[data].astype(bool)
    cut = np.zeros(len(data) + 1, bool)
    cut[1:-1] = space[1:] & ~space[:-1] | LETTERS[data[:-1]] & MARKS[data[1:]]
    for row in np.flatnonzero(pc.fill_null(pc.match_substring_regex(texts, WIDE_SPACE), False).to_numpy(zero_copy_only=False)):
        cut[begins[row] : begins[row + 1]] = False
    cut[begins] = True
    edges = np.flatnonzero(cut)
    starts = edges[:-1]

    hashes = hash_spans(BYTE_VALUES[data], starts, edges[1:])
    which, keys = pd.factorize(hashes)
    sample = np.zeros(len(keys), np.int64)
    sample[which[::-1]] = np.arange(len(which))[::-1]
    pieces = pa.LargeStringArray.from_buffers(len(starts), pa.py_buffer(edges.astype(np.int64)), pa.py_buffer(np.ascontiguousarray(data)))
    firsts, sizes, flat = piece_ids(path).look_up(keys, lambda some: pieces.take(pa.array(sample[some])))

    lengths = sizes[which]
    before = np.concatenate([[0], np.cumsum(lengths)])
    out_begins = before[np.searchsorted(starts, begins)] + np.arange(rows + 1)
    owner = np.searchsorted(begins, starts, side="right") - 1
    ids = np.full(int(before[-1]) + rows, end_id, np.uint32)
    step = np.arange(int(before[-1]))
    ids[step + np.repeat(owner, lengths)] = flat[step + np.repeat(firsts[which] - before[:-1], lengths)]
    return ids, out_begins
