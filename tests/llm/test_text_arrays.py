"""Vectorised text work against plain Python. All texts are made up for the tests."""

import re

import numpy as np
import pyarrow as pa
import pytest

from pitwall.llm.text_arrays import hash_shingles, hash_words, load_tokenizer, slices, token_ids, tokenizer_path

TEXTS = [
    "", None, " ", "one", "two words", "a b c d e", "a b c d e f", "A b c d e f", "don't  stop\n\n\nnow", "x\r\n",
    "<|endoftext|> stays text", "wide   space", "İstanbul ́e ß", "\ttab", "word " * 3000,
]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_token_ids_equal_those_of_whole_texts(name):
    path = tokenizer_path(None, name)
    ids, begins = token_ids(pa.array(TEXTS), path, 7)
    for row, text in enumerate(TEXTS):
        assert ids[begins[row] : begins[row + 1]].tolist() == load_tokenizer(path).encode(text or "", add_special_tokens=False).ids + [7]


def test_words_and_shingles():
    words, begins = hash_words(pa.array(TEXTS), lower=True)
    split = [re.findall(r"[^\x20\x09-\x0D]+", text or "") for text in TEXTS]
    assert np.diff(begins).tolist() == [len(w) for w in split]
    known = {}
    for value, word in zip(words.tolist(), (re.sub("[A-Z]", lambda m: m[0].lower(), w) for ws in split for w in ws), strict=True):
        assert known.setdefault(word, value) == value
    assert len(set(known.values())) == len(known)
    grams, at = hash_shingles(words, begins, 5)
    assert np.diff(at).tolist() == [max(len(w) - 4, min(len(w), 1)) for w in split]
    assert grams[at[6]] == grams[at[5]] == grams[at[7]]
    assert len({grams[at[k]] for k in (3, 4, 5)}) == 3


def test_slices_cover_all_rows_in_order():
    column = pa.array(TEXTS)
    parts = list(slices(column, 20))
    assert [x for _, part in parts for x in part.to_pylist()] == TEXTS
    assert [first for first, _ in parts] == np.cumsum([0] + [len(p) for _, p in parts[:-1]]).tolist()
