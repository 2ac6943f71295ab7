"""Group the spellings of a word: find words one letter apart by sorting their rotations."""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pitwall.llm.staging import stage
from pitwall.llm.text_arrays import slices

LETTERS = re.compile("[A-Za-zÀ-ÿ]+")
MIN_LENGTH = 6
MIN_COUNT = 5
RATIO = 5  # a form is this many times as frequent as its variant
HELD_WORDS = 200_000  # distinct words that a task counts before it passes them on
END = "$"  # marks a word's end; no letter


def lower_ascii(text: str) -> str:
    """``text`` with the letters A-Z in lower case and all others as they are."""
    return text.encode().lower().decode()


def count_words(documents: DataFrame, min_length: int = MIN_LENGTH, min_count: int = MIN_COUNT) -> DataFrame:
    """``word, n``: how often each run of letters occurs in ``documents`` (text), A-Z in lower case.

    Shorter and rarer words are left out. Tasks count what they read first, so a word that
    makes up a third of all text is a few rows of the shuffle.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: Counter[str] = Counter()
        flush = lambda: pa.RecordBatch.from_arrays([pa.array(list(held), pa.string()), pa.array(list(held.values()), pa.int64())], ["word", "n"])
        for batch in batches:
            for _, texts in slices(batch.column(0)):
                for text in texts.drop_null().to_pylist():
                    held.update(LETTERS.findall(lower_ascii(text)))
                if len(held) > HELD_WORDS:
                    yield flush()
                    held.clear()
        yield flush()

    counts = documents.select("text").mapInArrow(count, "word string, n bigint").where(F.char_length("word") >= min_length)
    return counts.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= min_count)


def rotations(words: DataFrame) -> DataFrame:
    """One row per rotation of each of ``words`` (word, n) with its end marked, and one per rotation without its last letter.

    ``range`` is the rotation. One without its last letter stands for all that could follow:
    words with that range differ in this letter only, and a word whose whole rotation is the
    range lacks it. ``skipped`` tells the two apart. ``first`` is true where the letter before
    the skipped one is another, as taking any letter of "ee" away gives one and the same word.
    """
    size = F.char_length("word")
    at = F.explode(F.sequence(F.lit(0), size)).alias("at")
    cut = words.select("word", "n", at)
    head, letter = F.substring("word", F.lit(1), F.col("at")), F.substring("word", F.col("at") + 1, F.lit(1))
    before = F.when(F.col("at") > 0, F.substring("word", F.col("at"), F.lit(1))).otherwise("")
    entry = lambda tail, skipped, first: F.struct(F.concat(F.substring("word", tail, F.lit(1 << 30)), F.lit(END), head).alias("range"), F.lit(skipped).alias("skipped"), first.alias("first"))
    whole = entry(F.col("at") + 1, False, F.lit(False))
    skipping = F.when(F.col("at") < F.char_length("word"), entry(F.col("at") + 2, True, letter != before))
    both = cut.select("word", "n", F.explode(F.array_compact(F.array(whole, skipping))).alias("entry"))
    return both.select("word", "n", "entry.*")


def better(word: str = "word", n: str = "n") -> Column:
    """A value that is least for the most frequent word, and of those for the first in code-point order."""
    return F.struct((-F.col(n)).alias("less"), F.col(word).alias("word"))


def near_words(words: DataFrame) -> DataFrame:
    """``word, n_near, best`` for each of ``words`` (word, n; words distinct) with others one letter apart.

    Two words are near if one letter inserted, deleted or replaced makes one the other. ``n_near``
    counts them and ``best`` (less, word) is the most frequent. The rotations are sorted, and each
    range is scanned once: it holds as many words as there are letters at most, and no pairs are
    written, only what each word gains from the range.
    """
    range_ = Window.partitionBy("range")
    sorted_ = range_.orderBy(better())
    longer = F.count_if("skipped").over(range_)
    shorter = F.count_if(~F.col("skipped")).over(range_)
    firsts = F.count_if("first").over(range_)
    gained = F.when(F.col("skipped"), longer - 1 + F.when(F.col("first"), shorter).otherwise(0)).otherwise(firsts)
    leader, second = F.first(better()).over(sorted_), F.lead(better()).over(sorted_)
    best = F.when(leader["word"] == F.col("word"), second).otherwise(leader)
    scanned = rotations(words).select("word", gained.alias("gained"), best.alias("best"))
    return scanned.where("best is not null").groupBy("word").agg(F.sum("gained").alias("n_near"), F.min("best").alias("best"))


def follow(forms: DataFrame, largest: int, ratio: float) -> DataFrame:
    """``word, root`` for ``forms`` (word, form): the last word that following the forms leads to.

    Each step doubles the links followed. A form is ``ratio`` times as frequent as its word, so
    the ``largest`` count bounds the length of a chain.
    """
    links = max(1, math.ceil(math.log(max(largest, 2), ratio)))
    current = forms.select("word", F.col("form").alias("root"))
    for _ in range(math.ceil(math.log2(links)) + 1):
        onwards = current.select(F.col("word").alias("root"), F.col("root").alias("further"))
        current = stage(current.join(onwards, "root", "left").select("word", F.coalesce("further", "root").alias("root")), "spelling-roots")
    return current


def group_spellings(documents: DataFrame, min_length: int = MIN_LENGTH, min_count: int = MIN_COUNT, ratio: int = RATIO) -> DataFrame:
    """The words of ``documents`` (text) with the more frequent spelling that each may be a variant of.

    Returns ``word, form, root, n, n_near, form_n``, one row per word of ``min_length`` letters and
    ``min_count`` occurrences or more. ``form`` is the most frequent word one letter apart (ties:
    the first in code-point order) if it occurs ``ratio`` times as often, else null. ``root`` is
    what following the forms leads to, the word itself without one. Null texts have no words, repeated
    rows count each, other columns are ignored, and an empty table gives no rows.
    """
    words = stage(count_words(documents, min_length, min_count), "words")
    near = near_words(words).select("word", "n_near", F.col("best.word").alias("form"), (-F.col("best.less")).alias("form_n"))
    known = words.join(near, "word", "left")
    frequent = F.col("form_n") >= ratio * F.col("n")
    known = stage(
        known.select(
            "word", F.when(frequent, F.col("form")).alias("form"), "n",
            F.coalesce("n_near", F.lit(0).cast("bigint")).alias("n_near"), F.when(frequent, F.col("form_n")).alias("form_n"),
        ),
        "spellings",
    )
    largest = known.agg(F.max("n")).first()[0] or 1
    roots = follow(known.where("form is not null"), largest, ratio)
    rooted = known.join(roots, "word", "left")
    return rooted.select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
