"""Quality rules for documents: repetition counts, and how far a text's make-up is from its language's."""

from __future__ import annotations

from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.llm.staging import stage
from pitwall.sources.landing import read_landing

WINDOW = 5
MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20

# The two tests apply to texts of at least so many characters and words.
MIN_CLASS_CHARS = 200
MIN_COMMON_WORDS = 60
MAX_CLASS_DISTANCE = 0.18
MAX_WORD_DISTANCE = 0.4

SPACES = " \t\n\x0b\f\r"
SPACE_RUN = "[ \\t-\\r]+"
SYMBOL = "[#*$%&|<>]"

# Character classes, each counted in what the ones before it leave over; the rest is the last class.
CLASSES = ["[a-z]+", "[ \\t-\\r]+", "[^\\x00-\\x7F]+", "[A-Z]+", "[0-9]+", "[.,;:'\"?()-]+"]

# Very common words of English, German, French and Spanish.
COMMON_WORDS = [
    "the", "of", "and", "to", "in", "that", "is", "for",
    "der", "die", "und", "das", "den", "zu", "nicht", "mit",
    "le", "la", "les", "et", "des", "une", "que", "dans",
    "el", "los", "las", "por", "con", "una", "se", "y",
]


def repeated_words(grams: Column) -> Column:
    """Words covered by windows whose hash occurs twice or more in ``grams`` (one hash per window)."""
    placed = F.array_sort(F.transform(grams, lambda gram, at: F.struct(gram.alias("gram"), at.alias("at"))))
    neighbours = F.zip_with(
        F.slice(placed, 1, F.size(placed) - 1),
        F.slice(placed, 2, F.size(placed) - 1),
        lambda a, b: F.when(a.gram == b.gram, F.array(a["at"], b["at"])).otherwise(F.array().cast("array<int>")),
    )
    starts = F.array_sort(F.array_distinct(F.flatten(neighbours)))
    first = F.struct(F.lit(0).alias("covered"), F.lit(-WINDOW).alias("last"))
    step = lambda so_far, at: F.struct((so_far.covered + F.least(F.lit(WINDOW), at - so_far["last"])).alias("covered"), at.alias("last"))
    covered = F.aggregate(starts, first, step, lambda done: done.covered)
    return F.when(F.size(F.array_distinct(grams)) == F.size(grams), 0).otherwise(covered)


def distance(counts: Column, reference: Column) -> Column:
    """Jensen-Shannon distance, from 0 to 1, of two count arrays of one length; null if one is all 0."""

    def shares(array: Column) -> Column:
        total = F.aggregate(array, F.lit(0.0), lambda a, b: a + b)
        return F.transform(array, lambda n: F.try_divide(n.cast("double"), total))

    def term(p: Column, q: Column) -> Column:
        part = lambda x: F.when(x > 0, x * F.log2(2 * x / (p + q))).otherwise(0.0)
        return F.when(p.isNotNull() & q.isNotNull(), part(p) + part(q))

    terms = F.zip_with(shares(counts), shares(reference), term)
    return F.sqrt(F.greatest(F.lit(0.0), F.aggregate(terms, F.lit(0.0), lambda a, b: a + b) / 2))


def measure(documents: DataFrame) -> DataFrame:
    """Counts of each text of ``documents`` (doc_id, lang, text); a null text has no words."""
    text, trimmed = F.coalesce("text", F.lit("")), F.btrim("text", F.lit(SPACES))
    words = F.when(trimmed != "", F.split(trimmed, SPACE_RUN)).otherwise(F.array().cast("array<string>"))
    split = documents.select("doc_id", "lang", text.alias("text"), words.alias("words"))
    grams = F.transform(
        F.sequence(F.lit(1), F.size("words") - (WINDOW - 1)), lambda at: F.xxhash64(F.slice("words", at, F.lit(WINDOW)))
    )
    grams = F.when(F.size("words") >= WINDOW, grams).otherwise(F.array().cast("array<bigint>"))
    lines = F.filter(F.split("text", "\n"), lambda line: F.btrim(line, F.lit(SPACES)) != "")
    left = reduce(lambda texts, kind: [*texts, F.regexp_replace(texts[-1], kind, "")], CLASSES, [F.col("text")])
    sizes = [F.char_length(t).cast("bigint") for t in left]
    common = F.regexp_extract_all(F.lower("text"), F.lit(rf"(?<!\p{{L}})({'|'.join(COMMON_WORDS)})(?!\p{{L}})"), F.lit(1))
    parts = split.select(
        "doc_id", "lang", F.size("words").cast("bigint").alias("n_words"),
        F.char_length(F.array_join("words", "")).cast("bigint").alias("word_chars"),
        F.regexp_count("text", F.lit(SYMBOL)).cast("bigint").alias("n_symbols"),
        grams.alias("grams"), lines.alias("lines"), common.alias("common"),
        F.array(*[a - b for a, b in zip(sizes, sizes[1:], strict=False)], sizes[-1]).alias("class_counts"),
    )
    found = [(F.size("common") - F.size(F.array_remove("common", word))).cast("bigint") for word in COMMON_WORDS]
    return parts.select(
        "doc_id", "lang", "n_words", "word_chars", "n_symbols",
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("bigint").alias("n_dup_lines"),
        repeated_words(F.col("grams")).cast("bigint").alias("n_repeat_words"),
        "class_counts", F.array(*found, F.col("n_words") - F.size("common")).alias("word_counts"),
    )


def references(measured: DataFrame) -> DataFrame:
    """Summed counts of each language's documents: lang and two arrays."""
    sums = lambda name, size: F.array(*[F.sum(F.col(name)[k]) for k in range(size)])
    return measured.groupBy(F.col("lang").alias("reference_lang")).agg(
        sums("class_counts", len(CLASSES) + 1).alias("class_reference"),
        sums("word_counts", len(COMMON_WORDS) + 1).alias("word_reference"),
    )


def compare(measured: DataFrame, own: DataFrame) -> DataFrame:
    """Add each document's two distances from its language, and whether one is too large for its length."""
    compared = measured.join(own, measured.lang.eqNullSafe(own.reference_lang), "left").select(
        measured["*"],
        distance(F.col("class_counts"), F.col("class_reference")).alias("class_distance"),
        distance(F.col("word_counts"), F.col("word_reference")).alias("word_distance"),
    )
    chars = reduce(add, [F.col("class_counts")[k] for k in range(len(CLASSES) + 1)])
    strange = ((chars >= MIN_CLASS_CHARS) & (F.col("class_distance") > MAX_CLASS_DISTANCE)) | (
        (F.col("n_words") >= MIN_COMMON_WORDS) & (F.col("word_distance") > MAX_WORD_DISTANCE)
    )
    return compared.withColumn("strange", F.coalesce(strange, F.lit(False)))


def judge(documents: DataFrame) -> DataFrame:
    """Apply the rules to every row of ``documents`` (doc_id, lang, text).

    A text fails the base rules with under 10 words, or with over a fifth of its words in
    repeated five-word windows. A longer text also fails if its shares of character classes,
    or of common words, are far from those of its language. These come from the documents that
    pass the base rules, once with all of them and once without those found strange. Texts
    under the minimum lengths, and languages without a reference, skip these tests. Null texts are
    empty, and other columns are ignored.
    """
    measured = measure(documents).withColumn(
        "base_failed",
        (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words")),
    )
    measured = stage(measured, "quality-counts")
    passing = measured.where("not base_failed")
    usual = compare(passing, references(passing)).where("not strange")
    judged = compare(measured, references(usual))
    return judged.withColumn("kept", ~F.col("base_failed") & ~F.col("strange"))


def judged_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """All documents with their counts, distances and the verdict."""
    documents = read_landing(spark, source_dir, "documents").select(F.col("doc_id").cast("bigint"), "lang", "text")
    return judge(documents).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        "base_failed", "kept", "class_distance", "word_distance",
    )
