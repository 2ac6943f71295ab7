"""Near-duplicate documents: an exact similarity join on word shingles with adaptive prefixes."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window

from pitwall.llm.components import connected_components
from pitwall.llm.staging import stage
from pitwall.llm.text_arrays import hash_shingles, hash_words, mix, slices
from pitwall.sources.landing import read_landing

WIDTH = 5
PERCENT = 75  # least Jaccard similarity
COMMON_TOKENS = 1 << 20  # most shingles whose document counts are known to the tasks: 16 MB
COMMON_FROM = 5
MAX_MATCHES = 8
FILTER_BITS = 1 << 23
SLICE = 8 << 20
BLOCK = 1024  # sets compared with as many others in one step


class ShingleSets:
    """The distinct shingles of texts: ``tokens`` of text k lie between ``begins[k]`` and ``begins[k + 1]``."""

    def __init__(self, texts: pa.Array):
        grams, begins = hash_shingles(*hash_words(texts, lower=True), WIDTH)
        row = np.repeat(np.arange(len(texts)), np.diff(begins))
        for begin, end in zip(begins.tolist(), begins[1:].tolist(), strict=False):
            grams[begin:end].sort()
        new = np.ones(len(grams), bool)
        new[1:] = (grams[1:] != grams[:-1]) | (row[1:] != row[:-1])
        self.tokens, self.rows = grams[new], row[new]
        self.begins = np.searchsorted(self.rows, np.arange(len(texts) + 1))
        self.sizes = np.diff(self.begins)
        sums = np.concatenate([[np.uint64(0)], np.cumsum(mix(self.tokens), dtype=np.uint64)])
        self.nodes = mix(sums[self.begins[1:]] - sums[self.begins[:-1]] + self.sizes.astype(np.uint64)).view(np.int64)

    def first_copies(self) -> np.ndarray:
        """Which non-empty texts are the first with their set here."""
        _, first = np.unique(self.nodes, return_index=True)
        is_first = np.zeros(len(self.nodes), bool)
        is_first[first] = True
        return is_first & (self.sizes > 0)


def profile(documents: DataFrame) -> DataFrame:
    """``doc_id, node, n`` per document: its set's digest and size.

    Rows with a null ``node`` hold shingles that several sets of one slice of text share, and how many.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["doc_id", "node", "n", "tokens", "counts"]
        kinds = [pa.int64(), pa.int64(), pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int64())]
        for batch in batches:
            for row, texts in slices(batch.column(1), SLICE):
                sets = ShingleSets(texts)
                tokens, counts = np.unique(sets.tokens[sets.first_copies()[sets.rows]], return_counts=True)
                none = pa.nulls(len(texts), kinds[3])
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(row, len(texts)), pa.array(sets.nodes), pa.array(sets.sizes), none, none], names)
                shared = [[None], [None], [None], [tokens[counts > 1].view(np.int64)], [counts[counts > 1]]]
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(shared, kinds, strict=True)], names)

    return documents.mapInArrow(read, "doc_id bigint, node bigint, n bigint, tokens array<bigint>, counts array<bigint>")


def common_tokens(profiles: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """The shingles found in most sets, ascending, and their estimated counts.

    The list is bounded. It only sets the order in which shingles are compared, and so the cost.
    """
    pairs = profiles.where("node is null").select(F.explode(F.arrays_zip("tokens", "counts")).alias("x"))
    totals = pairs.groupBy(F.col("x.tokens").alias("token")).agg(F.sum("x.counts").alias("n")).where(F.col("n") >= COMMON_FROM)
    most = totals.orderBy(F.desc("n"), "token").limit(COMMON_TOKENS).toArrow()
    tokens = most["token"].to_numpy().view(np.uint64)
    order = np.argsort(tokens)
    return tokens[order], most["n"].to_numpy()[order]


def required(n: np.ndarray) -> np.ndarray:
    """Shingles that a set of ``n`` shares with any similar one at least."""
    return -(-PERCENT * n // 100)


def prefixes(documents: DataFrame, common: tuple[np.ndarray, np.ndarray]) -> DataFrame:
    """``token, node, n, rest``: the rarest shingles of each set; ``rest`` counts those left out.

    A set of n shingles shares ``required(n)`` with any similar one, so with its rarest
    ``n - required(n) + k`` it shares k at least. k is 1 for sets of rare shingles and grows
    with the number of candidates that the prefix is expected to bring up.
    """
    shared = documents.sparkSession.sparkContext.broadcast(common)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, counts = shared.value
        for batch in batches:
            for _, texts in slices(batch.column(1), SLICE):
                sets = ShingleSets(texts)
                held = sets.first_copies()[sets.rows]
                tokens, rows = sets.tokens[held], sets.rows[held]
                cost = np.zeros(len(tokens), np.int64)
                if len(known):
                    at = np.minimum(np.searchsorted(known, tokens), len(known) - 1)
                    cost = np.where(known[at] == tokens, counts[at], 0)
                # places in the order of cost, then token; tokens of one row ascend already
                begins = np.searchsorted(rows, np.arange(len(texts) + 1))
                rare = np.concatenate([[0], np.cumsum(cost == 0)])
                place = rare[:-1] - rare[begins[rows]]
                others = np.flatnonzero(cost)
                others = others[np.lexsort((tokens[others], cost[others], rows[others]))]
                counts_before = np.searchsorted(rows[others], rows[others])
                place[others] = (rare[begins[1:]] - rare[begins[:-1]])[rows[others]] + np.arange(len(others)) - counts_before
                least = sets.sizes - required(sets.sizes) + 1
                expected = np.bincount(rows, np.where(place < least[rows], cost, 0), len(texts))
                matches = np.clip(1 + np.log2(1 + expected / 64).astype(np.int64), 1, np.minimum(MAX_MATCHES, np.maximum(1, required(sets.sizes))))
                length = least + matches - 1
                kept = place < length[rows]
                rows = rows[kept]
                columns = [tokens[kept].view(np.int64), sets.nodes[rows], sets.sizes[rows].astype(np.int32), (sets.sizes - length)[rows].astype(np.int32)]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["token", "node", "n", "rest"])

    return documents.mapInArrow(read, "token bigint, node bigint, n int, rest int")


def enough(matches: Column, n: Column, rest: Column, other_n: Column, other_rest: Column) -> Column:
    """Whether two sets with ``matches`` shingles in common in their prefixes may be similar.

    Every other common shingle is among those that one of the prefixes leaves out.
    """
    overlap = F.ceil((n + other_n) * PERCENT / (100 + PERCENT) - 1e-6)
    return (matches >= 1) & (matches + F.greatest(rest, other_rest) >= overlap)


def similar_size(n: Column, other_n: Column) -> Column:
    return (100 * n >= PERCENT * other_n) & (100 * other_n >= PERCENT * n)


def shingle_sets(documents: DataFrame, profiles: DataFrame, pairs: DataFrame) -> DataFrame:
    """``node, tokens`` of the sets in ``pairs`` (a, b), from one document each.

    Tasks know the documents by a bit array of fixed size. What it lets through in excess is
    dropped by the joins that follow.
    """
    nodes = pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct()
    holders = profiles.where("node is not null").groupBy("node").agg(F.min(F.coalesce("doc_id", F.lit(0))).alias("doc_id"))
    place = F.pmod(F.xxhash64(F.coalesce("doc_id", F.lit(0).cast("bigint"))), F.lit(FILTER_BITS))
    words = holders.join(nodes, "node", "left_semi").select(place.alias("at")).groupBy((F.col("at") / 64).cast("int").alias("word"))
    found = words.agg(F.bit_or(F.expr("shiftleft(1L, cast(at % 64 as int))")).alias("bits")).toArrow()
    bits = np.zeros(FILTER_BITS // 64, np.int64)
    bits[found["word"].to_numpy()] = found["bits"].to_numpy()
    wanted = documents.sparkSession.sparkContext.broadcast(np.unpackbits(bits.view(np.uint8), bitorder="little").astype(bool))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            chosen = batch.filter(pa.array(wanted.value[batch.column(2).to_numpy()]))
            for _, texts in slices(chosen.column(1), SLICE):
                sets = ShingleSets(texts)
                tokens = pa.ListArray.from_arrays(pa.array(sets.begins, pa.int32()), pa.array(sets.tokens.view(np.int64)))
                whole = pa.RecordBatch.from_arrays([pa.array(sets.nodes), tokens], ["node", "tokens"])
                yield whole.filter(pa.array(sets.first_copies()))

    return documents.select("doc_id", "text", place.alias("at")).mapInArrow(read, "node bigint, tokens array<bigint>")


def verify(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """Those ``pairs`` (a, b) whose sets are similar."""
    one = sets.dropDuplicates(["node"])
    left = pairs.join(one.select(F.col("node").alias("a"), F.col("tokens").alias("x")), "a")
    both = left.join(one.select(F.col("node").alias("b"), F.col("tokens").alias("y")), "b")
    common = F.size(F.array_intersect("x", "y"))
    return both.where(100 * common >= PERCENT * (F.size("x") + F.size("y") - common)).select("a", "b")


def with_centres(shared: DataFrame) -> DataFrame:
    """Add ``hub``, the most central set that holds the token, to ``shared`` (token, node, n, rest).

    A set is central if its shingles are found in many others, as those of a text are that the
    rest of its group was made from.
    """
    holders = shared.groupBy("token").agg(F.count("*").alias("holders"))
    weights = shared.join(holders, "token").groupBy("node").agg((F.sum("holders") / F.first("n")).alias("weight"))
    hub = F.max(F.struct("weight", "node", "n", "rest")).alias("hub")
    return shared.join(shared.join(weights, "node").groupBy("token").agg(hub), "token")


def central_pairs(centred: DataFrame) -> DataFrame:
    """Pairs ``a, b`` of sets with their hubs that may be similar: few, however large a group."""
    pairs = centred.where(F.col("node") != F.col("hub.node")).where(similar_size(F.col("n"), F.col("hub.n")))
    counted = pairs.groupBy(F.col("node").alias("a"), F.col("hub.node").alias("b")).agg(
        F.count("*").alias("matches"), F.first("n").alias("n"), F.first("rest").alias("rest"), F.first("hub").alias("hub")
    )
    likely = enough(2 * F.col("matches"), F.col("n"), F.col("rest"), F.col("hub.n"), F.col("hub.rest"))
    return counted.where(likely).select("a", "b")


def open_pairs(centred: DataFrame, groups: DataFrame) -> DataFrame:
    """Pairs ``a, b`` of sets in different ``groups`` (node, component) that may be similar: all of them.

    Shingles with one hub are counted together, as a product of 0/1 matrices, so a task gives
    out only the pairs that can still have enough in common. Hubs with more than ``BLOCK`` sets
    are dealt into blocks, and each pair of blocks is a task's work of its own.
    """
    placed = centred.select("token", "node", "n", "rest", F.col("hub.node").alias("hub")).join(groups, "node", "left")
    placed = placed.withColumn("component", F.coalesce("component", "node"))
    split = placed.groupBy("token").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low < high")
    placed = placed.join(split.select("token"), "token", "left_semi")
    counts = placed.groupBy("hub", "node").agg(F.count("*").alias("here"))
    totals = counts.groupBy("node").agg(F.sum("here").alias("total"))
    blocks = counts.groupBy("hub").agg(F.ceil(F.count("*") / BLOCK).alias("blocks"))
    elsewhere = counts.join(totals, "node").select("hub", "node", (F.col("total") - F.col("here")).alias("elsewhere"))
    dealt = placed.join(elsewhere, ["hub", "node"]).join(blocks, "hub").withColumn("block", F.pmod(F.xxhash64("node"), "blocks"))
    dealt = dealt.withColumn("other", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("blocks") - 1)))
    dealt = dealt.withColumns({"low": F.least("block", "other"), "high": F.greatest("block", "other")})

    def count(group: pa.Table) -> pa.Table:
        columns = {name: group[name].to_numpy() for name in group.column_names}
        nodes, first, node = np.unique(columns["node"], return_index=True, return_inverse=True)
        _, token = np.unique(columns["token"], return_inverse=True)
        n, rest, elsewhere, component, block = (columns[c][first].astype(np.int64) for c in ("n", "rest", "elsewhere", "component", "block"))
        matches = np.zeros((len(nodes), len(nodes)), np.float32)
        for begin in range(0, int(token.max()) + 1, 4096):
            own = (token >= begin) & (token < begin + 4096)
            held = np.zeros((len(nodes), min(4096, int(token.max()) + 1 - begin)), np.float32)
            held[node[own], token[own] - begin] = 1
            matches += held @ held.T
        a, b = np.nonzero(np.triu(matches, 1))
        shared = matches[a, b].astype(np.int64)
        a, b, shared = (x[component[a] != component[b]] for x in (a, b, shared))
        if columns["low"][0] != columns["high"][0]:  # pairs within a block are counted in its own task
            a, b, shared = (x[block[a] != block[b]] for x in (a, b, shared))
        most = shared + np.minimum(elsewhere[a], elsewhere[b]) + np.maximum(rest[a], rest[b])
        held = (most * (100 + PERCENT) >= PERCENT * (n[a] + n[b])) & (100 * np.minimum(n[a], n[b]) >= PERCENT * np.maximum(n[a], n[b]))
        a, b, shared = a[held], b[held], shared[held]
        return pa.table({"a": nodes[a], "b": nodes[b], "matches": shared, "missing": -(-PERCENT * (n[a] + n[b]) // (100 + PERCENT)) - np.maximum(rest[a], rest[b])})

    columns = ["hub", "low", "high", "block", "token", "node", "n", "rest", "elsewhere", "component"]
    parts = dealt.select(*columns).groupBy("hub", "low", "high").applyInArrow(count, "a bigint, b bigint, matches bigint, missing bigint")
    return parts.groupBy("a", "b").agg(F.sum("matches").alias("matches"), F.first("missing").alias("missing")).where("matches >= missing").select("a", "b")


def link_documents(documents: DataFrame) -> DataFrame:
    """Link ``documents`` (doc_id, text) that share three quarters of their five-word shingles.

    Returns per row ``doc_id, n_shingles, component_id``. Documents with equal sets stand as
    one. First, each set is compared with the most central one near it, which joins large groups
    of copies with few comparisons. Then every pair of sets
    that is not yet in one group, and has enough prefix shingles in common, is compared too. So
    groups are exact. Texts without words link with nothing; shorter texts than a shingle are one.
    """
    texts = documents.select(F.col("doc_id").cast("bigint"), "text")
    profiles = stage(profile(texts), "shingle-profiles")
    holders, by_node = Window.partitionBy("token"), Window.partitionBy("token").orderBy("node")
    several = F.min("node").over(holders) < F.max("node").over(holders)
    postings = prefixes(texts, common_tokens(profiles)).withColumns({"several": several, "before": F.lag("node").over(by_node)})
    postings = postings.where("several and (before is null or before <> node)")
    shared = stage(postings.drop("before", "several"), "shared-shingles")
    centred = stage(with_centres(shared), "centred-shingles")

    likely = stage(central_pairs(centred), "likely-pairs")
    links = stage(verify(likely, shingle_sets(texts, profiles, likely)), "links")

    missing = stage(open_pairs(centred, connected_components(links)), "open-pairs")
    links = links.union(stage(verify(missing, shingle_sets(texts, profiles, missing)), "links"))

    groups = connected_components(links).withColumnRenamed("component", "root")
    sets = profiles.where("node is not null").groupBy("node").agg(F.min("doc_id").alias("least"))
    rooted = sets.join(groups, "node", "left").withColumn("root", F.coalesce("root", "node"))
    names = rooted.groupBy("root").agg(F.min("least").alias("component_id"))
    named = rooted.join(names, "root").select("node", "component_id")
    rows = profiles.where("node is not null").select("doc_id", F.col("n").alias("n_shingles"), F.when(F.col("n") > 0, F.col("node")).alias("node"))
    return rows.join(named, "node", "left").select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))


def keep_first(documents: DataFrame) -> DataFrame:
    """The document with the smallest ``doc_id`` of each group of near duplicates, and those without an id.

    Of rows that share an id one stays.
    """
    linked = link_documents(documents)
    kept = linked.where(F.col("doc_id") == F.col("component_id")).select(F.col("doc_id").alias("__kept_id")).distinct()
    joined = documents.join(kept.hint("shuffle_hash"), documents.doc_id == F.col("__kept_id"), "left")
    return joined.where("__kept_id is not null or doc_id is null").drop("__kept_id").dropDuplicates(["doc_id", "text"])


def linked_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """All documents with their group of near duplicates."""
    return link_documents(read_landing(spark, source_dir, "documents"))
