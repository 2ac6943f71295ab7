"""The main text of HTML pages: flat blocks of text, judged by a small decision tree."""

from __future__ import annotations

import html
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.sources.landing import read_landing

MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(script|style|noscript|template|textarea|title|svg|iframe|select|button)\b[^>]*>.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-z][a-z0-9:-]*+)((?:\"[^\"]*\"|'[^']*'|[^<>\"'])*+|[^<>]*+)>"
    r"|<[!?/][^>]*>",
    re.S | re.I,
)
NAMES = re.compile(r"(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)

# Tags that begin or end a block of text. Others run on within it, and table cells and line breaks become a space.
BLOCKS = frozenset(
    "address article aside blockquote body center dd details dialog div dl dt fieldset figcaption figure footer form"
    " h1 h2 h3 h4 h5 h6 head header hr html li main menu nav ol p pre section summary table tbody tfoot thead tr ul".split()
)
GAPS = frozenset(["br", "td", "th", "img", "option", "input"])
EMPTY = frozenset(["hr"])  # blocks without an end tag
SELF_CLOSING = frozenset(["p", "li", "dt", "dd", "tr", "h1", "h2", "h3", "h4", "h5", "h6"])  # often left open

# Where a block stands, by its tags and class names. What is wrapped in a name of the page's margins
# may still be the article; text in margin tags and readers' comments is not.
APART, BESIDE, OUTSIDE, OPEN, INSIDE = -2, -1, 0, 1, 2
MAIN_TAGS = frozenset(["article", "main"])
SIDE_TAGS = frozenset(["aside", "dialog", "fieldset", "footer", "form", "head", "menu", "nav"])
COMMENT_NAMES = frozenset("comment comments disqus replies reply respond".split())
SIDE_NAMES = COMMENT_NAMES | frozenset(
    "ad ads advert advertisement advertising alert banner breadcrumb breadcrumbs consent contentinfo"
    " cookie cookies disclaimer footer gdpr header login masthead menu modal nav navbar navigation newsletter"
    " notice notification pager pagination popup promo promoted promotion related search share"
    " sharing sidebar signup social sponsor sponsored subscribe toolbar widget".split()
)
# A name of several parts, such as cookie-box, is one of the margins if all of them are, but for these.
PLAIN_PARTS = frozenset("area articles bar block bottom box buttons form icons left links list message right section site top wrap wrapper".split())

# words, share of words in links, the same of the block before and the one after, place; 1 for main text.
LABELLED_BLOCKS = """
    9 0.0     0 0.0   80 0.0   2 1
   80 0.0     9 0.0   60 0.1   2 1
   60 0.1    80 0.0    4 0.0   2 1
    4 0.0    60 0.1  150 0.0   2 1
  150 0.0     4 0.0   12 0.3   2 1
   12 0.3   150 0.0   30 0.0   2 1
    1 0.0    30 0.0   25 0.0   2 1
   25 0.5     1 0.0    7 0.0   2 1
    7 0.0    25 0.5    9 0.0   2 1
    3 1.0    40 0.0   70 0.0   2 1
   12 1.0    30 0.0   20 0.0   2 1
    3 1.0    70 0.0   45 0.0   2 1
    5 1.0    90 0.0   60 0.0   2 1
    2 1.0    25 0.0   30 0.0   2 1
    6 0.0     3 1.0    3 0.0   2 1
    2 0.0     4 1.0    0 0.0   2 1
   11 0.0     0 0.0    5 1.0   2 1
   40 0.0     3 1.0    2 1.0   2 1
  400 0.0     6 0.0    5 0.2   2 1
    3 1.0    40 0.0    4 1.0   2 0
    4 1.0     3 1.0    5 1.0   2 0
    5 1.0     4 1.0   40 0.0   2 0
    2 1.0     2 1.0    0 0.0   2 0
    9 1.0    70 0.0    8 1.0   2 0
    8 0.9     9 1.0    6 1.0   2 0
    2 1.0     3 1.0    2 1.0  -2 0
    1 1.0     0 0.0    1 1.0  -2 0
    1 1.0     0 0.0   70 0.0  -2 0
    3 1.0    90 0.0   45 0.0  -2 0
    8 0.0     1 1.0   10 0.0  -2 0
   45 0.0    60 0.0    9 0.0  -2 0
  120 0.0    90 0.0   80 0.0  -2 0
  200 0.0   150 0.0  140 0.0  -2 0
    6 0.3    90 0.0    0 0.0  -2 0
    8 0.0     1 1.0   10 0.0  -1 0
    3 1.0     4 1.0    3 1.0  -1 0
    1 1.0     0 0.0   20 0.0  -1 0
    2 1.0     0 0.0  130 0.0  -1 0
    3 1.0    70 0.0   40 0.0  -1 0
   20 0.1     5 1.0   70 0.0  -1 0
   10 0.0    12 0.0   15 0.0  -1 0
   45 0.0     9 0.0   60 0.0  -1 0
   60 0.0     2 1.0    9 0.0  -1 0
  130 0.0    90 0.0  110 0.0  -1 1
  160 0.0     9 0.0  140 0.0  -1 1
  110 0.1   130 0.0    4 0.0  -1 1
    4 0.5     2 1.0    9 0.0   0 0
   14 0.0     4 1.0    9 0.0   0 0
   35 0.0     2 1.0   12 0.0   0 0
   40 0.2    25 0.0    3 0.0   0 0
    5 0.0   140 0.0    2 1.0   0 0
    1 1.0     1 1.0    1 1.0   0 0
    2 1.0    70 0.0   30 0.0   0 0
    2 1.0     0 0.0   60 0.0   0 0
  120 0.0     8 0.0  105 0.0   0 1
  140 0.1   110 0.0   90 0.0   0 1
   70 0.0     8 0.0   55 0.0   1 1
   55 0.1    70 0.0   90 0.0   1 1
   24 0.0    45 0.0   18 0.0   1 1
   18 0.2    24 0.0   33 0.0   1 1
   30 0.0     3 1.0   28 0.0   1 1
    8 0.0     2 1.0   70 0.0   1 1
    5 0.0    60 0.0   48 0.0   1 1
    9 0.1    35 0.0   50 0.0   1 1
    6 0.0    90 0.0   75 0.1   1 1
  200 0.0     0 0.0    0 0.0   1 1
   20 0.0     3 0.0    2 0.0   1 1
   45 0.1     2 1.0    3 1.0   1 1
   60 0.0     5 0.0    1 1.0   1 1
   30 0.0     4 0.0    4 0.0   1 1
   90 0.0     0 0.0    3 0.2   1 1
   17 0.0    30 0.0    2 1.0   1 1
   25 0.2     6 1.0    4 0.0   1 1
    3 0.0    20 0.0   22 0.0   1 1
    4 0.0     3 1.0   19 0.0   1 1
    2 0.0    19 0.1   17 0.0   1 1
    5 0.0     0 0.0   21 0.0   1 1
    3 1.0     2 1.0    3 1.0   1 0
    2 1.0     0 0.0    3 1.0   1 0
    4 1.0     3 1.0   60 0.0   1 0
   20 0.9     3 1.0    9 0.8   1 0
   35 0.7    10 1.0   12 1.0   1 0
    6 0.0    90 0.0    0 0.0   1 0
    5 0.2    40 0.0    3 1.0   1 0
    7 0.0     4 1.0    5 1.0   1 0
    3 0.0     2 1.0    4 0.0   1 0
   10 0.6    50 0.0    8 0.9   1 0
"""


def labelled_blocks() -> tuple[np.ndarray, np.ndarray]:
    table = np.array([line.split() for line in LABELLED_BLOCKS.strip().splitlines()], float)
    return table[:, :-1], table[:, -1].astype(int)


def grow(rows: np.ndarray, labels: np.ndarray, depth: int = 8):
    """A binary tree of (feature, threshold, tree up to it, tree beyond it) with labels as leaves.

    Each split is the one with the least Gini impurity; ties go to the first feature and value.
    """
    share = labels.mean()
    if depth == 0 or share in (0, 1):
        return int(share >= 0.5)
    best = None
    for feature in range(rows.shape[1] - 1, -1, -1):
        values = np.unique(rows[:, feature])
        for threshold in (values[1:] + values[:-1]) / 2:
            low = rows[:, feature] <= threshold
            impurity = sum(len(part) * part.mean() * (1 - part.mean()) for part in (labels[low], labels[~low]))
            if best is None or impurity < best[0] - 1e-12:
                best = impurity, feature, threshold, low
    if best is None:
        return int(share >= 0.5)
    _, feature, threshold, low = best
    return feature, threshold, grow(rows[low], labels[low], depth - 1), grow(rows[~low], labels[~low], depth - 1)


@lru_cache(maxsize=1)
def block_tree():
    return grow(*labelled_blocks())


def decide(tree, row: tuple) -> int:
    while not isinstance(tree, int):
        feature, threshold, low, high = tree
        tree = low if row[feature] <= threshold else high
    return tree


def is_side_name(name: str, inside: bool) -> bool:
    """Whether a class name, id or role as a whole stands for a margin of the page; an article may have a header."""
    parts = set(re.split(r"[^a-z]+", name)) - {""}
    sides = parts & SIDE_NAMES
    return bool(sides) and parts <= sides | PLAIN_PARTS and not (inside and sides == {"header"})


def place_of(tag: str, attributes: str, inside: bool) -> int | None:
    """What a tag says about the text in it; None if nothing."""
    names = " ".join(next(filter(None, m), "") for m in NAMES.findall(attributes)).lower().split() if attributes else []
    side = [name for name in names if is_side_name(name, inside)] if tag not in ("html", "body") else []
    if any(COMMENT_NAMES & set(re.split(r"[^a-z]+", name)) for name in side) or tag in SIDE_TAGS or tag == "header" and not inside:
        return APART
    if side:
        return BESIDE
    return INSIDE if tag in MAIN_TAGS or "main" in names and tag != "body" else None


def text_blocks(page: str) -> list[tuple[str, int, int, int]]:
    """The page's non-empty blocks in order: (text, words, words in links, place)."""
    blocks: list[tuple[str, int, int, int]] = []
    texts: list[str] = []
    linked: list[str] = []
    stack: list[tuple[str, int | None]] = []
    place, in_link, at = OPEN, False, 0

    def close() -> None:
        text = " ".join(html.unescape("".join(texts)).split())
        if text:
            blocks.append((text, text.count(" ") + 1, len(html.unescape("".join(linked)).split()), place))
        texts.clear()
        linked.clear()

    def add(text: str) -> None:
        texts.append(text)
        if in_link:
            linked.append(text + " ")

    for found in MARKUP.finditer(page):
        if found.start() > at:
            add(page[at : found.start()])
        at = found.end()
        tag = (found[3] or "").lower()
        if tag == "a":
            in_link = not found[2]
        elif tag in GAPS:
            texts.append(" ")
        elif tag in BLOCKS:
            close()
            in_link = False
            if found[2]:
                while any(t == tag for t, _ in stack) and stack.pop()[0] != tag:
                    pass
            elif tag not in EMPTY and not found[4].endswith("/"):
                if tag in SELF_CLOSING and stack and stack[-1][0] == tag:
                    stack.pop()
                inside = place == INSIDE
                stack.append((tag, place_of(tag, found[4], inside)))
            said = [p for _, p in stack if p is not None]
            place = APART if APART in said else said[-1] if said else OPEN
    add(page[at:])
    close()
    return blocks


def main_text(page: str | None) -> str:
    """The text of the blocks that the tree takes for main text, two line breaks between them.

    A null or empty page, and one without main text, gives an empty text.
    """
    blocks = text_blocks(page or "")
    held = lambda where: sum(words - linked for _, words, linked, place in blocks if place == where)
    marked = held(INSIDE) > held(OPEN)  # whether the main tags hold the page's text, or a teaser only
    none = ("", 0, 0, OPEN)
    kept = []
    for before, (text, words, linked, place), after in zip([none, *blocks], blocks, [*blocks[1:], none], strict=False):
        density = lambda b: min(1.0, b[2] / b[1]) if b[1] else 0.0
        row = (words, min(1.0, linked / words), before[1], density(before), after[1], density(after), OUTSIDE if marked and place == OPEN else place)
        if decide(block_tree(), row):
            kept.append(text)
    return "\n\n".join(kept)


def extract(pages: DataFrame) -> DataFrame:
    """Add ``text`` to ``pages`` (html and any others). A column ``text`` is replaced; a null page has an empty text."""
    pages = pages.drop("text")
    schema = pages.select("*", F.lit("").alias("text")).schema
    source = pages.columns.index("html")

    def add_text(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = pa.array([main_text(page.as_py()) for page in batch.column(source)], pa.string())
            yield pa.RecordBatch.from_arrays([*batch.columns, texts], [*batch.schema.names, "text"])

    return pages.mapInArrow(add_text, schema)


def page_texts(spark: SparkSession, source_dir: str) -> DataFrame:
    """The main text of every page."""
    pages = read_landing(spark, source_dir, "pages").select(F.col("page_id").cast("bigint"), "url", "html")
    return extract(pages).select("page_id", "url", "text", F.char_length("text").cast("bigint").alias("n_chars"))
