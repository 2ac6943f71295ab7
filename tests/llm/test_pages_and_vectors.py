"""Page and embedding operators on small tables made up for the tests."""

import gzip
import hashlib

import numpy as np
import pyarrow as pa

from pitwall.llm import vector_dedup, warc
from pitwall.llm.main_text import extract, main_text

PAGE = """<html><head><title>No</title><script>var a = "<p>no</p>";</script></head><body class="with-sidebar">
<header>Site name</header><nav><a href="/">Home</a></nav><div class="cookie-notice">We use cookies on all of these pages.</div>
<article><h1>The &amp; title</h1><p>First   <b>bold</b>ly set<br>words.<p>Short.<form>Mail <input></form>
<div class="comments"><p>A reader says that this was a fine article to read.</p></div></article>
<aside>Other things to read, which are long enough to look like prose as well.</aside><footer>Imprint</footer>"""


def test_main_text_of_an_article():
    assert main_text(PAGE) == "The & title\n\nFirst boldly set words.\n\nShort."


def test_main_text_without_article_tags():
    prose = "This paragraph has more than enough words in a row to be taken for the text of the page."
    assert main_text(f"<div class=menu><a>One</a></div><div><p>{prose}</p><p>{prose}</p></div><div id='footer'>{prose}</div>") == f"{prose}\n\n{prose}"


STORY = [" ".join(f"{word}{k}" for k in range(n)) + "." for word, n in (("alpha", 70), ("beta", 12), ("gamma", 45))]
PARAGRAPHS = "".join(f"<p>{text}</p>" for text in STORY)


def test_a_wrapper_named_after_its_sidebar_is_no_sidebar():
    assert main_text(f"<body><nav><a>Home</a></nav><div class='has-sidebar'>{PARAGRAPHS}</div>") == "\n\n".join(STORY)


def test_a_class_name_counts_as_a_whole():
    page = f"<article>{PARAGRAPHS}<p class='share-price'>The shares cost 12 today.</p><div class='share-buttons'>Send Pin</div></article>"
    assert main_text(page) == "\n\n".join([*STORY, "The shares cost 12 today."])


def test_links_in_a_row_are_no_text_and_a_single_one_is():
    links = "".join(f"<li><a href='/{k}'>Another story {k}</a></li>" for k in range(5))
    page = f"<article><p>{STORY[0]}</p><p><a href='/x'>The full report</a></p><p>{STORY[2]}</p><ul>{links}</ul></article>"
    assert main_text(page) == "\n\n".join([STORY[0], "The full report", STORY[2]])


def test_a_teaser_in_an_article_tag_does_not_hide_the_story():
    text = main_text(f"<div>{PARAGRAPHS}</div><article><p>Read more tomorrow.</p></article>")
    assert text.startswith("\n\n".join(STORY))


def test_long_text_in_a_widget_is_kept_and_long_comments_are_not():
    long = [" ".join(f"{word}{k}" for k in range(150)) for word in ("one", "two", "three")]
    paragraphs = "".join(f"<p>{text}</p>" for text in long)
    assert main_text(f"<div class='widget'>{paragraphs}</div>") == "\n\n".join(long)
    assert main_text(f"<div class='widget'><div id='comment-list'>{paragraphs}</div></div><aside>{paragraphs}</aside>") == ""


def test_odd_pages_give_texts(spark):
    pages = [(1, None, "a"), (2, "", "b"), (3, "<" * 3000, "c"), (4, "<p a='>'", "d"), (4, "<!-- open", "e")]
    found = extract(spark.createDataFrame(pages, "page_id int, html string, url string")).collect()
    assert len(found) == 5 and all(r.text is not None for r in found)
    assert extract(spark.createDataFrame([], "page_id int, html string")).count() == 0


def test_archives_round_trip(spark, scratch_dir):
    big, small = "é\r\n" * 900_000, "short"
    pages = [(1, "http://a/\r\nX: y", big), (2, None, big), (3, "u", small), (4, "u", small), (5, "u", None)]
    table = warc.with_revisits(spark.createDataFrame(pages, "page_id bigint, url string, html string"))
    chunks = warc.read_chunks(warc.write_archives(table, scratch_dir), chunk_bytes=1 << 20).toPandas()
    rows = chunks[chunks["last"]].set_index("record_id")
    assert rows.record_type.to_dict() == {f"<urn:page:{k}>": "revisit" if k == 1 else "response" for k in range(1, 6)}
    assert rows.refers_to["<urn:page:1>"] == "<urn:page:2>"
    assert rows.sha1_so_far["<urn:page:2>"] == rows.payload_digest["<urn:page:1>"] == hashlib.sha1(big.encode()).hexdigest()
    own = chunks[chunks.record_id == "<urn:page:2>"].sort_values("chunk_no")
    assert len(own) == 4 and b"".join(own.data) == big.encode()
    assert rows.payload_bytes.to_dict() == {f"<urn:page:{k}>": len((page or "").encode()) for k, _, page in pages}


def test_archives_of_every_task_are_read_in_parallel(spark, scratch_dir):
    pages = spark.range(40, numPartitions=5).selectExpr("id as page_id", "'u' as url", "repeat(cast(id as string), 9) as html")
    files = warc.write_archives(warc.with_revisits(pages).repartition(5), scratch_dir)
    assert warc.read_chunks(files).rdd.getNumPartitions() == files.count() == 5
    with gzip.open(files.first().path) as archive:
        assert archive.readline() == b"WARC/1.1\r\n"
    assert warc.read_chunks(files).count() == 40
    assert warc.read_chunks(warc.write_archives(warc.with_revisits(pages.limit(0)), scratch_dir)).count() == 0


def test_links_match_brute_force(spark):
    rng = np.random.default_rng(3)
    centres = rng.standard_normal((12, 16))
    rows = [(k, [float(x) for x in centres[k % 12] + 0.12 * rng.standard_normal(16)], k % 3) for k in range(240)]
    rows += [(300, rows[0][1], 0), (300, rows[0][1], 0), (301, None, 1), (302, [0.0] * 16, 1), (303, [float("nan")] * 16, 1), (304, rows[1][1], None)]
    found = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in vector_dedup.link_vectors(spark.createDataFrame(rows, "vec_id bigint, embedding array<float>, label int")).collect()}
    usable = {i: (np.float32(v).astype(float), label) for i, v, label in rows if i <= 300}
    near = {a: {b for b in usable if b != a and usable[a][1] == usable[b][1] and usable[a][0] @ usable[b][0] >= 0.93 * np.linalg.norm(usable[a][0]) * np.linalg.norm(usable[b][0])} for a in usable}
    least = {a: a for a in usable}
    for _ in range(20):
        least = {a: min([least[a], *(least[b] for b in near[a])]) for a in usable}
    want = {a: (len(near[a]), least[a], least[a] == a) for a in usable} | {k: (0, k, True) for k in (301, 302, 303, 304)}
    assert sum(found[k] == want[k] for k in want) >= 0.99 * len(want)


def test_pairs_of_a_large_label_are_found(spark):
    rng = np.random.default_rng(7)
    first, other = (rng.standard_normal((30_000, 32)) for _ in range(2))
    first /= np.linalg.norm(first, axis=1, keepdims=True)
    other -= (first * other).sum(axis=1, keepdims=True) * first
    second = 0.932 * first + (1 - 0.932**2) ** 0.5 * other / np.linalg.norm(other, axis=1, keepdims=True)
    vectors = pa.array(np.concatenate([first, second]).astype(np.float32).tolist(), pa.list_(pa.float32()))
    table = pa.table({"vec_id": np.arange(60_000), "embedding": vectors, "label": np.zeros(60_000, np.int64)})
    found = vector_dedup.link_vectors(spark.createDataFrame(table))
    assert found.where("vec_id >= 30000 and component_id = vec_id - 30000 and n_links = 1").count() >= 0.985 * 30_000


def test_a_crowded_bucket_is_compared_whole(spark):
    rng = np.random.default_rng(8)
    near = rng.standard_normal(16) + 0.01 * rng.standard_normal((5000, 16))
    rows = pa.table({"vec_id": np.arange(5000), "embedding": pa.array(near.tolist(), pa.list_(pa.float32())), "label": np.zeros(5000, np.int64)})
    found = vector_dedup.link_vectors(spark.createDataFrame(rows))
    assert found.where("component_id = 0 and n_links = 4999").count() == 5000


def test_no_vectors(spark):
    assert vector_dedup.link_vectors(spark.createDataFrame([], "vec_id bigint, embedding array<float>, label int")).count() == 0
