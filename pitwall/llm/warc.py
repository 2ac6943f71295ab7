"""WARC archives of web pages: written once per distinct payload, read back in bounded chunks."""

from __future__ import annotations

import gzip
import hashlib
import io
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.llm.staging import stage
from pitwall.session import workspace
from pitwall.sources.landing import read_landing

MIN_REVISIT_BYTES = 1000
CHUNK_BYTES = 1 << 20
FILE_BYTES = 1 << 30
DATE = "1970-01-01T00:00:00Z"  # the tables hold no capture time

CHUNKS = (
    "record_id string, chunk_no bigint, last boolean, record_type string, refers_to string, payload_digest string,"
    " payload_bytes bigint, sha1_so_far string, data binary"
)


def with_revisits(pages: DataFrame, min_bytes: int = MIN_REVISIT_BYTES) -> DataFrame:
    """Add ``digest``, ``payload_bytes`` and ``refers_to`` to pages (page_id, url, html).

    Of pages with equal payloads of at least ``min_bytes`` bytes, that with the largest
    ``page_id`` holds the payload and the others refer to it. A null html is an empty payload.
    """
    payload = F.coalesce("html", F.lit(""))
    known = pages.select("page_id", "url", payload.alias("html"), F.sha1(payload.cast("binary")).alias("digest"), F.octet_length(payload).cast("bigint").alias("payload_bytes"))
    repeated = (
        known.where(F.col("payload_bytes") >= min_bytes)
        .groupBy("digest")
        .agg(F.max("page_id").alias("holder"), F.count("*").alias("n"))
        .where("n > 1")
        .select("digest", "holder")
    )
    refers_to = F.when(~F.col("page_id").eqNullSafe(F.col("holder")), F.col("holder"))
    return known.join(repeated, "digest", "left").withColumn("refers_to", refers_to).drop("holder")


def header(fields: dict[str, object]) -> bytes:
    lines = [f"{name}: {value}" for name, value in fields.items() if value is not None]
    return ("WARC/1.1\r\n" + "\r\n".join(lines) + "\r\n\r\n").encode()


def write_archives(pages: DataFrame, folder: str) -> DataFrame:
    """Write pages (see :func:`with_revisits`) as WARC files into ``folder``; returns their paths.

    Each record is a gzip member of its own, so that other tools can read it by its position.
    Each task writes its own files under fresh names. Only the files of tasks that succeeded
    are listed, so those of a lost or repeated attempt are never read. Line breaks in a URL
    are percent-encoded.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(folder if "://" in folder or folder.startswith("file:") else f"file://{folder}")
        store.create_dir(root, recursive=True)
        out, paths, written = None, [], 0
        for batch in batches:
            for page_id, url, html, digest, size, refers_to in zip(*batch.columns, strict=True):
                if out is None or written > FILE_BYTES:
                    if out:
                        out.close()
                    paths.append(f"{uuid.uuid4().hex}.warc.gz")
                    out, written = store.open_output_stream(f"{root}/{paths[-1]}", compression=None), 0
                revisit = refers_to.is_valid
                payload = memoryview(b"") if revisit else memoryview(html.as_buffer())
                url = (url.as_py() or "urn:unknown").replace("\r", "%0D").replace("\n", "%0A")
                head = header({
                    "WARC-Type": "revisit" if revisit else "response",
                    "WARC-Record-ID": f"<urn:page:{page_id.as_py()}>",
                    "WARC-Date": DATE,
                    "WARC-Target-URI": url,
                    "WARC-Payload-Digest": f"sha1:{digest.as_py()}",
                    "WARC-Refers-To": f"<urn:page:{refers_to.as_py()}>" if revisit else None,
                    "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest" if revisit else None,
                    "X-Payload-Length": size.as_py(),
                    "Content-Type": "text/html; charset=utf-8",
                    "Content-Length": len(payload),
                })
                packer = zlib.compressobj(wbits=31)
                parts = (payload[at : at + CHUNK_BYTES] for at in range(0, len(payload), CHUNK_BYTES))
                for part in (head, *parts, b"\r\n\r\n"):
                    out.write(packer.compress(part))
                out.write(packer.flush())
                written += len(head) + len(payload) + 4
        if out:
            out.close()
        yield pa.RecordBatch.from_arrays([pa.array([f"{folder}/{p}" for p in paths], pa.string())], ["path"])

    return stage(pages.select("page_id", "url", "html", "digest", "payload_bytes", "refers_to").mapInArrow(write, "path string"), "warc-files")


def records(stream: io.BufferedReader, chunk_bytes: int) -> Iterator[tuple]:
    """Rows of ``CHUNKS`` from one open archive; holds one chunk at a time."""
    while line := stream.readline():
        if not line.startswith(b"WARC/"):
            raise ValueError(f"not a WARC record: {line[:40]!r}")
        fields = {}
        while (line := stream.readline()) not in (b"\r\n", b""):
            name, _, value = line.decode().partition(":")
            fields[name.lower()] = value.strip()
        left, number, seen, digest = int(fields["content-length"]), 0, 0, hashlib.sha1()
        referred = int(fields["x-payload-length"]) if fields["warc-type"] == "revisit" else None
        while True:
            data = stream.read(min(left, chunk_bytes))
            if left and not data:
                raise EOFError(f"record {fields['warc-record-id']} is cut short")
            digest.update(data)
            left -= len(data)
            seen += len(data)
            yield (
                fields["warc-record-id"], number, not left, fields["warc-type"], fields.get("warc-refers-to"),
                fields.get("warc-payload-digest", "").rpartition(":")[2] or None,
                seen if referred is None else referred, digest.hexdigest(), data,
            )
            number += 1
            if not left:
                break
        stream.read(4)


def read_chunks(files: DataFrame, chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """The payloads of WARC ``files`` (path), at most ``chunk_bytes`` a row.

    Rows are keyed by ``record_id`` and ``chunk_no``. ``sha1_so_far`` is the digest of the
    payload up to the end of the chunk, so that the row marked ``last`` has the digest of all
    of it. ``payload_bytes`` likewise counts the bytes up to there; a revisit has the size of the
    payload that it refers to. A record without payload has one empty chunk. There are as many tasks as files.
    """
    names = [field.split()[0] for field in CHUNKS.split(", ")]
    types = [pa.string(), pa.int64(), pa.bool_(), *[pa.string()] * 3, pa.int64(), pa.string(), pa.binary()]

    def as_batch(rows: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types, strict=True)], names)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for path in (p.as_py() for batch in batches for p in batch.column(0)):
            store, inner = fs.FileSystem.from_uri(path if "://" in path or path.startswith("file:") else f"file://{path}")
            with store.open_input_file(inner) as raw:
                rows, held = [], 0
                for row in records(io.BufferedReader(gzip.GzipFile(fileobj=raw), CHUNK_BYTES), chunk_bytes):
                    rows.append(row)
                    held += len(row[-1])
                    if held >= 4 * CHUNK_BYTES or len(rows) >= 5000:
                        yield as_batch(rows)
                        rows, held = [], 0
                if rows:
                    yield as_batch(rows)

    return files.repartition(max(1, files.count())).mapInArrow(read, CHUNKS)


def page_number(record_id: str) -> Column:
    """The page id in a record id; null for a page without one."""
    return F.regexp_extract(record_id, "(-?[0-9]+)>$", 1).try_cast("bigint")


def archived_pages(spark: SparkSession, source_dir: str) -> DataFrame:
    """All pages, written to WARC archives and read back: size, digest and kind of each record.

    A revisit's size and digest are those of the payload that it refers to.
    """
    pages = read_landing(spark, source_dir, "pages").select(F.col("page_id").cast("bigint"), "url", "html")
    chunks = read_chunks(write_archives(with_revisits(pages), workspace(spark, "warc")))
    revisit = F.col("record_type") == "revisit"
    # the last chunk's running digest covers the whole payload
    return chunks.where("last").select(
        page_number("record_id").alias("page_id"),
        "payload_bytes",
        F.when(revisit, F.col("payload_digest")).otherwise(F.col("sha1_so_far")).alias("payload_digest"),
        "record_type",
        F.when(revisit, page_number("refers_to")).alias("refers_to"),
    )
