"""Header-aware reading of delimited text files.

Spark's CSV source takes the column names from the first file only and binds every other
file by position, so files whose headers differ (a column added later, columns in another
order) would have their values silently swapped. Here each file's header line is read
first - a small, distributed read of one line per file - and files are read in groups
that share one header, every field as text. The groups are then typed and unioned by the
caller (see ``read_files``), so no value is ever bound to the wrong column.
"""

from __future__ import annotations

import csv
import io
import re
import sys
from collections import defaultdict
from collections.abc import Iterator, Sequence

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.sources.files import escape_glob, file_inventory, plain_path, with_line_breaks

FILE_PATH = "_file_path"
FILE_MODIFIED = "_file_modified"
CORRUPT = "_corrupt_record"
FEW_FILES = 4
BLANK_NAME = re.compile(r"_c[0-9]+")

# The header reader runs in Python workers, which may not have this package installed:
# its functions are shipped with the task instead of imported there.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def stored(uri: str):
    """The pyarrow file system of a stored file, and its path there."""
    from pyarrow import fs

    if uri.startswith("file:"):
        return fs.LocalFileSystem(), re.sub("^file:/+", "/", uri)
    return fs.FileSystem.from_uri(uri)


def open_file(uri: str):
    """A stored file, opened in a task for reading at any position."""
    filesystem, inner = stored(uri)
    return filesystem.open_input_file(inner)


def _first_line(uri: str) -> str:
    """The header line, without a byte-order mark; compressed files are decoded by their suffix."""
    filesystem, inner = stored(uri)
    buf = b""
    with filesystem.open_input_stream(inner, compression="detect") as stream:
        while b"\n" not in buf:
            chunk = stream.read(65536)
            if not chunk:
                break
            buf += chunk
    return buf.split(b"\n", 1)[0].rstrip(b"\r").decode("utf-8-sig", errors="replace")


def _headers(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for pdf in batches:
        yield pd.DataFrame({"path": pdf["path"], "header": [_first_line(p) for p in pdf["path"]]})


def header_groups(spark: SparkSession, paths: Sequence[str], sep: str) -> list[tuple[tuple[str, ...], list[str]]]:
    """Group files by their header line: ``[(column names, [file paths]), ...]``.

    Only file paths and header lines reach the driver, never data rows. The lines of a few
    files are read there too, which takes less time than starting tasks for them.
    """
    if len(paths) <= FEW_FILES:
        found = [(p, _first_line(p)) for p in paths]
    else:
        listing = spark.createDataFrame([(p,) for p in paths], "path STRING")
        parallel = min(len(paths), spark.sparkContext.defaultParallelism * 4)
        found = listing.repartition(parallel).mapInPandas(_headers, "path STRING, header STRING").collect()
    groups: dict[tuple[str, ...], list[str]] = defaultdict(list)
    for path, header in found:
        names = next(csv.reader(io.StringIO(header), delimiter=sep), [])
        groups[tuple(names)].append(path)
    return sorted(groups.items(), key=lambda kv: min(kv[1]))


def list_files(spark: SparkSession, path: str | Sequence[str], glob: str | None = None) -> list[str]:
    """Data files under one or more folders (or the files themselves), as URIs."""
    roots = [path] if isinstance(path, str) else list(path)
    found: list[str] = []
    for root in roots:
        found += [r.path for r in file_inventory(spark, root, glob).select("path").collect()]
    return sorted(found)


def read_delimited_groups(
    spark: SparkSession,
    files: Sequence[str],
    sep: str = ",",
    *,
    header: bool = True,
    quote: str = '"',
    escape: str = '"',
    multi_line: bool | None = None,
) -> list[tuple[dict[str, str], DataFrame]]:
    """``(names, DataFrame)`` per header group, every field as text.

    The columns are ``__0``, ``__1`` ... and ``names`` gives each its name in the header, so
    names that differ only in case stay apart. A blank name is ``_c<index>``, as are all names
    without ``header``. A line with more fields than the header, or fewer, is also kept whole
    under ``_corrupt_record``. By default quotes are doubled inside quoted fields, which may
    hold line breaks: files where one does are parsed by one task each, and all others are split.
    ``multi_line`` states for all files whether any does, which saves looking. ``_file_path`` and
    ``_file_modified`` are added.
    """
    groups = header_groups(spark, files, sep) if header else [((), list(files))]
    broken = with_line_breaks(spark, [escape_glob(f) for f in files], quote, escape) if multi_line is None and files else set()
    out = []
    for found, group in groups:
        for whole in (False, True):
            paths = [escape_glob(p) for p in group if (plain_path(p) in broken if multi_line is None else multi_line) is whole]
            if not paths:
                continue
            options = {"sep": sep, "header": header, "quote": quote, "escape": escape, "multiLine": whole}
            columns = found if header else [""] * len(spark.read.options(**options).csv(paths).columns)
            names = {f"__{i}": name if name.strip() else f"_c{i}" for i, name in enumerate(columns)}
            fields = ", ".join(f"{c} STRING" for c in [*names, CORRUPT])
            df = spark.read.options(**options, columnNameOfCorruptRecord=CORRUPT).schema(fields).csv(paths)
            lineage = [F.col("_metadata.file_path").alias(FILE_PATH), F.col("_metadata.file_modification_time").alias(FILE_MODIFIED)]
            out.append((names | {CORRUPT: CORRUPT}, df.select(*names, CORRUPT, *lineage)))
    return out
