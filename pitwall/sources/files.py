"""Raw file readers and file listing.

The readers are thin on purpose: Spark's own CSV, JSON and text sources do the work, and
every typed read takes a declared schema, so no inference pass runs over the data.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def plain_path(uri: str) -> str:
    """A file's URI, as Spark lists it, as the path that Spark's readers take."""
    return re.sub(r"^file:/+", "/", unquote(uri))


def escape_glob(path: str) -> str:
    """``path`` with the characters that Spark takes for patterns made literal."""
    return re.sub(r"([*?\[\]{}])", r"\\\1", path)


def with_line_breaks(spark: SparkSession, path: str | Sequence[str], quote: str = '"', escape: str = "\\") -> set[str]:
    """The delimited files under ``path`` in which a quoted field may hold a line break, as plain paths.

    Such a field opens on a line with an odd number of quotes. The lines are counted in parallel,
    however large a file is; only the names of the files found reach the driver.
    """
    line = F.col("value") if escape == quote else F.regexp_replace("value", re.escape(escape) + ".", "")
    quotes = F.length(line) - F.length(F.replace(line, F.lit(quote), F.lit("")))
    found = spark.read.text(path).where(quotes % 2 == 1).select(F.col("_metadata.file_path").alias("path")).distinct()
    return {plain_path(r.path) for r in found.collect()}


def csv_with_header(spark: SparkSession, path: str | Sequence[str], schema: str, sep: str = ",") -> DataFrame:
    """CSV files with a header line, which must name the columns of ``schema`` in its order.

    A file with another header fails the read instead of putting values in the wrong columns.
    Quoted fields may hold line breaks. A file in which one does is parsed by one task; all
    others are split.
    """

    def read(files: str | Sequence[str], multi_line: bool) -> DataFrame:
        return spark.read.csv(files, schema=schema, header=True, sep=sep, mode="PERMISSIVE", enforceSchema=False, multiLine=multi_line)

    broken = with_line_breaks(spark, path)
    if not broken:
        return read(path, False)
    others = {plain_path(f) for f in spark.read.text(path).inputFiles()} - broken
    whole = read([escape_glob(f) for f in sorted(broken)], True)
    return whole.union(read([escape_glob(f) for f in sorted(others)], False)) if others else whole


def csv_headerless(spark: SparkSession, path: str | Sequence[str], schema: str, sep: str = ",") -> DataFrame:
    """A folder of CSV parts without header lines, bound to ``schema`` by position."""
    return spark.read.csv(path, schema=schema, header=False, sep=sep, mode="PERMISSIVE")


def csv_raw(spark: SparkSession, path: str | Sequence[str]) -> DataFrame:
    """CSV read with no options: string columns ``_c0``, ``_c1``... and the header kept as a row."""
    return spark.read.csv(path)


def json_lines(spark: SparkSession, path: str | Sequence[str], schema: str) -> DataFrame:
    """JSON Lines (one object per line), including nested objects, with a declared schema."""
    return spark.read.schema(schema).json(path)


def json_documents(spark: SparkSession, path: str | Sequence[str], schema: str) -> DataFrame:
    """Multi-line JSON: each file is one document (an object or an array of objects)."""
    return spark.read.schema(schema).option("multiLine", True).json(path)


def text_lines(spark: SparkSession, path: str | Sequence[str]) -> DataFrame:
    """One row per raw line, in column ``value``."""
    return spark.read.text(path)


def path_query(spark: SparkSession, fmt: str, path: str) -> DataFrame:
    """SQL straight over a path, e.g. ``parquet.`/data/users```."""
    return spark.sql(f"SELECT * FROM {fmt}.`{path}`")


def file_inventory(spark: SparkSession, path: str, glob: str | None = None, recursive: bool = True) -> DataFrame:
    """The files under ``path``: ``path``, ``modification_time``, ``length``.

    Uses the binary-file source without its ``content`` column, so no file is read.
    Names starting with '_' or '.' are not data files and are skipped, as are empty files.
    """
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", recursive)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    listing = reader.load(path).select(
        F.col("path"), F.col("modificationTime").alias("modification_time"), "length"
    )
    name = F.regexp_extract("path", r"([^/]*)$", 1)
    return listing.where((F.col("length") > 0) & ~name.startswith("_") & ~name.startswith("."))


def local_path(uri: Column | str) -> Column:
    """A file URI as a plain path: scheme removed and %-escapes decoded ('+' kept)."""
    c = F.col(uri) if isinstance(uri, str) else uri
    decoded = F.url_decode(F.regexp_replace(c, r"\+", "%2B"))
    return F.regexp_replace(decoded, r"^file:(//)?", "")
