"""Parquet files by what their footers say: whether they can be read, and with which columns."""

from __future__ import annotations

import sys
from collections import defaultdict
from collections.abc import Iterator, Sequence

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from pitwall.sources.delimited import open_file
from pitwall.sources.files import escape_glob

# Shipped with the task, as the workers may not have this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

MAGIC = b"PAR1"


def read_footer(uri: str):
    """The metadata in the file's footer; None without a valid one. Storage errors are raised."""
    import pyarrow as pa
    import pyarrow.parquet as pq

    with open_file(uri) as stored:
        size = stored.size()
        if size < 12:
            return None
        stored.seek(size - 8)
        end = stored.read(8)
        length = int.from_bytes(end[:4], "little")
        if end[4:] != MAGIC or length + 12 > size:
            return None
        stored.seek(size - 8 - length)
        footer = stored.read(length)
    try:
        return pq.read_metadata(pa.BufferReader(MAGIC + footer + end))
    except (pa.ArrowException, OSError):
        return None


def _check(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for names in batches:
        yield names.assign(readable=[read_footer(p) is not None for p in names["path"]])


def with_readable(files: DataFrame) -> DataFrame:
    """``files`` (one column, ``path``) with ``readable``; each task reads the footers of its files."""
    return files.mapInPandas(_check, "path STRING, readable BOOLEAN")


def _columns(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for names in batches:
        footers = [read_footer(p) for p in names["path"]]
        yield names.assign(columns=["" if f is None else f.schema.to_arrow_schema().remove_metadata().to_string() for f in footers])


def read_by_columns(spark: SparkSession, files: Sequence[str]) -> list[DataFrame]:
    """``files`` read in groups that have the same columns and types, by the first file's name.

    Spark reads files under one schema and fails where a file stores a column in another type.
    Each task reads the footers of its files; names and schemas reach the driver, as the scans need them there.
    """
    listing = spark.createDataFrame([(f,) for f in files], "path STRING")
    tasks = max(1, min(len(files), spark.sparkContext.defaultParallelism * 4))
    groups: dict[str, list[str]] = defaultdict(list)
    for row in listing.repartition(tasks).mapInPandas(_columns, "path STRING, columns STRING").collect():
        groups[row.columns].append(row.path)
    return [spark.read.parquet(*map(escape_glob, sorted(group))) for group in sorted(groups.values(), key=min)]


INTEGERS = [T.ByteType(), T.ShortType(), T.IntegerType(), T.LongType()]


def widens(stored: T.DataType, wanted: T.DataType) -> bool:
    """Whether every value of ``stored`` is one of ``wanted`` too."""
    if stored in INTEGERS and wanted in INTEGERS:
        return INTEGERS.index(stored) <= INTEGERS.index(wanted)
    return stored == wanted or (stored, wanted) == (T.FloatType(), T.DoubleType()) or stored in INTEGERS[:3] and wanted == T.DoubleType()


def common_schema(schemas: Sequence[T.StructType]) -> T.StructType:
    """All columns in order of first appearance, each with the type that holds what all files store, else text."""
    kinds: dict[str, T.DataType] = {}
    for field in (f for schema in schemas for f in schema.fields):
        known = kinds.get(field.name, field.dataType)
        kinds[field.name] = known if widens(field.dataType, known) else field.dataType if widens(known, field.dataType) else T.StringType()
    return T.StructType([T.StructField(name, kind) for name, kind in kinds.items()])
