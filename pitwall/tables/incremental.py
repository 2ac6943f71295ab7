"""Load-once ingestion (COPY INTO style) into a versioned table.

A source file is identified by its path. Each run loads the rows of every file that no
earlier run loaded, and records those paths in the same version as the rows, so one
audit row publishes both: a failed run records nothing, and a rerun over unchanged input
inserts nothing. The loaded-paths set grows with the number of files, not rows.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitwall.sources.files import file_inventory
from pitwall.sources.parquet_files import common_schema, read_by_columns, with_readable
from pitwall.tables.versioned import TableError, VersionedTable, align, evolve_schema


class CorruptFileError(TableError):
    """A file to load is no readable Parquet file; nothing was loaded."""


def _counters(inserted: int = 0, skipped: int = 0) -> dict:
    return {"num_affected_rows": inserted, "num_inserted_rows": inserted, "num_skipped_corrupt_files": skipped}


def load_folder(
    table: VersionedTable,
    folder: str,
    columns: Sequence[str] | None = None,
    merge_schema: bool = False,
    skip_corrupt_files: bool = False,
) -> dict:
    """Append the Parquet files under ``folder`` that ``table`` has not loaded yet.

    Loaded files are not opened again. The new ones are read under one schema with every
    file's columns, or those of ``columns`` that exist. A file without a readable footer fails
    the load, unless ``skip_corrupt_files``: then it is counted, and tried again by the next
    load. Columns and result are as in :func:`copy_into`.
    """
    spark = table.spark
    listed = file_inventory(spark, folder).select("path")
    checked = table.new_dir("files")
    new = listed.join(table.loaded_files(), "path", "left_anti")
    with_readable(new).write.partitionBy("readable").parquet(checked)
    # Names only: a scan takes the files it is to read from the driver.
    found = spark.read.schema("path STRING, readable BOOLEAN").parquet(checked).collect()
    good, bad = ([r.path for r in found if r.readable is ok] for ok in (True, False))
    if bad and not skip_corrupt_files:
        raise CorruptFileError(f"{len(bad)} files are no readable Parquet, such as {min(bad)}")
    if not good:
        return _counters(skipped=len(bad))
    groups = read_by_columns(spark, good)
    united = common_schema([g.schema for g in groups])
    rows = reduce(DataFrame.union, [align(g, united) for g in groups])
    if columns is not None:
        rows = rows.select(*[c for c in columns if c in rows.columns])
    result = table.append(
        rows, operation="COPY INTO", merge_schema=merge_schema, file_dir=f"{checked}/readable=true", new_files=len(good)
    )
    return _counters(result["num_inserted_rows"], len(bad)) | {"version": result["version"]}


def copy_into(
    table: VersionedTable,
    source: DataFrame,
    file_column: str,
    columns: Sequence[str] | None = None,
    merge_schema: bool = False,
) -> dict:
    """Append the rows of not-yet-loaded files of ``source`` to ``table``.

    ``source`` carries each row's file path in ``file_column``; ``columns`` are the file's
    own columns to load (all others by default). Columns the target lacks are refused
    (``SchemaMismatchError``) unless ``merge_schema``. Returns ``num_affected_rows``,
    ``num_inserted_rows`` and ``num_skipped_corrupt_files``, which is 0 as the rows are read.
    """
    loaded = table.loaded_files()
    new_rows = source.join(loaded, source[file_column] == loaded["path"], "left_anti")
    columns = list(columns) if columns is not None else [c for c in source.columns if c != file_column]
    data = new_rows.select(*columns)
    # The schema check runs before anything is written.
    evolve_schema(table.schema(), data.schema, merge_schema)
    file_dir, new_files = table.write_paths(new_rows.select(F.col(file_column).cast("string").alias("path")))
    if new_files == 0:
        return _counters()
    result = table.append(
        data, operation="COPY INTO", merge_schema=merge_schema, file_dir=file_dir, new_files=new_files
    )
    return _counters(result["num_inserted_rows"]) | {"version": result["version"]}
