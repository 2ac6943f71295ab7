"""One reader for CSV, JSON and Parquet files with a unified schema and a rescue column.

``read_files`` returns the declared (or inferred) columns, the rescued-data column and two
lineage columns, ``_file_path`` and ``_file_modified``. Values that do not fit their type,
columns the schema does not declare and columns whose header differs only in case are
never lost: they land in the rescue column as text, keyed by their name in the file.
"""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pitwall.functions.jsonx import is_json_object
from pitwall.operators.rescue import RESCUED_COLUMN, FILE_PATH_KEY, as_struct_type, convert_text, rescue_cast
from pitwall.sources.delimited import (
    BLANK_NAME,
    CORRUPT,
    FILE_MODIFIED,
    FILE_PATH,
    list_files,
    read_delimited_groups,
)
from pitwall.sources.files import escape_glob, local_path
from pitwall.sources.parquet_files import common_schema, read_by_columns, widens

_INT = r"^[+-]?[0-9]+\z"
_DEC = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\z"

COMPRESSED = re.compile(r"\.(gz|bz2|zst)$")
FORMATS = {".csv": "csv", ".tsv": "csv", ".txt": "csv", ".json": "json", ".jsonl": "json", ".parquet": "parquet"}


def detect_format(files: Sequence[str]) -> str:
    """The format named by the files' suffix, before that of a compression (all files must agree)."""
    found = set()
    for f in files:
        name = COMPRESSED.sub("", f.rsplit("/", 1)[-1].lower())
        hits = [fmt for suffix, fmt in FORMATS.items() if name.endswith(suffix)]
        found.add(hits[0] if hits else None)
    if len(found) != 1 or None in found:
        raise ValueError(f"cannot tell the format of {sorted(files)[:3]}...; pass format=")
    return found.pop()


def infer_text_types(df: DataFrame, columns: Sequence[str]) -> T.StructType:
    """Narrowest type that every non-empty text of each column fits: INT, BIGINT, DOUBLE,
    BOOLEAN, else STRING. One global aggregation; an all-empty column is STRING."""
    aggs = []
    for i, c in enumerate(columns):
        t = F.trim(df[c])
        empty = df[c].isNull() | (df[c] == "")
        aggs += [
            F.bool_and(empty | (t.rlike(_INT) & t.try_cast("int").isNotNull())).alias(f"i{i}"),
            F.bool_and(empty | (t.rlike(_INT) & t.try_cast("bigint").isNotNull())).alias(f"l{i}"),
            F.bool_and(empty | t.rlike(_DEC)).alias(f"d{i}"),
            F.bool_and(empty | F.lower(t).isin("true", "false")).alias(f"b{i}"),
            F.bool_and(empty).alias(f"e{i}"),
        ]
    row = df.agg(*aggs).first()
    fields = []
    for i, c in enumerate(columns):
        if row[f"e{i}"] is not False:
            dt = T.StringType()
        elif row[f"i{i}"]:
            dt = T.IntegerType()
        elif row[f"l{i}"]:
            dt = T.LongType()
        elif row[f"d{i}"]:
            dt = T.DoubleType()
        elif row[f"b{i}"]:
            dt = T.BooleanType()
        else:
            dt = T.StringType()
        fields.append(T.StructField(c, dt, True))
    return T.StructType(fields)


def apply_hints(schema: T.StructType, hints: str | None) -> T.StructType:
    """Replace (or add) the types named in ``hints`` ('col TYPE, ...')."""
    if not hints:
        return schema
    hinted = {f.name: f for f in T.StructType.fromDDL(hints).fields}
    fields = [hinted.pop(f.name, f) for f in schema.fields]
    return T.StructType([*fields, *hinted.values()])


def relative_path(uri: Column, root: str | None) -> Column:
    """A file URI as a plain path, relative to ``root`` when it lies under it."""
    path = local_path(uri)
    if not root:
        return path
    prefix = root.rstrip("/")
    if prefix.startswith("file:"):
        prefix = prefix[len("file:"):]
        while prefix.startswith("//"):
            prefix = prefix[1:]
    return F.when(path.startswith(prefix + "/"), F.substring(path, len(prefix) + 2, 1 << 30)).otherwise(path)


def read_files(
    spark: SparkSession,
    path: str | Sequence[str],
    format: str | None = None,
    *,
    schema: T.StructType | str | None = None,
    sep: str = ",",
    schema_hints: str | None = None,
    rescued_column: str | None = RESCUED_COLUMN,
    file_path_root: str | None = None,
    glob: str | None = None,
    files: Sequence[str] | None = None,
    csv_options: Mapping[str, object] | None = None,
) -> DataFrame:
    """Read CSV (with header), JSON Lines or Parquet files into typed columns with rescue.

    Without ``schema`` the types are inferred from the data and the rescue column is
    always added; with a declared schema it is added when ``rescued_column`` is given.
    ``file_path_root`` makes the rescued ``_file_path`` and ``_file_path`` column
    relative to that folder. ``files`` skips the listing (used by incremental reads).
    ``csv_options`` are ``header``, ``quote``, ``escape`` and ``multi_line`` of
    :func:`read_delimited_groups`. A folder without files gives no rows, with the declared or
    hinted columns, and is refused if there are none.
    """
    files = list(files) if files is not None else list_files(spark, path, glob)
    if not files and (schema is not None or schema_hints):
        known = apply_hints(as_struct_type(schema if schema is not None else schema_hints), schema_hints)
        lineage = f"{rescued_column or RESCUED_COLUMN} STRING, {FILE_PATH} STRING, {FILE_MODIFIED} TIMESTAMP"
        empty = spark.createDataFrame([], T.StructType([*known.fields, *as_struct_type(lineage).fields]))
        return empty.drop(RESCUED_COLUMN) if schema is not None and rescued_column is None else empty
    if not files:
        raise ValueError(f"no data files under {path}")
    fmt = (format or detect_format(files)).lower()
    declared = as_struct_type(schema) if schema is not None else None
    rescue_name = rescued_column or RESCUED_COLUMN
    if fmt == "csv":
        df = _read_csv(spark, files, sep, declared, schema_hints, rescue_name, file_path_root, csv_options or {})
    elif fmt == "json":
        df = _read_json(spark, files, declared, schema_hints, rescue_name, file_path_root)
    elif fmt == "parquet":
        df = _read_parquet(spark, files, declared, schema_hints, rescue_name, file_path_root)
    else:
        raise ValueError(f"unsupported format {fmt!r}")
    if declared is not None and rescued_column is None:
        df = df.drop(rescue_name)
    return df


def _read_csv(spark, files, sep, declared, hints, rescue_name, root, options) -> DataFrame:
    groups = read_delimited_groups(spark, files, sep, **options)
    if declared is None:
        # Named columns in order of first appearance; blank header names are not columns.
        names: list[str] = []
        for header, _ in groups:
            for name in header.values():
                if not BLANK_NAME.fullmatch(name) and name != CORRUPT and name.lower() not in [n.lower() for n in names]:
                    names.append(name)
        text = reduce(
            lambda a, b: a.unionByName(b, allowMissingColumns=True),
            [df.select(*[F.col(c).alias(n) for c, n in header.items() if n in names]) for header, df in groups],
        )
        declared = infer_text_types(text, names)
    declared = apply_hints(declared, hints)
    typed = []
    for header, df in groups:
        df = df.withColumn(FILE_PATH, relative_path(F.col(FILE_PATH), root))
        typed.append(
            rescue_cast(
                df, declared, FILE_PATH, passthrough=[FILE_PATH, FILE_MODIFIED], rescued_column=rescue_name, header=header
            )
        )
    return reduce(DataFrame.unionByName, typed)


def _read_json(spark, files, declared, hints, rescue_name, root) -> DataFrame:
    if declared is None:
        declared = spark.read.json([escape_glob(f) for f in files]).schema
        declared = T.StructType([f for f in declared.fields if f.name != "_corrupt_record"])
    declared = apply_hints(declared, hints)
    lines = spark.read.text([escape_glob(f) for f in files])
    return rescue_json(lines, declared, rescue_name, root, exponents=True)


def _as_written(name: str, text: Column) -> Column:
    """A field's ``text`` with the digits that the line in ``value`` has, as parsing turns 9.50 into 9.5 and 1e3 into 1000.0."""
    written = F.regexp_extract("value", f'"{re.escape(name)}"\\s*:\\s*(-?[0-9][0-9.eE+-]*)', 1)
    same = written.try_cast("double") == text.try_cast("double")
    return F.when(text.rlike("[.E]") & same, written).otherwise(text)


def rescue_json(
    lines: DataFrame, declared: T.StructType | str, rescue_name: str = RESCUED_COLUMN, root: str | None = None, exponents: bool = False
) -> DataFrame:
    """Typed columns and the rescue column from ``lines`` (value) of JSON files, read in a batch or as a stream.

    Adds ``_file_path`` and ``_file_modified``. An empty text in a typed column is NULL and not
    rescued. ``exponents`` accepts numbers such as 1e5.
    """
    declared = as_struct_type(declared)
    lines = lines.select(
        "value",
        F.col("_metadata.file_path").alias("__path"),
        F.col("_metadata.file_modification_time").alias(FILE_MODIFIED),
    ).where(F.trim("value") != "")
    lines = lines.withColumn("__m", F.when(is_json_object("value"), F.from_json("value", "map<string,string>")))
    names = [f.name for f in declared.fields]
    texts, values, out, misfits, failed = {}, {}, [], [], []
    for i, f in enumerate(declared.fields):
        field, text, value = F.col("__m")[f.name], F.col(f"__text{i}"), F.col(f"__value{i}")
        texts[f"__text{i}"] = _as_written(f.name, field) if isinstance(f.dataType, T.NumericType) else field
        values[f"__value{i}"] = convert_text(text, f.dataType, exponents)
        out.append(value.alias(f.name))
        if not isinstance(f.dataType, T.StringType):
            misfit = (text != "") & value.isNull()
            misfits.append(misfit)
            failed.append(F.struct(F.lit(f.name).alias("k"), F.when(misfit, text).alias("v")))
    # The rescue column reads texts and values again, so each is a projection of its own and is made once.
    lines = lines.withColumns(texts).withColumns(values)
    failed_map = F.map_from_entries(F.filter(F.array(*failed), lambda e: e["v"].isNotNull())) if failed else None
    extra = F.map_filter(F.col("__m"), lambda k, v: ~F.array_contains(F.array(*[F.lit(n) for n in names]), k) & (v != ""))
    found = extra if failed_map is None else F.map_concat(failed_map, extra)
    # The path and the maps are only made for lines that have something to rescue.
    path = relative_path(F.col("__path"), root)
    path_entry = F.create_map(F.lit(FILE_PATH_KEY), path)
    corrupt = F.create_map(F.lit("_corrupt_record"), F.col("value"))
    rescued = (
        F.when(F.col("__m").isNull(), F.to_json(F.map_concat(corrupt, path_entry)))
        .when(reduce(or_, misfits, F.size(extra) > 0), F.to_json(F.map_concat(found, path_entry)))
    )
    return lines.select(*out, rescued.alias(rescue_name), path.alias(FILE_PATH), FILE_MODIFIED)


def _read_parquet(spark, files, declared, hints, rescue_name, root) -> DataFrame:
    """All files' columns together, whatever type each file stores them in."""
    groups = read_by_columns(spark, files)
    declared = apply_hints(declared if declared is not None else common_schema([g.schema for g in groups]), hints)
    return reduce(DataFrame.union, [_typed_parquet(group, declared, rescue_name, root) for group in groups])


def _typed_parquet(df: DataFrame, declared: T.StructType, rescue_name: str, root: str | None) -> DataFrame:
    """Files of one schema as ``declared``. Only columns stored in a type that does not fit go through text."""
    stored = {f.name: f.dataType for f in df.schema.fields}
    same = [f.name for f in declared.fields if f.name in stored and widens(stored[f.name], f.dataType)]
    nested = (T.StructType, T.ArrayType, T.MapType)
    text = df.select(
        *[
            (F.to_json(df[name]) if isinstance(kind, nested) else df[name].cast("string")).alias(name)
            for name, kind in stored.items()
            if name not in same
        ],
        *[df[name].cast(declared[name].dataType).alias(f"__same_{name}") for name in same],
        relative_path(F.col("_metadata.file_path"), root).alias(FILE_PATH),
        F.col("_metadata.file_modification_time").alias(FILE_MODIFIED),
    )
    kept = [f"__same_{name}" for name in same]
    others = T.StructType([f for f in declared.fields if f.name not in same])
    typed = rescue_cast(
        text, others, FILE_PATH, passthrough=[*kept, FILE_PATH, FILE_MODIFIED], rescued_column=rescue_name
    )
    columns = [F.col(f"__same_{f.name}").alias(f.name) if f.name in same else F.col(f.name) for f in declared.fields]
    return typed.select(*columns, rescue_name, FILE_PATH, FILE_MODIFIED)
