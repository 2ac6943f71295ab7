"""Versioned tables on plain Parquet: every write is a numbered version with an audit row.

Layout under the table's root folder::

    _history/version=<n>/   one audit row per version (operation, counters, schema and
                            the folders that make up the version)
    data/<id>/              Parquet data written by one version
    files/<id>/             paths of the source files loaded by one version (load-once)

A write first puts its data in a fresh folder and only then appends the audit row, so a
failed job leaves nothing visible: readers follow audit rows only. A version lists the
folders that make it up: an append lists the previous ones plus its own, and a merge lists
the one that it wrote the whole table to. Every older version stays readable. One writer at a time is assumed.
"""

from __future__ import annotations

import datetime as dt
import json
import uuid
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Observation, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pitwall.tables.sinks import file_system

HISTORY_SCHEMA = T.StructType(
    [
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("operation", T.StringType()),
        T.StructField("parameters", T.MapType(T.StringType(), T.StringType())),
        T.StructField("num_affected_rows", T.LongType()),
        T.StructField("num_inserted_rows", T.LongType()),
        T.StructField("num_updated_rows", T.LongType()),
        T.StructField("num_deleted_rows", T.LongType()),
        T.StructField("rows_after", T.LongType()),
        T.StructField("schema_json", T.StringType()),
        T.StructField("data_dirs", T.ArrayType(T.StringType())),
        T.StructField("file_dirs", T.ArrayType(T.StringType())),
        T.StructField("num_files", T.LongType()),
    ]
)


class TableError(Exception):
    """A write was refused; the table is unchanged."""


class SchemaMismatchError(TableError):
    """The input has columns the target lacks and schema evolution was not requested."""

    def __init__(self, columns: Sequence[str], what: str = "input"):
        self.columns = list(columns)
        super().__init__(
            f"schema mismatch: the {what} has columns the target table lacks: {', '.join(self.columns)}; "
            "enable schema evolution to add them"
        )


def _schema(schema: T.StructType | str | None) -> T.StructType:
    if schema is None:
        return T.StructType([])
    return schema if isinstance(schema, T.StructType) else T.StructType.fromDDL(schema)


class VersionedTable:
    """A Parquet table whose writes are versions with an audit row each."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        # Audit rows seen or written by this object (one writer at a time is assumed).
        self._cache: list[Row] | None = None

    # ---- creation and metadata -------------------------------------------------------

    @classmethod
    def create(
        cls, spark: SparkSession, root: str, schema: T.StructType | str | None = None
    ) -> VersionedTable:
        """Create an empty table (version 0). Without a schema the table has no columns
        and takes the schema of its first load."""
        table = cls(spark, root)
        table._cache = []
        try:
            table._commit("CREATE TABLE", _schema(schema), [], [], rows_after=0)
        except Exception as err:
            if "already exists" in str(err).lower() or "PATH_ALREADY_EXISTS" in str(err):
                raise TableError(f"a table already exists at {root}") from err
            raise
        return table

    def history(self) -> DataFrame:
        """One row per version, newest last when ordered by ``version``."""
        return self.spark.read.parquet(f"{self.root}/_history")

    def _entries(self) -> list[Row]:
        # One small row per version: metadata only. Another writer may have added versions.
        if self._cache is None or len(self._cache) != self._stored_versions():
            self._cache = sorted(self.history().collect(), key=lambda r: r.version)
        return self._cache

    def _stored_versions(self) -> int:
        files, at = file_system(self.spark, self.root)
        if not files.exists(at(f"{self.root}/_history")):
            return 0
        return sum(self._is_written(v.getPath()) for v in files.listStatus(at(f"{self.root}/_history")) if v.isDirectory())

    def _is_written(self, folder) -> bool:
        """Whether an audit folder holds its row; a run that broke off may leave one without."""
        files, _ = file_system(self.spark, self.root)
        return any(f.getPath().getName().startswith("part-") for f in files.listStatus(folder))

    def _entry(self, version: int | None = None) -> Row:
        entries = self._entries()
        if not entries:
            raise TableError(f"no table at {self.root}")
        if version is None:
            return entries[-1]
        for e in entries:
            if e.version == version:
                return e
        raise TableError(f"version {version} does not exist (latest is {entries[-1].version})")

    def latest_version(self) -> int:
        return self._entry().version

    def schema(self, version: int | None = None) -> T.StructType:
        return T.StructType.fromJson(json.loads(self._entry(version).schema_json))

    # ---- reading -----------------------------------------------------------------------

    def read(self, version: int | None = None) -> DataFrame:
        """The table as of ``version`` (latest by default)."""
        e = self._entry(version)
        schema = T.StructType.fromJson(json.loads(e.schema_json))
        if not e.data_dirs:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*e.data_dirs)

    def loaded_file_count(self) -> int:
        """Number of source files loaded so far, from the audit row (no data is read)."""
        return int(self._entry().num_files or 0)

    def loaded_files(self) -> DataFrame:
        """Paths of every source file loaded so far (one column, ``path``)."""
        e = self._entry()
        if not e.file_dirs:
            return self.spark.createDataFrame([], "path STRING")
        return self.spark.read.schema("path STRING").parquet(*e.file_dirs).select("path")

    # ---- writing -----------------------------------------------------------------------

    def new_dir(self, kind: str) -> str:
        return f"{self.root}/{kind}/{uuid.uuid4().hex}"

    def _commit(
        self,
        operation: str,
        schema: T.StructType,
        data_dirs: Sequence[str],
        file_dirs: Sequence[str],
        rows_after: int,
        inserted: int = 0,
        updated: int = 0,
        deleted: int = 0,
        parameters: Mapping[str, str] | None = None,
        num_files: int | None = None,
    ) -> int:
        entries = self._entries()
        if num_files is None:
            num_files = entries[-1].num_files if entries else 0
        version = entries[-1].version + 1 if entries else 0
        row = (
            dt.datetime.now(dt.timezone.utc).replace(tzinfo=None),
            operation,
            dict(parameters or {}),
            inserted + updated + deleted,
            inserted,
            updated,
            deleted,
            rows_after,
            schema.json(),
            list(data_dirs),
            list(file_dirs),
            num_files,
        )
        folder = f"{self.root}/_history/version={version}"
        files, at = file_system(self.spark, folder)
        if files.exists(at(folder)) and self._is_written(at(folder)):
            raise TableError(f"version {version} already exists at {self.root}")
        self.spark.createDataFrame([row], HISTORY_SCHEMA).coalesce(1).write.mode("append").parquet(folder)
        names = ["version", *HISTORY_SCHEMA.fieldNames()]
        entries.append(Row(**dict(zip(names, (version, *row)))))
        return version

    def write_paths(self, paths: DataFrame) -> tuple[str, int]:
        """Write the distinct source files of ``paths`` (column ``path``); their folder and number."""
        seen, folder = Observation(f"paths_{uuid.uuid4().hex}"), self.new_dir("files")
        paths.distinct().observe(seen, F.count(F.lit(1)).alias("n")).write.parquet(folder)
        return folder, int(seen.get["n"])

    def append(
        self,
        df: DataFrame,
        operation: str = "WRITE",
        merge_schema: bool = False,
        file_dir: str | None = None,
        new_files: int = 0,
        parameters: Mapping[str, str] | None = None,
    ) -> dict:
        """Append ``df`` as a new version.

        ``file_dir`` holds the paths of the ``new_files`` source files that the rows come from;
        the same version records them as loaded. Columns the table lacks are refused unless
        ``merge_schema``; a table without columns takes the schema of ``df``.
        """
        e = self._entry()
        schema = evolve_schema(T.StructType.fromJson(json.loads(e.schema_json)), df.schema, merge_schema)
        written = Observation(f"append_{uuid.uuid4().hex}")
        data_dir = self.write_data(align(df.observe(written, F.count(F.lit(1)).alias("rows")), schema))
        inserted = int(written.get["rows"])
        version = self._commit(
            operation, schema, [*e.data_dirs, data_dir], [*e.file_dirs, *([file_dir] if file_dir else [])],
            e.rows_after + inserted, inserted=inserted, parameters=parameters, num_files=e.num_files + new_files,
        )
        return {"version": version, "num_affected_rows": inserted, "num_inserted_rows": inserted}

    def write_data(self, df: DataFrame) -> str:
        """Write ``df`` to a fresh data folder (not yet visible to readers)."""
        data_dir = self.new_dir("data")
        df.write.mode("error").parquet(data_dir)
        return data_dir

    def commit_data(
        self,
        operation: str,
        schema: T.StructType,
        data_dirs: Sequence[str],
        rows_after: int,
        inserted: int = 0,
        updated: int = 0,
        deleted: int = 0,
        parameters: Mapping[str, str] | None = None,
    ) -> int:
        """Publish folders written by ``write_data`` as the complete content of a new version."""
        return self._commit(
            operation, schema, data_dirs, list(self._entry().file_dirs), rows_after,
            inserted=inserted, updated=updated, deleted=deleted, parameters=parameters,
        )


def evolve_schema(target: T.StructType, incoming: T.StructType, merge_schema: bool) -> T.StructType:
    """The target schema extended by the incoming columns it lacks (names compared exactly)."""
    if not target.fields:
        return T.StructType([T.StructField(f.name, f.dataType, True) for f in incoming.fields])
    names = {f.name for f in target.fields}
    extra = [f for f in incoming.fields if f.name not in names]
    if extra and not merge_schema:
        raise SchemaMismatchError([f.name for f in extra])
    return T.StructType([*target.fields, *[T.StructField(f.name, f.dataType, True) for f in extra]])


def align(df: DataFrame, schema: T.StructType) -> DataFrame:
    """``df`` in the order and types of ``schema``; missing columns are typed NULLs."""
    have = set(df.columns)
    return df.select(
        *[
            (F.col(f.name).cast(f.dataType) if f.name in have else F.lit(None).cast(f.dataType)).alias(f.name)
            for f in schema.fields
        ]
    )
