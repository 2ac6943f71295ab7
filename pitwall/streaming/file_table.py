"""Streaming tables fed by the new files of a landing folder.

``StreamingFileTable`` keeps everything beside the table's data under one root::

    data/batch=<id>/        rows appended by micro-batch <id>
    _checkpoint/            the stream's progress: which files were already read
    _refresh_history/       one row per refresh (file, rows, status)
    _after_drop/<n>/        the same again for the table made after the n-th drop

A refresh is one ``availableNow`` run of a Structured Streaming query over the landing
folder: it reads only files the checkpoint has not seen, then stops. The stream carries
file names only (the binary-file source without its ``content`` column); each
micro-batch then reads its files with a batch reader - so files whose headers differ are
still bound by name - and overwrites its own ``batch=<id>`` folder. A micro-batch that is
replayed after a failure rewrites the same folder, so a restart never adds a row twice.
"""

from __future__ import annotations

import datetime as dt
import io
import json
import uuid
from collections.abc import Callable, Sequence

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pitwall.sources.read_files import relative_path
from pitwall.tables.sinks import file_system

HISTORY = T.StructType(
    [
        T.StructField("batch_id", T.LongType()),
        T.StructField("completed_at", T.TimestampType()),
        T.StructField("file_path", T.StringType()),
        T.StructField("num_files", T.LongType()),
        T.StructField("num_output_rows", T.LongType()),
        T.StructField("status", T.StringType()),
    ]
)
# The same columns for the writer of history rows.
LOG_FILE = pa.schema(
    [
        ("batch_id", pa.int64()),
        ("completed_at", pa.timestamp("us", "UTC")),
        ("file_path", pa.string()),
        ("num_files", pa.int64()),
        ("num_output_rows", pa.int64()),
        ("status", pa.string()),
    ]
)
# Files are read however old they are: the stream's age filter is pushed out of reach.
MAX_FILE_AGE = "36500d"
# Schema of the binary-file source; only ``path`` is ever selected, so no content is read.
LISTING = "path STRING, modificationTime TIMESTAMP, length BIGINT, content BINARY"


class StreamingFileTable:
    """A table appended from newly arriving files, one ``refresh()`` at a time."""

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        landing: str,
        load: Callable[[SparkSession, Sequence[str]], DataFrame],
        schema: T.StructType,
        glob: str | None = None,
        max_files_per_refresh: int | None = None,
        landing_root: str | None = None,
    ):
        self.spark = spark
        self.root = root.rstrip("/")
        self.landing = landing
        self.load = load
        self.schema = schema
        self.glob = glob
        self.max_files = max_files_per_refresh
        self.landing_root = landing_root

    def _home(self) -> str:
        """The folder of the table's data and state: a new one after each drop."""
        drops = self._drops()
        return f"{self.root}/_after_drop/{drops}" if drops else self.root

    def _drops(self) -> int:
        files, at = file_system(self.spark, self.root)
        dropped = at(f"{self.root}/_after_drop")
        return len(files.listStatus(dropped)) if files.exists(dropped) else 0

    def drop(self) -> None:
        """Forget the table's rows, history and progress: the next refresh reads every file again.

        The files stay in place for their owner to delete.
        """
        files, at = file_system(self.spark, self.root)
        files.mkdirs(at(f"{self.root}/_after_drop/{self._drops() + 1}"))

    def _stream(self) -> DataFrame:
        reader = (
            self.spark.readStream.format("binaryFile")
            .schema(LISTING)
            .option("recursiveFileLookup", True)
            .option("maxFileAge", MAX_FILE_AGE)
        )
        if self.glob:
            reader = reader.option("pathGlobFilter", self.glob)
        if self.max_files:
            reader = reader.option("maxFilesPerTrigger", self.max_files)
        return reader.load(self.landing).select("path", relative_path(F.col("path"), self.landing_root).alias("shown"))

    def _append_batch(self, batch: DataFrame, batch_id: int) -> int:
        """Append the files of one micro-batch; returns their number."""
        # Only file names reach the driver; the rows are read by the batch reader.
        shown = {r.path: r.shown for r in batch.collect()}
        paths = sorted(shown)
        if not paths:
            return 0
        rows = self.load(self.spark, paths)
        written = Observation(f"batch_{uuid.uuid4().hex}")
        (
            rows.observe(written, F.count(F.lit(1)).alias("n"))
            .write.mode("overwrite")
            .parquet(f"{self._home()}/data/batch={batch_id}")
        )
        only = shown[paths[0]] if len(paths) == 1 else None
        self._log(batch_id, only, len(paths), int(written.get["n"]), "COMPLETED", key=f"batch={batch_id}")
        return len(paths)

    def _log(self, batch_id, file_path, num_files, rows, status, key) -> None:
        """Write one row of the history: a small file, for which no Spark job is started."""
        now = dt.datetime.now(dt.timezone.utc)
        row = pa.Table.from_pylist([dict(zip(LOG_FILE.names, (batch_id, now, file_path, num_files, rows, status)))], LOG_FILE)
        content = io.BytesIO()
        pq.write_table(row, content)
        files, at = file_system(self.spark, self.root)
        out = files.create(at(f"{self._home()}/_refresh_history/{key}/row.parquet"), True)
        out.write(content.getvalue())
        out.close()

    def refresh(self) -> int:
        """Append every file not read before; returns the number of micro-batches run.

        A refresh that finds no new file still logs a row, with no file and 0 rows.
        """
        appended: list[int] = []
        query = (
            self._stream()
            .writeStream.foreachBatch(lambda batch, batch_id: appended.append(self._append_batch(batch, batch_id)))
            .option("checkpointLocation", f"{self._home()}/_checkpoint")
            .trigger(availableNow=True)
            .start()
        )
        query.awaitTermination()
        ran = sum(1 for files in appended if files)
        if ran == 0:
            self._log(None, None, 0, 0, "COMPLETED", key=f"empty-{uuid.uuid4().hex}")
        return ran

    def read(self) -> DataFrame:
        """The table's rows (empty with the table schema before the first refresh)."""
        files, at = file_system(self.spark, self.root)
        data = f"{self._home()}/data"
        if not files.exists(at(data)):
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(data).select(*self.schema.fieldNames())

    def history(self) -> DataFrame:
        """One row per refresh in order: ``refresh`` (1, 2, ...), file, rows, status."""
        log = (
            self.spark.read.schema(HISTORY)
            .option("recursiveFileLookup", True)
            .parquet(f"{self._home()}/_refresh_history")
        )
        # The log has one small row per refresh, so one ordered window is cheap.
        order = Window.orderBy("completed_at", F.coalesce("batch_id", F.lit(1 << 62)))
        return log.select(
            F.row_number().over(order).cast("bigint").alias("refresh"), "file_path", "num_output_rows", "status"
        )


def stream_files_to_parquet(
    spark: SparkSession, source: DataFrame, root: str, shape: Callable[[DataFrame], DataFrame] | None = None
) -> int:
    """Append everything that a streaming DataFrame has to read to the Parquet data at ``root``.

    ``shape`` turns the rows of a micro-batch into those to write, such as their counts.
    Each micro-batch overwrites its own folder, so one that is replayed adds nothing twice.
    Returns the number of rows of this run.
    """
    appended: list[int] = []

    def append(batch: DataFrame, batch_id: int) -> None:
        written = Observation(f"batch_{uuid.uuid4().hex}")
        rows = shape(batch) if shape else batch
        rows.observe(written, F.count(F.lit(1)).alias("n")).write.mode("overwrite").parquet(f"{root}/data/batch={batch_id}")
        appended.append(int(written.get["n"]))

    query = (
        source.writeStream.foreachBatch(append)
        .option("checkpointLocation", f"{root}/_checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return sum(appended)


def kept_schema(spark: SparkSession, root: str, infer: Callable[[], T.StructType]) -> T.StructType:
    """The schema kept at ``root``; the first call infers and writes it."""
    files, at = file_system(spark, root)
    path = f"{root.rstrip('/')}/_schema"
    if not files.exists(at(f"{path}/_SUCCESS")):
        spark.createDataFrame([(infer().json(),)], "value STRING").coalesce(1).write.mode("overwrite").text(path)
    return T.StructType.fromJson(json.loads(spark.read.text(path).first().value))
