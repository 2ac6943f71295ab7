"""Session settings and the shared working folder for job outputs."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job relies on. UTC makes date and timestamp parsing independent of the
# machine; adaptive execution re-plans joins and coalesces partitions at runtime.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "static",
    "spark.ui.enabled": "false",
}


def sized_conf(input_bytes: int, partition_bytes: int = 256 << 20) -> dict[str, str]:
    """Partition sizing for an input of ``input_bytes``.

    Scan splits and shuffle partitions aim at ``partition_bytes`` each so that a task's
    data fits in executor memory without spilling; adaptive execution then merges small
    shuffle partitions and splits skewed ones at runtime, so over-provisioning the
    shuffle count is cheap while under-provisioning it is not.
    """
    shuffle = max(200, -(-input_bytes // partition_bytes))
    return {
        "spark.sql.files.maxPartitionBytes": str(partition_bytes),
        "spark.sql.shuffle.partitions": str(shuffle),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(partition_bytes // 2),
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": str(partition_bytes * 2),
    }


def build_session(master: str | None = None, app_name: str = "pitwall", conf: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the recommended settings applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster this must be set (a folder every executor can reach). In local mode,
    where every task runs on this machine, a fresh temporary folder is used when unset.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; set it to a folder shared by the whole cluster"
        )
    root = tempfile.mkdtemp(prefix="pitwall-")
    spark.sparkContext.setCheckpointDir(root)
    return root


def workspace(spark: SparkSession, *parts: str) -> str:
    """A fresh, unique folder for one run of a job, under the checkpoint root."""
    return "/".join([checkpoint_root(spark), "pitwall", *parts, uuid.uuid4().hex])
