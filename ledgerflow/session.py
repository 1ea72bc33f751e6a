"""Session settings and the shared work folder for staged files and state."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings that suit every job in the package, at any scale.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


# Bytes of input per task that leaves room to sort and spill comfortably.
PARTITION_BYTES = 256 * 1024 * 1024


def sized_conf(input_bytes: int, partition_bytes: int = PARTITION_BYTES) -> dict[str, str]:
    """Partition settings for a job reading about ``input_bytes``.

    Scan splits and shuffle partitions both aim at ``partition_bytes`` per
    task; adaptive execution starts from that many shuffle partitions and
    merges small ones, so a selective job does not pay for empty tasks.
    For example 100 TB gives about 373,000 initial shuffle partitions.
    """
    parts = max(200, -(-input_bytes // partition_bytes))
    return {
        "spark.sql.files.maxPartitionBytes": str(partition_bytes),
        "spark.sql.shuffle.partitions": str(parts),
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum": str(parts),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(partition_bytes),
    }


def build_session(master: str | None = None, app_name: str = "ledgerflow",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Get or create a session with the recommended settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def session_with(spark: SparkSession, conf: dict[str, str]) -> SparkSession:
    """A session beside ``spark`` with its settings and ``conf``; ``spark`` keeps its own."""
    session = spark.newSession()
    own = {key: value for key, value in spark.conf.getAll.items() if spark.conf.isModifiable(key)}
    for key, value in {**own, **conf}.items():
        session.conf.set(key, value)
    return session


def work_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints, staged files and job state.

    It is the cluster's ``spark.checkpoint.dir``. When that is unset and Spark
    runs in local mode, a fresh local folder is made and set as the checkpoint
    folder; on a cluster an unset folder is an error, since a machine-local
    folder would not survive the loss of an executor.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    root = tempfile.mkdtemp(prefix="ledgerflow-")
    spark.sparkContext.setCheckpointDir(root)
    return root


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A new, unused folder path under the work root for one run of a job.

    Nothing is created here: Spark's writers and the Hadoop file system make
    folders as they write, on any file system the root names.
    """
    return f"{work_root(spark)}/{name}/{uuid.uuid4().hex}"
