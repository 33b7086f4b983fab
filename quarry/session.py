"""Session construction and shared work folders.

Jobs that must write intermediate results (round trips, published k-means
centroids, streaming checkpoints and sinks) place them under the folder the
cluster names in ``spark.checkpoint.dir``.  On a cluster that folder is shared
storage (HDFS, object store), so every executor and a restarted driver see the
same files.  Only a local-mode session without that setting gets a fresh
temporary folder.
"""

from __future__ import annotations

import tempfile
import uuid
from math import ceil

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

TEXT_PER_TASK = 16_000_000


def build_session(master: str | None = None, app_name: str = "quarry",
                  shuffle_partitions: int | None = None, extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings these jobs are tuned for.

    Adaptive execution coalesces small shuffle partitions and splits skewed
    ones; the UI stays off because nothing here serves pages.
    """
    b = SparkSession.builder.appName(app_name)
    if master:
        b = b.master(master)
    conf = {
        "spark.ui.enabled": "false",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
        "spark.sql.streaming.stateStore.providerClass":
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    }
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for k, v in conf.items():
        b = b.config(k, v)
    return b.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and job outputs.

    Reads ``spark.checkpoint.dir`` (or a directory set on the context).  When
    neither is set, a local-mode session gets a new temporary folder; any other
    master must be configured explicitly, because a machine-local folder is not
    visible to other executors.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder before running this job")
        root = tempfile.mkdtemp(prefix="quarry-")
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A fresh, not yet existing folder under :func:`checkpoint_root`."""
    return f"{checkpoint_root(spark)}/quarry/{name}-{uuid.uuid4().hex[:12]}"


def spread(df: DataFrame) -> DataFrame:
    """``df`` in at least one partition per core, for rows that are moved once and then serve many passes."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    return df if df.rdd.getNumPartitions() >= cores else df.repartition(cores)


def in_small_parts(rows: DataFrame, text_col: str, *keys: Column | str) -> DataFrame:
    """``rows`` dealt by ``keys`` so that a task gets about ``TEXT_PER_TASK`` characters, for steps that hold what they have seen.

    A task that scans a large file would otherwise hold all of its distinct
    values at once.  Small tables stay as they are.
    """
    parts = ceil((rows.agg(F.sum(F.length(text_col))).first()[0] or 0) / TEXT_PER_TASK)
    return rows if parts <= 1 else rows.repartition(max(parts, rows.sparkSession.sparkContext.defaultParallelism), *keys)
