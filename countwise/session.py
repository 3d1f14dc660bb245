"""Session settings and the shared folder that jobs write to."""

from __future__ import annotations

import hashlib
import os
import tempfile

from pyspark.sql import SparkSession

#: Settings every job relies on: adaptive execution re-plans joins and
#: partition counts from runtime sizes and splits skewed shuffle partitions,
#: a pinned time zone keeps date arithmetic stable across machines,
#: streaming state (per snapshot, per file) lives in RocksDB instead of the
#: executors' heap, and a task that writes up to a hundred folders of a
#: partitioned table keeps a file open in each instead of sorting its rows.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.maxConcurrentOutputFileWriters": "100",
}

#: Suggested settings for a large cluster (passed as ``extra_conf``): bigger
#: scan splits cut the task count on very large tables, and the initial
#: shuffle width is generous because adaptive execution coalesces it to
#: ``advisoryPartitionSizeInBytes`` at run time.
CLUSTER_CONF = {
    "spark.sql.files.maxPartitionBytes": str(512 * 1024 * 1024),
    "spark.sql.shuffle.partitions": "8000",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(256 * 1024 * 1024),
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": str(64 * 1024 * 1024),
}


def build_session(master: str = "local[*]", app_name: str = "countwise",
                  shuffle_partitions: int | None = None,
                  extra_conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the library's settings.

    On a cluster pass the cluster's master and leave ``shuffle_partitions``
    unset so adaptive execution sizes the shuffles.
    """
    builder = SparkSession.builder.master(master).appName(app_name)
    conf = dict(DEFAULT_CONF)
    conf["spark.ui.enabled"] = "false"
    conf["spark.ui.showConsoleProgress"] = "false"
    if shuffle_partitions is not None:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra_conf or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    apply_session_conf(spark)
    return spark


def apply_session_conf(spark: SparkSession) -> None:
    """Apply the runtime settings to an existing session."""
    for key, value in DEFAULT_CONF.items():
        spark.conf.set(key, value)


def _context(spark: SparkSession):
    """The session's SparkContext, or None for a remote (Connect) session."""
    try:
        return spark.sparkContext
    except Exception:
        return None


def parallelism(spark: SparkSession) -> int:
    """Default task parallelism of the cluster behind ``spark``."""
    sc = _context(spark)
    if sc is not None:
        return sc.defaultParallelism
    return int(spark.conf.get("spark.default.parallelism", "8"))


#: Session setting that keeps the folder chosen by ``checkpoint_root``, so that
#: every later call returns the same one.
LOCAL_ROOT = "spark.countwise.checkpointRoot"


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster this must be set to a folder every executor can reach.  Only
    when it is unset in local mode (a test or a laptop run) does this create a
    private folder and register it; on a cluster an unset folder is an error,
    because a machine-local folder is not visible to the executors.
    """
    sc = _context(spark)
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.conf.get(LOCAL_ROOT, None)
    if not root and sc is not None:
        root = sc.getConf().get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if sc is None or not sc.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to storage shared by all executors")
        root = tempfile.mkdtemp(prefix="countwise-")
        sc.setCheckpointDir(root)
    spark.conf.set(LOCAL_ROOT, root)
    return root.rstrip("/")


#: Version of the on-disk layout of job outputs; part of every job folder's
#: name so outputs of an older layout are never read back as current.
OUTPUT_LAYOUT = "2"


def job_folder(spark: SparkSession, job: str, *scope: str) -> str:
    """A stable output folder for ``job`` under the shared checkpoint folder.

    ``scope`` (for example the input folder) is hashed into the name so two
    inputs never share outputs, while a rerun on the same input replaces its
    own earlier output.
    """
    digest = hashlib.sha1("\x1f".join((OUTPUT_LAYOUT, *scope)).encode()).hexdigest()[:12]
    return os.path.join(checkpoint_root(spark), "countwise", job, digest)
