"""Session settings, table loading and per-run working folders.

Every job in this library reads its inputs from a folder of Parquet tables
(one ``<name>.parquet`` per table) and writes what it materializes (stream
tables, checkpoints, quarantine tables, committed offsets) below the folder
the cluster names in ``spark.checkpoint.dir``.  That folder is expected to be
shared storage on a cluster; a machine-local fallback is only taken in local
mode when the setting is missing.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings the jobs are tuned for.  AQE re-plans joins at runtime: a join side
# that turns out small is broadcast only after its real size is measured, and
# skewed shuffle partitions (one hot stream or key) are split.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    # Streaming state (deduplicated positions, open windows) lives in RocksDB
    # on executor disk instead of the JVM heap, so it can outgrow memory.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str = "local[*]", app: str = "keyedstreams",
                  shuffle_partitions: int = 8, extra: dict | None = None) -> SparkSession:
    """Create (or fetch) a session with the settings the jobs expect."""
    builder = SparkSession.builder.master(master).appName(app)
    conf = dict(RECOMMENDED_CONF)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for k, v in conf.items():
        builder = builder.config(k, v)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("WARN")
    return spark


def load(spark: SparkSession, tables: str, name: str) -> DataFrame:
    """Read table ``name`` from a folder of Parquet tables."""
    return spark.read.parquet(os.path.join(tables, f"{name}.parquet"))


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and materialized tables.

    Read from ``spark.checkpoint.dir``.  Only a local-mode session without the
    setting gets a fresh folder of its own (and the setting is filled in).
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if root:
        return root
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder on shared storage")
    root = tempfile.mkdtemp(prefix="keyedstreams-")
    spark.sparkContext.setCheckpointDir(root)
    return spark.sparkContext.getCheckpointDir() or root


def run_dir(spark: SparkSession, job: str) -> str:
    """A new folder below the checkpoint root for one run of ``job``.

    Each run gets its own folder, so reruns never see an earlier run's state
    unless the caller passes that folder back in explicitly.
    """
    root = checkpoint_root(spark)
    path = os.path.join(root, "keyedstreams", f"{job}-{uuid.uuid4().hex[:12]}")
    if "://" not in path or path.startswith("file:"):
        os.makedirs(_local(path), exist_ok=True)
    return path


def file_system(spark: SparkSession, folder: str):
    """The file system that holds ``folder``, and its path there."""
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def finished(spark: SparkSession, folder: str) -> bool:
    """Whether a write to ``folder`` has completed."""
    fs, path = file_system(spark, f"{folder}/_SUCCESS")
    return fs.exists(path)


def _local(path: str) -> str:
    return path[len("file:"):] if path.startswith("file:") else path
