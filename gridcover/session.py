"""Spark session settings and shared-folder helpers."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import SparkSession

# Settings every job relies on: UTC timestamps and adaptive execution, which
# coalesces small shuffles and splits skewed join partitions at run time.  Streams
# keep their state on disk, as it holds a row for every probe ever decided.
SESSION_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the settings the jobs depend on to an existing session."""
    for key, value in SESSION_DEFAULTS.items():
        spark.conf.set(key, value)
    return spark


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app_name: str = "gridcover", driver_memory: str = "8g") -> SparkSession:
    """A session for local runs and tests; clusters pass their own settings."""
    builder = (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", driver_memory)
    )
    for key, value in SESSION_DEFAULTS.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints and work tables.

    Raises when it is unset: work tables must live on storage every executor
    sees, so a job never falls back to a machine-local folder.
    """
    path = spark.sparkContext.getCheckpointDir()
    if not path:
        path = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not path:
        raise RuntimeError("set spark.checkpoint.dir (or SparkContext.setCheckpointDir) to a shared folder")
    return path


def ensure_checkpoint_dir(spark: SparkSession, fallback: str) -> str:
    """The configured checkpoint folder, or ``fallback`` when none is set (local runs)."""
    try:
        return checkpoint_dir(spark)
    except RuntimeError:
        spark.sparkContext.setCheckpointDir(fallback)
        return checkpoint_dir(spark)


def work_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run's work table, inside the checkpoint folder."""
    return os.path.join(checkpoint_dir(spark), "work", f"{name}-{uuid.uuid4().hex}")
