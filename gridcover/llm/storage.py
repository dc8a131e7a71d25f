"""Work tables and files on the storage that driver and executors share.

``stored`` cuts a long lineage by writing a table and reading it back, so the
loss of an executor repeats only the part after the last stored table.  The
file helpers let tasks write formats that Spark has no writer for: every
attempt of a task writes under a name of its own, and only the names that a
committed manifest lists are ever published or read.
"""

from __future__ import annotations

import tempfile
import uuid

from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession

from gridcover.session import ensure_checkpoint_dir, work_dir


def shared_folder(spark: SparkSession, name: str) -> str:
    """A fresh folder name inside the shared checkpoint folder.

    A local session without such a folder gets a temporary one; a cluster
    must name a shared one in ``spark.checkpoint.dir``.
    """
    if spark.sparkContext.master.startswith("local[") or spark.sparkContext.master == "local":
        ensure_checkpoint_dir(spark, tempfile.mkdtemp(prefix="gridcover-llm-"))
    return work_dir(spark, name)


def stored(df: DataFrame, name: str, partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` as Parquet to a fresh shared folder and return the table read from there."""
    spark, folder = df.sparkSession, shared_folder(df.sparkSession, name)
    df.write.parquet(folder, partitionBy=partition_by)
    return spark.read.schema(df.schema).parquet(folder)


def shuffle_width(spark: SparkSession) -> int:
    """Partitions that the session deals a shuffle over."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def open_folder(uri: str) -> tuple[fs.FileSystem, str]:
    """File system and path of a folder URI (``s3a://`` is the Spark spelling of ``s3://``)."""
    if uri.startswith("file:"):
        uri = "file:///" + uri.removeprefix("file:").lstrip("/")
    elif uri.startswith(("s3a://", "s3n://")):
        uri = "s3://" + uri.split("://", 1)[1]
    return fs.FileSystem.from_uri(uri)


def attempt_name(stem: str) -> str:
    """A temporary name no other attempt of the same task uses."""
    return f"_temporary-{stem}-{uuid.uuid4().hex}"
