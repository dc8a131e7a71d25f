"""Append-only logs that can be rewritten while others read and append.

Every write puts its rows into a part of its own and then adds one note beside
the log: which part it adds and which parts that one replaces.  Readers open the
parts that are added and not replaced, so a rewrite takes effect at once and
whole.  Rows appended during a rewrite lie in parts that it doesn't
replace, and replaced parts stay for readers that began with them.  Any number of
jobs may append; one at a time may rewrite.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Iterable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from gridcover.sinks.tables import prepare

_NOTES = "part string, replaces array<string>"


def _notes(spark: SparkSession, path: str) -> list:
    try:
        return spark.read.schema(_NOTES).parquet(f"{path}-parts").collect()  # one small row per write
    except AnalysisException as err:
        if err.getCondition() != "PATH_NOT_FOUND":
            raise
        return []


def replaced_parts(spark: SparkSession, path: str) -> dict[str, str]:
    """Every replaced part, with the part that took its place."""
    return {old: note.part for note in _notes(spark, path) for old in note.replaces}


def live_parts(spark: SparkSession, path: str) -> list[str]:
    """The parts that make up the log now, oldest first."""
    notes = _notes(spark, path)
    return sorted({n.part for n in notes} - {old for n in notes for old in n.replaces})


def read_parts(spark: SparkSession, path: str, schema: T.StructType, parts: Sequence[str]) -> DataFrame:
    """The rows of some parts of a log."""
    if not parts:
        return spark.createDataFrame([], schema)
    folders = [f"{path}/part={p}" for p in parts]
    return spark.read.schema(schema).option("basePath", path).parquet(*folders).select(*schema.fieldNames())


def write_part(rows: DataFrame, path: str, partition_by: Sequence[str] = (), sort_by: Sequence[str] = (), replaces: Iterable[str] = ()) -> str:
    """Append ``rows`` to the log as one part that takes the place of the parts in ``replaces``."""
    part = f"v{time.time_ns():020d}{uuid.uuid4().hex[:8]}"
    prepare(rows, partition_by, sort_by, None).write.partitionBy(*partition_by).parquet(f"{path}/part={part}")
    rows.sparkSession.createDataFrame([(part, sorted(replaces))], _NOTES).coalesce(1).write.mode("append").parquet(f"{path}-parts")
    return part
