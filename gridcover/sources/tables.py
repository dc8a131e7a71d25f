"""Declared schemas of the raw tables and a reader that applies them.

Every job reads its inputs through :func:`read_table`, so column types never
depend on inference, and a coverage log that does not exist yet reads as an
empty frame of the right schema (a fresh deployment has no history).
"""

from __future__ import annotations

import os

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

HOTSPOT_ENTRY = T.StructType(
    [
        T.StructField("address", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("owner", T.StringType()),
        T.StructField("location_hex", T.StringType()),
        T.StructField("online", T.StringType()),
        T.StructField("timestamp_added", T.StringType()),
    ]
)

SCHEMAS: dict[str, T.StructType] = {
    "population_cells": T.StructType(
        [
            T.StructField("fid", T.LongType()),
            T.StructField("h3_index", T.StringType()),
            T.StructField("population", T.DoubleType()),
            T.StructField("wkt", T.StringType()),
        ]
    ),
    "area_shapes": T.StructType(
        [
            T.StructField("feature_id", T.LongType()),
            T.StructField("layer", T.StringType()),
            T.StructField("code", T.StringType()),
            T.StructField("parent_code", T.StringType()),
            T.StructField("level_code", T.LongType()),
            T.StructField("abbrev", T.StringType()),
            T.StructField("name", T.StringType()),
            T.StructField("name_latin1", T.BinaryType()),
            T.StructField("mount_type", T.DoubleType()),
            T.StructField("urbn_type", T.DoubleType()),
            T.StructField("coast_type", T.DoubleType()),
            T.StructField("src_id", T.StringType()),
            T.StructField("src_fid", T.LongType()),
            T.StructField("crs", T.StringType()),
            T.StructField("wkt", T.StringType()),
        ]
    ),
    "country_codes": T.StructType(
        [
            T.StructField("iso", T.StringType()),
            T.StructField("iso_lower", T.StringType()),
            T.StructField("emoji", T.StringType()),
            T.StructField("unicode", T.StringType()),
            T.StructField("name", T.StringType()),
        ]
    ),
    "county_pages": T.StructType(
        [
            T.StructField("page_id", T.LongType()),
            T.StructField("url", T.StringType()),
            T.StructField("fetched_at", T.TimestampType()),
            T.StructField("html", T.StringType()),
        ]
    ),
    "hotspot_pages": T.StructType(
        [
            T.StructField("page_id", T.LongType()),
            T.StructField("crawl_started", T.TimestampType()),
            T.StructField("page_no", T.IntegerType()),
            T.StructField("fetched_at", T.TimestampType()),
            T.StructField("cursor", T.StringType()),
            T.StructField("data", T.ArrayType(HOTSPOT_ENTRY)),
        ]
    ),
    "explorer_updates": T.StructType(
        [
            T.StructField("h3_index", T.StringType()),
            T.StructField("explorer_coverage", T.BooleanType()),
            T.StructField("update_time", T.TimestampType()),
        ]
    ),
    "mappers_updates": T.StructType(
        [
            T.StructField("h3_index", T.StringType()),
            T.StructField("mappers_coverage", T.BooleanType()),
            T.StructField("update_time", T.TimestampType()),
        ]
    ),
    "uplink_replies": T.StructType(
        [
            T.StructField("reply_id", T.LongType()),
            T.StructField("probe_id", T.LongType()),
            T.StructField("child_index", T.StringType()),
            T.StructField("status", T.IntegerType()),
            T.StructField("body", T.StringType()),
            T.StructField("fetched_at", T.TimestampType()),
            T.StructField("landed_at", T.TimestampType()),
        ]
    ),
    "geopackage_files": T.StructType(
        [
            T.StructField("file_id", T.LongType()),
            T.StructField("file_name", T.StringType()),
            T.StructField("content", T.BinaryType()),
        ]
    ),
    "shapefile_archives": T.StructType(
        [
            T.StructField("archive_id", T.LongType()),
            T.StructField("file_name", T.StringType()),
            T.StructField("content", T.BinaryType()),
        ]
    ),
}

# Logs that may legitimately be missing: they start empty and grow by appends.
LOGS = ("explorer_updates", "mappers_updates")


def empty_table(spark: SparkSession, name: str) -> DataFrame:
    return spark.createDataFrame([], SCHEMAS[name])


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read a raw table, ``<name>.parquet`` or ``<name>``, with its declared schema.

    A missing coverage log reads as empty; any other missing table is an error.
    The path's own file system says whether it is there.
    """
    missing = None
    for path in (os.path.join(tables_dir, f"{name}.parquet"), os.path.join(tables_dir, name)):
        try:
            return spark.read.schema(SCHEMAS[name]).parquet(path)
        except AnalysisException as err:
            if err.getCondition() != "PATH_NOT_FOUND":
                raise
            missing = missing or err
    if name in LOGS:
        return empty_table(spark, name)
    raise missing
