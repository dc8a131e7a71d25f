"""Tables held in landed web pages and files.

* :func:`county_list` turns the fixed-width table in the first ``<pre>``
  block of each page into typed rows.  Line 2 of the block is the header and
  line 3 a ruler of dash runs; each run's length plus one is a column width,
  and the last column is 99 wide.  Every step is a column expression over
  one page, so pages parse in parallel.
* :func:`read_geojson` reads GeoJSON FeatureCollection files into the
  feature table, one row per feature.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gridcover.functions.wkt import GEOM

# Header texts renamed to column names; '-' becomes '_' in every name.
HEADER_RENAMES = {"2010 pop.": "Pop_2010"}
# Columns of the county list and the integer ones among them.
COUNTY_COLUMNS = ["County", "T", "HASC", "FIPS", "Pop_2010", "Area_mi", "Area_km", "Seat"]
COUNTY_INTEGERS = ["Pop_2010", "Area_mi", "Area_km"]
LAST_WIDTH = 99


def county_list(pages: DataFrame) -> DataFrame:
    """One typed row per data line of each page's first fixed-width block."""
    block = F.regexp_extract(F.col("html"), r"(?s)<pre[^>]*>(.*?)</pre>", 1)
    staged = pages.select("page_id", F.split(block, "\r\n").alias("lines"), F.instr(F.col("html"), "<pre").alias("_has"))
    staged = staged.where(F.col("_has") > 0).select(
        "page_id", "lines", F.get("lines", 1).alias("header"), F.get("lines", 2).alias("ruler")
    )
    runs = F.regexp_extract_all(F.col("ruler"), F.lit("-+"), 0)
    widths = F.transform(runs, lambda r, i: F.when(i == F.size(runs) - 1, F.lit(LAST_WIDTH)).otherwise(F.length(r) + 1))
    staged = staged.withColumn("widths", widths)
    starts = F.transform(
        F.col("widths"),
        lambda w, i: F.aggregate(F.slice(F.col("widths"), 1, i), F.lit(0), lambda a, b: a + b) + 1,
    )
    staged = staged.withColumn("starts", starts)

    def fields(line):
        return F.transform(F.arrays_zip(F.col("starts").alias("s"), F.col("widths").alias("w")), lambda sw: F.trim(F.substr(line, sw.s, sw.w)))

    def rename(n):
        out = n
        for old, new in HEADER_RENAMES.items():
            out = F.when(n == old, F.lit(new)).otherwise(out)
        return F.regexp_replace(out, "-", "_")

    staged = staged.withColumn("names", F.transform(fields(F.col("header")), rename))
    lines = staged.select("page_id", "names", "starts", "widths", "header", "ruler", F.posexplode("lines").alias("_i", "line"))
    skip = (F.trim("line") == "") | (F.trim("line") == F.trim("header")) | (F.trim("line") == F.trim("ruler"))
    data = lines.where((F.col("_i") > 2) & ~skip)
    values = F.transform(fields(F.col("line")), lambda v: F.regexp_replace(v, ",", ""))
    data = data.select("page_id", (F.col("_i") + 1).cast("int").alias("line_no"), F.map_from_arrays("names", values).alias("_m"))
    cols = []
    for c in COUNTY_COLUMNS:
        v = F.element_at(F.col("_m"), F.lit(c))
        cols.append((v.try_cast("long") if c in COUNTY_INTEGERS else v).alias(c))
    return data.select("page_id", "line_no", *cols)


FEATURE_PROPERTIES = T.StructType(
    [
        T.StructField("feature_id", T.LongType()),
        T.StructField("layer", T.StringType()),
        T.StructField("code", T.StringType()),
        T.StructField("parent_code", T.StringType()),
        T.StructField("level_code", T.LongType()),
        T.StructField("name", T.StringType()),
    ]
)

def read_geojson(spark: SparkSession, path: str, properties: T.StructType = FEATURE_PROPERTIES) -> DataFrame:
    """Features of GeoJSON FeatureCollection files as (properties..., geom).

    Coordinates are read as raw JSON text and decoded by geometry type, so
    Polygon and MultiPolygon features share one column; missing properties
    read as null and extra ones are ignored.
    """
    schema = T.StructType(
        [
            T.StructField("type", T.StringType()),
            T.StructField(
                "features",
                T.ArrayType(
                    T.StructType(
                        [
                            T.StructField("properties", properties),
                            T.StructField(
                                "geometry",
                                T.StructType([T.StructField("type", T.StringType()), T.StructField("coordinates", T.StringType())]),
                            ),
                        ]
                    )
                ),
            ),
        ]
    )
    files = spark.read.schema(schema).option("multiLine", True).json(path)
    feats = files.select(F.explode("features").alias("f")).select("f.properties.*", F.col("f.geometry.type").alias("_t"), F.col("f.geometry.coordinates").alias("_c"))
    pos = "array<array<array<double>>>"
    poly = F.from_json(F.col("_c"), pos)
    multi = F.from_json(F.col("_c"), "array<array<array<array<double>>>>")
    nested = F.when(F.col("_t") == "Polygon", F.array(poly)).when(F.col("_t") == "MultiPolygon", multi)
    staged = feats.withColumn("_n", nested)
    geom = F.transform(
        F.col("_n"),
        lambda p: F.transform(p, lambda r: F.transform(r, lambda v: F.struct(F.get(v, 0).alias("lon"), F.get(v, 1).alias("lat")))),
    ).cast(GEOM)
    return staged.select(*[f.name for f in properties.fields], geom.alias("geom"))
