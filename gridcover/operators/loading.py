"""Typed loads of the population layer and the boundary layers.

Each loader returns the usable rows; rows that cannot be used carry a
``reason`` and go to a rejects table instead of being dropped silently.
Everything is column expressions over the raw rows, so loads are narrow
(no shuffle) and scale with the input files.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridcover.functions import geometry as G
from gridcover.functions import wkt as W
from gridcover.functions.outlines import plain_centroid

POPULATION_COLUMNS = ["fid", "h3_index", "population", "lon", "lat"]
BOUNDARY_COLUMNS = [
    "feature_id", "layer", "code", "parent_code", "level_code", "abbrev", "name",
    "mount_type", "urbn_type", "coast_type", "geom",
]


def round_half_away(x: Column) -> Column:
    """Round a double to the nearest integer, halves away from zero; NaN gives null."""
    return F.when(~F.isnan(x), F.round(x, 0).cast("long"))


def _with_plain_centroid(raw: DataFrame) -> DataFrame:
    """Add ``_plain``, the centroid of a plain outline, and ``_text``, the WKT that still needs the general parser."""
    return raw.withColumn("_plain", plain_centroid("wkt")).withColumn("_text", F.when(F.col("_plain").isNull(), F.col("wkt")))


def _population_checked(raw: DataFrame) -> DataFrame:
    df = W.with_parsed(_with_plain_centroid(raw), "_text", "_geom", kind_out="_kind")
    df = W.with_repaired(df, "_geom", "_fixed", all_ok_out="_rings_ok")
    reason = (
        F.when(F.col("h3_index").isNull(), "null h3_index")
        .when(F.col("population").isNull(), "null population")
        .when(F.isnan("population"), "NaN population")
        .when(F.col("_plain").isNotNull(), F.lit(None))
        .when(F.col("wkt").isNull(), "null wkt")
        .when(F.col("_kind") != "POLYGON", "not a POLYGON")
        .when(F.col("_geom").isNull(), "unreadable wkt")
        .when(~F.col("_rings_ok"), "ring with fewer than three distinct vertices")
    )
    df = df.withColumn("reason", reason).withColumn("_outer", F.when(F.col("reason").isNull(), F.get("_fixed", 0)))
    return G.with_centroid(df, "_outer", "_centre", holes=False).withColumn("_centre", F.coalesce("_plain", "_centre"))


def population_checked(raw: DataFrame) -> DataFrame:
    """Every raw population row with its centroid and, when unusable, a reason.

    Store this once and split it with :func:`loaded_population` and
    :func:`rejected_population`: the parse then runs once per row.
    """
    checked = _population_checked(raw)
    return checked.select(
        *raw.columns,
        "reason",
        F.when(F.col("reason").isNull(), F.col("_centre.lon")).alias("lon"),
        F.when(F.col("reason").isNull(), F.col("_centre.lat")).alias("lat"),
    )


def loaded_population(checked: DataFrame) -> DataFrame:
    """The usable rows of a checked population table, with rounded population."""
    return checked.where(F.col("reason").isNull()).select(
        "fid", "h3_index", round_half_away(F.col("population")).alias("population"), "lon", "lat"
    )


def rejected_population(checked: DataFrame, raw_columns: list[str]) -> DataFrame:
    return checked.where(F.col("reason").isNotNull()).select(*raw_columns, "reason")


def load_population(raw: DataFrame) -> DataFrame:
    """Usable population cells: rounded population and the cell centroid.

    A row is usable when its id and population are set (not NaN) and its WKT
    is a POLYGON whose rings all keep three distinct vertices after repair.
    """
    return loaded_population(population_checked(raw))


def population_rejects(raw: DataFrame) -> DataFrame:
    """Raw population rows that :func:`load_population` leaves out, with a reason."""
    return rejected_population(population_checked(raw), raw.columns)


def centroids_checked(raw: DataFrame) -> DataFrame:
    """Every population row with the centroid of its polygon (holes subtracted) and whether the polygon is usable.

    Store this before choosing the usable rows, or Spark parses the text once for the choice and again for the centroid.
    """
    df = W.with_parsed(_with_plain_centroid(raw.select("fid", "h3_index", "wkt")), "_text", "_geom", kind_out="_kind")
    df = W.with_repaired(df, "_geom", "_fixed")
    ok = (F.col("_kind") == "POLYGON") & F.col("_geom").isNotNull() & (F.size("_fixed") == 1)
    df = df.withColumn("usable", F.col("_plain").isNotNull() | F.coalesce(ok, F.lit(False)))
    df = G.with_centroid(df.withColumn("_rings", F.when(F.col("usable"), F.get("_fixed", 0))), "_rings", "c", holes=True)
    centre = F.coalesce("_plain", "c")
    return df.select("fid", "h3_index", centre.lon.alias("lon"), centre.lat.alias("lat"), "usable")


def usable_centroids(checked: DataFrame) -> DataFrame:
    return checked.where("usable").drop("usable")


def cell_centroids(raw: DataFrame) -> DataFrame:
    """Centroid of every readable population polygon (holes subtracted)."""
    return usable_centroids(centroids_checked(raw))


def _to_lonlat(geom: Column, crs: Column) -> Column:
    """Bring a shape to lon/lat degrees; an unknown coordinate system fails the job."""
    return (
        F.when(crs == G.LONLAT, geom)
        .when(crs == G.WEB_MERCATOR, G.mercator_to_lonlat(geom))
        .otherwise(F.raise_error(F.concat(F.lit("unsupported coordinate system: "), F.coalesce(crs, F.lit("null")))))
        .cast(W.GEOM)
    )


def _boundaries_checked(raw: DataFrame) -> DataFrame:
    df = W.with_parsed(raw, "wkt", "_geom", kind_out="_kind")
    df = W.with_repaired(df, "_geom", "_fixed")
    reason = (
        F.when(F.col("wkt").isNull(), "null wkt")
        .when(~F.col("_kind").isin("POLYGON", "MULTIPOLYGON"), "not a POLYGON or MULTIPOLYGON")
        .when(F.col("_geom").isNull(), "unreadable wkt")
        .when(F.size("_fixed") == 0, "no outer ring left after repair")
    )
    return df.withColumn("reason", reason)


def parse_area_wkt(raw: DataFrame) -> DataFrame:
    """Parse and repair boundary WKT: status, counts after repair and a reason."""
    df = _boundaries_checked(raw.select("feature_id", "wkt"))
    ok = F.col("reason").isNull()
    status = F.when(~ok, "rejected").when(F.col("_fixed") != F.col("_geom"), "repaired").otherwise("ok")
    return df.select(
        "feature_id",
        status.alias("status"),
        F.when(ok, F.size("_fixed")).alias("n_polygons"),
        F.when(ok, G.ring_count(F.col("_fixed"))).alias("n_rings"),
        F.when(ok, G.vertex_count(F.col("_fixed"))).alias("n_vertices"),
        "reason",
    )


def area_wkt_rejects(raw: DataFrame) -> DataFrame:
    """Boundary features whose WKT cannot be used, with the reason."""
    return _boundaries_checked(raw).where(F.col("reason").isNotNull()).select(*raw.columns, "reason")


def reproject_to_lonlat(raw: DataFrame) -> DataFrame:
    """Readable shapes in lon/lat degrees with their bounds."""
    df = _boundaries_checked(raw.select("feature_id", "wkt", "crs")).where(F.col("reason").isNull())
    df = df.select("feature_id", _to_lonlat(F.col("_fixed"), F.col("crs")).alias("geom"))
    df = df.withColumn("_b", G.bounds(F.col("geom")))
    return df.select("feature_id", "geom", "_b.min_lon", "_b.min_lat", "_b.max_lon", "_b.max_lat")


def boundaries_checked(raw: DataFrame) -> DataFrame:
    """Every raw boundary feature, loaded columns plus a reason when unusable."""
    checked = _boundaries_checked(raw)
    return checked.select(
        *raw.columns,
        "reason",
        F.coalesce(F.col("name"), F.decode("name_latin1", "ISO-8859-1")).alias("_name"),
        F.when(F.col("reason").isNull(), _to_lonlat(F.col("_fixed"), F.col("crs"))).alias("geom"),
    )


def loaded_boundaries(checked: DataFrame) -> DataFrame:
    """The usable features of a checked boundary table, typed, in lon/lat degrees."""
    return checked.where(F.col("reason").isNull()).select(
        "feature_id",
        "layer",
        "code",
        "parent_code",
        "level_code",
        "abbrev",
        F.col("_name").alias("name"),
        round_half_away(F.col("mount_type")).alias("mount_type"),
        round_half_away(F.col("urbn_type")).alias("urbn_type"),
        round_half_away(F.col("coast_type")).alias("coast_type"),
        "geom",
    )


def rejected_boundaries(checked: DataFrame, raw_columns: list[str]) -> DataFrame:
    return checked.where(F.col("reason").isNotNull()).select(*raw_columns, "reason")


def load_boundaries(raw: DataFrame) -> DataFrame:
    """Every usable boundary feature of every layer, typed, in lon/lat degrees.

    Raw ids are dropped, Latin-1 names decoded, NUTS typologies rounded to
    integers and shapes repaired and reprojected.
    """
    return loaded_boundaries(boundaries_checked(raw))


def boundary_rejects(raw: DataFrame) -> DataFrame:
    """Raw boundary features that :func:`load_boundaries` leaves out, with a reason."""
    return area_wkt_rejects(raw)


def decode_latin1_names(raw: DataFrame) -> DataFrame:
    """Names stored as ISO-8859-1 bytes, decoded one byte per character."""
    return raw.where(F.col("name_latin1").isNotNull()).select(
        "feature_id", "layer", "code", F.decode("name_latin1", "ISO-8859-1").alias("name")
    )


def recast_nuts_types(raw: DataFrame) -> DataFrame:
    """NUTS typology floats rounded half away from zero (not truncated)."""
    return raw.where(F.col("layer") == "eu_nuts").select(
        "feature_id",
        "code",
        "level_code",
        round_half_away(F.col("mount_type")).alias("mount_type"),
        round_half_away(F.col("urbn_type")).alias("urbn_type"),
        round_half_away(F.col("coast_type")).alias("coast_type"),
    )


def nuts_level_areas(raw: DataFrame, level: int) -> DataFrame:
    """One level of the mixed-level NUTS table."""
    return raw.where((F.col("layer") == "eu_nuts") & (F.col("level_code") == level)).select(
        "feature_id", "code", "parent_code", "name", "level_code"
    )


def export_area_wkt(boundaries: DataFrame) -> DataFrame:
    """Loaded shapes written back out as WKT text."""
    return boundaries.select("feature_id", W.to_wkt("geom").alias("wkt_out"))


def explode_polygon_parts(boundaries: DataFrame, drop: tuple[int, ...] | list[int] = ()) -> DataFrame:
    """One row per polygon part of each shape, leaving out the listed part numbers."""
    parts = boundaries.select("feature_id", F.posexplode("geom").alias("part_no", "geom"))
    if drop:
        parts = parts.where(~F.col("part_no").isin(*[int(d) for d in drop]))
    return parts.select(
        "feature_id",
        F.col("part_no").cast("int").alias("part_no"),
        F.size("geom").alias("n_rings"),
        F.aggregate(F.transform("geom", F.size), F.lit(0), lambda a, b: a + b).alias("n_vertices"),
        "geom",
    )


def boundary_vertex_counts(boundaries: DataFrame, cap: int = 1_000_000) -> DataFrame:
    """Vertices per layer against the report-geometry cap."""
    per_feature = boundaries.select("layer", G.vertex_count(F.col("geom")).cast("long").alias("n"))
    out = per_feature.groupBy("layer").agg(
        F.count("*").alias("features"), F.sum("n").alias("vertices"), F.max("n").alias("max_vertices")
    )
    return out.withColumn("over_cap", F.col("vertices") >= cap)


def filter_territory(boundaries: DataFrame, codes: list[str], layer: str = "us_states") -> DataFrame:
    """States of a territory list, by exact two-letter code."""
    wanted = sorted(set(codes))
    if not wanted:
        return boundaries.where(F.lit(False)).select("feature_id", "code", "abbrev", "name")
    return boundaries.where((F.col("layer") == layer) & F.col("abbrev").isin(*wanted)).select("feature_id", "code", "abbrev", "name")


def load_country_codes(raw: DataFrame, aliases: dict[str, str] | None = None) -> DataFrame:
    """Country lookup plus alias rows (UK for GB, EL for GR) so NUTS codes find names."""
    aliases = aliases or COUNTRY_CODE_ALIASES
    copies = [
        raw.where(F.col("iso") == source).select(
            F.lit(alias).alias("iso"), F.lit(alias.lower()).alias("iso_lower"), "emoji", "unicode", "name"
        )
        for source, alias in aliases.items()
    ]
    out = raw.select("iso", "iso_lower", "emoji", "unicode", "name")
    for c in copies:
        out = out.unionByName(c)
    return out


# NUTS uses UK and EL where ISO 3166 uses GB and GR: source code -> alias.
COUNTRY_CODE_ALIASES = {"GB": "UK", "GR": "EL"}


def scan_row_range(raw: DataFrame, rows: int, start: int = 0) -> DataFrame:
    """Rows at positions [start, start + rows) by ascending fid, which is unique; rows=0 reads all.

    The ids at both ends are found from the ids alone.  The scan then reads the
    other columns only where Parquet's statistics leave room for these ids.
    """
    if rows < 0 or start < 0:
        raise ValueError("rows and start must be at least 0")
    if rows == 0:
        return raw
    first, last = raw.select("fid").orderBy("fid").offset(start).limit(rows).agg(F.min("fid"), F.max("fid")).first()
    return raw.where(F.col("fid").between(first, last))


# Reference SQL over the landed tables, in the plain relational shape of each question.

RECAST_NUTS_TYPES_SQL = """
SELECT feature_id, code, level_code,
       CASE WHEN isnan(mount_type) THEN NULL ELSE CAST(round(mount_type) AS BIGINT) END AS mount_type,
       CASE WHEN isnan(urbn_type) THEN NULL ELSE CAST(round(urbn_type) AS BIGINT) END AS urbn_type,
       CASE WHEN isnan(coast_type) THEN NULL ELSE CAST(round(coast_type) AS BIGINT) END AS coast_type
FROM area_shapes WHERE layer = 'eu_nuts'
"""

NUTS_LEVEL_2_AREAS_SQL = """
SELECT feature_id, code, parent_code, name, level_code FROM area_shapes WHERE layer = 'eu_nuts' AND level_code = 2
"""

LOAD_COUNTRY_CODES_SQL = """
SELECT iso, iso_lower, emoji, unicode, name FROM country_codes
UNION ALL SELECT 'UK', 'uk', emoji, unicode, name FROM country_codes WHERE iso = 'GB'
UNION ALL SELECT 'EL', 'el', emoji, unicode, name FROM country_codes WHERE iso = 'GR'
"""

ROW_RANGE_100_FROM_10_SQL = """
SELECT fid, h3_index, population, wkt FROM population_cells ORDER BY fid LIMIT 100 OFFSET 10
"""
