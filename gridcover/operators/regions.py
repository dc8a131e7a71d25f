"""Region profiles, the regional fact table and the area lookups.

A region is configuration, not code: which boundary layer holds its
second-level areas, how each area finds its first-level code, where names
come from and how the reports label them.  Cells are assigned to areas once,
for every layer (:func:`assign_cells_to_areas`); the regional fact table and
the world table are joins of that assignment with small per-feature lookups.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridcover.functions.geometry import without_straight_vertices
from gridcover.operators.spatial import DEFAULT_TILE_DEG, contains_points


@dataclass(frozen=True)
class RegionProfile:
    name: str
    adm2_layer: str
    adm2_level: int | None  # NUTS level picked from a mixed-level layer
    adm1_layer: str | None  # layer whose features name the first-level areas
    adm1_key: str  # column of adm1_layer matched against adm1_code
    adm1_label: str  # report label of first-level areas
    adm2_label: str  # report label of second-level areas
    country: str | None  # label of the whole-region row, for single-country regions
    report_geometry: bool  # second-level reports carry shapes
    simplify_geometry: bool  # report shapes are thinned first


# The four surveyed regions, in report order.
PROFILES: dict[str, RegionProfile] = {
    "usa": RegionProfile("usa", "us_counties", None, "us_states", "abbrev", "state_name", "county", "USA", False, False),
    "europe": RegionProfile("europe", "eu_nuts", 2, None, "iso", "country", "NUTS_level_2", None, True, False),
    "canada": RegionProfile("canada", "ca_divisions", None, "ca_provinces", "code", "province", "census_division", "Canada", True, False),
    "australia": RegionProfile("australia", "au_lgas", None, "au_states", "code", "state", "local_government_area", "Australia", True, True),
}

@dataclass(frozen=True)
class AreaSet:
    """A further region made of chosen areas of one boundary layer."""

    name: str
    layer: str
    codes: tuple[str, ...]


SOUTH = AreaSet("south", "world", ("BRA", "FJI", "ZAF"))


# The world profile: countries of the world layer; surveys and reports skip it.
WORLD_LAYER = "world"


def select_regions(regions: str | list[str] | tuple[str, ...] | None) -> list[str]:
    """Region names to work on; ``None`` or ``"all"`` means every profile.

    An unknown name fails the job instead of being skipped.
    """
    if regions is None or regions == "all" or regions == ["all"]:
        return list(PROFILES)
    if isinstance(regions, str):
        regions = [r.strip() for r in regions.split(",") if r.strip()]
    unknown = [r for r in regions if r not in PROFILES]
    if unknown:
        raise ValueError(f"unknown region(s): {', '.join(unknown)}; known: {', '.join(PROFILES)}")
    return list(dict.fromkeys(regions))


def _first_by_feature(df: DataFrame, key: list[str], value_cols: list[str]) -> DataFrame:
    """For each key, the value columns of the row with the smallest feature_id.

    Done as an aggregate of min(struct), which combines map-side.
    """
    picked = df.groupBy(*key).agg(F.min(F.struct("feature_id", *value_cols)).alias("_first"))
    return picked.select(*key, *[F.col(f"_first.{c}").alias(c) for c in value_cols])


def adm2_features(boundaries: DataFrame, regions: list[str] | None = None) -> DataFrame:
    """(region, feature_id, adm2_code, adm1_code) for every area feature of the profiles."""
    out = None
    for name in select_regions(regions):
        p = PROFILES[name]
        areas = boundaries.where(F.col("layer") == p.adm2_layer)
        if p.adm2_level is not None:
            areas = areas.where(F.col("level_code") == p.adm2_level)
        if name == "usa":
            # A county's parent code is its state's FIPS code; the report
            # shows the state's two-letter code.
            states = _first_by_feature(
                boundaries.where(F.col("layer") == p.adm1_layer).select("feature_id", F.col("code").alias("parent_code"), "abbrev"),
                ["parent_code"],
                ["abbrev"],
            )
            areas = areas.select("feature_id", "code", "parent_code").join(states, "parent_code", "left")
            adm1 = F.col("abbrev")
        else:
            adm1 = F.col("parent_code")
        part = areas.select(F.lit(name).alias("region"), "feature_id", F.col("code").alias("adm2_code"), adm1.alias("adm1_code"))
        out = part if out is None else out.unionByName(part)
    return out


def area_dimensions(boundaries: DataFrame, country_codes: DataFrame, regions: list[str] | None = None) -> DataFrame:
    """Each region's area lookup: adm2 code and name with the parent code and name."""
    feats = adm2_features(boundaries, regions).join(boundaries.select("feature_id", F.col("name").alias("adm2_name")), "feature_id")
    names = None
    for name in select_regions(regions):
        p = PROFILES[name]
        if name == "europe":
            countries = boundaries.where((F.col("layer") == "eu_nuts") & (F.col("level_code") == 0)).select(F.col("code").alias("adm1_code")).distinct()
            lookup = (
                country_codes.select(F.col("iso").alias("adm1_code"), "name")
                .join(countries, "adm1_code", "left_semi")
                .groupBy("adm1_code")
                .agg(F.min("name").alias("adm1_name"))
            )
        else:
            layer = boundaries.where(F.col("layer") == p.adm1_layer).select("feature_id", F.col(p.adm1_key).alias("adm1_code"), "name")
            lookup = _first_by_feature(layer, ["adm1_code"], ["name"]).withColumnRenamed("name", "adm1_name")
        part = lookup.select(F.lit(name).alias("region"), "adm1_code", "adm1_name")
        names = part if names is None else names.unionByName(part)
    return feats.join(names, ["region", "adm1_code"], "left").select(
        "region", "feature_id", "adm2_code", "adm2_name", "adm1_code", "adm1_name"
    )


def assign_cells_to_areas(population: DataFrame, boundaries: DataFrame, tile_deg: float = DEFAULT_TILE_DEG) -> DataFrame:
    """(fid, h3_index, feature_id, layer, code) for every feature that contains a cell centroid."""
    points = population.select("fid", "h3_index", "lon", "lat")
    pairs = contains_points(points, boundaries.select("feature_id", "geom"), tile_deg=tile_deg)
    return pairs.join(boundaries.select("feature_id", "layer", "code"), "feature_id").select("fid", "h3_index", "feature_id", "layer", "code")


def build_geopop(cell_areas: DataFrame, population: DataFrame, boundaries: DataFrame, regions: list[str] | None = None) -> DataFrame:
    """The regional fact table: one row per region, cell and containing area."""
    feats = adm2_features(boundaries, regions)
    return (
        cell_areas.select("fid", "feature_id")
        .join(feats, "feature_id")
        .join(population.select("fid", "h3_index", "population"), "fid")
        .select("region", "fid", "h3_index", "adm1_code", "adm2_code", "population")
    )


def cells_in_countries(population: DataFrame, boundaries: DataFrame, tile_deg: float = DEFAULT_TILE_DEG) -> DataFrame:
    """(fid, feature_id) for every world-layer feature that contains a cell centroid.

    Straight sides count as one edge each, however many vertices they were
    drawn with, so a country across the 180th meridian is found.
    """
    world = boundaries.where(F.col("layer") == WORLD_LAYER).select("feature_id", without_straight_vertices(F.col("geom")).alias("geom"))
    return contains_points(population.select("fid", "lon", "lat"), world, tile_deg=tile_deg).select("fid", "feature_id")


def assign_cells_to_countries(cell_areas: DataFrame, population: DataFrame, boundaries: DataFrame) -> DataFrame:
    """The world table: each cell with every world-layer country containing it."""
    countries = boundaries.where(F.col("layer") == WORLD_LAYER).select(
        "feature_id", F.col("code").alias("country_code"), F.col("name").alias("country_name")
    )
    return (
        cell_areas.select("fid", "feature_id")
        .join(countries, "feature_id")
        .join(population.select("fid", "h3_index", "population"), "fid")
        .select("fid", "h3_index", "country_code", "country_name", "population")
    )


def area_set_facts(areas: AreaSet, shapes: DataFrame, cell_areas: DataFrame, population: DataFrame, boundaries: DataFrame) -> DataFrame:
    """Fact rows of a further region: each cell with the chosen areas that contain it.

    A layer or code that ``shapes``, the landed boundary table, lacks fails the job.
    """
    chosen = (F.col("layer") == areas.layer) & F.col("code").isin(*areas.codes)
    unknown = set(areas.codes) - {r.code for r in shapes.where(chosen).select("code").distinct().collect()}
    if unknown or not areas.codes:
        raise ValueError(f"region {areas.name}: layer {areas.layer!r} has no area {', '.join(sorted(unknown)) or 'chosen'}")
    features = boundaries.where(chosen).select("feature_id", F.col("code").alias("area_code"), F.col("name").alias("area_name"))
    facts = cell_areas.select("fid", "feature_id").join(features, "feature_id").join(population.select("fid", "h3_index", "population"), "fid")
    return facts.select(F.lit(areas.name).alias("region"), "fid", "h3_index", "area_code", "area_name", "population")


def unassigned_populated_cells(population: DataFrame, geopop: DataFrame) -> DataFrame:
    """Loaded cells that fall in no area of any region."""
    return population.join(geopop.select("fid"), "fid", "left_anti").select("fid", "h3_index", "population", "lon", "lat")


def cells_in_two_regions(geopop: DataFrame) -> DataFrame:
    """Cells assigned to more than one region, with the regions and the cell's population."""
    facts = geopop.where(F.col("h3_index").isNotNull())
    regions = facts.groupBy("h3_index").agg(F.array_sort(F.collect_set("region")).alias("regions")).where(F.size("regions") > 1)
    people = facts.select("h3_index", "fid", "population").distinct().groupBy("h3_index").agg(F.sum("population").alias("population"))
    return regions.join(people, "h3_index").select("h3_index", "regions", "population")


def region_row_counts(geopop: DataFrame) -> DataFrame:
    """Rows per region of the fact table."""
    return geopop.groupBy("region").agg(F.count("*").alias("rows"))
