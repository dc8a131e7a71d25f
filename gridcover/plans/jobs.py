"""Jobs over a folder of landed tables: each takes (spark, tables_dir, ...) and returns a DataFrame.

These are the entry points a scheduler or a notebook calls.  They read the
landed tables with declared schemas, share the stored tables of the
session's :class:`~gridcover.plans.catalog.Catalog` (loaded population,
boundaries, cell assignment, regional fact table), and write their own
outputs under the catalog folder where they have any.

Times are always explicit ``as_of`` arguments; the defaults below only
serve ad-hoc runs over the bundled history.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gridcover.functions.geometry import vertex_count
from gridcover.operators import coverage as V
from gridcover.operators import feeds as H
from gridcover.operators import gaps as G
from gridcover.operators import history as Y
from gridcover.operators import loading as L
from gridcover.operators import reach as N
from gridcover.operators import regions as R
from gridcover.operators import reports as P
from gridcover.operators import shapes as S
from gridcover.operators import survey as U
from gridcover.operators.files import BOUNDARY_FILES, FILE_COLUMNS, FileSource, checked_files, loaded_source, rejected_features
from gridcover.operators.status import merge_observations, read_status
from gridcover.plans.catalog import Catalog, catalog_for
from gridcover.session import work_dir
from gridcover.sinks.logs import live_parts, read_parts, replaced_parts, write_part
from gridcover.sinks.tables import append_table, day_bucket, hour_bucket, replace_table, replaced_versions
from gridcover.sources.geopackage import read_geopackages
from gridcover.sources.pages import county_list
from gridcover.sources.shapefile import read_shapefiles

log = logging.getLogger("gridcover")

# Defaults for ad-hoc runs: a moment after the bundled history, the deployed
# three-day expiry and batch size of the survey planner.
DEFAULT_AS_OF = "2027-01-01 00:00:00"
DEFAULT_EXPIRE_DAYS = 3
DEFAULT_BATCH_SIZE = 1000
# Moments inside the bundled history, for the point-in-time reports.
DEFAULT_HISTORY_AS_OF = "2026-12-15 00:00:00"
DEFAULT_CHANGE_FROM = "2026-12-01 00:00:00"
DEFAULT_CHANGE_TO = "2026-12-31 00:00:00"
# Start of the bundled probe window, for survey progress.
DEFAULT_PROGRESS_AS_OF = "2026-12-27 00:00:00"


def _cat(spark: SparkSession, tables_dir: str) -> Catalog:
    return catalog_for(spark, tables_dir)


# ---------------------------------------------------------------- logs


def explorer_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The hotspot snapshot log (empty when missing), with ingested rows where tables last."""
    c = _cat(spark, tables_dir)
    return _explorer_after_ingest(c) if c.lasting else c.raw("explorer_updates")


def mappers_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The uplink observation log (empty when missing), with ingested rows where tables last."""
    c = _cat(spark, tables_dir)
    return _mappers_after_ingest(c) if c.lasting else c.raw("mappers_updates")


def _explorer_after_ingest(c: Catalog) -> DataFrame:
    base = c.raw("explorer_updates")
    return base.unionByName(c.appended("explorer_appended", base.schema))


def _mappers_after_ingest(c: Catalog) -> DataFrame:
    return _whole_log(c, c.path("mappers_log")).drop("probe_ids")


#: Stands for the landed log among the parts that a compaction replaces.
LANDED = "landed"


def _log_schema(c: Catalog) -> T.StructType:
    return T.StructType([*c.raw("mappers_updates").schema.fields, T.StructField("probe_ids", T.ArrayType(T.LongType()))])


def _whole_log(c: Catalog, path: str, parts: Sequence[str] | None = None) -> DataFrame:
    """The observation log at ``path``: the landed rows until a compaction holds them, and all parts written since."""
    schema = _log_schema(c)
    written = read_parts(c.spark, path, schema, live_parts(c.spark, path) if parts is None else parts)
    if LANDED in replaced_parts(c.spark, path):
        return written
    return c.raw("mappers_updates").withColumn("probe_ids", F.lit(None).cast(schema["probe_ids"].dataType)).unionByName(written)


def _recent(spark: SparkSession, tables_dir: str) -> DataFrame:
    c = _cat(spark, tables_dir)
    return V.most_recent(V.fuse_coverage(explorer_log(spark, tables_dir), mappers_log(spark, tables_dir)), c.geopop())


def _coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    return V.geopop_coverage(_cat(spark, tables_dir).geopop(), _recent(spark, tables_dir))


# ---------------------------------------------------------------- loading


def load_population(spark: SparkSession, tables_dir: str) -> DataFrame:
    c = _cat(spark, tables_dir)
    out = c.population()
    log.info("population: %d loaded, %d rejected", out.count(), c._done["population_rejects"].count())
    return out


def load_boundaries(spark: SparkSession, tables_dir: str) -> DataFrame:
    c = _cat(spark, tables_dir)
    out = c.boundaries()
    log.info("boundaries: %d loaded, %d rejected", out.count(), c._done["boundary_rejects"].count())
    return out


def scan_shapefile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every feature of the landed shapefile archives, in the archive's own coordinates."""
    return read_shapefiles(_cat(spark, tables_dir).raw("shapefile_archives"))


def scan_geopackage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every feature of the landed GeoPackage files, in the file's own coordinates."""
    return read_geopackages(_cat(spark, tables_dir).raw("geopackage_files"))


def load_boundary_files(spark: SparkSession, tables_dir: str, sources: Sequence[FileSource] = BOUNDARY_FILES) -> DataFrame:
    """Load the boundary files that ``sources`` describes and replace the boundary table of each.

    The tables lie under ``boundary_files/<source>``; features without a usable
    shape go to ``boundary_file_rejects`` with a reason.
    """
    c = _cat(spark, tables_dir)
    checked = replace_table(checked_files(c.raw("shapefile_archives"), c.raw("geopackage_files"), sources), c.path("boundary_files_checked"))
    replace_table(rejected_features(checked), c.path("boundary_file_rejects"))
    tables = [replace_table(loaded_source(checked, s), c.path(f"boundary_files/{s.source}"), sort_by=["feature_no"]) for s in sources]
    return reduce(DataFrame.unionByName, [t.select(*FILE_COLUMNS) for t in tables])


def build_geopop(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _cat(spark, tables_dir).geopop().select("region", "fid", "h3_index", "adm1_code", "adm2_code", "population")


def assign_cells_to_areas(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _cat(spark, tables_dir).cell_areas()


def assign_cells_to_countries(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _cat(spark, tables_dir).world_facts()


def load_country_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _cat(spark, tables_dir).country_codes()


def area_dimensions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _cat(spark, tables_dir).area_dimensions()


def load_county_list(spark: SparkSession, tables_dir: str) -> DataFrame:
    c = _cat(spark, tables_dir)
    return replace_table(county_list(c.raw("county_pages")), c.path("county_list"), sort_by=["page_id", "line_no"])


def cell_centroids(spark: SparkSession, tables_dir: str) -> DataFrame:
    return L.usable_centroids(_cat(spark, tables_dir).centroids())


def population_control_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    c = _cat(spark, tables_dir)
    raw = c.raw("population_cells")
    loaded = c.population()
    raw_t = raw.agg(F.count("*").alias("raw_rows"), F.sum(F.when(~F.isnan("population"), F.col("population"))).alias("raw_population"))
    loaded_t = loaded.agg(
        F.count("*").alias("loaded_rows"), F.sum("population").alias("loaded_population"), F.count_distinct("h3_index").alias("distinct_cells")
    )
    return raw_t.crossJoin(loaded_t).select(
        "raw_rows",
        "loaded_rows",
        (F.col("raw_rows") - F.col("loaded_rows")).alias("rejected_rows"),
        "raw_population",
        F.coalesce("loaded_population", F.lit(0)).cast("long").alias("loaded_population"),
        "distinct_cells",
    )


def scan_row_range(spark: SparkSession, tables_dir: str, rows: int = 100, start: int = 10) -> DataFrame:
    return L.scan_row_range(_cat(spark, tables_dir).raw("population_cells"), rows, start)


def parse_area_wkt(spark: SparkSession, tables_dir: str) -> DataFrame:
    c = _cat(spark, tables_dir)
    raw = c.raw("area_shapes")
    replace_table(L.area_wkt_rejects(raw), c.path("area_wkt_rejects"))
    return L.parse_area_wkt(raw).drop("reason")


def reproject_to_lonlat(spark: SparkSession, tables_dir: str) -> DataFrame:
    return L.reproject_to_lonlat(_cat(spark, tables_dir).raw("area_shapes"))


def decode_latin1_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    return L.decode_latin1_names(_cat(spark, tables_dir).raw("area_shapes"))


def recast_nuts_types(spark: SparkSession, tables_dir: str) -> DataFrame:
    return L.recast_nuts_types(_cat(spark, tables_dir).raw("area_shapes"))


def nuts_level_areas(spark: SparkSession, tables_dir: str, level: int = 2) -> DataFrame:
    return L.nuts_level_areas(_cat(spark, tables_dir).raw("area_shapes"), level)


def export_area_wkt(spark: SparkSession, tables_dir: str) -> DataFrame:
    return L.export_area_wkt(_cat(spark, tables_dir).boundaries())


def explode_polygon_parts(spark: SparkSession, tables_dir: str, drop: tuple[int, ...] = ()) -> DataFrame:
    return L.explode_polygon_parts(_cat(spark, tables_dir).boundaries(), drop)


def boundary_vertex_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return L.boundary_vertex_counts(_cat(spark, tables_dir).boundaries())


# Contiguous states plus the capital district, as two-letter codes.
USA48_CODES = [
    "AL", "AZ", "AR", "CA", "CO", "CT", "DE", "DC", "FL", "GA", "ID", "IL", "IN", "IA", "KS", "KY", "LA",
    "ME", "MD", "MA", "MI", "MN", "MS", "MO", "MT", "NE", "NV", "NH", "NJ", "NM", "NY", "NC", "ND", "OH",
    "OK", "OR", "PA", "RI", "SC", "SD", "TN", "TX", "UT", "VT", "VA", "WA", "WV", "WI", "WY",
]


def filter_territory_states(spark: SparkSession, tables_dir: str, codes: list[str] | None = None) -> DataFrame:
    """States of a territory list, by default the contiguous states plus the capital district."""
    return L.filter_territory(_cat(spark, tables_dir).boundaries(), USA48_CODES if codes is None else codes)


def simplify_report_shapes(spark: SparkSession, tables_dir: str, tolerance_m: float = S.DEFAULT_TOLERANCE_M) -> DataFrame:
    b = _cat(spark, tables_dir).boundaries().where(F.col("layer") == "au_lgas")
    simple = S.simplify_shapes(b.select("feature_id", "geom"), tolerance_m)
    return b.select("feature_id", vertex_count(F.col("geom")).alias("vertices_before")).join(simple, "feature_id").select(
        "feature_id", "vertices_before", vertex_count(F.col("geom")).alias("vertices_after"), "geom"
    )


# ---------------------------------------------------------------- regions


def unassigned_populated_cells(spark: SparkSession, tables_dir: str) -> DataFrame:
    c = _cat(spark, tables_dir)
    return R.unassigned_populated_cells(c.population(), c.geopop())


def cells_in_two_regions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.cells_in_two_regions(_cat(spark, tables_dir).geopop())


# ---------------------------------------------------------------- current coverage


def latest_observation(spark: SparkSession, tables_dir: str) -> DataFrame:
    return V.latest_observation(mappers_log(spark, tables_dir))


def latest_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    return V.latest_snapshot(explorer_log(spark, tables_dir))


def fuse_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    return V.fuse_coverage(explorer_log(spark, tables_dir), mappers_log(spark, tables_dir))


def most_recent(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _recent(spark, tables_dir)


def geopop_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _coverage(spark, tables_dir).orderBy("adm2_code", "h3_index")


def covered_cells(spark: SparkSession, tables_dir: str) -> DataFrame:
    return V.covered_cells(explorer_log(spark, tables_dir), mappers_log(spark, tables_dir))


def feed_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return V.feed_summary(explorer_log(spark, tables_dir), mappers_log(spark, tables_dir))


def explorer_only_cells(spark: SparkSession, tables_dir: str) -> DataFrame:
    return V.explorer_only_cells(explorer_log(spark, tables_dir), mappers_log(spark, tables_dir), _cat(spark, tables_dir).geopop())


def feed_agreement(spark: SparkSession, tables_dir: str) -> DataFrame:
    return V.feed_agreement(_coverage(spark, tables_dir))


# ---------------------------------------------------------------- reports


def region_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.region_stats(_recent(spark, tables_dir), _cat(spark, tables_dir).population())


def coverage_by_adm1(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.coverage_by_adm1(_coverage(spark, tables_dir), _cat(spark, tables_dir).area_dimensions())


def coverage_by_adm2(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.coverage_by_adm2(_coverage(spark, tables_dir), _cat(spark, tables_dir).area_dimensions())


def coverage_whole_region(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.coverage_whole_region(_coverage(spark, tables_dir))


def coverage_by_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.coverage_by_country(coverage_by_adm1(spark, tables_dir), coverage_whole_region(spark, tables_dir))


def combine_adm1_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.combine_adm1_reports(coverage_by_adm1(spark, tables_dir))


def top_uncovered_areas(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    return P.top_uncovered_areas(coverage_by_adm2(spark, tables_dir), k)


def adm2_report_with_shapes(spark: SparkSession, tables_dir: str) -> DataFrame:
    c = _cat(spark, tables_dir)
    return S.adm2_report_with_shapes(coverage_by_adm2(spark, tables_dir), c.area_dimensions(), c.boundaries())


def coverage_as_of(spark: SparkSession, tables_dir: str, as_of: str = DEFAULT_HISTORY_AS_OF) -> DataFrame:
    c = _cat(spark, tables_dir)
    return Y.coverage_as_of(explorer_log(spark, tables_dir), mappers_log(spark, tables_dir), c.geopop(), c.population(), as_of)


def coverage_change_between(spark: SparkSession, tables_dir: str, t1: str = DEFAULT_CHANGE_FROM, t2: str = DEFAULT_CHANGE_TO) -> DataFrame:
    c = _cat(spark, tables_dir)
    return Y.coverage_change_between(explorer_log(spark, tables_dir), mappers_log(spark, tables_dir), c.geopop(), c.population(), t1, t2)


def coverage_trend_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    c = _cat(spark, tables_dir)
    return Y.coverage_trend_daily(explorer_log(spark, tables_dir), mappers_log(spark, tables_dir), c.geopop(), c.population())


def add_region(spark: SparkSession, tables_dir: str, areas: R.AreaSet = R.SOUTH) -> DataFrame:
    """Store the fact rows of a further region, made of chosen areas, and report its coverage per area."""
    c = _cat(spark, tables_dir)
    pairs = c.cell_countries() if areas.layer == R.WORLD_LAYER else c.cell_areas()
    facts = R.area_set_facts(areas, c.raw("area_shapes"), pairs, c.population(), c.boundaries())
    stored = replace_table(facts, c.path(f"facts_{areas.name}"), sort_by=["area_code", "h3_index"])
    return P.coverage_by_area(stored, fuse_coverage(spark, tables_dir))


def compare_coverage_definitions(spark: SparkSession, tables_dir: str, reach_km: float = 5.0) -> DataFrame:
    """Covered population per region without offline hotspots, as defined, and with cells near covered ones."""
    people = N.cell_people(_cat(spark, tables_dir).population())
    return N.compare_coverage_definitions(_recent(spark, tables_dir), people, offline_hotspot_cells(spark, tables_dir), covered_cells(spark, tables_dir), reach_km)


def compare_boundary_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    c = _cat(spark, tables_dir)
    return P.compare_boundary_versions(c.geopop(), c.world_facts(), fuse_coverage(spark, tables_dir), c.population())


def county_land_area(pages: DataFrame) -> DataFrame:
    """Land area of each US county as a metric; of repeated counties, the row fetched last."""
    fetched = pages.groupBy("page_id").agg(F.max("fetched_at").alias("fetched_at"))
    rows = county_list(pages).join(fetched, "page_id")
    newest = rows.where(F.col("FIPS").isNotNull()).groupBy("FIPS").agg(F.max(F.struct("fetched_at", "page_id", "line_no", "Area_km")).alias("_r"))
    return newest.select(F.lit("usa").alias("region"), F.col("FIPS").alias("adm2_code"), F.col("_r.Area_km").alias("value"))


def coverage_of_metric(spark: SparkSession, tables_dir: str, metric: DataFrame | None = None) -> DataFrame:
    """Coverage by a metric (region, adm2_code, value) that is published per area, by default county land area."""
    if metric is None:
        metric = county_land_area(_cat(spark, tables_dir).raw("county_pages"))
    return P.coverage_of_metric(_coverage(spark, tables_dir), metric)


def coverage_gaps(spark: SparkSession, tables_dir: str, link_km: float = 5.0) -> DataFrame:
    """Groups of nearby surveyed cells without coverage, per region, with the people in them."""
    c = _cat(spark, tables_dir)
    explorer, mappers = explorer_log(spark, tables_dir), mappers_log(spark, tables_dir)
    ever = explorer.where("explorer_coverage").select("h3_index").union(mappers.where("mappers_coverage").select("h3_index"))
    surveyed = V.latest_observation(mappers).select("h3_index")
    return G.coverage_gaps(c.geopop(), N.cell_people(c.population()), surveyed, V.covered_cells(explorer, mappers), ever, link_km)


def publish_coverage_reports(spark: SparkSession, tables_dir: str, regions=None, as_of: str | None = None) -> DataFrame:
    """Write every report under its published name and list the reports with their row counts.

    ``as_of`` restricts both logs to their rows up to that moment.
    """
    chosen = R.select_regions(regions)
    c = _cat(spark, tables_dir)
    ex, mp = explorer_log(spark, tables_dir), mappers_log(spark, tables_dir)
    if as_of:
        ex, mp = V.as_of(ex, as_of), V.as_of(mp, as_of)
    geopop = c.geopop().where(F.col("region").isin(*chosen))
    fused = V.fuse_coverage(ex, mp)
    # The other reports start from these two stored tables.
    recent = replace_table(V.most_recent(fused, geopop), c.path("reports/most_recent"))
    coverage = replace_table(V.geopop_coverage(geopop, recent), c.path("reports/geopop_coverage"), sort_by=["region", "adm2_code", "h3_index"])
    dims = c.area_dimensions().where(F.col("region").isin(*chosen))
    by1 = P.coverage_by_adm1(coverage, dims)
    by2 = P.coverage_by_adm2(coverage, dims)
    reports: dict[str, DataFrame] = {
        "covered_hexes": V.covered_cells(ex, mp),
        "region_stats": P.region_stats(recent, c.population()),
    }
    for name in chosen:
        p = R.PROFILES[name]
        reports[f"geopop_coverage_{name}"] = coverage.where(F.col("region") == name).drop("region").orderBy("adm2_code", "h3_index")
        reports[f"div1_{name}_by_{p.adm1_label}"] = by1.where(F.col("region") == name).drop("region")
        rows2 = by2.where(F.col("region") == name)
        if p.report_geometry:
            rows2 = S.adm2_report_with_shapes(rows2, dims, c.boundaries())
            reports[f"div2_{name}_by_{p.adm2_label}_geo"] = rows2.drop("region")
        else:
            reports[f"div2_{name}_by_{p.adm2_label}"] = rows2.drop("region")
    if {"usa", "canada"} <= set(chosen):
        reports["div1_usa_canada_by_state_province"] = P.combine_adm1_reports(by1)
    if set(chosen) == set(R.PROFILES):
        reports["div0_global_by_country"] = P.coverage_by_country(by1, P.coverage_whole_region(coverage))
    counts = [("most_recent", recent.count())]
    for name, df in reports.items():
        stored = replace_table(df, c.path(f"reports/{name}"))
        counts.append((name, stored.count()))
    return spark.createDataFrame(counts, "report string, row_count bigint")


# ---------------------------------------------------------------- survey


def unsurveyed_cells(spark: SparkSession, tables_dir: str) -> DataFrame:
    return U.unsurveyed_cells(_cat(spark, tables_dir).geopop(), mappers_log(spark, tables_dir))


def last_surveyed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return U.last_surveyed(_cat(spark, tables_dir).geopop(), mappers_log(spark, tables_dir))


def expired_cells(spark: SparkSession, tables_dir: str, as_of: str = DEFAULT_AS_OF, expire: float = DEFAULT_EXPIRE_DAYS) -> DataFrame:
    return U.expired_cells(_cat(spark, tables_dir).geopop(), mappers_log(spark, tables_dir), as_of, expire)


def survey_worklist(spark: SparkSession, tables_dir: str, as_of: str = DEFAULT_AS_OF, expire: float = DEFAULT_EXPIRE_DAYS) -> DataFrame:
    return U.survey_worklist(_cat(spark, tables_dir).geopop(), mappers_log(spark, tables_dir), as_of, expire)


def batch_worklist(
    spark: SparkSession, tables_dir: str, as_of: str = DEFAULT_AS_OF, expire: float = DEFAULT_EXPIRE_DAYS, batch_size: int = DEFAULT_BATCH_SIZE
) -> DataFrame:
    return U.batch_worklist(survey_worklist(spark, tables_dir, as_of, expire), batch_size)


def worklist_stats(spark: SparkSession, tables_dir: str, as_of: str = DEFAULT_AS_OF, expire: float = DEFAULT_EXPIRE_DAYS) -> DataFrame:
    return U.worklist_stats(_cat(spark, tables_dir).geopop(), mappers_log(spark, tables_dir), as_of, expire)


def plan_survey(
    spark: SparkSession,
    tables_dir: str,
    regions=None,
    as_of: str = DEFAULT_AS_OF,
    expire: float = DEFAULT_EXPIRE_DAYS,
    batch_size: int = DEFAULT_BATCH_SIZE,
    analyze: bool = False,
) -> DataFrame:
    """Plan the next survey: write the probe table, or with ``analyze`` only report the worklist."""
    chosen = R.select_regions(regions)
    c = _cat(spark, tables_dir)
    geopop = c.geopop().where(F.col("region").isin(*chosen))
    mappers = mappers_log(spark, tables_dir)
    stats = U.worklist_stats(geopop, mappers, as_of, expire)
    for row in stats.collect():
        log.info("worklist %s", row.asDict())
    if analyze:
        return stats
    batches = U.batch_worklist(U.survey_worklist(geopop, mappers, as_of, expire), batch_size)
    return replace_table(U.plan_probes(batches), c.path("survey_probes"), sort_by=["region", "batch_no", "h3_index", "child_pos"])


def child_cells(spark: SparkSession, tables_dir: str) -> DataFrame:
    return U.child_cells(_cat(spark, tables_dir).raw("population_cells"))


def survey_progress(
    spark: SparkSession,
    tables_dir: str,
    as_of: str = DEFAULT_PROGRESS_AS_OF,
    expire: float = DEFAULT_EXPIRE_DAYS,
    batch_size: int = DEFAULT_BATCH_SIZE,
) -> DataFrame:
    c = _cat(spark, tables_dir)
    batches = batch_worklist(spark, tables_dir, as_of, expire, batch_size)
    folded = U.fold_child_coverage(U.classify_uplink_replies(c.raw("uplink_replies")))
    return U.survey_progress(batches, folded, as_of)


def survey_age_histogram(spark: SparkSession, tables_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    return U.survey_age_histogram(_cat(spark, tables_dir).geopop(), mappers_log(spark, tables_dir), as_of)


# ---------------------------------------------------------------- replies


def classify_uplink_replies(spark: SparkSession, tables_dir: str) -> DataFrame:
    return U.classify_uplink_replies(_cat(spark, tables_dir).raw("uplink_replies"))


def fold_child_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    return U.fold_child_coverage(classify_uplink_replies(spark, tables_dir))


def reply_status_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return U.reply_status_summary(classify_uplink_replies(spark, tables_dir))


def late_replies(spark: SparkSession, tables_dir: str, lag_seconds: float = 3600.0) -> DataFrame:
    return U.late_replies(_cat(spark, tables_dir).raw("uplink_replies"), lag_seconds)


def ingest_uplink_replies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Append each newly decided probe once to the observation log and return the log."""
    c = _cat(spark, tables_dir)
    folded = fold_child_coverage(spark, tables_dir)
    path = c.path("mappers_log")
    done = _whole_log(c, path).select(F.explode("probe_ids").alias("probe_id"))
    fresh = folded.join(done, "probe_id", "left_anti").where(F.col("h3_index").isNotNull())
    fresh = fresh.select("h3_index", "mappers_coverage", "update_time", F.array("probe_id").alias("probe_ids"), day_bucket().alias("day"))
    write_part(fresh, path, partition_by=["day"], sort_by=["h3_index"])
    return _mappers_after_ingest(c)


def uplink_signal_by_cell(spark: SparkSession, tables_dir: str) -> DataFrame:
    return U.uplink_signal_by_cell(_cat(spark, tables_dir).raw("uplink_replies"))


def refresh_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ingest new crawls and replies into the logs, then publish and return region_stats over them."""
    c = _cat(spark, tables_dir)
    explorer, mappers = ingest_hotspot_snapshot(spark, tables_dir), ingest_uplink_replies(spark, tables_dir)
    stats = P.region_stats(V.most_recent(V.fuse_coverage(explorer, mappers), c.geopop()), c.population())
    return replace_table(stats, c.path("reports/region_stats")).orderBy(F.col("pop_total").asc_nulls_first(), "region")


# ---------------------------------------------------------------- hotspots


def scan_hotspot_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return H.scan_hotspot_pages(_cat(spark, tables_dir).raw("hotspot_pages"))


def build_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    return H.build_snapshot(_cat(spark, tables_dir).raw("hotspot_pages"))


def hotspot_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return H.hotspot_counts(_cat(spark, tables_dir).raw("hotspot_pages"))


def offline_hotspot_cells(spark: SparkSession, tables_dir: str) -> DataFrame:
    return H.offline_hotspot_cells(_cat(spark, tables_dir).raw("hotspot_pages"))


def hotspots_by_area(spark: SparkSession, tables_dir: str) -> DataFrame:
    c = _cat(spark, tables_dir)
    return H.hotspots_by_area(c.raw("hotspot_pages"), c.geopop())


def ingest_hotspot_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Append the snapshots of runs newer than the log, and return the log."""
    c = _cat(spark, tables_dir)
    pages = c.raw("hotspot_pages")
    fresh = H.new_snapshots(pages, _explorer_after_ingest(c))
    for row in H.hotspot_counts(pages).collect():
        log.info("hotspot run %s", row.asDict())
    append_table(fresh.withColumn("hour", hour_bucket()), c.path("explorer_appended"), partition_by=["hour"], sort_by=["h3_index"])
    return _explorer_after_ingest(c)


def superfluous_hotspots(spark: SparkSession, tables_dir: str) -> DataFrame:
    c = _cat(spark, tables_dir)
    return N.superfluous_hotspots(c.raw("hotspot_pages"), mappers_log(spark, tables_dir), c.population())


def plan_new_hotspots(spark: SparkSession, tables_dir: str, sites: int = 10, reach_km: float = 5.0) -> DataFrame:
    """Each region's best cells for new hotspots, by the people without coverage that they reach."""
    c = _cat(spark, tables_dir)
    store = lambda rows, name: replace_table(rows, c.path(name))
    return N.plan_sites(c.geopop(), N.cell_people(c.population()), covered_cells(spark, tables_dir), reach_km, sites, store)


def snapshot_churn(spark: SparkSession, tables_dir: str) -> DataFrame:
    return H.snapshot_churn(explorer_log(spark, tables_dir))


# ---------------------------------------------------------------- log upkeep


def daily_survey_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    return H.daily_survey_activity(mappers_log(spark, tables_dir))


def coverage_flips(spark: SparkSession, tables_dir: str) -> DataFrame:
    return H.coverage_flips(mappers_log(spark, tables_dir))


def log_quality_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return H.log_quality_summary(mappers_log(spark, tables_dir), _cat(spark, tables_dir).raw("population_cells"))


def compact_observation_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replace the log by its distinct rows with a cell id, and return it.

    Where tables last, every later report and append uses the compacted log;
    rows appended meanwhile are kept.  Otherwise the landed log alone is
    compacted, into a table of its own.
    """
    c = _cat(spark, tables_dir)
    path = c.path("mappers_log") if c.lasting else work_dir(spark, "mappers_log")
    parts = live_parts(spark, path)
    replaced = parts if LANDED in replaced_parts(spark, path) else [LANDED, *parts]
    before = _whole_log(c, path, parts)
    if LANDED not in replaced and len(parts) == 1:  # nothing came since the last compaction
        return before.drop("probe_ids")
    compacted = H.compact_observation_log(before).withColumn("day", day_bucket())
    part = write_part(compacted, path, partition_by=["day"], sort_by=["h3_index"], replaces=replaced)
    log.info("compaction removed %d rows", before.count() - read_parts(spark, path, _log_schema(c), [part]).count())
    return _whole_log(c, path).drop("probe_ids")


def maintain_tables(spark: SparkSession, tables_dir: str, keep_days: float = 7) -> DataFrame:
    """Compact the observation log for all readers, and count the rows of every lasting table.

    Versions of tables that were replaced more than ``keep_days`` ago are listed
    in the table ``replaced_versions`` with their folders, for the storage's own
    clean-up; this job deletes no files.
    """
    c = _cat(spark, tables_dir)
    tables = {"population": c.population(), "boundaries": c.boundaries(), "geopop": c.geopop()}
    old = [replaced_versions(spark, c.path(name), keep_days) for name in tables]
    replace_table(reduce(DataFrame.union, old), c.path("replaced_versions"))
    tables |= {"explorer_updates": explorer_log(spark, tables_dir), "mappers_updates": compact_observation_log(spark, tables_dir)}
    return reduce(DataFrame.union, [t.agg(F.lit(name).alias("table_name"), F.count("*").alias("row_count")) for name, t in tables.items()])


def partition_logs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rewrite both logs partitioned by time bucket and summarise the partitions."""
    c = _cat(spark, tables_dir)
    ex = explorer_log(spark, tables_dir).withColumn("hour", hour_bucket())
    mp = mappers_log(spark, tables_dir).withColumn("day", day_bucket())
    ex_out = replace_table(ex, c.path("explorer_by_hour"), partition_by=["hour"], sort_by=["h3_index"]).drop("hour")
    mp_out = replace_table(mp, c.path("mappers_by_day"), partition_by=["day"], sort_by=["h3_index"]).drop("day")
    return H.partition_summary(ex_out, mp_out)


def validate_cell_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    c = _cat(spark, tables_dir)
    return H.validate_cell_ids(c.raw("population_cells"), mappers_log(spark, tables_dir), explorer_log(spark, tables_dir), c.raw("hotspot_pages"))


def locate_cells(spark: SparkSession, tables_dir: str) -> DataFrame:
    return H.locate_cells(mappers_log(spark, tables_dir), _cat(spark, tables_dir).population())


def merge_current_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge the log and then the folded probes into the stored per-cell status table, and return it."""
    path = _cat(spark, tables_dir).path("current_status")
    merge_observations(path, mappers_log(spark, tables_dir))
    merge_observations(path, fold_child_coverage(spark, tables_dir))
    return read_status(spark, path)
