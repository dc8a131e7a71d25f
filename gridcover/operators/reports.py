"""Coverage reports: per region, per first- and second-level area, per country.

Every report is a grouped sum of covered and total population.  Totals are
aggregated first and names joined afterwards, so the name lookups (one row
per area) meet at most one row per group and can be broadcast.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from gridcover.operators.coverage import either_covered
from gridcover.operators.regions import PROFILES

#: Regions that are one country of the world layer.  Europe's countries have codes that begin with X.
WORLD_OUTLINES = {"usa": "USA", "canada": "CAN", "australia": "AUS"}


def percent(covered: Column | str, total: Column | str) -> Column:
    """100 * covered / total to one decimal, halves away from zero; null for a zero total."""
    c = F.col(covered) if isinstance(covered, str) else covered
    t = F.col(total) if isinstance(total, str) else total
    return F.when(t != 0, F.round((c * 100).cast("double") / t, 1))


def _sums(covered_name: str = "covered", total_name: str = "total", zero_when_none: bool = True) -> list[Column]:
    covered = F.sum(F.when(either_covered(), F.col("population")))
    if zero_when_none:
        covered = F.coalesce(covered, F.lit(0))
    return [covered.cast("long").alias(covered_name), F.sum("population").cast("long").alias(total_name)]


def region_sums(rows: DataFrame, *keys: str) -> DataFrame:
    """Cells, time range and people of each group of fused cells with their population."""
    return rows.groupBy(*keys).agg(
        F.count("*").alias("h3_indices"),
        F.min("update_time").alias("earliest_update_time"),
        F.max("update_time").alias("latest_update_time"),
        *_sums("pop_cover", "pop_total"),
    )


def region_totals(sums: DataFrame) -> DataFrame:
    """Region statistics, with a 'total' row, from the sums of parts of the regions."""
    add = lambda name: F.sum(name).cast("long").alias(name)
    stats = sums.rollup("region").agg(
        F.grouping("region").alias("_g"), add("h3_indices"), F.min("earliest_update_time").alias("earliest_update_time"),
        F.max("latest_update_time").alias("latest_update_time"), add("pop_total"), add("pop_cover"),
    )
    region = F.when(F.col("_g") == 1, F.lit("total")).otherwise(F.col("region")).alias("region")
    stats = stats.select(region, *stats.columns[2:], percent("pop_cover", "pop_total").alias("percent"))
    return stats.orderBy(F.col("pop_total").asc_nulls_first(), "region")


def region_stats(recent: DataFrame, population: DataFrame) -> DataFrame:
    """Per region and a 'total' row: cells, time range, total and covered population, percent."""
    return region_totals(region_sums(recent.join(population.select("h3_index", "population"), "h3_index", "left"), "region"))


def coverage_by_area(facts: DataFrame, fused: DataFrame) -> DataFrame:
    """Covered and total surveyed population per area of a region made of chosen areas."""
    sums = facts.join(fused, "h3_index").groupBy("region", "area_code").agg(F.min("area_name").alias("area_name"), *_sums())
    return sums.select("region", "area_code", "area_name", "covered", "total", percent("covered", "total").alias("percent"))


def compare_boundary_versions(geopop: DataFrame, countries: DataFrame, fused: DataFrame, population: DataFrame) -> DataFrame:
    """Cells and coverage of each region, once by its detailed area layers and once by the world outlines.

    One row per region and version, also where a version has no cells.
    """
    region = F.when(F.col("country_code").startswith("X"), "europe")
    for name, code in WORLD_OUTLINES.items():
        region = region.when(F.col("country_code") == code, name)
    outlined = countries.select(region.alias("region"), "h3_index").where(F.col("region").isNotNull())
    both = geopop.select("region", "h3_index", F.lit("areas").alias("version")).union(outlined.withColumn("version", F.lit("world")))
    cells = both.where(F.col("h3_index").isNotNull()).groupBy("region", "h3_index").agg(F.collect_set("version").alias("versions"))  # at most two
    people = population.groupBy("h3_index").agg(F.sum("population").alias("population")).join(fused, "h3_index")
    rows = cells.join(people, "h3_index", "left").select("*", F.explode("versions").alias("version"))
    sums = rows.groupBy("region", "version").agg(F.count("*").alias("cells"), F.count_if(F.size("versions") == 1).alias("only_here"), *_sums())
    names = geopop.sparkSession.createDataFrame([(r, v) for r in (*WORLD_OUTLINES, "europe") for v in ("areas", "world")], "region string, version string")
    counts = [F.coalesce(c, F.lit(0)).alias(c) for c in ("cells", "only_here", "covered", "total")]
    return names.join(sums, ["region", "version"], "left").select("region", "version", *counts, percent("covered", "total").alias("percent"))


def coverage_of_metric(coverage: DataFrame, metric: DataFrame) -> DataFrame:
    """Coverage per first-level area of a ``metric`` (region, adm2_code, value) other than people.

    Each value is spread evenly over the surveyed fact rows of its area.  Null
    values and areas without such rows are left out.
    """
    parts = coverage.groupBy("region", "adm2_code", "adm1_code").agg(F.count("*").alias("n"), F.count_if(either_covered()).alias("reached"))
    areas = parts.groupBy("region", "adm2_code").agg(F.sum("n").alias("of"))
    valued = areas.join(metric.where(F.col("value").isNotNull()), ["region", "adm2_code"])
    shares = parts.join(valued, ["region", "adm2_code"])
    value = F.col("value").cast("double")
    sums = shares.groupBy("region", "adm1_code").agg(F.sum(value * F.col("reached") / F.col("of")).alias("covered"), F.sum(value * F.col("n") / F.col("of")).alias("total"))
    return sums.select("*", F.when(F.col("total") != 0, 100 * F.col("covered") / F.col("total")).alias("percent"))


def adm1_names(dims: DataFrame) -> DataFrame:
    """(region, adm1_code, adm1_name) for codes with a name."""
    return dims.where(F.col("adm1_name").isNotNull()).groupBy("region", "adm1_code").agg(F.min("adm1_name").alias("adm1_name"))


def coverage_by_adm1(coverage: DataFrame, dims: DataFrame) -> DataFrame:
    """Covered and total surveyed population per first-level area with a name."""
    sums = coverage.groupBy("region", "adm1_code").agg(*_sums())
    return (
        sums.join(adm1_names(dims), ["region", "adm1_code"])
        .select("region", "adm1_code", "covered", "total", percent("covered", "total").alias("percent"), "adm1_name")
        .orderBy(F.col("percent").desc_nulls_last(), "region", "adm1_code")
    )


def coverage_by_adm2(coverage: DataFrame, dims: DataFrame) -> DataFrame:
    """Covered and total surveyed population per second-level area, named when possible."""
    sums = coverage.groupBy("region", "adm2_code").agg(F.min("adm1_code").alias("adm1_code"), *_sums())
    names = dims.groupBy("region", "adm2_code").agg(F.min(F.struct("feature_id", "adm2_name", "adm1_name")).alias("_n"))
    return (
        sums.join(names, ["region", "adm2_code"], "left")
        .select(
            "region",
            "adm1_code",
            "adm2_code",
            "covered",
            "total",
            percent("covered", "total").alias("percent"),
            F.col("_n.adm2_name").alias("adm2_name"),
            F.col("_n.adm1_name").alias("adm1_name"),
        )
        .orderBy(F.col("percent").desc_nulls_last(), "region", "adm2_code")
    )


def coverage_whole_region(coverage: DataFrame) -> DataFrame:
    """One row for each single-country region, also when it has no rows."""
    spark = coverage.sparkSession
    labels = spark.createDataFrame(
        [(name, p.country) for name, p in PROFILES.items() if p.country], "region string, country string"
    )
    sums = coverage.groupBy("region").agg(*_sums(zero_when_none=False))
    return (
        labels.join(sums, "region", "left")
        .select(
            "country",
            "covered",
            "total",
            F.when(F.col("total") != 0, F.coalesce(percent("covered", "total"), F.lit(0.0))).alias("percent"),
        )
        .orderBy(F.col("percent").desc_nulls_last(), "country")
    )


def coverage_by_country(by_adm1: DataFrame, whole: DataFrame) -> DataFrame:
    """Europe's countries stacked with the single-country regions."""
    europe = by_adm1.where(F.col("region") == "europe").select(F.col("adm1_name").alias("country"), "covered", "total", "percent")
    return europe.unionByName(whole).orderBy(F.col("percent").desc_nulls_last(), "country")


def combine_adm1_reports(by_adm1: DataFrame) -> DataFrame:
    """US states and Canadian provinces as one list of first-level areas."""
    return (
        by_adm1.where(F.col("region").isin("usa", "canada"))
        .select(F.col("adm1_code").alias("spt_id"), F.col("adm1_name").alias("spt_name"), "percent")
        .orderBy(F.col("percent").desc_nulls_last(), "spt_id")
    )


def top_uncovered_areas(by_adm2: DataFrame, k: int = 10) -> DataFrame:
    """Each region's k second-level areas with the most uncovered surveyed people.

    The window ranks within a region; its input is one row per area, so the
    largest region's task holds only its area count.
    """
    w = Window.partitionBy("region").orderBy(F.col("uncovered").desc_nulls_last(), "adm2_code")
    ranked = by_adm2.select(
        "region", "adm2_code", "adm2_name", (F.col("total") - F.col("covered")).alias("uncovered"), "total"
    ).withColumn("rank", F.row_number().over(w).cast("int"))
    return ranked.where(F.col("rank") <= k).select("region", "rank", "adm2_code", "adm2_name", "uncovered", "total")
