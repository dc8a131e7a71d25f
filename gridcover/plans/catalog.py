"""The stored tables of one deployment and the jobs that build them.

A :class:`Catalog` reads the raw landed tables of a folder and keeps the
derived tables the reports share: the loaded population, the loaded
boundaries, the country lookup, the cell-to-area assignment and the regional
fact table.  Each is written once to the catalog's folder and read back, so
later jobs start from stored Parquet rather than from the whole lineage
(which also survives the loss of executors), exactly as the fact table is
stored once and the reports are views over it.

The session setting ``spark.gridcover.root`` names a lasting folder for all
tables.  Ingested log rows then stay for later sessions, every job reads them
with the landed logs, and reports lie under ``<root>/reports/<name>``.
Without the setting the folder lives under the shared checkpoint folder that
the cluster names in ``spark.checkpoint.dir``, and serves one session.
"""

from __future__ import annotations

import logging
import os
import tempfile

from pyspark.sql import DataFrame, SparkSession

from gridcover.operators import loading as L
from gridcover.operators import regions as R
from gridcover.operators.spatial import DEFAULT_TILE_DEG
from gridcover.session import configure, ensure_checkpoint_dir, work_dir
from gridcover.sinks.tables import replace_table
from gridcover.sources.tables import read_table

log = logging.getLogger("gridcover")


def spread(df: DataFrame, key: str) -> DataFrame:
    """Deal rows over all cores if their files have fewer splits, as parsing shapes costs far more than moving their text."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    return df if df.rdd.getNumPartitions() >= cores else df.repartition(cores, key)


class Catalog:
    def __init__(self, spark: SparkSession, tables_dir: str, root: str | None = None, tile_deg: float = DEFAULT_TILE_DEG):
        self.spark = spark
        self.tables_dir = tables_dir
        self.lasting = root is not None
        self.root = root or work_dir(spark, "catalog")
        self.tile_deg = tile_deg
        self._done: dict[str, DataFrame] = {}

    def path(self, name: str) -> str:
        return os.path.join(self.root, name)

    def raw(self, name: str) -> DataFrame:
        """A landed table, read with its declared schema."""
        return read_table(self.spark, self.tables_dir, name)

    def appended(self, name: str, schema) -> DataFrame:
        """An append-only table of this catalog; empty (with ``schema``) before the first append."""
        path = self.path(name)
        try:
            return self.spark.read.schema(schema).parquet(path).select(*schema.fieldNames())
        except Exception as err:  # the folder does not exist yet
            if "PATH_NOT_FOUND" in str(err) or "does not exist" in str(err):
                return self.spark.createDataFrame([], schema)
            raise

    def _stored(self, name: str, build, **write) -> DataFrame:
        """Write ``build()`` once under ``name`` and return the stored table."""
        if name not in self._done:
            self._done[name] = replace_table(build(), self.path(name), **write)
        return self._done[name]

    def population(self) -> DataFrame:
        """Loaded population cells; rejected rows go to ``population_rejects``.

        The raw rows are parsed and checked once into ``population_checked``;
        both outputs are selections of that stored table.
        """
        raw = self.raw("population_cells")
        checked = self._stored("population_checked", lambda: L.population_checked(spread(raw, "fid")))
        self._stored("population_rejects", lambda: L.rejected_population(checked, raw.columns))
        return self._stored("population", lambda: L.loaded_population(checked), sort_by=["fid"])

    def centroids(self) -> DataFrame:
        """The centroid of every population polygon, with a flag for the usable ones."""
        return self._stored("centroids_checked", lambda: L.centroids_checked(spread(self.raw("population_cells"), "fid")))

    def boundaries(self) -> DataFrame:
        """Loaded boundary features; rejected ones go to ``boundary_rejects``."""
        raw = self.raw("area_shapes")
        checked = self._stored("boundaries_checked", lambda: L.boundaries_checked(spread(raw, "feature_id")))
        self._stored("boundary_rejects", lambda: L.rejected_boundaries(checked, raw.columns))
        return self._stored("boundaries", lambda: L.loaded_boundaries(checked))

    def country_codes(self) -> DataFrame:
        return self._stored("country_codes", lambda: L.load_country_codes(self.raw("country_codes")))

    def cell_areas(self) -> DataFrame:
        """Every (cell, containing feature) pair over all layers."""
        return self._stored(
            "cell_areas",
            lambda: R.assign_cells_to_areas(self.population(), self.boundaries(), self.tile_deg),
            range_by=["feature_id", "fid"],
            sort_by=["feature_id", "fid"],
        )

    def cell_countries(self) -> DataFrame:
        """Every (cell, containing country) pair of the world layer."""
        return self._stored("cell_countries", lambda: R.cells_in_countries(self.population(), self.boundaries(), self.tile_deg))

    def geopop(self) -> DataFrame:
        """The regional fact table, partitioned by region, sorted by area then cell."""
        first = "geopop" not in self._done
        out = self._stored(
            "geopop",
            lambda: R.build_geopop(self.cell_areas(), self.population(), self.boundaries()),
            partition_by=["region"],
            sort_by=["adm2_code", "h3_index"],
            range_by=["region", "adm2_code", "h3_index"],
        )
        if first:
            for row in R.region_row_counts(out).collect():
                log.info("geopop %s: %d rows", row["region"], row["rows"])
        return out

    def world_facts(self) -> DataFrame:
        """Cells with every world-layer country that contains them."""
        return self._stored(
            "world_facts",
            lambda: R.assign_cells_to_countries(self.cell_countries(), self.population(), self.boundaries()),
            sort_by=["country_code", "h3_index"],
            range_by=["country_code", "h3_index"],
        )

    def area_dimensions(self) -> DataFrame:
        return self._stored("area_dimensions", lambda: R.area_dimensions(self.boundaries(), self.country_codes()))


ROOT_SETTING = "spark.gridcover.root"
_CATALOGS: dict[tuple[str, str, str | None], Catalog] = {}


def catalog_for(spark: SparkSession, tables_dir: str) -> Catalog:
    """The session's catalog over a folder of landed tables, built on first use."""
    configure(spark)
    if spark.sparkContext.master.startswith("local"):
        # A local session without a configured folder keeps its tables in a
        # fresh temporary folder; a cluster must name a shared one.
        ensure_checkpoint_dir(spark, tempfile.mkdtemp(prefix="gridcover-"))
    root = spark.conf.get(ROOT_SETTING, None)
    key = (spark.sparkContext.applicationId, os.path.abspath(tables_dir) if "://" not in tables_dir else tables_dir, root)
    if key not in _CATALOGS:
        _CATALOGS[key] = Catalog(spark, tables_dir, root)
    return _CATALOGS[key]
