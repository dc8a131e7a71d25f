"""Boundary files loaded by description: a new source is a new :class:`FileSource`, not new code."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridcover.functions import geometry as G
from gridcover.functions import wkt as W
from gridcover.operators.loading import round_half_away
from gridcover.sources.geopackage import read_geopackages
from gridcover.sources.shapefile import read_shapefiles


@dataclass(frozen=True)
class FileSource:
    """A boundary file and the attributes to take from it.

    ``columns`` names further attributes to keep and their SQL types.  Whole
    numbers are rounded, not truncated; text that is no number gives null.
    """

    file_name: str
    code: str
    name: str
    columns: Mapping[str, str] = field(default_factory=dict)

    @property
    def source(self) -> str:
        return self.file_name.rsplit(".", 1)[0]


BOUNDARY_FILES = (
    FileSource("can_province.zip", "PRUID", "PRENAME"),
    FileSource("can_division.zip", "CDUID", "CDNAME"),
    FileSource("aus_state.zip", "STE_CODE21", "STE_NAME21"),
    FileSource("aus_area.zip", "LGA_CODE21", "LGA_NAME21"),
    FileSource("world_boundaries.gpkg", "GID_0", "NAME_0"),
)

FILE_COLUMNS = ["source", "feature_no", "code", "name", "geom"]

#: Names that files give the coordinate systems which can be loaded.
COORDINATE_SYSTEMS = {"EPSG:4326": G.LONLAT, "GDA2020": G.LONLAT, "EPSG:3857": G.WEB_MERCATOR, "WGS_1984_Web_Mercator_Auxiliary_Sphere": G.WEB_MERCATOR}


def _to_lonlat(geom: Column, crs: Column) -> Column:
    of = lambda system: crs.isin(*(name for name, s in COORDINATE_SYSTEMS.items() if s == system))
    unknown = F.raise_error(F.concat(F.lit("unsupported coordinate system: "), F.coalesce(crs, F.lit("none declared"))))
    return F.when(of(G.LONLAT), geom).when(of(G.WEB_MERCATOR), G.mercator_to_lonlat(geom)).otherwise(unknown).cast(W.GEOM)


def checked_files(archives: DataFrame, packages: DataFrame, sources: Sequence[FileSource]) -> DataFrame:
    """All features of the described files: (source, feature_no, attributes, geom, reason).

    ``geom`` is repaired and in longitude and latitude; ``reason`` says why a
    feature can't be used.  Only the described files are opened.  A file that
    has not landed fails the job, as its table would be replaced by nothing.
    """
    names = [s.file_name for s in sources]
    archives, packages = (files.where(F.col("file_name").isin(*names)) for files in (archives, packages))
    landed = {r.file_name for r in archives.select("file_name").union(packages.select("file_name")).collect()}
    if missing := sorted(set(names) - landed):
        raise ValueError(f"no file named {', '.join(missing)}")
    wanted = {c for s in sources for c in (s.code, s.name, *s.columns)}
    columns = ["file_name", "crs", "attributes", "geom"]
    features = read_shapefiles(archives).select(F.col("record_no").alias("feature_no"), *columns)
    features = features.unionByName(read_geopackages(packages, wanted).select(F.col("fid").alias("feature_no"), *columns))
    found = features.withColumn("read", F.when(F.col("geom").isNotNull(), _to_lonlat(F.col("geom"), F.col("crs"))))
    found = W.with_repaired(found.drop("geom"), "read", "geom")
    reason = F.when(F.col("read").isNull(), "no shape").when(F.size("geom") == 0, "no outer ring left after repair")
    source = F.regexp_replace("file_name", r"\.[^.]*$", "")
    return found.select(source.alias("source"), "feature_no", "attributes", "geom", reason.alias("reason"))


def rejected_features(checked: DataFrame) -> DataFrame:
    return checked.where(F.col("reason").isNotNull()).select("source", "feature_no", "attributes", "reason")


def loaded_source(checked: DataFrame, source: FileSource) -> DataFrame:
    """The usable features of one source with its code, its name and the further columns it describes."""

    def typed(attribute: str, kind: str) -> Column:
        text = F.get(F.map_values(F.map_filter("attributes", lambda k, _: k == attribute)), F.lit(0))
        whole = kind.lower() in ("bigint", "long", "int", "integer")
        return round_half_away(text.try_cast("double")).cast(kind) if whole else text.try_cast(kind)

    further = [typed(name, kind).alias(name) for name, kind in source.columns.items()]
    rows = checked.where((F.col("source") == source.source) & F.col("reason").isNull())
    return rows.select("source", "feature_no", typed(source.code, "string").alias("code"), typed(source.name, "string").alias("name"), *further, "geom")
