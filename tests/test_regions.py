"""Area codes of the regional fact table, over a few made-up areas and cells."""

import pytest

from gridcover.operators import regions as R

AREA = "feature_id bigint, layer string, code string, parent_code string, level_code int, abbrev string, name string"


@pytest.fixture(scope="module")
def boundaries(spark):
    rows = [
        (1, "us_states", "01", None, None, "AL", "Alabama"),
        (2, "us_counties", "01001", "01", None, None, "Autauga"),
        (3, "us_counties", "02013", "02", None, None, "County without a state"),
        (4, "eu_nuts", "FR10", "FR", 2, None, "Region"),
        (5, "eu_nuts", "FR101", "FR", 3, None, "Part of the region"),
        (6, "eu_nuts", "FR", None, 0, None, "France"),
        (7, "ca_divisions", "1001", "10", None, None, "Division"),
        (8, "ca_provinces", "10", None, None, None, "Province"),
        (9, "world", "FRA", None, None, None, "France"),
    ]
    return spark.createDataFrame(rows, AREA)


@pytest.fixture(scope="module")
def population(spark):
    rows = [(100 + i, f"h{i}", 10 * i, 0.0, 0.0) for i in range(6)]
    return spark.createDataFrame(rows, "fid bigint, h3_index string, population bigint, lon double, lat double")


@pytest.fixture(scope="module")
def cell_areas(spark):
    pairs = [(100, 2), (100, 1), (101, 3), (102, 4), (102, 5), (102, 9), (103, 7), (103, 8), (104, 2), (104, 7)]
    return spark.createDataFrame(pairs, "fid bigint, feature_id bigint")


def test_fact_rows_carry_first_and_second_level_codes(cell_areas, population, boundaries):
    geopop = R.build_geopop(cell_areas, population, boundaries)
    assert sorted(map(tuple, geopop.collect()), key=str) == sorted(
        [
            ("usa", 100, "h0", "AL", "01001", 0),
            ("usa", 101, "h1", None, "02013", 10),
            ("europe", 102, "h2", "FR", "FR10", 20),
            ("canada", 103, "h3", "10", "1001", 30),
            ("usa", 104, "h4", "AL", "01001", 40),
            ("canada", 104, "h4", "10", "1001", 40),
        ],
        key=str,
    )
    assert [tuple(r) for r in R.cells_in_two_regions(geopop).collect()] == [("h4", ["canada", "usa"], 40)]
    assert [r.fid for r in R.unassigned_populated_cells(population, geopop).collect()] == [105]


def test_countries_of_cells(cell_areas, population, boundaries):
    assert [tuple(r) for r in R.assign_cells_to_countries(cell_areas, population, boundaries).collect()] == [(102, "h2", "FRA", "France", 20)]


def test_area_names(spark, boundaries):
    codes = spark.createDataFrame([("FR", "France"), ("DE", "Germany")], "iso string, name string")
    got = {r.adm2_code: (r.region, r.adm2_name, r.adm1_code, r.adm1_name) for r in R.area_dimensions(boundaries, codes).collect()}
    assert got == {
        "01001": ("usa", "Autauga", "AL", "Alabama"),
        "02013": ("usa", "County without a state", None, None),
        "FR10": ("europe", "Region", "FR", "France"),
        "1001": ("canada", "Division", "10", "Province"),
    }
