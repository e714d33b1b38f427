"""Verify that results match their SQL definitions on generated, edge-case and empty datasets."""

from __future__ import annotations

import inspect
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

import beatgrid
from beatgrid.commands import COMMANDS
from beatgrid.jobs.marts import mart_crime_statistics
from tests.support import assert_results_equal, run_sql_definition, get_selected_names

SQL_DEFINED_COMMANDS = sorted(
    path.stem
    for path in Path(beatgrid.__file__).parent.glob("*/sql/*.sql")
    if path.stem in COMMANDS
)

# Expected sort columns for each result. Nulls sort as the largest value; a leading minus means descending.
SORT_ORDERS = {
    "mart_crime_statistics": ["neighborhood", "year"],
    "commune_trend": ["-crimes_per_square_km"],
    "yoy_change": ["year"],
    "hourly_hotspots": ["neighborhood", "time_range"],
    "police_distance_by_neighborhood": ["distance"],
    "police_zone_difference": ["-average"],
    "station_year_density": ["crimes_per_square_meter"],
    "station_zone_difference": ["-difference"],
    "line_zone_difference": ["-average"],
    "cum_share_station": ["year", "crimes_percent"],
    "cum_share_line": ["year", "crimes_percent"],
    "path_safety_ranking": ["-average"],
}


def assert_sorted(result, sort_order):
    columns = [result[name.lstrip("-")].to_pylist() for name in sort_order]
    sort_keys = [[(value is None, value) for value in row] for row in zip(*columns)]
    assert sort_keys == sorted(
        sort_keys, reverse=any(name.startswith("-") for name in sort_order)
    )


@pytest.fixture(scope="module", params=["generated", "awkward", "empty"])
def compared(spark, request):
    """Map each selected command to a future of its (actual, expected) results on the current dataset."""
    data_dir = request.getfixturevalue(request.param)
    city = request.getfixturevalue(f"{request.param}_city")

    def compute_actual_and_expected(name):
        accepts_city = (
            "City" in inspect.signature(COMMANDS[name]).parameters["source"].annotation
        )
        return COMMANDS[name](
            spark, city if accepts_city else data_dir
        ).toArrow(), run_sql_definition(data_dir, name)

    names = get_selected_names(
        request, test_result_equals_its_definition, compared=request.param
    )
    with ThreadPoolExecutor(6) as pool:
        return {name: pool.submit(compute_actual_and_expected, name) for name in names}


@pytest.mark.parametrize("name", SQL_DEFINED_COMMANDS)
def test_result_equals_its_definition(compared, name):
    result, expected = compared[name].result()
    assert_results_equal(result, expected)
    assert_sorted(result, SORT_ORDERS.get(name, []))


def test_mart_matches_sql_definition(spark, dataset):
    data_dir, city = dataset
    result = mart_crime_statistics(spark, city).toArrow()
    assert_results_equal(result, run_sql_definition(data_dir, "crime_statistics"))
    assert_sorted(result, SORT_ORDERS["mart_crime_statistics"])


@pytest.mark.usefixtures("as_if_huge")
@pytest.mark.parametrize(
    "name",
    [
        "crime_station_join",
        "crime_window_lookup",
        "dim_crime_subtype",
        "hotspot_regions",
        "near_repeat_share",
        "neighborhood_autocorrelation",
        "neighborhood_label_audit",
        "path_safety_ranking",
        "police_catchments",
        "school_corridors",
        "upsert_reissued_reports",
    ],
)
def test_result_matches_sql_definition_without_broadcast(spark, awkward, name):
    assert_results_equal(
        COMMANDS[name](spark, awkward), run_sql_definition(awkward, name)
    )
