"""Check physical plans for scalability regressions."""

from __future__ import annotations

import re
from concurrent.futures import ThreadPoolExecutor

import pytest

from beatgrid.commands import COMMANDS, COMMAND_GROUPS
from beatgrid.jobs.rebuild import warehouse_rebuild
from beatgrid.operators.windows import in_window
from beatgrid.sources.tables import Table
from beatgrid.warehouse.city import RawCity
from tests.support import get_selected_names

# The JVM does not JIT-compile methods whose bytecode exceeds this many bytes, so they run much slower.
JIT_LIMIT = 8000


@pytest.fixture
def plan_of(capsys, configure):
    def explain(df, mode="simple"):
        configure("spark.sql.adaptive.enabled", "false")
        configure("spark.sql.maxMetadataStringLength", "2000")
        df.select("*").explain(mode)
        return capsys.readouterr().out

    return explain


@pytest.fixture(scope="module")
def planned(spark, generated_city, request):
    names = get_selected_names(
        request,
        test_no_result_needs_a_cross_join_a_row_udf_or_a_method_too_long_to_compile,
    )
    with ThreadPoolExecutor(6) as pool:
        return {
            name: pool.submit(COMMANDS[name], spark, generated_city) for name in names
        }


@pytest.mark.parametrize(
    "name",
    [
        *COMMAND_GROUPS["Analyses"],
        *COMMAND_GROUPS["Data quality"],
        *COMMAND_GROUPS["Models"],
    ],
)
def test_no_result_needs_a_cross_join_a_row_udf_or_a_method_too_long_to_compile(
    planned, plan_of, name
):
    result_df = planned[name].result()
    assert not re.search(
        "CartesianProduct|BroadcastNestedLoopJoin|BatchEvalPython", plan_of(result_df)
    )
    assert all(
        int(size) < JIT_LIMIT
        for size in re.findall(
            r"maxMethodCodeSize:(\d+)", plan_of(result_df, "codegen")
        )
    )


@pytest.mark.parametrize(
    "name",
    [
        "crime_neighborhood_join",
        "crime_station_join",
        "crime_path_join",
        "nearest_police_station",
    ],
)
def test_spatial_joins_use_codegen_without_shuffle(
    spark, generated_city, plan_of, name
):
    plan = plan_of(COMMANDS[name](spark, generated_city))
    assert (
        len(re.findall(r"\*\(\d+\) BroadcastHashJoin", plan))
        == plan.count("Join ")
        == 1
    )
    assert not re.search(r"\bExchange|Arrow", plan)


def test_scans_prune_columns_and_push_down_date_filter(spark, generated_city, plan_of):
    scans = re.findall(
        "FileScan.*raw_crimes.*",
        plan_of(COMMANDS["daily_crime_spikes"](spark, generated_city)),
    )
    assert len(scans) == 2
    for scan in scans:
        assert re.findall(r"(\w+):", scan.split("ReadSchema:")[1]) == [
            "fecha",
            "franja_horaria",
            "lat",
            "lon",
        ]
        assert "GreaterThanOrEqual(fecha,2016-01-01)" in scan


def test_peak_year_filter_prunes_partitions(spark, awkward, tmp_path, plan_of):
    warehouse_rebuild(spark, awkward, tmp_path)
    plan = plan_of(COMMANDS["type_breakdown_peak_year"](spark, tmp_path))
    assert re.search(r"PartitionFilters: \[[^]]*\(year#\d+ = 20\d\d\)", plan)


def test_bounding_box_filter_is_pushed_down_to_table_scan(
    spark, awkward_city, tmp_path, plan_of
):
    COMMANDS["crime_window_lookup"](spark, awkward_city, tmp_path)
    pushed_filters = plan_of(
        Table(spark, tmp_path).read().filter(in_window(0.25, 0.5, 1, 2))
    ).split("PushedFilters")[1]
    assert (
        "GreaterThanOrEqual(x,0.25)" in pushed_filters
        and "LessThanOrEqual(y,2.0)" in pushed_filters
    )


def test_peak_year_filter_is_pushed_down_to_raw_scans(spark, awkward_city, plan_of):
    year = COMMANDS["peak_year"](spark, awkward_city).first().year
    scans = re.findall(
        "PushedFilters.*",
        plan_of(COMMANDS["type_breakdown_peak_year"](spark, awkward_city)),
    )
    assert scans and all(
        f"(fecha,{year}-01-01)" in scan and f"(fecha,{year}-12-31)" in scan
        for scan in scans
    )


@pytest.mark.parametrize(
    "name",
    [
        "monthly_deviation",
        "commune_trend",
        "hourly_hotspots",
        "police_distance_by_neighborhood",
    ],
)
def test_counting_facts_scans_each_crime_table_once(
    spark, awkward, plan_of, monkeypatch, name
):
    monkeypatch.delattr(RawCity, "classifications")
    assert (
        len(re.findall("FileScan.*raw_crimes", plan_of(COMMANDS[name](spark, awkward))))
        == 2
    )
