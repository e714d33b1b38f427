"""Test that the CLI lists and runs the library's jobs."""

from __future__ import annotations

from datetime import date

import pytest

from beatgrid.__main__ import main
from beatgrid.commands import COMMANDS
from beatgrid.plans.trends import hourly_hotspots
from beatgrid.warehouse.store import Warehouse
from tests.support import (
    assert_rows_equal,
    assert_results_equal,
    make_crime_row,
    write_city,
)


@pytest.fixture(autouse=True)
def keep_time_zone(spark, configure):
    configure(
        "spark.sql.session.timeZone", spark.conf.get("spark.sql.session.timeZone")
    )


def test_no_arguments_lists_all_commands_with_descriptions(capsys):
    main([])
    descriptions = dict(
        line.split(maxsplit=1)
        for line in capsys.readouterr().out.splitlines()
        if line.startswith("  ")
    )
    assert list(descriptions) == list(COMMANDS)


def test_passes_options_to_analysis_and_writes_output(spark, awkward, tmp_path):
    main(
        [
            "hourly_hotspots",
            awkward,
            "--factor",
            "1.2",
            "--output",
            f"{tmp_path}/result",
        ]
    )
    assert_results_equal(
        spark.read.parquet(f"{tmp_path}/result"), hourly_hotspots(spark, awkward, 1.2)
    )


def test_streaming_job_processes_input_files(awkward, empty, tmp_path, capsys):
    main(
        [
            "stream_crime_bursts",
            empty,
            "--inbox",
            awkward,
            "--target",
            str(tmp_path),
            "--show",
            "1",
        ]
    )
    assert "only showing top 1 row" in capsys.readouterr().out


def test_rebuild_supports_custom_date_format_and_column_order(spark, tmp_path):
    for name in (
        "communes",
        "neighborhoods",
        "subway_stations",
        "school_paths",
        "crimes_v2",
    ):
        (tmp_path / f"raw_{name}.csv").write_text("header\n")
    (tmp_path / "raw_crimes_v1.csv").write_text(
        "header\n1,02/01/2016,5,Theft,,1,1,A,0.5,0.25\n"
    )
    (tmp_path / "raw_police_stations.csv").write_text(
        "header\n3,0.25,0.5,North" + "," * 11 + "\n"
    )
    csv_options = [
        "--date-format",
        "dd/MM/yyyy",
        "--columns",
        "raw_police_stations=id,lon,lat",
    ]
    main(
        [
            "warehouse_rebuild",
            str(tmp_path),
            "--target",
            f"{tmp_path}/warehouse",
            *csv_options,
        ]
    )
    warehouse = Warehouse(spark, tmp_path / "warehouse")
    assert_rows_equal(warehouse.read("crimes").select("date_key"), [(30,)])
    assert_rows_equal(warehouse.read("police_stations"), [("North", None, 0.25, 0.5)])


def test_single_table_load_supports_default_and_custom_column_order(spark, tmp_path):
    (tmp_path / "raw_neighborhoods.csv").write_text("header\n")
    for row_prefix, options in (
        ("0.25,0.5,3", []),
        ("3,0.5,0.25", ["--columns", "raw_police_stations=id,lat"]),
    ):
        (tmp_path / "raw_police_stations.csv").write_text(
            f"header\n{row_prefix},North" + "," * 11 + "\n"
        )
        main(
            [
                "load_police_stations",
                str(tmp_path),
                "--target",
                f"{tmp_path}/warehouse",
                *options,
            ]
        )
        assert_rows_equal(
            Warehouse(spark, tmp_path / "warehouse").read("police_stations"),
            [("North", None, 0.25, 0.5)],
        )


def test_custom_calendar_range_reports_out_of_range_crimes(spark, tmp_path):
    source = write_city(
        tmp_path / "source",
        crimes_v1=[
            make_crime_row(0, 0),
            make_crime_row(0, 0, date(2020, 2, 29)),
            make_crime_row(0, 0, None),
        ],
    )
    date_range_options = ["--first-date", "2020-02-28", "--last-date", "2020-03-01"]
    main(["load_calendar", source, "--target", str(tmp_path), *date_range_options])
    warehouse = Warehouse(spark, tmp_path)
    calendar_stats_df = warehouse.read("datetime").selectExpr(
        "min(date_key)", "count(1)", "max(date)"
    )
    assert_rows_equal(calendar_stats_df, [(1, 72, date(2020, 3, 1))])
    assert_rows_equal(warehouse.read("warnings/outside_calendar"), [(1,)])
