"""Tests for source readers, file and geometry formats, and versioned tables."""

from __future__ import annotations

import struct
from dataclasses import replace
from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pytest

from beatgrid.frames import create_small_dataframe
from beatgrid.functions.geometry import shape_counts
from beatgrid.functions.wkb import shape_from_wkb, shape_to_wkb
from beatgrid.functions.wkt import shape_from_wkt, shape_to_wkt
from beatgrid.sources.catalog import Sources
from beatgrid.sources.csv import MALFORMED, UnreadableFilesError, write_csv
from beatgrid.sources.layouts import (
    CRIMES_V1,
    NEIGHBORHOODS,
    POLICE_STATIONS,
    SUBWAY_STATIONS,
    WAREHOUSE_SOURCES,
)
from beatgrid.sources.scratch import get_shared_folder
from beatgrid.sources.tables import Table
from beatgrid.warehouse.city import RawCity
from tests.support import assert_rows_equal, assert_results_equal, collect_rows


@pytest.mark.parametrize("layout", WAREHOUSE_SOURCES, ids=lambda layout: layout.name)
def test_csv_round_trip_preserves_values(spark, dataset, tmp_path, layout):
    source_df = Sources(spark, dataset[0]).read(layout)
    write_csv(source_df, f"{tmp_path}/{layout.name}.csv", layout)
    with Sources(spark, tmp_path) as sources:
        assert_results_equal(sources.read(layout), source_df)


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_large_multiline_csv_is_split(spark, configure, tmp_path, line_end):
    field_values = [
        'He said "no",\nand left\n\n1,2,3,4,5\n',
        "plain",
        None,
        "",
        "# Ñ",
        '"',
        "\n",
    ]
    rows = [
        (i / 8, None, i, field_values[i % 7], field_values[i % 5])
        for i in range(30_000)
    ]
    layout = replace(SUBWAY_STATIONS, line_end=line_end)
    write_csv(
        create_small_dataframe(spark, rows, layout.schema.toDDL()).coalesce(1),
        f"{tmp_path}/{layout.name}.csv",
        layout,
    )
    configure("spark.sql.files.maxPartitionBytes", "50000")
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", "97")
    with Sources(spark, tmp_path) as sources:
        assert_rows_equal(sources.read_all(layout), [(*row, None) for row in rows])
        assert len(sources.read(layout).inputFiles()) > 4


@pytest.mark.parametrize("split_bytes", ["900", "9000", "900000"])
def test_malformed_lines_do_not_affect_other_records_at_any_split_size(
    spark, configure, tmp_path, split_bytes
):
    # The malformed lines are synthetic.
    stations = {station_id: ("Plain", "Plain") for station_id in range(1000)}
    stations |= {station_id: ('TV 32" wide',) * 2 for station_id in (20, 910)} | {
        30: (f"A{chr(0xFFFF)}B",) * 2
    }
    stations |= {
        station_id: ('"two\n1,2,3,4,5\nlines"', "two\n1,2,3,4,5\nlines")
        for station_id in range(100, 900, 7)
    }
    malformed_fields = {
        10: '"unclosed',
        400: '"closed" too early',
        999: '"unclosed at the end',
    }
    lines = [
        f"1,2,{station_id},{malformed_fields.get(station_id, raw_field)},A"
        for station_id, (raw_field, _) in stations.items()
    ]
    (tmp_path / "raw_subway_stations.csv").write_text(
        "\n".join(["header", "", *lines]), encoding="utf-8"
    )
    configure("spark.sql.files.maxPartitionBytes", split_bytes)
    with Sources(
        spark, tmp_path, [replace(SUBWAY_STATIONS, record_lines=8)]
    ) as sources:
        valid_rows = [
            (station_id, station)
            for station_id, (_, station) in stations.items()
            if station_id not in malformed_fields
        ]
        assert_rows_equal(
            sources.read(SUBWAY_STATIONS).select("id", "station"), valid_rows
        )
        assert_rows_equal(
            sources.read_all(SUBWAY_STATIONS).select(MALFORMED).dropna(),
            [(lines[n],) for n in malformed_fields],
        )
        assert len(sources.read(SUBWAY_STATIONS).inputFiles()) > 15_000 / int(
            split_bytes
        )


def test_fully_malformed_file_is_rejected_but_header_only_file_is_accepted(
    spark, tmp_path
):
    for name, text in {
        "good": "header\n1,2,3,Here,A\n",
        "bare": "header\n",
        "wrong": "header\n1;2;3\n",
    }.items():
        (tmp_path / f"raw_subway_stations_{name}.csv").write_text(text)
    with Sources(spark, tmp_path) as sources, pytest.raises(
        UnreadableFilesError, match=r"in [^,]*_wrong.csv$"
    ):
        sources.read(SUBWAY_STATIONS)


def test_source_with_both_csv_and_parquet_raises(spark, tmp_path):
    (tmp_path / "raw_subway_stations.parquet").mkdir()
    (tmp_path / "raw_subway_stations_new.csv").write_text("header\n")
    with pytest.raises(ValueError, match="raw_subway_stations_new.csv"):
        Sources(spark, tmp_path).read(SUBWAY_STATIONS)


def test_neighborhood_boundaries_can_be_read_from_wkb(spark, awkward_city, tmp_path):
    raw_df = awkward_city.sources.read(NEIGHBORHOODS).selectExpr(
        "*", f"{shape_from_wkt('multipolygon')} AS shape"
    )
    write_csv(
        raw_df.withColumn("multipolygon", shape_to_wkb("shape")),
        f"{tmp_path}/raw_neighborhoods.csv",
        NEIGHBORHOODS,
    )
    with Sources(
        spark, tmp_path, [replace(NEIGHBORHOODS, binary_shapes=True)]
    ) as sources:
        assert_results_equal(
            RawCity(sources).neighborhoods(), awkward_city.neighborhoods()
        )


@pytest.mark.parametrize("split_bytes", ["30", "1000"])
def test_csv_maps_columns_by_position_and_flags_malformed_rows(
    spark, configure, tmp_path, split_bytes
):
    configure("spark.sql.files.maxPartitionBytes", split_bytes)
    # The malformed lines are synthetic.
    lines = ["a,b,c,d,e", '1.5,2.5,7.0,"Plaza, Ñ",', '1,2,9007199254740993,"",A']
    lines += ["1,2,7.5,Half,A", "x,2,8,Text,A", "1,2,9"]
    (tmp_path / "raw_subway_stations.csv").write_bytes("\r\n".join(lines).encode())
    with Sources(spark, tmp_path) as sources:
        assert_rows_equal(
            sources.read(SUBWAY_STATIONS),
            [(1.5, 2.5, 7, "Plaza, Ñ", None), (1.0, 2.0, 2**53 + 1, "", "A")],
        )
        assert (
            sources.read_all(SUBWAY_STATIONS).filter(f"{MALFORMED} IS NOT NULL").count()
            == 3
        )


def test_sources_union_yearly_files_and_apply_layout_overrides(spark, tmp_path):
    for year in (2016, 2017):
        (tmp_path / f"raw_crimes_v1_{year}.csv").write_text(
            f"header\n1,31/01/{year},5,Theft,,1,1,A,0.5,0.25\n"
        )
    (tmp_path / "raw_police_stations.csv").write_text(
        "header\n3,0.25,0.5,North" + "," * 11 + "\n"
    )
    layouts = [
        replace(CRIMES_V1, date_format="dd/MM/yyyy"),
        POLICE_STATIONS.starting_with("id"),
    ]
    with Sources(spark, tmp_path, layouts) as sources:
        assert_rows_equal(
            sources.read(CRIMES_V1).select("fecha"),
            [(date(2016, 1, 31),), (date(2017, 1, 31),)],
        )
        assert collect_rows(sources.read(POLICE_STATIONS))[0][:4] == (
            0.25,
            0.5,
            3,
            "North",
        )


def test_missing_source_error_includes_source_name(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="raw_crimes_v1"):
        Sources(spark, tmp_path).read(CRIMES_V1)


def test_wkt_parser_accepts_loose_formatting_and_returns_empty_for_invalid_input(spark):
    long_ring = ", ".join(f"{i}.5 -{i}e-3" for i in range(50_000))
    loose_wkt = " multiPolygon\t(\n( ( 0  0 , 1\t0,1 1 ,1 1, 0 0 ) ,(+.1 1e-1,.2 .1,.2 .2,.1 .1) ) , ((5 5,6 5,6 6,5 5)) ) "
    cases = [
        ("POLYGON((0 0,1 0,1 1,0 0))", 1, 1, 4),
        (loose_wkt, 2, 3, 13),
        (f"POLYGON(({long_ring}))", 1, 1, 50_000),
        *[
            (text, 0, 0, 0)
            for text in (None, "", "POLYGON EMPTY", "POINT(1 1)", "POLYGON(())")
        ],
        ("POLYGON((0 0,1 0,1 1,0 0)", 0, 0, 0),
        *[
            (f"POLYGON((0 0,1 0,{vertex},0 0))", 0, 0, 0)
            for vertex in ("1 1 1", "NaN 1", "1e999 1", "1")
        ],
    ]
    parsed_df = create_small_dataframe(spark, cases, "text string").selectExpr(
        "text", f"{shape_from_wkt('text')} AS shape"
    )
    assert_rows_equal(parsed_df.selectExpr("text", *shape_counts("shape")), cases)
    serialized_df = parsed_df.selectExpr("shape", f"{shape_to_wkt('shape')} AS text")
    assert_rows_equal(
        serialized_df.selectExpr(f"shape = {shape_from_wkt('text')}"),
        [(True,)] * len(cases),
    )


def test_wkb_parser_accepts_big_endian_ewkb_and_returns_empty_for_invalid_input(spark):
    ring = [(0.0, 0.0), (1.5, 0.0), (0.0, -2.0), (0.0, 0.0)]
    big_endian_with_srid = struct.pack(
        ">BIIII8d", 0, 0x20000003, 4326, 1, 4, *sum(ring, ())
    ).hex()
    wkb_strings = [
        big_endian_with_srid,
        big_endian_with_srid[:-2],
        big_endian_with_srid + "00",
        "0101000000",
        "zz",
        "",
        None,
    ]
    decoded_df = create_small_dataframe(
        spark, [(text,) for text in wkb_strings], "text string"
    ).select(shape_from_wkb("text"))
    assert [shape for (shape,) in collect_rows(decoded_df)] == [
        [[[{"x": x, "y": y} for x, y in ring]]],
        *[[]] * 6,
    ]


def test_failed_write_or_audit_preserves_previous_version(spark, tmp_path):
    table = Table(spark, tmp_path)
    table.replace(spark.range(3), ["first"])

    def fail_audit(_):
        raise ValueError("vetoed")

    with pytest.raises(ValueError, match="vetoed"):
        table.replace(spark.range(5), audit=fail_audit)
    with pytest.raises(Exception, match="halfway"):
        table.replace(
            spark.range(100).selectExpr("IF(id = 50, raise_error('halfway'), id) AS id")
        )
    reopened = Table(spark, tmp_path)
    assert (reopened.read().count(), reopened.labels, reopened.obsolete_folders()) == (
        3,
        ["first"],
        [],
    )


def test_writer_deletes_only_its_own_old_versions(spark, tmp_path):
    first_writer = Table(spark, tmp_path)
    first_writer.replace(spark.range(1))
    initial_version = first_writer.version
    second_writer = Table(spark, tmp_path)
    for _ in range(4):
        second_writer.replace(second_writer.read().selectExpr("id + 1 AS id"))
    assert collect_rows(first_writer.read()) == [(4,)]
    obsolete_versions = [
        Path(folder).name for folder in second_writer.obsolete_folders()
    ]
    assert len(obsolete_versions) == 2 and initial_version in obsolete_versions


def test_partition_overwrite_preserves_files_of_other_partitions(spark, tmp_path):
    def make_df(*rows):
        return create_small_dataframe(spark, rows, "year int, id int")

    table = Table(spark, tmp_path)
    initial_files = table.replace(
        make_df((1, 1), (2, 2), (3, 3)), partition_by=["year"]
    ).inputFiles()
    initial_version = table.version
    for row_id in range(3):
        table.replace(make_df((2, row_id), (4, 4)), partition_by=["year"], only=[3])
    assert_rows_equal(Table(spark, tmp_path).read(), [(1, 1), (2, 2), (4, 4)])
    assert [
        "year=1" in file for file in set(initial_files) & set(table.read().inputFiles())
    ] == [True]
    assert table.changed_since(initial_version) == ["2", "3", "4"]


def test_empty_partitioned_table_preserves_schema(spark, tmp_path):
    Table(spark, tmp_path).replace(
        spark.range(0).selectExpr("int(id) AS year", "id"), partition_by=["year"]
    )
    assert Table(spark, tmp_path).read().dtypes == [("year", "int"), ("id", "bigint")]


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))
