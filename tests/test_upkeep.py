"""Test refreshes, ad hoc queries, cleanup and audits of a stored warehouse."""

from __future__ import annotations

import re
import shutil
from datetime import date
from pathlib import Path

import pytest

from beatgrid.jobs.loading import loading
from beatgrid.jobs.rebuild import load_crime_facts, warehouse_rebuild
from beatgrid.jobs.refresh import warehouse_refresh
from beatgrid.jobs.upkeep import warehouse_ad_hoc_query, warehouse_cleanup
from beatgrid.operators import lookup
from beatgrid.plans.boundaries import commune_partition_audit
from beatgrid.sources.files import Folder
from beatgrid.sources.scratch import get_shared_folder
from beatgrid.warehouse.city import City, StoredCity
from beatgrid.warehouse.store import Warehouse
from tests.support import (
    query_definitions,
    assert_rows_equal,
    assert_results_equal,
    make_crime_row,
    collect_rows,
    square_ring_wkt,
    write_city,
)
from tests.test_warehouse import inject_failure_before_publish

ZONES = [
    {
        "neighborhood": "A",
        "multipolygon": f"POLYGON({square_ring_wkt(0, 0, 2)})",
        "area": 1e6,
    }
]

# Each report is a tuple of (source ID, year, type, subtype).
EXISTING_REPORTS = [
    *[
        (1, 2016, "Theft", None),
        *[(2, 2017, "Theft", "Shared")] * 2,
        (3, 2017, "Fraud", "Shared"),
    ],
    *[
        (4, 2018, None, "Later"),
        (5, 2018, None, "Never"),
        (6, 2019, "Theft", "Own"),
        (7, 2020, "Theft", None),
    ],
]
INCOMING_REPORTS_BY_FILE = {
    "a.csv": [
        (3, 2017, "Theft", None),
        (7, 2018, "Theft", None),
        (8, 2018, "Arson", "Later"),
    ],
    "b.csv": [(7, 1999, "Theft", None), (9, 2021, "Arson", "Own")],
}
MERGED_REPORTS = [
    *(row for row in EXISTING_REPORTS if row[0] not in (3, 7)),
    *INCOMING_REPORTS_BY_FILE["a.csv"][::2],
    *INCOMING_REPORTS_BY_FILE["b.csv"],
]


def write_test_city(folder, reports=(), files=()):
    rows = [
        make_crime_row(
            1,
            1,
            date(year, 6, 1),
            id=source_id,
            tipo_delito=crime_type,
            subtipo_delito=subtype,
        )
        for source_id, year, crime_type, subtype in reports
    ]
    lines = [
        {
            "file_name": file_name,
            "line_no": line_no,
            "layout": 1,
            "line_text": f"{source_id},{year}-06-01,12,{crime_type},{subtype or ''},,,,1,1",
        }
        for file_name in files
        for line_no, (source_id, year, crime_type, subtype) in enumerate(
            INCOMING_REPORTS_BY_FILE[file_name], 2
        )
    ]
    return write_city(folder, neighborhoods=ZONES, crimes_v1=rows, crime_lines=lines)


def read_classified_facts(warehouse):
    return (
        StoredCity(warehouse)
        .classified_facts()
        .select("id", "source_id", "date_key", "type", "subtype")
    )


def test_interrupted_and_out_of_order_refreshes_match_full_load_and_preserve_ids(
    spark, tmp_path, monkeypatch
):
    source_dir = write_test_city(tmp_path / "source", EXISTING_REPORTS)
    warehouse = Warehouse(spark, tmp_path / "warehouse")
    load_crime_facts(spark, source_dir, warehouse.path)
    facts_before = collect_rows(read_classified_facts(warehouse))
    types_before = collect_rows(warehouse.read("crime_type"))
    files_before = set(warehouse.read("crimes").inputFiles())
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        inject_failure_before_publish(patch, "crimes")
        warehouse_refresh(
            spark,
            source_dir,
            warehouse.path,
            write_test_city(tmp_path / "b", files=["b.csv"]),
        )
    assert_rows_equal(read_classified_facts(warehouse), facts_before)

    warehouse_refresh(
        spark, write_test_city(tmp_path / "a", files=["a.csv"]), warehouse.path
    )
    with loading(
        spark, write_test_city(tmp_path / "merged", MERGED_REPORTS), None
    ) as full_load:
        assert_results_equal(
            warehouse.read("crime_statistics"), full_load.crime_statistics()
        )
    assert_results_equal(
        read_classified_facts(warehouse).drop("id"),
        read_classified_facts(full_load.warehouse).drop("id"),
    )
    assert_rows_equal(
        warehouse.read("crime_type"),
        [*(row for row in types_before if row[1] != "Fraud"), (4, "Arson")],
    )
    unchanged_facts = {
        fact for fact in facts_before if fact[1] in "1256" and fact[3] != "Fraud"
    }
    assert len(unchanged_facts) == 5 and unchanged_facts <= set(
        collect_rows(read_classified_facts(warehouse))
    )
    assert {
        Path(file).parent.name
        for file in files_before & set(warehouse.read("crimes").inputFiles())
    } == {"year=2016"}


def test_upsert_too_large_to_broadcast_avoids_shuffling_unchanged_rows(
    spark, tmp_path, configure, monkeypatch, capsys
):
    updated_ids = range(0, 4000, 20)
    lines = [
        {
            "file_name": "a.csv",
            "line_no": line_no,
            "layout": 1,
            "line_text": f"{source_id},2017-06-01,12,Fraud,,,,,1,1",
        }
        for line_no, source_id in enumerate([*updated_ids, 4000], 2)
    ]
    crimes = [
        make_crime_row(1, 1, id=source_id)
        for source_id in [*range(4000), 0, 1, *[None] * 500]
    ]
    source_dir = write_city(
        tmp_path / "source", neighborhoods=ZONES, crimes_v1=crimes, crime_lines=lines
    )
    warehouse = Warehouse(spark, tmp_path / "warehouse")
    load_crime_facts(spark, source_dir, warehouse.path)
    unchanged_facts = [
        fact
        for fact in collect_rows(read_classified_facts(warehouse))
        if fact[1] is None or int(fact[1]) not in updated_ids
    ]
    original_shuffle_join = lookup.shuffle_join
    shuffle_row_counts = []

    def shuffle_join_spy(large_df, lookup_df, join_keys, *args):
        joined_df = original_shuffle_join(large_df, lookup_df, join_keys, *args)
        if {"_number", "fact"} & {*join_keys}:
            joined_df.collect()
            joined_df.explain("formatted")
            shuffle_row_counts.extend(
                map(
                    float,
                    re.findall(
                        r"ShuffleQueryStage.*rowCount=([\d.E+]+)",
                        capsys.readouterr().out,
                    ),
                )
            )
        return joined_df

    monkeypatch.setattr(lookup, "shuffle_join", shuffle_join_spy)
    configure(lookup.BROADCAST_LIMIT_SETTING, "5000")
    counts_df = warehouse_refresh(spark, source_dir, warehouse.path)
    assert_rows_equal(
        counts_df,
        [("A", 2016, "Theft", 4502, 4301, 4301), ("A", 2017, "Fraud", 0, 201, 201)],
    )
    assert_rows_equal(
        read_classified_facts(warehouse).filter("type = 'Theft'"), unchanged_facts
    )
    assert shuffle_row_counts and max(shuffle_row_counts) < 1.5 * len(updated_ids)


def test_ad_hoc_query_resolves_tables_by_name_and_reflects_rebuild(
    spark, awkward, empty, tmp_path
):
    warehouse_rebuild(spark, awkward, tmp_path)
    query = """SELECT f.year, isodow(fecha) > 5, type, count(*), count(DISTINCT fecha), min(city.crimes_count)
        FROM facts f LEFT JOIN crime_statistics city ON city.year = f.year AND city.neighborhood IS NULL GROUP BY ALL"""
    other_session = spark.newSession()
    assert_rows_equal(
        warehouse_ad_hoc_query(other_session, tmp_path),
        query_definitions(awkward, "facts, crime_statistics", query),
    )
    load_crime_facts(spark, empty, tmp_path)
    assert_rows_equal(
        warehouse_ad_hoc_query(other_session, tmp_path, "SELECT count(*) FROM crimes"),
        [(0,)],
    )
    assert len(other_session.catalog.listTables()) == 11


def test_cleanup_deletes_owned_versions_retains_pinned_and_only_lists_unowned(
    spark, tmp_path, monkeypatch
):
    warehouse = Warehouse(spark, tmp_path / "warehouse")
    for reports in (EXISTING_REPORTS[:1], EXISTING_REPORTS[:2], EXISTING_REPORTS):
        load_crime_facts(
            spark, write_test_city(tmp_path / "source", reports), warehouse.path
        )
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        inject_failure_before_publish(patch, "crimes")
        load_crime_facts(
            spark, write_test_city(tmp_path / "source", MERGED_REPORTS), warehouse.path
        )
    facts_before = collect_rows(read_classified_facts(warehouse))
    copy_dir = shutil.copytree(warehouse.path, tmp_path / "copy")
    (tmp_path / "warehouse/crimes/notes.txt").write_text("not the warehouse's")

    def run_cleanup(folder, versions_to_retain):
        return collect_rows(
            warehouse_cleanup(spark, str(folder), versions_to_retain)
            .filter("table_name = 'crimes'")
            .select("deleted")
        )

    assert [
        run_cleanup(warehouse.path, versions_to_retain)
        for versions_to_retain in (1, 0, 0)
    ] == [[(True,)] * 2, [(True,)], []]
    assert_rows_equal(read_classified_facts(warehouse), facts_before)
    assert (tmp_path / "warehouse/crimes/notes.txt").exists()
    assert run_cleanup(copy_dir, 0) == [(False,)] * 3


def test_closing_city_removes_staging_data(spark, tmp_path):
    (tmp_path / "raw_communes.csv").write_text("header\n;1;;1;;;\n")
    scratch = Folder(spark, get_shared_folder(spark))
    staging_dirs_before = scratch.names("staging-*")
    with City.of(spark, str(tmp_path)) as city:
        assert (
            city.communes().count() == 1
            and scratch.names("staging-*") != staging_dirs_before
        )
    assert scratch.names("staging-*") == staging_dirs_before


def test_commune_audit_reports_gaps_overlaps_and_overhangs(spark, tmp_path):
    rings = ["0 0, 2 0, 2 4, 0 4, 0 0", "1 2, 3 0.5, 5 2, 3 3.5, 1 2"]
    neighborhoods = [
        {"neighborhood": ring, "commune": 1, "multipolygon": f"POLYGON(({ring}))"}
        for ring in rings
    ]
    orphan_neighborhood = {
        "neighborhood": "other",
        "commune": 9,
        "multipolygon": f"POLYGON({square_ring_wkt(0, 0, 9)})",
    }
    communes = [
        {"commune": 1, "multipolygon": f"POLYGON({square_ring_wkt(0, 0, 4)})"},
        {"commune": 2},
    ]
    points = [
        (0.5, 0.5),
        (0.5, 0.5),
        (1.5, 2),
        (3.9, 0.1),
        (2, 0.1),
        (4.5, 2),
        (4, 2),
        (8, 8),
    ]
    crimes = [make_crime_row(*point) for point in points]
    source_dir = write_city(
        tmp_path,
        communes=communes,
        neighborhoods=[*neighborhoods, orphan_neighborhood],
        crimes_v1=crimes,
    )
    parts = {
        "single": (11.75, 2),
        "overlap": (0.75, 1),
        "gap": (3.5, 2),
        "overhang": (0.75, 2),
    }
    expected = [
        (1, part, area * 1e10, report_count)
        for part, (area, report_count) in parts.items()
    ]
    assert_rows_equal(
        commune_partition_audit(spark, source_dir),
        expected + [(2, part, 0.0, 0) for part in parts],
    )


def test_interior_part_areas_sum_to_commune_area(spark, generated, generated_city):
    parts_df = commune_partition_audit(spark, generated_city)
    interior_area_df = (
        parts_df.filter("part != 'overhang'").groupBy("commune").sum("area_m2")
    )
    query = """SELECT name::BIGINT, sum(CASE ring_no WHEN 1 THEN area ELSE -area END) * 1e10
        FROM boundary_rings WHERE layer = 'commune' GROUP BY ALL"""
    assert dict(collect_rows(interior_area_df)) == pytest.approx(
        dict(query_definitions(generated, "boundary_rings", query)), rel=1e-6
    )
