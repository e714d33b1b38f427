"""Test loading the warehouse from CSV files, resuming interrupted runs and publishing results."""

from __future__ import annotations

import shutil
from pathlib import Path

import pytest

from beatgrid.jobs import rebuild
from beatgrid.jobs.publish import ANALYSES, publish_analyses
from beatgrid.operators.constraints import ConstraintViolation
from beatgrid.plans.trends import type_breakdown_peak_year
from beatgrid.sources.catalog import Sources
from beatgrid.sources.csv import write_csv
from beatgrid.sources.files import Folder
from beatgrid.sources.layouts import WAREHOUSE_SOURCES
from beatgrid.sources.scratch import get_shared_folder
from beatgrid.sources.tables import Table
from beatgrid.warehouse.city import StoredCity
from beatgrid.warehouse.store import TABLES, Warehouse
from tests.support import (
    query_definitions,
    assert_rows_equal,
    assert_results_equal,
    make_crime_row,
    run_sql_definition,
    collect_rows,
    square_ring_wkt,
    write_city,
)


@pytest.fixture(scope="module")
def files(spark, awkward, tmp_path_factory):
    folder = tmp_path_factory.mktemp("files")
    for layout in WAREHOUSE_SOURCES:
        write_csv(
            Sources(spark, awkward).read(layout),
            f"{folder}/{layout.name}.csv",
            layout,
            rows_per_file=400,
        )
    return str(folder)


@pytest.fixture(scope="module")
def built(spark, files, tmp_path_factory):
    warehouse = Warehouse(spark, tmp_path_factory.mktemp("warehouse"))
    row_counts = dict(
        collect_rows(rebuild.warehouse_rebuild(spark, files, warehouse.path))
    )
    assert row_counts == {name: warehouse.read(name).count() for name in TABLES}
    return warehouse


@pytest.fixture
def copied(spark, built, tmp_path):
    return Warehouse(spark, shutil.copytree(built.path, tmp_path / "copy"))


def get_table_versions(warehouse, table_names=TABLES):
    return {name: warehouse.table(name).version for name in table_names}


def inject_failure_before_publish(monkeypatch, table_name):
    """Make a run fail after it has written a table's files, but before they become visible."""
    original_create_text = Folder.create_text

    def create_text_or_fail(folder, name, text):
        if Path(folder.path).parent.name == table_name:
            raise InterruptedError(table_name)
        original_create_text(folder, name, text)

    monkeypatch.setattr(Folder, "create_text", create_text_or_fail)


def test_dimensions_and_mart_match_sql_definitions(awkward, built):
    definitions_by_table = {
        "police_stations": "police_stations",
        "datetime": "calendar",
        "crime_type": "dim_crime_type",
    }
    for table_name, definition_name in {
        **definitions_by_table,
        "crime_statistics": "crime_statistics",
    }.items():
        assert_results_equal(
            built.read(table_name), run_sql_definition(awkward, definition_name)
        )
    assert_results_equal(
        built.read("crime_subtype"),
        run_sql_definition(awkward, "dim_crime_subtype").drop_columns("type"),
    )


def test_load_jobs_report_stored_data_without_rewriting_tables(
    spark, awkward, files, built
):
    versions_before = get_table_versions(built)
    assert_results_equal(
        rebuild.load_subway_stations(spark, files, built.path),
        run_sql_definition(awkward, "subway_stations"),
    )
    assert_results_equal(
        rebuild.load_police_stations(spark, files, built.path),
        run_sql_definition(awkward, "police_stations"),
    )
    schools_df = rebuild.load_school_paths(spark, files, built.path)
    assert_results_equal(
        schools_df.drop("school_id"),
        run_sql_definition(awkward, "schools").drop_columns("listed_path_id"),
    )
    communes_df = rebuild.load_communes(spark, files, built.path).select(
        "commune", "polygons", "rings", "vertices"
    )
    assert_rows_equal(
        communes_df, [(1, 1, 1, 5), (2, 1, 1, 5), (3, 0, 0, 0), (4, 0, 0, 0)]
    )
    orphans_df = rebuild.load_neighborhoods(spark, files, built.path).filter("orphan")
    assert_rows_equal(orphans_df, [("OVERLAP", 9, None, None, 1, 1, 5, True)])
    assert_rows_equal(built.read("warnings/unknown_communes"), [("OVERLAP", 9)])
    assert get_table_versions(built) == versions_before


def test_facts_reference_one_classification_level_and_have_unique_ids(
    spark, awkward, files, built
):
    facts_df = rebuild.load_crime_facts(spark, files, built.path)
    query = """SELECT layout, source_id, x, y, date_key,
        CASE WHEN subtype NOTNULL THEN 'subtype' WHEN type NOTNULL THEN 'type' ELSE 'none' END, type, subtype
        FROM facts"""
    assert_rows_equal(facts_df.drop("id"), query_definitions(awkward, "facts", query))
    assert facts_df.select("id").distinct().count() == facts_df.count()


def test_match_type_produces_one_fact_per_report(spark, awkward):
    assert rebuild.load_crime_facts(spark, awkward, match_type=True).count() == len(
        run_sql_definition(awkward, "reports")
    )


def test_rejected_rows_are_quarantined_with_reason(awkward, built):
    for layout in (1, 2):
        query = f"SELECT fate, source_rows FROM crime_load_reconciliation WHERE layout = {layout} AND facts = 0"
        crime_rejections_df = (
            built.read(f"quarantine/raw_crimes_v{layout}").groupBy("reason").count()
        )
        assert_rows_equal(
            crime_rejections_df,
            query_definitions(awkward, "crime_load_reconciliation", query),
        )
    station_rejections_df = (
        built.read("quarantine/raw_police_stations").groupBy("reason").count()
    )
    assert_rows_equal(
        station_rejections_df,
        [("missing_name", 1), ("repeated_name", 2), ("unknown_neighborhood", 1)],
    )
    assert_rows_equal(
        built.read("quarantine/raw_subway_stations").groupBy("reason").count(),
        [("in_no_neighborhood", 4)],
    )
    school_rejections_df = (
        built.read("quarantine/raw_school_paths").groupBy("reason").count()
    )
    assert_rows_equal(
        school_rejections_df, [("repeated_school", 2), ("unknown_neighborhood", 1)]
    )


@pytest.mark.parametrize(
    "stopped_at", ["neighborhoods", "crime_subtype", "raw_crimes_v2", "paths"]
)
def test_interrupted_rebuild_resumes_without_reloading_completed_tables(
    spark, files, built, tmp_path, monkeypatch, stopped_at
):
    warehouse = Warehouse(spark, tmp_path)
    scratch = Folder(spark, get_shared_folder(spark))
    staging_dirs_before = scratch.names("staging-*")
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        inject_failure_before_publish(patch, stopped_at)
        rebuild.warehouse_rebuild(spark, files, warehouse.path)
    committed_versions = {
        name: version
        for name, version in get_table_versions(warehouse).items()
        if version
    }
    assert committed_versions and stopped_at not in committed_versions

    rebuild.warehouse_rebuild(spark, files, warehouse.path)
    assert get_table_versions(warehouse, committed_versions) == committed_versions
    for name in (*TABLES, "quarantine/raw_crimes_v2"):
        assert_results_equal(
            warehouse.read(name).drop("id"), built.read(name).drop("id")
        )
    assert scratch.names("staging-*") == staging_dirs_before


def test_new_source_file_reloads_only_dependent_tables(spark, files, tmp_path):
    source_dir = shutil.copytree(files, tmp_path / "files")
    warehouse = Warehouse(spark, tmp_path / "warehouse")
    rebuild.warehouse_rebuild(spark, source_dir, warehouse.path)
    versions_before = get_table_versions(warehouse)
    fact_count_before = warehouse.read("crimes").count()
    # The malformed line is synthetic test data.
    (source_dir / "raw_crimes_v1_late.csv").write_text(
        "header\n1,2018-01-31,5,Theft,,1,1,A,0.001,0.001\ndamaged\n"
    )
    rebuild.warehouse_rebuild(spark, source_dir, warehouse.path)
    reloaded_tables = {
        name
        for name, version in get_table_versions(warehouse).items()
        if version != versions_before[name]
    }
    assert reloaded_tables == {
        "crime_type",
        "crime_subtype",
        "crimes",
        "crime_statistics",
    }
    assert warehouse.read("crimes").count() == fact_count_before + 1
    assert (
        warehouse.read("quarantine/raw_crimes_v1")
        .filter("reason = 'malformed'")
        .count()
        == 1
    )


def test_facts_preserve_types_when_interrupted_reload_reassigns_type_keys(
    spark, copied, tmp_path, monkeypatch
):
    facts_before = StoredCity(copied).classified_facts().toArrow()
    source_dir = write_city(
        tmp_path / "source",
        crimes_v1=[
            make_crime_row(0, 0, tipo_delito="Arson", subtipo_delito="Of a car")
        ],
    )
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        inject_failure_before_publish(patch, "crimes")
        rebuild.load_crime_facts(spark, source_dir, copied.path)
    assert_rows_equal(copied.read("crime_type"), [(1, "Arson")])
    assert_results_equal(StoredCity(copied).classified_facts(), facts_before)


def test_full_rebuild_is_idempotent(spark, files, built, copied):
    rebuild.warehouse_rebuild(spark, files, copied.path, run_id="again")
    assert not set(get_table_versions(copied).values()) & set(
        get_table_versions(built).values()
    )
    for name in TABLES:
        assert_results_equal(copied.read(name).drop("id"), built.read(name).drop("id"))


def test_primary_key_violation_preserves_existing_table(spark, copied, tmp_path):
    source_dir = write_city(
        tmp_path / "source", communes=[{"commune": 1}, {"commune": 1}]
    )
    with pytest.raises(ConstraintViolation, match="commune"):
        rebuild.load_communes(spark, source_dir, copied.path)
    assert copied.read("communes").count() == 4


def test_repeated_or_interrupted_school_delete_preserves_referential_integrity(
    spark, awkward, files, copied, monkeypatch
):
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        inject_failure_before_publish(patch, "schools")
        rebuild.cascade_school_delete(spark, files, copied.path)
    linked_paths_df = copied.read("paths").filter("school_id IS NOT NULL")
    assert linked_paths_df.join(
        copied.read("schools"), "school_id", "left_anti"
    ).isEmpty()
    for _ in range(2):
        assert_results_equal(
            rebuild.cascade_school_delete(spark, files, copied.path),
            run_sql_definition(awkward, "cascade_school_delete"),
        )


def test_interrupted_publish_resumes_and_matches_sql_definitions(
    spark, awkward, built, tmp_path, monkeypatch
):
    analysis_names = [analysis.__name__ for analysis in ANALYSES]
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        inject_failure_before_publish(patch, "yoy_change")
        publish_analyses(spark, built.path, tmp_path)
    versions_before = {
        name: Table(spark, tmp_path / name).version for name in analysis_names
    }

    assert_results_equal(
        publish_analyses(spark, built.path, tmp_path),
        run_sql_definition(awkward, "publish_analyses"),
    )
    assert [
        name
        for name in analysis_names
        if Table(spark, tmp_path / name).version != versions_before[name]
    ] == ["yoy_change"]
    for name in analysis_names:
        assert_results_equal(
            Table(spark, tmp_path / name).read(), run_sql_definition(awkward, name)
        )


def test_peak_year_breakdown_requires_subtypes_and_breaks_ties_by_earliest_year(
    spark, tmp_path
):
    zones = [
        {"neighborhood": "A", "multipolygon": f"POLYGON({square_ring_wkt(0, 0, 0.01)})"}
    ]
    crimes = [
        make_crime_row(0.005, 0.005),
        make_crime_row(5, 5),
        make_crime_row(0.005, 0.005, make_crime_row(0, 0)["fecha"].replace(year=2017)),
    ]
    assert type_breakdown_peak_year(
        spark, write_city(tmp_path / "a", neighborhoods=zones, crimes_v1=crimes)
    ).isEmpty()
    crimes.append(make_crime_row(None, None, subtipo_delito="Petty"))
    breakdown_df = type_breakdown_peak_year(
        spark, write_city(tmp_path / "b", neighborhoods=zones, crimes_v1=crimes)
    )
    assert_rows_equal(breakdown_df, [("Theft", 2)])
