"""Tests for incremental job idempotency and the file layout of output tables."""

from __future__ import annotations

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from beatgrid.jobs.checks import dq_row_checks
from beatgrid.jobs.deliveries import (
    SourceRows,
    refuse_unreadable_files,
    stage_crime_files,
    upsert_reissued_reports,
)
from beatgrid.jobs.extracts import ExtractTable, append_yearly_extracts
from beatgrid.jobs.maps import crime_grid_counts, crime_window_lookup
from beatgrid.jobs.marts import merge_crime_statistics
from beatgrid.operators.windows import partition_by_z_order
from beatgrid.sources.csv import UnreadableFilesError
from beatgrid.sources.files import Folder
from beatgrid.sources.tables import Table
from tests.awkward import build_edge_case_tables
from tests.support import (
    assert_rows_equal,
    assert_results_equal,
    make_crime_row,
    run_sql_definition,
    collect_rows,
    square_ring_wkt,
    write_city,
)


def inject_commit_failure(monkeypatch, commit_number, only_in=""):
    """Fail just before commit `commit_number` (1-based), counting only paths that contain `only_in`."""
    original_create_text = Folder.create_text
    calls = []

    def create_text_or_fail(folder, name, text):
        calls.extend([name] if only_in in folder.path else [])
        if only_in in folder.path and len(calls) == commit_number:
            raise InterruptedError(name)
        original_create_text(folder, name, text)

    monkeypatch.setattr(Folder, "create_text", create_text_or_fail)


def test_staging_preserves_typed_columns_and_records_rejection_reasons(
    spark, awkward, tmp_path
):
    stage_crime_files(spark, awkward, tmp_path)
    line_df = Table(spark, tmp_path / "layout_1").read().where("line_no = 3")
    typed_df = line_df.select("id", "tipo_delito", "subtipo_delito", "barrio", "lon")
    assert_rows_equal(typed_df, [(7, "Theft, petty", "", "WEST", 0.5)])
    assert_rows_equal(
        Table(spark, tmp_path / "layout_2").read().select("anio", "victimas"),
        [(2020, None), (2020, 2)],
    )
    reason_counts = dict(
        collect_rows(
            Table(spark, tmp_path / "quarantine").read().groupBy("reason").count()
        )
    )
    assert reason_counts == {
        "wrong_field_count": 2,
        "malformed_quoting": 2,
        "bad_id": 2,
        "bad_fecha": 2,
        "bad_lat": 2,
        "bad_victimas": 1,
        "unknown_layout": 1,
    }


def test_interrupted_upsert_preserves_existing_rows_and_can_be_retried(
    spark, awkward, tmp_path, monkeypatch
):
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        inject_commit_failure(patch, 1, only_in="/corrections/")
        upsert_reissued_reports(spark, awkward, tmp_path)
    assert_rows_equal(
        SourceRows(spark, tmp_path).read().groupBy("outcome").count(), [("kept", 2400)]
    )
    for _ in range(2):
        assert_results_equal(
            upsert_reissued_reports(spark, awkward, tmp_path),
            run_sql_definition(awkward, "upsert_reissued_reports"),
        )
    assert_rows_equal(
        Table(spark, tmp_path / "deliveries/without_id").read().select("line_no"),
        [(5,)],
    )


def test_older_delivery_does_not_overwrite_newer_rows(spark, awkward, tmp_path):
    upsert_reissued_reports(spark, awkward, tmp_path / "rows")
    older_lines = [
        line
        for line in build_edge_case_tables()["crime_lines"]
        if line["file_name"] == "reports_2016_00001.csv"
    ]
    merged_df = upsert_reissued_reports(
        spark,
        write_city(tmp_path / "older", crime_lines=older_lines),
        tmp_path / "rows",
    )
    assert_results_equal(
        merged_df, run_sql_definition(awkward, "upsert_reissued_reports")
    )


def test_statistics_merge_is_idempotent_after_failure_or_replay(
    spark, awkward, awkward_city, tmp_path, monkeypatch
):
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        inject_commit_failure(patch, 2)
        merge_crime_statistics(spark, awkward_city, tmp_path)
    for _ in range(2):
        assert_results_equal(
            merge_crime_statistics(spark, awkward_city, tmp_path),
            run_sql_definition(awkward, "merge_crime_statistics"),
        )


def write_city_with_reports(folder, report_count):
    neighborhoods = [
        {"neighborhood": "A", "multipolygon": f"POLYGON({square_ring_wkt(0, 0, 0.01)})"}
    ]
    return write_city(
        folder,
        neighborhoods=neighborhoods,
        crimes_v1=[make_crime_row(0.005, 0.005)] * report_count,
    )


def test_larger_extract_replaces_previous_extract(spark, tmp_path):
    for report_count in (2, 7, 7):
        totals_df = append_yearly_extracts(
            spark,
            write_city_with_reports(tmp_path / "source", report_count),
            tmp_path / "table",
        )
        assert_rows_equal(totals_df.select("reports"), [(report_count,)])
    assert len(list(tmp_path.glob("table/year=2016/*"))) == 2


def test_resized_extract_is_replaced_without_duplicating_parquet_rows(spark, tmp_path):
    for report_count in (2, 7):
        append_yearly_extracts(
            spark,
            write_city_with_reports(tmp_path / "source", report_count),
            tmp_path / "table",
        )
        assert spark.read.parquet(str(tmp_path / "table")).count() == report_count
    totals_df = append_yearly_extracts(
        spark, write_city_with_reports(tmp_path / "source", 3), tmp_path / "table"
    )
    assert_rows_equal(totals_df.select("reports"), [(3,)])


@pytest.mark.parametrize("step", ["create_text", "move"])
def test_extract_interrupted_before_or_after_commit_marker_is_published_exactly_once(
    spark, tmp_path, monkeypatch, step
):
    source_path = write_city_with_reports(tmp_path / "source", 2)
    table_path = tmp_path / "table"

    def raise_interrupted(*_):
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(f"beatgrid.sources.files.Folder.{step}", raise_interrupted)
        append_yearly_extracts(spark, source_path, table_path)
    assert ExtractTable(spark, table_path).read().isEmpty() and not list(
        table_path.glob("year=*")
    )
    assert_rows_equal(
        append_yearly_extracts(spark, source_path, table_path).select("reports"), [(2,)]
    )
    assert spark.read.parquet(str(table_path)).count() == 2


def test_merge_rejects_modified_delivery_and_accepts_new_delivery(spark, tmp_path):
    merge_crime_statistics(
        spark, write_city_with_reports(tmp_path / "first", 2), tmp_path / "mart"
    )
    with pytest.raises(ValueError, match="other facts"):
        merge_crime_statistics(
            spark, write_city_with_reports(tmp_path / "grown", 7), tmp_path / "mart"
        )
    merged_df = merge_crime_statistics(
        spark,
        write_city_with_reports(tmp_path / "late", 5),
        tmp_path / "mart",
        delivery="late",
    )
    assert_rows_equal(merged_df.select("crimes_count"), [(7,)] * 3)


def write_crime_files(folder, **line_counts):
    """Write layout 1 lines from (valid, malformed) counts per file name. The malformed lines are synthetic."""
    lines = [
        {"file_name": name, "line_no": line_no, "layout": 1, "line_text": text}
        for name, (num_valid, num_malformed) in line_counts.items()
        for line_no, text in enumerate(
            [
                "header",
                *["1,2016-01-31,5,Theft,,1,1,A,0,0"] * num_valid,
                *["?"] * num_malformed,
            ],
            1,
        )
    ]
    return write_city(folder, crime_lines=lines)


def test_staging_replaces_redelivered_files_and_preserves_others(spark, tmp_path):
    stage_crime_files(
        spark,
        write_crime_files(tmp_path / "first", a=(1, 2), b=(1, 1)),
        tmp_path / "staged",
    )
    staged_df = stage_crime_files(
        spark,
        write_crime_files(tmp_path / "second", b=(3, 0), c=(0, 1)),
        tmp_path / "staged",
    )
    expected = [("a", True, 1), ("a", False, 2), ("b", True, 3), ("c", False, 1)]
    assert_rows_equal(staged_df.groupBy("file_name", "accepted").count(), expected)


def test_load_with_unreadable_file_leaves_staging_table_unchanged(spark, tmp_path):
    report_df = refuse_unreadable_files(
        spark, write_crime_files(tmp_path / "good", a=(2, 1), bare=(0, 0)), tmp_path
    )
    assert_rows_equal(report_df, [("a", 3, 2), ("bare", 0, 0)])
    with pytest.raises(UnreadableFilesError, match="in ruined$") as exc_info:
        refuse_unreadable_files(
            spark,
            write_crime_files(tmp_path / "bad", a=(5, 0), ruined=(0, 4)),
            tmp_path,
        )
    assert_rows_equal(exc_info.value.report, [("a", 5, 5), ("ruined", 4, 0)])
    assert [
        Table(spark, tmp_path / name).read().count()
        for name in ("layout_1", "quarantine_1")
    ] == [2, 1]


def test_append_extracts_returns_no_totals_for_empty_input(spark, empty):
    assert append_yearly_extracts(spark, empty).isEmpty()


def test_failing_rows_are_stored_with_their_rule(spark, awkward_city, tmp_path):
    failure_counts_df = (
        dq_row_checks(spark, awkward_city, tmp_path)
        .where("failed > 0")
        .select("rule", "failed")
    )
    assert_rows_equal(
        Table(spark, tmp_path).read().groupBy("rule").count(),
        collect_rows(failure_counts_df),
    )


def test_tiles_are_partitioned_by_zoom(spark, awkward_city, tmp_path):
    crime_grid_counts(spark, awkward_city, tmp_path)
    assert {path.name for path in tmp_path.glob("*/zoom=*")} == {
        f"zoom={zoom}" for zoom in range(6, 11)
    }


def test_file_layout_allows_data_skipping_for_small_windows(
    spark, generated_city, tmp_path
):
    crime_window_lookup(spark, generated_city, tmp_path)
    file_pdfs = [
        pq.read_table(path, columns=["x", "y"]).to_pandas()
        for path in tmp_path.glob("*/*.parquet")
    ]
    total_rows = sum(map(len, file_pdfs))
    scan_fractions = [
        sum(
            len(pdf)
            for pdf in file_pdfs
            if pdf.x.min() <= x <= pdf.x.max() and pdf.y.min() <= y <= pdf.y.max()
        )
        / total_rows
        for file_pdf in file_pdfs
        for x, y in file_pdf.sample(5, random_state=1).to_numpy()
    ]
    assert sum(scan_fractions) / len(scan_fractions) < 0.25


def test_skewed_location_is_split_across_files(spark, awkward_city, tmp_path):
    crime_window_lookup(spark, awkward_city, tmp_path)
    row_counts = [
        pq.read_metadata(path).num_rows for path in tmp_path.glob("*/*.parquet")
    ]
    assert max(row_counts) < sum(row_counts) / 8


def test_z_order_spreads_exact_duplicates_across_partitions(spark):
    duplicates_df = spark.range(6400, numPartitions=32).selectExpr(
        "double(id DIV 6400) AS x", "0D AS y"
    )
    row_counts = collect_rows(
        partition_by_z_order(duplicates_df)
        .groupBy(F.spark_partition_id())
        .count()
        .select("count")
    )
    assert max(row_counts) <= (800,)


def test_z_order_partition_count_scales_with_input_size(spark):
    points_df = spark.range(5000).selectExpr("id / 100 AS x", "0D AS y")
    assert (
        partition_by_z_order(points_df, 5 * 2**30)
        .select(F.spark_partition_id())
        .distinct()
        .count()
        == 40
    )
