"""Test that streaming jobs produce the same tables regardless of batching, arrival order and restarts."""

from __future__ import annotations

import os
from collections import Counter, defaultdict
from datetime import date, timedelta

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from beatgrid.sources.tables import Table
from beatgrid.streaming import crimes
from beatgrid.streaming.feed import Feed, await_queries
from tests.support import (
    query_definitions,
    assert_rows_equal,
    run_sql_definition,
    collect_rows,
)


def write_source_batch(source_dir, input_dir, batch_index, num_batches=3):
    """Write one interleaved batch of both crime tables to the input directory, backdating file mtimes by years."""
    for table_name in ("raw_crimes_v1", "raw_crimes_v2"):
        table = pq.read_table(f"{source_dir}/{table_name}.parquet")
        folder = input_dir / f"{table_name}.parquet"
        folder.mkdir(parents=True, exist_ok=True)
        pq.write_table(
            table.take(np.arange(batch_index, len(table), num_batches)),
            folder / f"{batch_index}.parquet",
        )
        os.utime(folder / f"{batch_index}.parquet", (1e9 - batch_index * 1e8,) * 2)


def remove_last_checkpoint_commit(output_dir):
    """Delete each checkpoint's latest commit to simulate a failure between writing a batch and committing it."""
    for commits_dir in output_dir.rglob("commits"):
        last_batch_id = max(int(path.name) for path in commits_dir.glob("[0-9]*"))
        for path in commits_dir.glob(f"*{last_batch_id}*"):
            path.unlink()


def ingested(folder):
    return query_definitions(
        folder,
        "reports",
        "SELECT layout, source_id, fecha, hour, x, y, type, subtype, date_key FROM reports",
    )


def distinct_reports(folder):
    return set(collect_rows(run_sql_definition(folder, "conform_crime_reports")))


def statistics(folder):
    query = """SELECT neighborhood, year(fecha), count(*), count(*) * 1e6 / nullif(min(area), 0), max(fecha)
        FROM crime_neighborhood_join JOIN raw_neighborhoods USING (neighborhood) GROUP BY 1, 2"""
    return query_definitions(folder, "crime_neighborhood_join", query)


def line_windows(folder):
    query = """SELECT DISTINCT report_no, line, fecha
        FROM reports JOIN (SELECT x, y, line FROM crime_station_join) USING (x, y)"""
    nearby_reports = query_definitions(folder, "reports, crime_station_join", query)
    window_starts = (
        (line, day - timedelta(offset_days))
        for _, line, day in nearby_reports
        for offset_days in range(28)
    )
    return [
        (*key, count)
        for key, count in Counter(
            key for key in window_starts if key[1].weekday() == 0
        ).items()
    ]


def path_alerts(folder):
    path_reports = query_definitions(
        folder, "crime_path_join", "SELECT path_id, fecha, hour FROM crime_path_join"
    )
    return {
        (path_id, day)
        for path_id, day, hour in path_reports
        if path_id is not None and day.weekday() < 5 and 7 <= hour <= 18
    }


def bursts(folder):
    date_keys_by_cell = defaultdict(list)
    for *cell, date_key in query_definitions(
        folder, "block_reports", "SELECT cell_x, cell_y, date_key FROM block_reports"
    ):
        date_keys_by_cell[tuple(cell)].append(date_key)
    return [
        (*cell, int(session[0]), int(session[-1]), len(session))
        for cell, date_keys in date_keys_by_cell.items()
        for session in np.split(
            sorted(date_keys), np.flatnonzero(np.diff(sorted(date_keys)) >= 72) + 1
        )
        if len(session) >= 3
    ]


STREAMING_JOBS = [
    (crimes.stream_crime_ingest, ingested),
    (crimes.stream_distinct_reports, distinct_reports),
    (crimes.stream_crime_statistics, statistics),
    (crimes.stream_station_windows, line_windows),
    (crimes.stream_path_alerts, path_alerts),
    (crimes.stream_crime_bursts, bursts),
]


def test_query_failure_stops_other_queries_and_raises(spark, awkward, tmp_path):
    feed = Feed(awkward, every="1 second")
    healthy_query = feed.append(feed.reports(spark), f"{tmp_path}/healthy")
    failing_query = feed.append(
        feed.reports(spark).selectExpr("hour / 0 AS ratio"), f"{tmp_path}/failing"
    )
    with pytest.raises(StreamingQueryException, match="DIVIDE_BY_ZERO"):
        await_queries(healthy_query, failing_query)
    assert not healthy_query.isActive


@pytest.mark.parametrize("job", [job for job, _ in STREAMING_JOBS])
def test_empty_stream_produces_empty_table(spark, empty, job):
    assert job(spark, empty).isEmpty()


@pytest.mark.usefixtures("as_if_huge")
@pytest.mark.parametrize(("job", "expected"), STREAMING_JOBS[2:])
def test_streams_join_lookup_tables_too_large_to_broadcast(
    spark, awkward, job, expected
):
    assert_rows_equal(job(spark, awkward), expected(awkward))


def test_late_csv_report_merges_sessions_and_invalid_rows_are_quarantined(
    spark, empty, tmp_path
):
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    feed = Feed(str(input_dir))

    def write_csv_batch(name, *days, extra_lines=""):
        lines = [
            f"1,{date(2016, 1, day)},0,Theft,,1,1,A,0.0001,0.0001\n" for day in days
        ]
        (input_dir / f"raw_crimes_v1_{name}.csv").write_text(
            "header\n" + extra_lines + "".join(lines)
        )

    write_csv_batch("first", 1, 1, 1, 4, 4, 4)
    assert_rows_equal(
        crimes.stream_crime_bursts(spark, empty, tmp_path / "runs", feed),
        [(0, 0, 1, 1, 3), (0, 0, 73, 73, 3)],
    )
    # The invalid lines are synthetic test data.
    write_csv_batch(
        "late", 2, extra_lines='1,"unclosed\n1,2016-01-02,SD,Theft,,1,1,A,0,0\n'
    )
    assert_rows_equal(
        crimes.stream_crime_bursts(spark, empty, tmp_path / "runs", feed),
        [(0, 0, 1, 73, 7)],
    )

    (input_dir / "raw_crimes_v2.csv").write_text(
        "header\n1,2020,,,2020-01-02,3,Theft,,NO,A,1,0,0,many\n"
    )
    assert (
        crimes.stream_crime_ingest(spark, empty, tmp_path / "ingest", feed).count() == 7
    )
    quarantine_df = spark.read.parquet(str(tmp_path / "ingest")).filter(
        "kind = 'quarantine'"
    )
    assert_rows_equal(
        quarantine_df.select("layout", "reason"),
        [(1, "malformed"), (1, "junk_hour"), (2, "malformed")],
    )
    assert (tmp_path / "ingest/kind=reports/year=2016").is_dir()


def test_batch_does_not_rewrite_partitions_for_other_tiles_or_earlier_years(
    spark, empty, tmp_path
):
    def process_batch(name, *reports):
        lines = [f"1,{year}-06-01,0,Theft,,1,1,A,0,{x}" for year, x in reports]
        (tmp_path / f"raw_crimes_v1_{name}.csv").write_text(
            "\n".join(["header", *lines])
        )
        crimes.stream_crime_bursts(spark, empty, tmp_path / "runs", Feed(str(tmp_path)))
        return set(Table(spark, tmp_path / "runs").read().inputFiles())

    files_before = process_batch("first", (2016, 0), (2018, 0), (2018, 1))
    files_after = process_batch("second", (2018, 0))
    assert (len(files_before), len(files_after), len(files_before & files_after)) == (
        3,
        3,
        2,
    )


def test_state_partition_count_is_configurable(spark, awkward, tmp_path):
    crimes.stream_distinct_reports(
        spark, awkward, tmp_path, Feed(awkward, state_partitions=3)
    )
    assert len(list(tmp_path.glob("_progress/state/0/[0-9]*"))) == 3
