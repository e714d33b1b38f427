"""Streaming jobs that incrementally update tables as crime files arrive.

Each job stores its tables and checkpoints under `target`, and returns its table once the stream terminates.
Geographic dimensions are read from `source`, as are the crime files unless `feed` specifies another input folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from beatgrid.frames import exprs, union_all
from beatgrid.functions.calendar import (
    NUM_DAYS,
    HOURS_PER_DAY,
    date_key,
    date_from_key,
    is_weekend,
    iso_weekday,
    week_start,
)
from beatgrid.functions.geometry import SQUARE_METERS_PER_SQUARE_KM, double
from beatgrid.functions.grid import CELL_KEYS
from beatgrid.operators.lookup import Lookup
from beatgrid.operators.proximity import BufferUnionIndex
from beatgrid.operators.series import merge_intervals
from beatgrid.plans.hotspots import assign_reports_to_blocks
from beatgrid.plans.paths import path_schools
from beatgrid.sources.csv import MALFORMED
from beatgrid.sources.layouts import CRIME_LAYOUTS
from beatgrid.sources.scratch import checkpoint, resolve_output_folder
from beatgrid.sources.tables import Table
from beatgrid.streaming.feed import (
    ROCKSDB_STATE_SETTINGS,
    Feed,
    await_queries,
    deduplicate_stream,
    create_table_if_missing,
)
from beatgrid.warehouse.city import City
from beatgrid.warehouse.places import SCHOOL_RADIUS, SUBWAY_RADIUS
from beatgrid.warehouse.reports import REPORT_COLUMNS, as_reports, fate

# First and last hour (inclusive) in which students travel to or from school.
SCHOOL_HOURS = (7, 18)

WINDOW_WEEKS = 4

# The inactivity gap that ends a run (session) of reports in a block, and the minimum run size for a burst.
BURST_GAP_HOURS = 72
MIN_BURST_REPORTS = 3

_RUN_COLUMNS = [*CELL_KEYS, "first_key", "last_key", "reports"]

# A tile is 2^7 blocks, or about 12 km, wide.
_TILE_BITS = 7


def stream_crime_ingest(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    feed: Feed | None = None,
) -> DataFrame:
    """Append valid reports to a table partitioned by year, and quarantine other records with a reject reason.

    A single stream routes every record, so the `kind=reports` and `kind=quarantine` partitions commit atomically.
    """
    feed, target = feed or Feed(source), resolve_output_folder(spark, target, "ingest")
    routed = union_all(
        _route_records(records, layout)
        for layout, records in feed.records(spark).items()
    )
    await_queries(feed.append(routed, target, ["kind", "year"]))
    return (
        spark.read.schema(routed.schema)
        .parquet(target)
        .filter("kind = 'reports'")
        .select(*REPORT_COLUMNS, "date_key")
    )


def stream_distinct_reports(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    feed: Feed | None = None,
) -> DataFrame:
    """Append deduplicated reports. Duplicates are dropped no matter how late they arrive."""
    feed = feed or Feed(source)
    target = resolve_output_folder(spark, target, "distinct_reports")
    # State store keys are compared byte by byte, so normalize -0.0 to 0.0 by adding 0.
    columns = [
        f"{name} + 0D AS {name}" if name in ("x", "y") else name
        for name in REPORT_COLUMNS
    ]
    reports = deduplicate_stream(feed.reports(spark).selectExpr(*columns))
    await_queries(feed.append(reports, target, state=ROCKSDB_STATE_SETTINGS))
    return spark.read.schema(reports.schema).parquet(target)


def stream_crime_statistics(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    feed: Feed | None = None,
) -> DataFrame:
    """Incrementally upsert report counts and densities per neighborhood and year."""
    feed = feed or Feed(source)
    target = resolve_output_folder(spark, target, "report_statistics")
    city = City.of(spark, source)
    zones = city.zones()
    area_lookup = Lookup(
        city.neighborhoods().selectExpr("neighborhood AS _zone", "area")
    )
    density = f"try_divide(count(1) * {double(SQUARE_METERS_PER_SQUARE_KM)}, max(area)) AS reports_per_square_km"
    totals = (
        area_lookup.join(zones.join(feed.reports(spark)), {"_zone": "neighborhood"})
        .groupBy("neighborhood", "year")
        .agg(*exprs("count(1) AS reports", density, "max(fecha) AS last_date"))
    )
    await_queries(feed.upsert(totals, target, ["neighborhood", "year"]))
    return Table(spark, target).read()


def stream_station_windows(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    feed: Feed | None = None,
) -> DataFrame:
    """Incrementally count reports near each subway line, in four-week sliding windows starting every Monday."""
    feed = feed or Feed(source)
    target = resolve_output_folder(spark, target, "line_windows")
    line_index = BufferUnionIndex(
        City.of(spark, source).subway_stations(), ["line"], SUBWAY_RADIUS
    )
    totals = (
        line_index.join(feed.reports(spark))
        .selectExpr(
            "line", "fecha", f"explode(sequence(0, {WINDOW_WEEKS - 1})) AS weeks_back"
        )
        .groupBy(
            "line",
            *exprs(f"date_sub({week_start('fecha')}, 7 * weeks_back) AS window_start"),
        )
        .agg(*exprs("count(1) AS reports"))
    )
    await_queries(feed.upsert(totals, target, ["line", "window_start"]))
    return Table(spark, target).read()


def stream_path_alerts(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    feed: Feed | None = None,
) -> DataFrame:
    """Emit one alert per school path and date with a crime reported on that path during weekday school hours."""
    feed = feed or Feed(source)
    target = resolve_output_folder(spark, target, "path_alerts")
    schools = path_schools(City.of(spark, source)).filter("path_id IS NOT NULL")
    path_index = BufferUnionIndex(schools, ["path_id"], SCHOOL_RADIUS)
    start_hour, end_hour = SCHOOL_HOURS
    in_school_hours = f"hour >= {start_hour} AND hour <= {end_hour} AND NOT {is_weekend(iso_weekday('fecha'))}"
    alerts = deduplicate_stream(
        path_index.join(feed.reports(spark).filter(in_school_hours)).select(
            "path_id", "fecha"
        )
    )
    await_queries(feed.append(alerts, target))
    return spark.read.schema(alerts.schema).parquet(target)


def stream_crime_bursts(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    feed: Feed | None = None,
) -> DataFrame:
    """Incrementally sessionize each block's reports into runs, and return the runs that qualify as bursts.

    Short runs are stored too, since a late report may extend or merge them. The table is the job's only
    state, and has at most one row per block per three days regardless of report volume. It is partitioned
    by tile and by the year in which a run ends, and a micro-batch rewrites only the partitions it can affect.
    """
    feed = feed or Feed(source)
    target = resolve_output_folder(spark, target, "runs")
    create_table_if_missing(
        spark,
        target,
        f"{', '.join(f'{name} bigint' for name in _RUN_COLUMNS)}, part bigint",
    )
    times = assign_reports_to_blocks(feed.reports(spark)).selectExpr(
        *CELL_KEYS, f"{date_key('fecha', 'hour')} AS key"
    )
    await_queries(feed.merge(times, target, _merge_batch_into_runs))
    return (
        Table(spark, target)
        .read()
        .filter(f"reports >= {MIN_BURST_REPORTS}")
        .select(*_RUN_COLUMNS)
    )


def _route_records(records: DataFrame, layout: int) -> DataFrame:
    is_valid = f"usable AND {MALFORMED} IS NULL"
    raw_json = f"to_json(struct({', '.join(CRIME_LAYOUTS[layout].columns)}))"
    validated = as_reports(
        records,
        layout,
        f"CASE WHEN {MALFORMED} IS NOT NULL THEN 'malformed' WHEN NOT usable THEN {fate(layout)} END AS reason",
        f"IF({is_valid}, NULL, coalesce({MALFORMED}, {raw_json})) AS record",
    )
    return validated.selectExpr(
        *REPORT_COLUMNS,
        f"IF(reason IS NULL, {date_key('fecha', 'hour')}, NULL) AS date_key",
        "reason",
        "record",
        "IF(reason IS NULL, 'reports', 'quarantine') AS kind",
        "IF(reason IS NULL, year, NULL) AS year",
    )


def _partition_key(key: str) -> str:
    """Return a SQL expression for the partition key: the block's tile ID followed by the year of the date key."""
    tile_x, tile_y = (
        f"(shiftright({axis}, {_TILE_BITS}) + 5000)" for axis in CELL_KEYS
    )
    return f"(({tile_x} * 10000 + {tile_y}) * 10000 + year({date_from_key(key)}))"


def _merge_batch_into_runs(table: Table, times: DataFrame, label: str) -> None:
    """Merge a micro-batch into the stored runs in its tiles that end late enough for its reports to affect them."""
    # Reports in the same gap-sized time bucket share a run, so pre-aggregate to shrink hot blocks before the shuffle.
    buckets = times.groupBy(*CELL_KEYS, *exprs(f"key DIV {BURST_GAP_HOURS}"))
    new_runs = checkpoint(
        buckets.agg(
            *exprs(
                "min(key) AS first_key", "max(key) AS last_key", "count(1) AS reports"
            )
        )
    )
    partition_expr = f"explode(sequence({_partition_key(f'first_key - {BURST_GAP_HOURS}')}, {_partition_key(str(NUM_DAYS * HOURS_PER_DAY))})) AS part"
    partitions = [
        row.part for row in new_runs.selectExpr(partition_expr).distinct().collect()
    ]
    runs = (
        table.read()
        .filter(F.col("part").isin(partitions))
        .select(*_RUN_COLUMNS)
        .union(new_runs.select(*_RUN_COLUMNS))
    )
    merged = merge_intervals(
        runs, CELL_KEYS, "first_key", "last_key", "reports", BURST_GAP_HOURS
    )
    partitioned = merged.selectExpr("*", f"{_partition_key('last_key')} AS part").hint(
        "rebalance", "part"
    )
    table.replace(partitioned, [label], partition_by=["part"], only=partitions)
