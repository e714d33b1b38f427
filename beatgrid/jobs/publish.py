"""Publish the fixed set of analyses from the stored warehouse."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from beatgrid.concurrency import run_concurrently
from beatgrid.frames import count_table_rows
from beatgrid.jobs.loading import loading, refresh_mart
from beatgrid.plans import boundaries, paths, police, subway, trends
from beatgrid.sources.files import digest
from beatgrid.sources.scratch import resolve_output_folder
from beatgrid.sources.tables import Table
from beatgrid.warehouse.city import City, StoredCity

ANALYSES = (
    paths.safe_paths,
    police.police_distance_by_neighborhood,
    police.police_zone_difference,
    subway.station_year_density,
    trends.hourly_hotspots,
    trends.type_breakdown_peak_year,
    trends.commune_trend,
    trends.yoy_change,
    trends.monthly_deviation,
    boundaries.zone_area_check,
    subway.station_zone_difference,
    subway.line_zone_difference,
    subway.cum_share_station,
    subway.cum_share_line,
)

_INPUT_TABLES = (
    "neighborhoods",
    "crimes",
    "subway_stations",
    "police_stations",
    "paths",
    "schools",
    "crime_type",
    "crime_subtype",
    "crime_statistics",
)


def publish_analyses(
    spark: SparkSession, source: str, target: str | None = None, run_id: str = ""
) -> DataFrame:
    """Refresh the mart, write each analysis to its own folder under `target`, and return their row counts.

    `source` is a warehouse. If it holds raw tables instead, they are first loaded into `target/warehouse`.
    Results built from the current table versions with the same `run_id` are reused, so an interrupted run resumes.
    """
    target = resolve_output_folder(spark, target, "published")
    city = City.of(spark, source)
    if not isinstance(city, StoredCity):
        with loading(spark, source, f"{target}/warehouse", run_id=run_id) as load:
            load.tables(_INPUT_TABLES)
            city = load.stored
    refresh_mart(city, run_id)
    labels = [digest(run_id), *map(city.warehouse.pin, _INPUT_TABLES)]

    def publish(
        analysis: Callable[[SparkSession, City], DataFrame],
    ) -> tuple[str, DataFrame]:
        name = analysis.__name__
        return name, Table(spark, f"{target}/{name}").refresh(
            labels, lambda: analysis(spark, city)
        )

    return count_table_rows(
        dict(
            run_concurrently(
                spark, [partial(publish, analysis) for analysis in ANALYSES]
            )
        ),
        "analysis",
    )
