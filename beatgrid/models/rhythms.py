"""Hourly crime profiles by neighborhood."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from beatgrid.frames import exprs
from beatgrid.functions.calendar import HOURS_PER_DAY
from beatgrid.operators.kmeans import kmeans
from beatgrid.sources.scratch import checkpoint
from beatgrid.warehouse.city import City, RawCity


def neighborhood_hour_clusters(
    spark: SparkSession, source: City | str, clusters: int = 3
) -> DataFrame:
    """Cluster neighborhoods by their hourly distribution of reports, such as commuter, evening and night patterns."""
    city = RawCity.of(spark, source)
    hourly_counts_expr = (
        "map_from_entries(collect_list(struct(hour, count))) AS by_hour"
    )
    profiles = (
        city.zones()
        .join(city.reports())
        .groupBy("neighborhood", "hour")
        .count()
        .groupBy("neighborhood")
        .agg(
            *exprs(
                "sum(count) AS reports",
                "min_by(hour, struct(-count, hour)) AS peak_hour",
                hourly_counts_expr,
            )
        )
        .selectExpr(
            "* EXCEPT (by_hour)",
            f"transform(sequence(0, {HOURS_PER_DAY - 1}), hour -> coalesce(by_hour[hour], 0) / reports) AS profile",
        )
    )
    return kmeans(checkpoint(profiles), "profile", clusters).drop("profile")
