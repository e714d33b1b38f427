"""Facility location analyses for patrols and police stations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from beatgrid.functions.geometry import length
from beatgrid.operators.proximity import BufferIndex
from beatgrid.operators.siting import geometric_medians, greedy_cover, relocate_sites
from beatgrid.warehouse.city import City, RawCity
from beatgrid.warehouse.places import POLICE_RADIUS

# New posts are placed at the centers of cells about 400 metres wide.
POST_SCALE = 256


def neighborhood_median_centers(spark: SparkSession, source: City | str) -> DataFrame:
    """Compute each neighborhood's patrol point as the approximate geometric median of its reports.

    Its mean distance to the reports is within 0.1% of the minimum.
    """
    city = RawCity.of(spark, source)
    return geometric_medians(
        city.zones().join(city.reports()), "neighborhood"
    ).withColumnRenamed("points", "reports")


def police_site_relocation(
    spark: SparkSession, source: City | str, iterations: int = 10
) -> DataFrame:
    """Relocate stations by running k-means on in-city reports, initialized with the current station locations."""
    city = RawCity.of(spark, source)
    zones = city.zones()
    stations = city.police_stations().filter("x IS NOT NULL")
    relocated = relocate_sites(
        stations, "name", zones.inside(city.reports()), iterations
    )
    return relocated.join(
        stations.selectExpr("name", "x AS from_x", "y AS from_y"), "name"
    ).selectExpr(
        "name",
        "x",
        "y",
        f"{length('x - from_x', 'y - from_y')} AS moved",
        "points AS reports",
    )


def new_police_posts(
    spark: SparkSession, source: City | str, posts: int = 10
) -> DataFrame:
    """Greedily select new post sites, each covering the most in-city reports not yet covered by a station or post."""
    city = RawCity.of(spark, source)
    zones = city.zones()
    stations = BufferIndex(city.police_stations().select("x", "y"), POLICE_RADIUS)
    return greedy_cover(
        zones.inside(stations.outside(city.reports())), POST_SCALE, POLICE_RADIUS, posts
    )
