"""Crime analyses by subway station and line."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from beatgrid.concurrency import once
from beatgrid.frames import exprs
from beatgrid.functions.buffers import buffer_area_m2
from beatgrid.functions.geometry import double
from beatgrid.operators.nearest import NearestIndex
from beatgrid.operators.proximity import BufferIndex
from beatgrid.operators.series import top_by_cumulative_share
from beatgrid.sources.scratch import checkpoint
from beatgrid.warehouse.city import City, RawCity
from beatgrid.warehouse.mart import BaselineDensities
from beatgrid.warehouse.places import SUBWAY_RADIUS
from beatgrid.warehouse.reports import BASE_REPORT_COLUMNS


def crime_station_join(spark: SparkSession, source: City | str) -> DataFrame:
    """Join each report to every subway station whose buffer contains it, adding the distance between them."""
    city = RawCity.of(spark, source)
    stations = city.subway_stations().selectExpr(
        "source_id AS station_id", "station", "line", "neighborhood", "x", "y"
    )
    return BufferIndex(stations, SUBWAY_RADIUS).join(
        city.reports().selectExpr(*BASE_REPORT_COLUMNS)
    )


def station_year_density(spark: SparkSession, source: City | str) -> DataFrame:
    """Return the yearly crime count and density within about 100 metres of each station.

    Entrances with the same name, line and neighborhood are grouped into one station. A crime is counted
    once per nearby entrance, and density is based on the area of a single buffer.
    """
    return _station_yearly_counts(City.of(spark, source)).orderBy(
        "crimes_per_square_meter"
    )


def station_zone_difference(spark: SparkSession, source: City | str) -> DataFrame:
    """Return neighborhood crime density minus station crime density, per station and year."""
    gaps = _station_density_gaps(City.of(spark, source))
    return gaps.select("station", "year", "line", "difference").orderBy(
        F.desc_nulls_first("difference")
    )


def line_zone_difference(spark: SparkSession, source: City | str) -> DataFrame:
    """Return the mean station density gap per line and year; positive means safer than the surrounding area."""
    by_line_year = _station_density_gaps(City.of(spark, source)).groupBy("line", "year")
    return by_line_year.agg(*exprs("avg(difference) AS average")).orderBy(
        F.desc_nulls_first("average")
    )


def cum_share_station(
    spark: SparkSession, source: City | str, share: float = 0.5
) -> DataFrame:
    """Return each year's top stations by crime count that together account for `share` of crimes near stations."""
    station_counts = _station_yearly_counts(City.of(spark, source))
    tie_breakers = ["station", "line", "neighborhood"]
    top_stations = top_by_cumulative_share(
        station_counts, "year", "crimes_count", tie_breakers, "crimes_percent", share
    )
    return top_stations.select("station", "line", "year", "crimes_percent").orderBy(
        "year", "crimes_percent"
    )


def cum_share_line(
    spark: SparkSession, source: City | str, share: float = 0.5
) -> DataFrame:
    """Return each year's top lines by crime count that together account for `share` of crimes near stations."""
    line_counts = (
        _station_yearly_counts(City.of(spark, source))
        .groupBy("line", "year")
        .agg(*exprs("sum(crimes_count) AS crimes"))
    )
    top_lines = top_by_cumulative_share(
        line_counts, "year", "crimes", ["line"], "crimes_percent", share
    )
    return top_lines.select("line", "year", "crimes_percent").orderBy(
        "year", "crimes_percent"
    )


def station_distance_bands(
    spark: SparkSession, source: City | str, width: float = 0.001, bands: int = 10
) -> DataFrame:
    """Count reports by crime type and distance band from the nearest station. The last band is unbounded."""
    city = RawCity.of(spark, source)
    nearest = NearestIndex(city.subway_stations().select("x", "y")).join(city.reports())
    band_expr = f"int(floor(least(distance / {double(width)}, {bands}))) AS band"
    counts = nearest.groupBy("type", *exprs(band_expr)).agg(
        *exprs("count(1) AS reports")
    )
    share_expr = "sum(reports) OVER (PARTITION BY type ORDER BY band) / sum(reports) OVER (PARTITION BY type)"
    return counts.selectExpr("*", f"{share_expr} AS cumulative_share")


@once
def _station_yearly_counts(city: City) -> DataFrame:
    """Count crimes per station and year. Memoized per city so that five analyses share one fact table scan."""
    buffer_index = BufferIndex(
        city.subway_stations().select("station", "line", "neighborhood", "x", "y"),
        SUBWAY_RADIUS,
    )
    counts = city.count_facts(
        "crimes_count", "station", "year", "line", "neighborhood", index=buffer_index
    )
    density_expr = f"crimes_count / {double(buffer_area_m2(SUBWAY_RADIUS))} AS crimes_per_square_meter"
    return checkpoint(counts.selectExpr("*", density_expr))


def _station_density_gaps(city: City) -> DataFrame:
    return BaselineDensities(city.yearly_densities()).gaps(_station_yearly_counts(city))
