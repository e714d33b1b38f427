"""Police station analyses: distance to crimes, workload and coverage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from beatgrid.frames import exprs
from beatgrid.functions.buffers import buffer_area_m2
from beatgrid.functions.calendar import START_DATE, END_DATE
from beatgrid.functions.geometry import double
from beatgrid.operators.coverage import compute_area_coverage
from beatgrid.operators.nearest import NearestIndex
from beatgrid.operators.proximity import BufferIndex, CoverageIndex
from beatgrid.sources.scratch import checkpoint
from beatgrid.warehouse.city import City, RawCity
from beatgrid.warehouse.mart import BaselineDensities
from beatgrid.warehouse.places import POLICE_RADIUS
from beatgrid.warehouse.reports import BASE_REPORT_COLUMNS

# Accuracy for percentile_approx: the relative rank error is at most 1 / accuracy.
_QUANTILE_ACCURACY = 2000


def nearest_police_station(spark: SparkSession, source: City | str) -> DataFrame:
    """Join each report to its nearest police station, with no distance limit. Ties go to the name that sorts first."""
    city = RawCity.of(spark, source)
    return NearestIndex(city.police_stations()).join(
        city.reports().selectExpr(*BASE_REPORT_COLUMNS)
    )


def police_distance_by_neighborhood(
    spark: SparkSession, source: City | str
) -> DataFrame:
    """Compute the mean distance in degrees from crimes to their nearest station, by that station's neighborhood."""
    city = City.of(spark, source)
    totals = city.count_facts(
        "crimes",
        "neighborhood",
        index=NearestIndex(city.police_stations()),
        total="distance",
    )
    return totals.selectExpr("neighborhood", "total / crimes AS distance").orderBy(
        "distance"
    )


def police_zone_difference(spark: SparkSession, source: City | str) -> DataFrame:
    """Compute each station's neighborhood crime density minus that within about 500 metres, averaged over years."""
    city = City.of(spark, source)
    buffers = BufferIndex(city.police_stations(), POLICE_RADIUS)
    baseline = BaselineDensities(city.yearly_densities())
    counts = city.count_facts("crimes", "name", "neighborhood", "year", index=buffers)
    density = (
        f"crimes / {double(buffer_area_m2(POLICE_RADIUS))} AS crimes_per_square_meter"
    )
    yearly_densities = checkpoint(counts.selectExpr("*", density))
    by_station = baseline.gaps(yearly_densities).groupBy("name", "neighborhood")
    return by_station.agg(*exprs("avg(difference) AS average")).orderBy(
        F.desc_nulls_first("average")
    )


def police_catchments(spark: SparkSession, source: City | str) -> DataFrame:
    """Compute yearly workloads by assigning in-city reports to the nearest station. Includes years with no reports."""
    city = RawCity.of(spark, source)
    zones = city.zones()
    stations = NearestIndex(city.police_stations())
    workloads = (
        stations.join(zones.inside(city.reports()))
        .groupBy("name", "year")
        .agg(
            *exprs(
                "count(1) AS assigned",
                "avg(distance) AS mean_distance",
                "max(distance) AS max_distance",
            )
        )
    )
    return (
        city.police_stations()
        .filter("x IS NOT NULL")
        .selectExpr(
            "name", f"explode(sequence({START_DATE.year}, {END_DATE.year})) AS year"
        )
        .join(workloads, ["name", "year"], "left")
        .selectExpr(
            "name",
            "year",
            "coalesce(assigned, 0) AS reports",
            "mean_distance",
            "max_distance",
        )
        .selectExpr(
            "*", "rank() OVER (PARTITION BY year ORDER BY reports DESC) AS load_rank"
        )
    )


def approx_police_distance_quantiles(
    spark: SparkSession, source: City | str
) -> DataFrame:
    """Estimate the p50, p90 and p99 distances to the nearest station, by that station's neighborhood and year."""
    groups = nearest_police_station(spark, source).groupBy(
        "neighborhood", *exprs("year(fecha) AS year")
    )
    quantiles = f"percentile_approx(distance, array(0.5D, 0.9D, 0.99D), {_QUANTILE_ACCURACY}) AS q"
    return groups.agg(*exprs("count(1) AS reports", quantiles)).selectExpr(
        "* EXCEPT (q)", "q[0] AS p50", "q[1] AS p90", "q[2] AS p99"
    )


def approx_police_coverage(spark: SparkSession, source: City | str) -> DataFrame:
    """Estimate the share of each neighborhood's area covered by station buffers, and count its covered reports."""
    city = RawCity.of(spark, source)
    zones = city.zones()
    coverage_index = CoverageIndex(city.police_stations(), POLICE_RADIUS)
    area_coverage = compute_area_coverage(
        city.neighborhoods(), "neighborhood", city.police_stations(), POLICE_RADIUS
    )
    counts = (
        coverage_index.flag(zones.join(city.reports()), "covered")
        .groupBy("neighborhood")
        .agg(*exprs("count(1) AS reports", "count_if(covered) AS covered_reports"))
    )
    return area_coverage.join(counts, "neighborhood", "left").fillna(
        0, ["reports", "covered_reports"]
    )
