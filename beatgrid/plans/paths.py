"""School path safety analyses.

A path zone is the area within about 100 metres of the schools that share a path and a neighborhood.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from beatgrid.concurrency import run_concurrently
from beatgrid.frames import exprs
from beatgrid.functions.geometry import double, shape_perimeter
from beatgrid.functions.wkt import shape_to_wkt
from beatgrid.operators.clusters import cluster_nearby_points
from beatgrid.operators.dissolve import union_area, union_shape
from beatgrid.operators.lookup import Lookup
from beatgrid.operators.proximity import BufferUnionIndex
from beatgrid.sources.scratch import checkpoint
from beatgrid.warehouse.city import City, RawCity
from beatgrid.warehouse.mart import BaselineDensities
from beatgrid.warehouse.places import SCHOOL_RADIUS
from beatgrid.warehouse.reports import BASE_REPORT_COLUMNS

PATH_ZONE = ["path_id", "neighborhood"]

# A zone is dangerous if it exceeds its neighborhood by more than this many crimes per square metre per year.
DANGEROUS_GAP_THRESHOLD = 0.001

RATINGS = ("safe", "unsafe", "dangerous")


def rating_expr(mean_gap: str) -> str:
    """Build a SQL expression that rates a mean density gap. A gap exactly at the dangerous threshold yields null."""
    return f"""CASE
        WHEN {mean_gap} >= 0 THEN 'safe'
        WHEN {mean_gap} > {double(-DANGEROUS_GAP_THRESHOLD)} THEN 'unsafe'
        WHEN {mean_gap} < {double(-DANGEROUS_GAP_THRESHOLD)} THEN 'dangerous'
    END"""


def path_schools(city: City) -> DataFrame:
    """Return the locations of the schools that make up the path zones."""
    return (
        city.schools()
        .filter("linked AND x IS NOT NULL")
        .selectExpr(*PATH_ZONE, "x", "y")
    )


def path_union_area(spark: SparkSession, source: City | str) -> DataFrame:
    """Compute the area of each path zone in square metres, counting buffer overlaps once."""
    areas = union_area(path_schools(City.of(spark, source)), PATH_ZONE, SCHOOL_RADIUS)
    return areas.withColumnRenamed("sites", "schools")


def path_union_outline(spark: SparkSession, source: City | str) -> DataFrame:
    """Return each path zone's dissolved geometry as WKT, with its polygon count, hole count and perimeter."""
    return union_shape(
        path_schools(City.of(spark, source)), PATH_ZONE, SCHOOL_RADIUS
    ).selectExpr(
        *PATH_ZONE,
        f"{shape_to_wkt('shape')} AS outline",
        "size(shape) AS polygons",
        "size(flatten(shape)) - size(shape) AS holes",
        f"{shape_perimeter('shape')} AS perimeter",
    )


def crime_path_join(spark: SparkSession, source: City | str) -> DataFrame:
    """Return one row per report and containing path zone, with the number of that zone's schools nearby."""
    city = RawCity.of(spark, source)
    zones = BufferUnionIndex(path_schools(city), PATH_ZONE, SCHOOL_RADIUS)
    return zones.join(
        city.reports().selectExpr(*BASE_REPORT_COLUMNS)
    ).withColumnRenamed("sites", "schools")


def path_safety_ranking(spark: SparkSession, source: City | str) -> DataFrame:
    """Rank path zones from safest to most dangerous by crime density relative to their neighborhood.

    Only years with a crime in the zone are included, so a zone with no crimes is not rated.
    """
    return _rate_path_zones(City.of(spark, source)).orderBy(
        F.desc_nulls_first("average")
    )


def safe_paths(spark: SparkSession, source: City | str) -> DataFrame:
    """Count the safe, unsafe and dangerous path zones. The result is empty if no zone has a crime."""
    rating_counts = [
        f"count_if(rating = '{rating}') AS {rating}_paths" for rating in RATINGS
    ]
    totals = _rate_path_zones(City.of(spark, source)).selectExpr(
        *rating_counts, "count(1) AS zones"
    )
    return totals.filter("zones > 0").drop("zones")


def school_corridors(spark: SparkSession, source: City | str) -> DataFrame:
    """Cluster schools with intersecting buffers into corridors, regardless of path, and count the reports in each.

    A corridor is identified by the location of its westernmost school.
    """
    city = RawCity.of(spark, source)
    schools = city.schools().filter("x IS NOT NULL").select("path_id", "x", "y")
    clustered_schools = checkpoint(cluster_nearby_points(schools, 2 * SCHOOL_RADIUS))
    buffers = BufferUnionIndex(clustered_schools, ["cluster"], SCHOOL_RADIUS)
    corridors = clustered_schools.groupBy("cluster").agg(
        *exprs(
            "min(struct(x, y)) AS first",
            "count(1) AS schools",
            "count(DISTINCT path_id) AS paths",
        )
    )
    counts = buffers.join(city.reports()).groupBy("cluster").count()
    return corridors.join(counts, "cluster", "left").selectExpr(
        "first.*", "schools", "paths", "coalesce(count, 0) AS reports"
    )


def _rate_path_zones(city: City) -> DataFrame:
    # A struct join key is null-safe, so null path IDs match each other.
    schools = path_schools(city).selectExpr(
        f"struct({', '.join(PATH_ZONE)}) AS zone", "x", "y"
    )
    buffers = BufferUnionIndex(schools, ["zone"], SCHOOL_RADIUS)
    areas, baseline, counts = run_concurrently(
        city.spark,
        [
            lambda: Lookup(
                union_area(schools, ["zone"], SCHOOL_RADIUS).selectExpr(
                    "zone AS _zone", "area_m2"
                )
            ),
            lambda: BaselineDensities(city.yearly_densities()),
            lambda: checkpoint(
                city.count_facts("count", "zone", "year", index=buffers)
            ),
        ],
    )
    yearly_counts = areas.join(counts, {"_zone": "zone"})
    return (
        baseline.gaps(
            yearly_counts.selectExpr(
                "zone.*", "year", "count", "count / area_m2 AS crimes_per_square_meter"
            )
        )
        .groupBy(*PATH_ZONE)
        .agg(
            *exprs(
                "int(count(1)) AS years",
                "sum(count) AS crimes_amount",
                "avg(difference) AS average",
            )
        )
        .selectExpr("*", f"{rating_expr('average')} AS rating")
    )
