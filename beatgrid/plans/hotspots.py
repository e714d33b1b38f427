"""Crime hotspot analyses, on a grid of city blocks about 100 metres wide and across neighborhoods."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from beatgrid.frames import exprs
from beatgrid.functions.calendar import date_from_day_number, day_number
from beatgrid.functions.geometry import is_finite, on_globe
from beatgrid.functions.grid import CELL_KEYS, cell_columns
from beatgrid.operators.adjacency import find_shared_borders
from beatgrid.operators.clusters import cluster_adjacent_cells
from beatgrid.operators.repeats import count_repeats
from beatgrid.operators.statistics import gi_star, kernel_density, morans_i
from beatgrid.sources.scratch import checkpoint_and_measure
from beatgrid.warehouse.city import City, RawCity

BLOCK_SCALE = 1024


def assign_reports_to_blocks(reports: DataFrame) -> DataFrame:
    """Filter to reports with a valid longitude and latitude, and add the grid cell of each report's block."""
    return reports.filter(on_globe()).selectExpr("*", *cell_columns(BLOCK_SCALE))


def city_blocks(city: RawCity, **counts: str) -> DataFrame:
    """Compute the named report aggregates for each block centered in a neighborhood, filling nulls with 0."""
    zones = city.zones()
    by_cell = city.reports().groupBy(*exprs(*cell_columns(BLOCK_SCALE)))
    cell_counts = by_cell.agg(
        *exprs(*[f"{aggregate} AS {name}" for name, aggregate in counts.items()])
    )
    return (
        zones.cells_inside(BLOCK_SCALE)
        .join(cell_counts, CELL_KEYS, "left")
        .fillna(0, list(counts))
    )


def crime_density_surface(
    spark: SparkSession, source: City | str, bandwidth: float = 0.002
) -> DataFrame:
    """Estimate the kernel density, in reports per square degree, at the center of every block near a report."""
    points = RawCity.of(spark, source).reports().filter(on_globe())
    return kernel_density(points, BLOCK_SCALE, bandwidth).withColumnRenamed(
        "points", "reports"
    )


def grid_hotspot_scores(spark: SparkSession, source: City | str) -> DataFrame:
    """Compute the Getis-Ord Gi* z-score of every city block to identify hotspots and cold spots."""
    return gi_star(
        city_blocks(RawCity.of(spark, source), reports="count(1)"), "reports"
    )


def hotspot_regions(
    spark: SparkSession, source: City | str, factor: int = 3
) -> DataFrame:
    """Cluster adjacent blocks that each have at least `factor` times the mean report count of non-empty blocks.

    Each resulting region is identified by its westernmost block.
    """
    blocks = (
        assign_reports_to_blocks(RawCity.of(spark, source).reports())
        .groupBy(*CELL_KEYS)
        .count()
    )
    blocks, metrics = checkpoint_and_measure(blocks, reports="coalesce(sum(count), 0)")
    hotspot_threshold = -(-factor * metrics["reports"] // max(metrics["rows"], 1))
    regions = cluster_adjacent_cells(
        blocks.filter(f"count >= {hotspot_threshold}L")
    ).groupBy("cluster")
    return regions.agg(
        *exprs(
            "min(struct(cell_x, cell_y)) AS first",
            "count(1) AS cells",
            "sum(count) AS reports",
            "max(count) AS peak_reports",
        )
    ).selectExpr("first.*", "cells", "reports", "peak_reports")


def neighborhood_autocorrelation(spark: SparkSession, source: City | str) -> DataFrame:
    """Compute Moran's I of crime density per year. Positive values mean adjacent neighborhoods are similar."""
    city = City.of(spark, source)
    densities = city.yearly_densities()
    units = city.neighborhoods().filter(f"area > 0 AND {is_finite('area')}")
    pairs = find_shared_borders(units, "neighborhood")
    return morans_i(
        densities, "neighborhood", "year", "crimes_per_square_km", units, pairs
    )


def near_repeat_share(
    spark: SparkSession, source: City | str, distance: float = 0.001, days: int = 7
) -> DataFrame:
    """Compute the count and share of near-repeat reports per year and crime type.

    A near repeat occurs 1 to `days` days after a nearby report of the same type.
    """
    reports = RawCity.of(spark, source).reports().filter("type IS NOT NULL")
    counts = count_repeats(
        reports.selectExpr("type", f"{day_number('fecha')} AS day", "x", "y"),
        "type",
        distance,
        days,
    )
    return (
        counts.groupBy(*exprs(f"year({date_from_day_number('day')}) AS year"), "type")
        .agg(*exprs("sum(events) AS reports", "sum(repeats) AS near_repeats"))
        .selectExpr("*", "near_repeats / reports AS share")
    )
