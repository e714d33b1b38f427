"""City geometry analyses: boundaries, shared borders and station buffers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from beatgrid.frames import exprs, repartition_per_core, union_all
from beatgrid.functions.buffers import buffer_area_m2, buffer_vertices
from beatgrid.functions.geometry import (
    SQUARE_METERS_PER_SQUARE_DEGREE,
    SQUARE_METERS_PER_SQUARE_KM,
    bounds,
    double,
    ring_length,
    shape_area,
    signed_ring_area,
)
from beatgrid.operators.adjacency import find_shared_borders
from beatgrid.operators.containment import ZoneIndex
from beatgrid.operators.overlay import overlay_areas
from beatgrid.warehouse.city import City, RawCity
from beatgrid.warehouse.places import POLICE_RADIUS, SUBWAY_RADIUS


def zone_area_check(spark: SparkSession, source: City | str) -> DataFrame:
    """Return each neighborhood's declared area and the area computed from its geometry, to detect stale values."""
    neighborhoods = City.of(spark, source).neighborhoods()
    return neighborhoods.selectExpr(
        "* EXCEPT (shape)",
        f"area / {double(SQUARE_METERS_PER_SQUARE_KM)} AS area_km2",
        f"{shape_area('shape')} * {double(SQUARE_METERS_PER_SQUARE_DEGREE)} AS geom_area_m2",
    )


def boundary_rings(spark: SparkSession, source: City | str) -> DataFrame:
    """List every commune and neighborhood ring with its size, winding order and bounding box in degrees."""
    city = City.of(spark, source)
    layers = {"commune": city.communes(), "neighborhood": city.neighborhoods()}
    rings = (
        union_all(
            zones.selectExpr(
                f"'{layer}' AS layer",
                f"string({layer}) AS name",
                "posexplode(shape) AS (p, polygon)",
            )
            for layer, zones in layers.items()
        )
        .selectExpr("layer", "name", "p", "posexplode(polygon) AS (r, ring)")
        .selectExpr("*", f"{signed_ring_area('ring')} AS signed_area")
    )
    return rings.selectExpr(
        "layer",
        "name",
        "p + 1 AS polygon_no",
        "r + 1 AS ring_no",
        "size(ring) AS vertices",
        "abs(signed_area) AS area",
        f"{ring_length('ring')} AS length",
        "signed_area < 0 AS clockwise",
        *bounds("ring"),
    )


def neighborhood_adjacency(spark: SparkSession, source: City | str) -> DataFrame:
    """Return adjacent neighborhood pairs, in both directions, with the length of their shared border."""
    return find_shared_borders(City.of(spark, source).neighborhoods(), "neighborhood")


def commune_partition_audit(spark: SparkSession, source: City | str) -> DataFrame:
    """Audit whether neighborhoods tile their commune.

    Returns the area and report count of each commune's `single`, `gap`, `overlap` and `overhang` parts.
    A roll-up by commune drops reports in gaps, double-counts those in overlaps and misattributes those in overhangs.
    """
    city = RawCity.of(spark, source)
    communes = city.communes().select("commune", "shape")
    neighborhoods = city.neighborhoods().join(communes, "commune", "left_semi")
    shapes = neighborhoods.unionByName(communes, allowMissingColumns=True)
    zones = ZoneIndex(
        repartition_per_core(
            shapes.selectExpr("struct(commune, neighborhood) AS zone", "shape"), "zone"
        ),
        "zone",
    )
    # Pre-aggregate reports by point, so that a high-frequency point joins as a single row.
    points = zones.join(city.reports().groupBy("x", "y").count()).groupBy(
        "x", "y", "count", "zone.commune"
    )
    coverage = points.agg(
        *exprs(
            "bool_or(zone.neighborhood IS NULL) AS inside",
            "count(zone.neighborhood) AS covers",
        )
    )
    part = "IF(NOT inside, 'overhang', CASE covers WHEN 0 THEN 'gap' WHEN 1 THEN 'single' ELSE 'overlap' END) AS part"
    area = f"greatest(area, 0) * {double(SQUARE_METERS_PER_SQUARE_DEGREE)} AS area"
    all_parts = "explode(array('single', 'gap', 'overlap', 'overhang')) AS part"
    measures = [
        communes.selectExpr("commune", all_parts, "0D AS area", "0L AS count"),
        overlay_areas(communes, neighborhoods, "commune").selectExpr(
            "commune", part, area, "0L AS count"
        ),
        coverage.selectExpr("commune", part, "0D AS area", "count"),
    ]
    return (
        union_all(measures)
        .groupBy("commune", "part")
        .agg(*exprs("sum(area) AS area_m2", "sum(count) AS reports"))
    )


def station_buffer_polygons(spark: SparkSession, source: City | str) -> DataFrame:
    """Return one row per vertex of each subway and police station buffer, for map rendering."""
    city = City.of(spark, source)
    subway = (
        city.subway_stations()
        .selectExpr("'subway' AS kind", "string(source_id) AS site", "x", "y")
        .distinct()
    )
    police = (
        city.police_stations()
        .filter("x IS NOT NULL")
        .selectExpr("'police' AS kind", "name AS site", "x", "y")
    )

    def explode_vertices(sites: DataFrame, radius: float) -> DataFrame:
        vertices = sites.selectExpr(
            "*", f"posexplode({buffer_vertices('x', 'y', radius)}) AS (vertex, point)"
        )
        return vertices.selectExpr(
            "kind",
            "site",
            "vertex",
            "point.*",
            f"{double(buffer_area_m2(radius))} AS area_m2",
        )

    return explode_vertices(subway, SUBWAY_RADIUS).unionByName(
        explode_vertices(police, POLICE_RADIUS)
    )
