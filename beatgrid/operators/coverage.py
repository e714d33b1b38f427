"""Compute the fraction of each shape's area covered by buffers around sites."""

from __future__ import annotations

from pyspark.sql import DataFrame

from beatgrid.frames import evaluate_once, exprs
from beatgrid.functions.buffers import buffer_vertices
from beatgrid.functions.geometry import bounds, double, shape_area, shape_vertices
from beatgrid.operators.overlay import overlay_areas
from beatgrid.operators.windows import WindowIndex


def compute_area_coverage(
    shapes: DataFrame, key: str, sites: DataFrame, radius: float
) -> DataFrame:
    """Return the covered `area_share` of each positive-area shape, exact up to rounding. Buffer overlaps count once."""
    shapes = shapes.selectExpr(
        key, "shape", evaluate_once(size=shape_area("shape"))
    ).filter("size > 0")
    margins = {
        f"{prefix}_{axis}": margin
        for prefix, margin in (("min", -radius), ("max", radius))
        for axis in "xy"
    }
    padded_bounds = [
        f"{bound} + {double(margin)} AS {bound}" for bound, margin in margins.items()
    ]
    bbox_index = WindowIndex(
        shapes.selectExpr(key, *bounds(shape_vertices("shape"))).selectExpr(
            key, *padded_bounds
        )
    )
    nearby_sites = bbox_index.join(sites.select("x", "y").distinct())
    buffers = nearby_sites.selectExpr(
        key, f"array(array({buffer_vertices('x', 'y', radius)})) AS shape"
    )
    share_expr = "least(coalesce(try_divide(sum(IF(covers > 0, area, 0)), sum(area)), 0), 1) AS area_share"
    return (
        overlay_areas(shapes, buffers, key)
        .filter("inside")
        .groupBy(key)
        .agg(*exprs(share_expr))
    )
