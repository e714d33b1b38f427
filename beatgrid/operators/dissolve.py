"""Dissolve site buffers by group and compute the area and geometry of their union.

The union's boundary consists of the buffer edge segments not covered by another buffer in the group. These
segments are found with a join and a window function, and the area is derived from them using Green's theorem.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from beatgrid.frames import exprs, repartition_per_core
from beatgrid.functions.buffers import (
    apothem,
    buffer_area_m2,
    half_side,
    side_normals,
    side_parallel_half_chord,
)
from beatgrid.functions.geometry import (
    SHAPE_TYPE,
    SQUARE_METERS_PER_SQUARE_DEGREE,
    double,
)
from beatgrid.functions.grid import CELL_KEYS
from beatgrid.functions.rings import ARROW_SHAPE, trace_polygons
from beatgrid.operators.proximity import cell_join_keys, explode_to_cells
from beatgrid.sources.scratch import checkpoint

# Up to this many buffers per cell are clipped in one pass. Denser inputs start with at most two per cell,
# and each subsequent pass processes `_GROWTH` times as many.
_SINGLE_PASS_BUFFERS = 32
_GROWTH = 8


def union_area(sites: DataFrame, keys: Sequence[str], radius: float) -> DataFrame:
    """Return each group's `sites` count and the `area_m2` of its buffer union. Null keys form their own group."""
    centers = _distinct_centers(sites, keys, radius)
    group_stats = centers.groupBy("zone").agg(
        *exprs(
            "sum(sites) AS sites",
            "count(1) AS places",
            "min(x) AS origin_x",
            "min(y) AS origin_y",
        )
    )
    height = f"{double(apothem(radius))} + nx * (x - origin_x) + ny * (y - origin_y)"
    area_expr = f"sum((high - low) * ({height})) * {double(SQUARE_METERS_PER_SQUARE_DEGREE / 2)}"
    buffer_area = double(buffer_area_m2(radius))
    return (
        _find_boundary_segments(centers, radius)
        .join(group_stats, "zone")
        .groupBy("zone", "sites", "places")
        .agg(
            *exprs(
                f"least(greatest({area_expr}, {buffer_area}), places * {buffer_area}) AS area_m2"
            )
        )
        .selectExpr("zone.*", "sites", "area_m2")
    )


def union_shape(sites: DataFrame, keys: Sequence[str], radius: float) -> DataFrame:
    """Return each group's buffer union as `shape`. Tasks collect only the union's boundary edges."""

    @F.arrow_udf(SHAPE_TYPE)
    def polygonize(boundaries: pa.Array) -> pa.Array:
        return pa.array(
            [trace_polygons(edges) for edges in boundaries.to_pylist()], ARROW_SHAPE
        )

    apothem_expr = double(apothem(radius))
    endpoints = ", ".join(
        f"x + ({apothem_expr} * nx - {end} * ny), y + ({apothem_expr} * ny + {end} * nx)"
        for end in ("low", "high")
    )
    segments = repartition_per_core(
        _find_boundary_segments(_distinct_centers(sites, keys, radius), radius), "zone"
    )
    boundaries = segments.groupBy("zone").agg(
        *exprs(f"sort_array(collect_list(array({endpoints}))) AS edges")
    )
    return boundaries.select("zone.*", polygonize("edges").alias("shape"))


def _distinct_centers(
    sites: DataFrame, keys: Sequence[str], radius: float
) -> DataFrame:
    """Deduplicate points per group and add their cell. Keys are packed into the `zone` struct for null-safe joins."""
    cell_exprs = [
        f"{index} AS {name}"
        for index, name in zip(cell_join_keys(2 * radius).values(), CELL_KEYS)
    ]
    valid_sites = sites.filter("x IS NOT NULL AND y IS NOT NULL").selectExpr(
        f"struct({', '.join(keys)}) AS zone", "x", "y"
    )
    return checkpoint(
        valid_sites.groupBy("zone", "x", "y").agg(
            *exprs("count(1) AS sites", *cell_exprs)
        )
    )


def _find_boundary_segments(centers: DataFrame, radius: float) -> DataFrame:
    """Return the uncovered segments of each side with normal (`nx`, `ny`), as `low`/`high` offsets from its midpoint.

    In dense areas, clipping every side against every buffer would be quadratic. Buffers are instead hashed
    into passes of increasing size: early passes eliminate most sides, leaving few to clip against the rest.
    """
    max_per_cell = (
        centers.groupBy(*CELL_KEYS, "zone")
        .count()
        .selectExpr("coalesce(max(count), 1)")
        .first()[0]
    )
    num_passes = (
        1
        if max_per_cell <= _SINGLE_PASS_BUFFERS
        else 1 + math.ceil(math.log(max_per_cell / 2, _GROWTH))
    )

    normals = ", ".join(
        f"named_struct('nx', {double(x)}, 'ny', {double(y)})" for x, y in side_normals()
    )
    half_length = half_side(radius)
    segments = repartition_per_core(
        centers.drop("sites"), *CELL_KEYS, "zone"
    ).selectExpr(
        "*",
        f"inline(array({normals}))",
        f"{double(-half_length)} AS low",
        f"{double(half_length)} AS high",
    )
    bucket = f"pmod(xxhash64(x, y), {_GROWTH ** (num_passes - 1)})"
    for pass_index in range(num_passes):
        pass_centers = centers.filter(
            f"{bucket} >= {_GROWTH**pass_index // _GROWTH} AND {bucket} < {_GROWTH**pass_index}"
        )
        segments = _clip_segments(
            checkpoint(segments) if pass_index else segments, pass_centers, radius
        )
    return segments


def _clip_segments(segments: DataFrame, centers: DataFrame, radius: float) -> DataFrame:
    """Remove the parts of each segment covered by buffers around `centers` in the same zone."""
    neighbors = explode_to_cells(
        centers.selectExpr("zone AS _zone", "x", "y"), 2 * radius
    )
    # Project the neighboring center's offset onto the side's normal and tangent. For two collinear sides,
    # the tie-break ensures that exactly one covers the other.
    normal_offset = "(nx * (_x - x) + ny * (_y - y))"
    tangent_offset = "(nx * (_y - y) - ny * (_x - x))"
    may_overlap = f"({normal_offset} > 0 OR {normal_offset} = 0 AND {tangent_offset} > 0) AND {normal_offset} < {double(2 * apothem(radius))}"
    may_overlap += f" AND {tangent_offset} > low - {double(radius)} AND {tangent_offset} < high + {double(radius)}"
    same_cell = "cell_x = _cell_x AND cell_y = _cell_y AND zone = _zone"
    half_chord = side_parallel_half_chord(
        f"{double(apothem(radius))} - {normal_offset}", radius
    )

    side_keys = [*CELL_KEYS, "zone", "x", "y", "nx", "ny"]
    sweep_window = f"PARTITION BY {', '.join(side_keys)}, low ORDER BY start, stop"
    gaps = """array(
        named_struct('low', reached, 'high', least(coalesce(start, low), high)),
        named_struct('low', IF(is_last, greatest(reached, stop), high), 'high', high))"""
    return (
        segments.join(
            neighbors.hint("merge"), F.expr(f"{same_cell} AND {may_overlap}"), "left"
        )
        .selectExpr(
            *side_keys,
            "low",
            "high",
            f"{tangent_offset} AS middle",
            f"{half_chord} AS half",
        )
        .selectExpr(
            *side_keys, "low", "high", "middle - half AS start", "middle + half AS stop"
        )
        .selectExpr(
            "*",
            f"greatest(low, max(stop) OVER ({sweep_window} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)) AS reached",
            f"lead(low) OVER ({sweep_window}) IS NULL AS is_last",
        )
        .selectExpr(*side_keys, f"inline({gaps})")
        .filter("high > low")
    )
