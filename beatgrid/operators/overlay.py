"""Exact polygon overlay areas, computed by trapezoidal decomposition.

The plane is sliced horizontally at every vertex and edge intersection. Edges keep their west-to-east order within
a slice, so the gap between adjacent edges is a trapezoid that lies entirely inside or outside each shape.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from beatgrid.functions.trapezoids import expand_ranges, interpolate_x
from beatgrid.operators.containment import shape_edges

MULTIPLE_COVERS = 2

_SLICES_PER_BATCH = 256
# Edges that cross by less than this distance, in degrees, are treated as a shared boundary.
_ROUNDING_TOLERANCE = 1e-12


def overlay_areas(bases: DataFrame, covers: DataFrame, key: str) -> DataFrame:
    """Compute the `area` per `key`, split by `inside` (within the base shape) and `covers` (0, 1 or `MULTIPLE_COVERS`).

    Both DataFrames need the key and a `shape` column, and the key must be unique in `bases`.
    All edges for a key are loaded into a single task.
    """
    layers = bases.selectExpr(key, "shape", "0L AS layer").unionByName(
        covers.selectExpr(key, "shape", "monotonically_increasing_id() + 1 AS layer")
    )

    def compute_group_areas(edges: pa.Table) -> pa.Table:
        areas = _compute_areas(
            np.column_stack([edges[column] for column in ("x1", "y1", "x2", "y2")]),
            edges["layer"].to_numpy(),
        )
        inside, cover_count = np.divmod(np.arange(len(areas)), MULTIPLE_COVERS + 1)
        keys = pa.repeat(edges[key][0], len(areas))
        return pa.table(
            {key: keys, "inside": inside == 1, "covers": cover_count, "area": areas}
        ).slice(1)

    non_horizontal_edges = shape_edges(layers, [key, "layer"]).filter("y1 < y2")
    schema = (
        f"{key} {dict(bases.dtypes)[key]}, inside boolean, covers bigint, area double"
    )
    return non_horizontal_edges.groupBy(key).applyInArrow(compute_group_areas, schema)


def _compute_areas(edges: np.ndarray, layers: np.ndarray) -> np.ndarray:
    areas = np.zeros(2 * (MULTIPLE_COVERS + 1))
    y_bounds = np.unique(edges[:, 1::2])
    for start in range(0, len(y_bounds) - 1, _SLICES_PER_BATCH):
        batch_bounds = y_bounds[start : start + _SLICES_PER_BATCH + 1]
        active_idx = np.flatnonzero(
            (edges[:, 1] < batch_bounds[-1]) & (edges[:, 3] > batch_bounds[0])
        )
        edge_idx, x_mid, heights = _slice_edges(edges[active_idx], batch_bounds)
        # Even-odd rule: a shape's edges alternate between entry and exit, and always pair up within a slice.
        layer = layers[active_idx][edge_idx]
        deltas = np.empty(len(edge_idx), np.int64)
        deltas[np.argsort(layer, kind="stable")] = 1 - 2 * (
            np.arange(len(edge_idx)) % 2
        )
        regions = np.cumsum(deltas * (layer == 0)) * (MULTIPLE_COVERS + 1) + np.cumsum(
            deltas * (layer != 0)
        ).clip(max=MULTIPLE_COVERS)
        areas += np.bincount(regions[:-1], np.diff(x_mid) * heights[:-1], len(areas))
    return areas


def _slice_edges(
    edges: np.ndarray, y_bounds: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Split edges into slices and return each segment's edge index, midpoint x and height, sorted by slice, then x."""
    while True:
        start, stop = (
            np.searchsorted(y_bounds, edges[:, column]).clip(max=len(y_bounds) - 1)
            for column in (1, 3)
        )
        edge_idx, slice_idx = expand_ranges(start, stop - 1)
        x_bottom = interpolate_x(edges[edge_idx], y_bounds[slice_idx])
        x_top = interpolate_x(edges[edge_idx], y_bounds[slice_idx + 1])
        order = np.lexsort((x_bottom + x_top, slice_idx))
        edge_idx = edge_idx[order]
        slice_idx = slice_idx[order]
        x_bottom = x_bottom[order]
        x_top = x_top[order]
        dx_bottom = np.diff(x_bottom)
        dx_top = np.diff(x_top)
        heights = np.diff(y_bounds)[slice_idx]
        is_crossing = (np.minimum(dx_bottom, dx_top) < -_ROUNDING_TOLERANCE) & (
            dx_bottom != dx_top
        )
        crossing_idx = np.flatnonzero(is_crossing & (np.diff(slice_idx) == 0))
        fraction = (dx_bottom[crossing_idx] / (dx_bottom - dx_top)[crossing_idx]).clip(
            0, 1
        )
        crossing_y = (
            y_bounds[slice_idx[crossing_idx]] + heights[crossing_idx] * fraction
        )
        refined_bounds = np.union1d(
            y_bounds, np.minimum(crossing_y, y_bounds[slice_idx[crossing_idx] + 1])
        )
        if len(refined_bounds) == len(y_bounds):
            return edge_idx, (x_bottom + x_top) / 2, heights
        y_bounds = refined_bounds
