"""Trapezoidal decomposition of a shape, with each trapezoid in one grid cell. Runs on executors, once per shape.

A trapezoid contains the points with y from `low` to `high`, inclusive, that lie strictly between its
west and east edges. A shape's trapezoids cover each interior point exactly once and exclude its
boundary, even if its rings cross or have overlapping edges.
"""

from __future__ import annotations

import numpy as np

# The west and east edges are each stored as a line through (x, y) with direction (dx, dy).
FIELDS = [
    "low",
    "high",
    *(f"{side}_{part}" for side in ("west", "east") for part in ("x", "y", "dx", "dy")),
]

# Tolerance, as a fraction of a cell, that exceeds any rounding error in an edge's position.
_MARGIN = 1e-5

# Shapes are processed in horizontal bands to bound memory usage on long, jagged boundaries.
_HEIGHTS_PER_BAND = 256


def decompose_into_cells(
    edges: np.ndarray, scale: float
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the grid column, grid row and `FIELDS` of each trapezoid, given upward edges (x1, y1, x2, y2)."""
    segments, (west, east, low, high) = _decompose_shape(edges)

    idx, row = expand_ranges(np.floor(low * scale), np.floor(high * scale))
    west, east = west[idx], east[idx]
    low, high = np.maximum(low[idx], row / scale), np.minimum(
        high[idx], _previous_float((row + 1) / scale)
    )
    west_xs, east_xs = (
        [interpolate_x(segments[side], y) * scale for y in (low, high)]
        for side in (west, east)
    )
    idx, column = expand_ranges(
        np.floor(np.minimum(*west_xs) - _MARGIN),
        np.floor(np.maximum(*east_xs) + _MARGIN),
    )

    # Segments outside a cell all map to the sentinel -1, so an interior cell merges into a single trapezoid.
    west = np.where(np.maximum(*west_xs)[idx] < column - _MARGIN, -1, west[idx])
    east = np.where(np.minimum(*east_xs)[idx] > column + 1 + _MARGIN, -1, east[idx])
    column, row, west, east, low, high = _merge_stacked_trapezoids(
        [column, row[idx], west, east], low[idx], high[idx]
    )

    def build_line(seg_idx: np.ndarray, outer_x: np.ndarray) -> list[np.ndarray]:
        x1, y1, x2, y2 = segments[seg_idx].T
        return [
            np.where(seg_idx < 0, *pair)
            for pair in ((outer_x / scale, x1), (low, y1), (0, x2 - x1), (1, y2 - y1))
        ]

    return (
        column,
        row,
        np.column_stack(
            [low, high, *build_line(west, column - 1), *build_line(east, column + 2)]
        ),
    )


def _decompose_shape(edges: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
    """Return the shape's side segments, and each trapezoid's west and east segment indexes, `low` and `high`."""
    # A horizontal edge cannot be a side. Two zero-height markers at its endpoints exclude it from its scanline.
    is_horizontal = edges[:, 1] == edges[:, 3]
    sloped, (west_x, y, east_x, _) = edges[~is_horizontal], edges[is_horizontal].T
    markers = [np.column_stack([x, y, x, y + 1 + abs(y)]) for x in (west_x, east_x)]
    segments = np.concatenate([sloped, *markers])
    marker_signs = np.repeat([0, 1, -1], [len(sloped), len(y), len(y)])
    max_y = np.where(marker_signs == 0, segments[:, 3], segments[:, 1])

    # Translate x to a local origin to distinguish segments that are closer than raw longitudes can represent.
    translated = segments - np.clip(
        0, edges[:, ::2].min(), edges[:, ::2].max()
    ) * np.array([1, 0, 1, 0])
    ys, bands = np.unique(edges[:, 1::2]), []
    for start in range(0, len(ys), _HEIGHTS_PER_BAND):
        band = ys[start : start + _HEIGHTS_PER_BAND + 1]
        active = np.flatnonzero((segments[:, 1] <= band[-1]) & (max_y >= band[0]))
        west, east, low, high = _decompose_band(
            translated[active], max_y[active], marker_signs[active], band
        )
        bands.append((active[west], active[east], low, high))
    return segments, [np.concatenate(parts) for parts in zip(*bands)]


def _decompose_band(
    segments: np.ndarray, max_y: np.ndarray, marker_signs: np.ndarray, ys: np.ndarray
) -> list[np.ndarray]:
    """Return the trapezoids from the first value of `ys` (inclusive) to the last (exclusive).

    The band is split into levels: the scanline at each y, and the open slab up to the next. Within a level,
    segments have a fixed west-to-east order, and the spans between them alternate inside and outside (even-odd rule).
    """
    while True:
        first, last = (
            2 * np.searchsorted(ys, endpoint_ys)
            for endpoint_ys in (segments[:, 1], max_y)
        )
        idx, level = expand_ranges(first, np.minimum(last, 2 * len(ys) - 3))
        y_low, y_high = ys[level // 2], ys[(level + 1) // 2]
        x_low, x_high = interpolate_x(segments[idx], y_low), interpolate_x(
            segments[idx], y_high
        )
        order = np.lexsort((x_low + x_high, level))
        idx, level, y_low, y_high, x_low, x_high = (
            arr[order] for arr in (idx, level, y_low, y_high, x_low, x_high)
        )

        # Segments that swap order within a slab intersect, so split the slab again at the intersection's y.
        dx_low, dx_high = np.diff(x_low), np.diff(x_high)
        swapped = np.flatnonzero((np.diff(level) == 0) & (dx_low * dx_high < 0))
        intersection_ys = (
            y_low[swapped]
            + (y_high - y_low)[swapped] * dx_low[swapped] / (dx_low - dx_high)[swapped]
        )
        refined_ys = np.union1d(ys, np.minimum(intersection_ys, y_high[swapped]))
        if len(refined_ys) == len(ys):
            break
        ys = refined_ys

    is_slab = level % 2 == 1
    low = np.where(is_slab, -_previous_float(-y_low), y_low)
    high = np.where(is_slab, _previous_float(y_high), y_high)
    spans = np.flatnonzero(
        (np.cumsum(y_low < max_y[idx]) % 2 == 1)
        & (np.cumsum(marker_signs[idx]) == 0)
        & (low <= high)
    )
    return _merge_stacked_trapezoids(
        [idx[spans], idx[spans + 1]], low[spans], high[spans]
    )


def _merge_stacked_trapezoids(
    keys: list[np.ndarray], low: np.ndarray, high: np.ndarray
) -> list[np.ndarray]:
    """Merge vertically adjacent trapezoids that have equal keys."""
    order = np.lexsort((low, *keys))
    keys, low, high = [key[order] for key in keys], low[order], high[order]
    is_run_start = np.ones(len(low), bool)
    is_run_start[1:] = (_previous_float(low[1:]) != high[:-1]) | np.diff(keys).any(
        axis=0
    )
    return [
        *(key[is_run_start] for key in keys),
        low[is_run_start],
        high[np.roll(is_run_start, -1)],
    ]


def expand_ranges(first: np.ndarray, last: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Expand inclusive integer ranges into parallel arrays of range indexes and values."""
    sizes = (last - first).astype(np.int64) + 1
    range_idx = np.repeat(np.arange(len(sizes)), sizes)
    return (
        range_idx,
        np.arange(len(range_idx))
        + (first.astype(np.int64) - np.cumsum(sizes) + sizes)[range_idx],
    )


def interpolate_x(segments: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Return the x coordinate of each upward segment at `y`."""
    x1, y1, x2, y2 = segments.T
    return np.where(y == y2, x2, x1 + (x2 - x1) * ((y - y1) / (y2 - y1)))


def _previous_float(values: np.ndarray) -> np.ndarray:
    return np.nextafter(values, -np.inf)
