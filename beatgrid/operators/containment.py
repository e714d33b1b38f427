"""Point-in-polygon joins using a grid index.

Shapes are decomposed once into trapezoids that each lie within one cell. Each point then needs one hash
lookup and a fixed-size predicate, regardless of its zone's vertex count, so the join stays within
whole-stage codegen. Points are never grouped or sorted.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from beatgrid.frames import exprs, union_all
from beatgrid.functions.geometry import double, next_vertices
from beatgrid.functions.grid import CELL_KEYS, cell_key, center_columns
from beatgrid.functions.trapezoids import FIELDS, decompose_into_cells
from beatgrid.operators.lookup import Lookup

DEFAULT_SCALE = 256

# A shape that would span more cells than this on an axis is indexed on a coarser grid.
_MAX_CELLS_ACROSS = 256

_IN_TRAPEZOID = """y >= _low AND y <= _high
    AND _west_dx * (y - _west_y) < _west_dy * (x - _west_x)
    AND _east_dx * (y - _east_y) > _east_dy * (x - _east_x)"""


class ZoneIndex:
    """Spatial index for point-in-zone lookups. Boundaries and holes are excluded; overlapping zones all match.

    `zones` needs a unique, non-null `key` and a `shape`. Point DataFrames need `x` and `y`, and may be streaming.
    """

    def __init__(self, zones: DataFrame, key: str, scale: int = DEFAULT_SCALE):
        shapes = zones.selectExpr(key, "flatten(shape) AS rings")
        columns = [
            f"{key} {shapes.schema[key].dataType.simpleString()}",
            "_scale double",
            "_cell_x int",
            "_cell_y int",
        ]
        schema = ", ".join([*columns, *(f"_{field} double" for field in FIELDS)])
        trapezoids = shapes.mapInArrow(
            lambda batches: _decompose_shapes(batches, key, scale), schema
        )
        self._finest = scale
        self.matched = f"{key} IS NOT NULL"
        self._pieces = Lookup(trapezoids, scales="collect_set(_scale)")

    def join(self, points: DataFrame, keep_outside: bool = False) -> DataFrame:
        """Return one row per point and containing zone. With `keep_outside`, unmatched points get a null zone."""
        if keep_outside and len(self._scales) == 1:
            return self._probe(points, self._scales[0], "left")
        matches = union_all(
            self._probe(points, scale, "inner") for scale in self._scales
        )
        return (
            matches.unionByName(self.outside(points), allowMissingColumns=True)
            if keep_outside
            else matches
        )

    def inside(self, points: DataFrame) -> DataFrame:
        """Return the points inside at least one zone, without duplicating rows (semi join)."""
        matches = []
        for scale in self._scales[:-1]:
            matches.append(self._probe(points, scale, "left_semi"))
            points = self._probe(points, scale, "left_anti")
        return union_all([*matches, self._probe(points, self._scales[-1], "left_semi")])

    def outside(self, points: DataFrame) -> DataFrame:
        """Return the points outside every zone, including those with null coordinates (anti join)."""
        for scale in self._scales:
            points = self._probe(points, scale, "left_anti")
        return points

    def cells_inside(self, scale: int) -> DataFrame:
        """Return the grid cells whose center is inside a zone. `scale` must be at least as fine as the index."""
        if scale < self._finest:
            raise ValueError(f"scale {scale} is coarser than the index")
        cells = self._pieces.frame.selectExpr(
            "*", f"bigint({double(scale)} / _scale) AS parts"
        )
        for axis in CELL_KEYS:
            cells = cells.selectExpr(
                "*",
                f"explode(sequence(_{axis} * parts, (_{axis} + 1) * parts - 1)) AS {axis}",
            )
        return (
            cells.selectExpr("*", *center_columns(scale))
            .filter(_IN_TRAPEZOID)
            .select(*CELL_KEYS)
            .distinct()
        )

    @property
    def _scales(self) -> list[float]:
        """The grid scales in use. There is only one unless a zone is far larger than a city."""
        return sorted(self._pieces.stats["scales"]) or [self._finest]

    def _probe(self, points: DataFrame, scale: float, how: str) -> DataFrame:
        join_keys = {"_cell_x": cell_key("x", scale), "_cell_y": cell_key("y", scale)}
        joined = self._pieces.join(
            points, join_keys, how, f"_scale = {double(scale)} AND {_IN_TRAPEZOID}"
        )
        return joined.drop("_scale", *(f"_{field}" for field in FIELDS))


def _decompose_shapes(
    batches: Iterator[pa.RecordBatch], key: str, max_scale: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for shape_index, rings in enumerate(batch["rings"]):
            if not rings.is_valid or len(rings) == 0:
                continue
            vertices = [np.column_stack(ring.values.flatten()) for ring in rings.values]
            a = np.concatenate(vertices)
            b = np.concatenate([np.roll(ring, -1, axis=0) for ring in vertices])
            is_upward = (a[:, 1] < b[:, 1]) | (a[:, 1] == b[:, 1]) & (
                a[:, 0] <= b[:, 0]
            )
            # Scales differ by a factor of 8 to limit the number of grids, and cell indexes must fit in an int.
            downscale_factor = max(
                np.ptp(a, axis=0).max() * max_scale / _MAX_CELLS_ACROSS,
                np.abs(a).max() * max_scale / 2**30,
                1,
            )
            scale = max_scale / 8 ** math.ceil(math.log(downscale_factor, 8))
            cell_x, cell_y, fields = decompose_into_cells(
                np.where(is_upward[:, None], np.hstack([a, b]), np.hstack([b, a])),
                scale,
            )
            yield pa.record_batch(
                {
                    key: batch[key].take(np.full(len(cell_y), shape_index)),
                    "_scale": np.full(len(cell_y), scale),
                    "_cell_x": cell_x.astype(np.int32),
                    "_cell_y": cell_y.astype(np.int32),
                    **{f"_{field}": values for field, values in zip(FIELDS, fields.T)},
                }
            )


def shape_edges(shapes: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Explode the `shape` column into one row (`x1`, `y1`, `x2`, `y2`) per ring edge.

    Endpoints are ordered by y, then x, so adjacent shapes produce identical edges along a shared boundary.
    """
    order_endpoints = (
        "(a, b) -> IF(a.y < b.y OR a.y = b.y AND a.x <= b.x, array(a, b), array(b, a))"
    )
    return (
        shapes.selectExpr(*keys, "explode(flatten(shape)) AS ring")
        .selectExpr(
            *keys,
            f"explode(zip_with(ring, {next_vertices('ring')}, {order_endpoints})) AS ends",
        )
        .selectExpr(
            *keys,
            "ends[0].x AS x1",
            "ends[0].y AS y1",
            "ends[1].x AS x2",
            "ends[1].y AS y2",
        )
    )


def grid_cover(shapes: DataFrame, key: str, scale: int) -> DataFrame:
    """Return the cells that intersect or touch each shape, flagging those entirely in its `interior`.

    Only boundary cells are shuffled. Interior cells come from a scanline fill between the boundary cells
    of each grid row, applying the even-odd rule along the row's southern edge.
    """

    def explode_cell_range(low: str, high: str) -> str:
        return f"explode(sequence(ceil({low}) - 1, floor({high})))"

    def orientation(dx: int, dy: int) -> str:
        """Build a cross product that is positive if the cell corner is west of the edge, negative if east, else 0."""
        return f"(x2 - x1) * (cell_y + {dy} - y1) - (y2 - y1) * (cell_x + {dx} - x1)"

    intersects_cell = f"""greatest({orientation(0, 0)}, {orientation(0, 1)}) >= 0
        AND least({orientation(1, 0)}, {orientation(1, 1)}) <= 0"""
    crosses_south_side = f"y1 <= cell_y AND cell_y < y2 AND {orientation(0, 0)} > 0 AND {orientation(1, 0)} <= 0"
    scan_window = f"OVER (PARTITION BY {key}, cell_y ORDER BY cell_x)"
    last_filled = f"IF(sum(crossings) {scan_window} % 2 = 1, coalesce(lead(cell_x) {scan_window} - 1, cell_x), cell_x)"
    return (
        shape_edges(shapes, [key])
        .selectExpr(
            key,
            *[
                f"{coord} * {double(scale)} AS {coord}"
                for coord in ("x1", "y1", "x2", "y2")
            ],
        )
        .selectExpr("*", f"{explode_cell_range('y1', 'y2')} AS cell_y")
        .selectExpr(
            "*", f"{explode_cell_range('least(x1, x2)', 'greatest(x1, x2)')} AS cell_x"
        )
        .filter(intersects_cell)
        .groupBy(key, *CELL_KEYS)
        .agg(*exprs(f"count_if({crosses_south_side}) AS crossings"))
        .selectExpr("*", f"{last_filled} AS last_filled")
        .selectExpr("*", "explode(sequence(cell_x, last_filled)) AS filled")
        .selectExpr(key, "filled AS cell_x", "cell_y", "filled > cell_x AS interior")
    )
