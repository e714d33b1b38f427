"""Exact nearest-neighbor join from points to sites, without a search radius or a cross join.

The plane is partitioned into grid cells, the outermost of which are unbounded. Each cell stores the few candidate
sites that may be nearest to a point inside it. Candidates are found by recursively subdividing cells and pruning
dominated sites, those farther than another site throughout the cell: the filtering algorithm of Kanungo et al. (2002).
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from beatgrid.frames import evaluate_once, exprs, repartition_per_core
from beatgrid.functions.geometry import double, squared_length
from beatgrid.functions.grid import scale_for_cell_size
from beatgrid.operators.lookup import Lookup
from beatgrid.sources.scratch import checkpoint_and_measure

_MIN_CELLS_PER_SITE = 16
_MAX_CELLS_ACROSS = 2**30

# Approximate number of sites a task prunes at a time, and the maximum pivots each is tested against in the last step.
_SITES_PER_SHARD = 2000
_FINAL_PRUNING_PIVOTS = 64

# Cells with more candidates than this (e.g. cities in a sparse region) are subdivided, up to `_REFINEMENTS` times.
_CROWDED_SITES = 64
_REFINEMENTS = 4

# The search is unrolled for codegen for candidate lists up to this size; longer lists use a higher-order function.
_UNROLLED_SITES = 16

_CELL = ["_across", "_cell_x", "_cell_y"]
_MAX_LIST_SIZE_EXPR = "coalesce(max(size(_sites)), 1)"


class NearestIndex:
    """Spatial index for nearest-site lookups. Ties are broken by the sites' other columns, in ascending order.

    Sites with null coordinates are ignored. The `sites` attribute holds the remaining sites, checkpointed.
    """

    matched = "distance IS NOT NULL"

    def __init__(self, sites: DataFrame):
        self._columns = [name for name in sites.columns if name not in ("x", "y")]
        quartiles = {
            axis: f"coalesce(percentile_approx({axis}, array(0.25, 0.75)), array(0, 0))"
            for axis in "xy"
        }
        self.sites, stats = checkpoint_and_measure(
            sites.filter("x IS NOT NULL AND y IS NOT NULL"), **quartiles
        )
        self._grid = _Grid.around(stats["x"], stats["y"])
        self._across = 2 ** math.ceil(
            math.log(_MIN_CELLS_PER_SITE * max(stats["rows"], 1), 4)
        )

        site_struct = f"struct({', '.join([*self._columns, 'x', 'y'])})"
        root_cell = self.sites.selectExpr(
            "1 AS _across",
            "0 AS _cell_x",
            "0 AS _cell_y",
            f"array({site_struct}) AS _sites",
        )
        self._cells = Lookup(
            self._divide(root_cell, stats["rows"]), longest=_MAX_LIST_SIZE_EXPR
        )
        self._refinements: list[Lookup] = []
        while (
            self._cells.stats["longest"] > _CROWDED_SITES
            and len(self._refinements) < _REFINEMENTS
        ):
            self._refine()

    def join(self, points: DataFrame, keep_outside: bool = False) -> DataFrame:
        """Join each point to its nearest site, adding the site's non-coordinate columns and the `distance`.

        If there are no sites, the result is empty unless `keep_outside` is set, which keeps the points as unmatched rows.
        """
        candidates = self._with_lists(points, "left" if keep_outside else "inner")
        if self._cells.stats["longest"] <= _UNROLLED_SITES:
            indices = range(4 * math.ceil(self._cells.stats["longest"] / 4))
            candidates = candidates.selectExpr(
                "*",
                *[
                    f"{a} - get(_sites, {i}).{a} AS _d{a}_{i}"
                    for i in indices
                    for a in "xy"
                ],
            )
            squared_distances = f"array({', '.join(squared_length(f'_dx_{i}', f'_dy_{i}') for i in indices)})"
        else:
            squared_distances = f"transform(_sites, site -> {squared_length('x - site.x', 'y - site.y')})"
        return (
            candidates.selectExpr("*", f"{squared_distances} AS _squares")
            .selectExpr("*", "array_min(_squares) AS _least")
            .selectExpr(
                "*",
                evaluate_once(
                    _site="_sites[int(array_position(_squares, _least)) - 1]"
                ),
            )
            .selectExpr(
                *points.columns,
                *[f"_site.{name}" for name in self._columns],
                "sqrt(_least) AS distance",
            )
        )

    def _with_lists(self, points: DataFrame, how: str = "inner") -> DataFrame:
        """Add the candidate `_sites` from the highest-resolution cell containing each point."""
        if not self._refinements:
            return self._cells.join(
                points, self._grid.cell_of_point(str(self._across)), how
            )
        points = points.selectExpr("*", f"{self._across} AS _grid")
        join_keys = {"_across": "_grid", **self._grid.cell_of_point("_grid")}
        for refinement in self._refinements:
            points = refinement.join(points, join_keys, "left")
            points = points.selectExpr(
                "* EXCEPT (_grid, _finer)", "coalesce(_finer, _grid) AS _grid"
            )
        return self._cells.join(points, join_keys, how)

    def _divide(self, cells: DataFrame, sites: int) -> DataFrame:
        """Build the base grid's candidate lists. Any site may dominate another, so large inputs are pre-pruned in shards."""
        resolution = 1
        while resolution < self._across:
            num_shards = sites // (resolution**2 * _SITES_PER_SHARD) + 1
            resolution = self._across if num_shards == 1 else 8 * resolution
            cells = self._halved(
                cells.selectExpr(*_CELL, "explode(_sites) AS site")
                .groupBy(*_CELL, *exprs(f"pmod(hash(site), {num_shards}) AS shard"))
                .agg(
                    *exprs(
                        "sort_array(collect_list(site)) AS _sites",
                        f"{resolution} AS _finer",
                    )
                )
                .drop("shard")
            )
        return cells

    def _refine(self) -> None:
        """Subdivide each dense cell into a few cells per site, and record the new resolution for point lookups."""
        split_factor = "least(pow(2, ceil(log(4, 4 * size(_sites)))), 64)"
        cells = self._cells.frame
        dense_cells = cells.filter(f"size(_sites) > {_CROWDED_SITES}").selectExpr(
            "*", f"int(least(_across * {split_factor}, {_MAX_CELLS_ACROSS})) AS _finer"
        )
        sparse_cells = cells.filter(f"size(_sites) <= {_CROWDED_SITES}")
        self._refinements.append(Lookup(dense_cells.drop("_sites")))
        self._cells = Lookup(
            sparse_cells.union(self._halved(repartition_per_core(dense_cells, *_CELL))),
            longest=_MAX_LIST_SIZE_EXPR,
        )

    def _halved(self, cells: DataFrame) -> DataFrame:
        return cells.mapInArrow(
            partial(_subdivide_cells, grid=self._grid), cells.drop("_finer").schema
        )


@dataclass(frozen=True)
class _Grid:
    """A multi-resolution grid over the whole plane. Cells are smallest near `center` and widen beyond one `unit`."""

    center: tuple[float, float]
    unit: float

    @staticmethod
    def around(x_quartiles: list[float], y_quartiles: list[float]) -> _Grid:
        """Fit a grid to the quartiles, rounding so that slightly shifted sites reuse the same grid and generated code."""
        (west, east), (south, north) = x_quartiles, y_quartiles
        spread = max(east - west, north - south, 1e-4 * max(1, abs(west), abs(south)))
        unit = 1 / scale_for_cell_size(spread)
        return _Grid(
            (
                round((west + east) / unit) * unit / 2,
                round((south + north) / unit) * unit / 2,
            ),
            unit,
        )

    def cell_of_point(self, resolution: str) -> dict[str, str]:
        """Return the join keys of the cell containing (`x`, `y`), given `resolution` cells per axis."""
        keys = {}
        for axis, center in zip("xy", self.center):
            offset = f"({axis} - {double(center)})"
            normalized = f"{offset} / (abs{offset} + {double(self.unit)})"
            keys[f"_cell_{axis}"] = (
                f"int(least(({normalized} + 1) * ({resolution} / 2), {resolution} - 1))"
            )
        return keys

    def point(self, cells: np.ndarray, resolution: int, fraction: float) -> np.ndarray:
        """Return the coordinates at a fractional offset into each cell. They are infinite at the grid boundary."""
        normalized = np.clip(2 * (cells + fraction) / resolution - 1, -1, 1)
        with np.errstate(divide="ignore"):
            return self.center + self.unit * normalized / (1 - np.abs(normalized))


def _subdivide_cells(
    batches: Iterator[pa.RecordBatch], grid: _Grid
) -> Iterator[pa.RecordBatch]:
    """Subdivide each cell to its target resolution and prune the child cells' candidates, preserving site order."""
    quadrants = np.array([(0, 0), (1, 0), (0, 1), (1, 1)], np.int32)
    for start, cell_x, cell_y, candidates, end in (
        row for batch in batches for row in zip(*batch.columns)
    ):
        sites = candidates.values
        resolution = start.as_py()
        target_resolution = end.as_py()
        coords = np.column_stack([sites.field("x"), sites.field("y")])
        site_idx = np.unique(coords, axis=0, return_index=True)[1]
        cells = np.full((len(site_idx), 2), (cell_x.as_py(), cell_y.as_py()), np.int32)
        while resolution < target_resolution:
            site_idx = np.repeat(site_idx, 4)
            cells = (2 * cells[:, None] + quadrants).reshape(-1, 2)
            resolution = 2 * resolution
            keep_idx = _find_non_dominated_sites(
                coords[site_idx],
                cells,
                grid,
                resolution,
                _FINAL_PRUNING_PIVOTS if resolution == target_resolution else 1,
            )
            site_idx = site_idx[keep_idx]
            cells = cells[keep_idx]
        order, starts = _argsort_by_cell(cells, site_idx)
        offsets = np.append(starts, len(site_idx)).astype(np.int32)
        site_lists = pa.ListArray.from_arrays(
            offsets, sites.take(site_idx[order]), candidates.type
        )
        keys = [np.full(len(site_lists), resolution, np.int32), *cells[order[starts]].T]
        yield pa.record_batch([*keys, site_lists], names=[*_CELL, "_sites"])


def _find_non_dominated_sites(
    coords: np.ndarray, cells: np.ndarray, grid: _Grid, resolution: int, num_pivots: int
) -> np.ndarray:
    """Return the indices of sites not dominated by any of the `num_pivots` sites closest to their cell's center.

    A pivot dominates a site if it is closer even at the cell corner most favorable to that site.
    """
    order, starts = _argsort_by_cell(
        cells, ((coords - grid.point(cells, resolution, 0.5)) ** 2).sum(axis=1)
    )
    sizes = np.diff(starts, append=len(order))
    group_start = np.repeat(starts, sizes)
    group_size = np.repeat(sizes, sizes)
    coords = coords[order]
    # Pad the cell bounds slightly to cover points assigned to the cell by rounding error.
    low = grid.point(cells[order], resolution, -0.001)
    high = grid.point(cells[order], resolution, 1.001)
    dominated = np.zeros(len(order), bool)
    for rank in range(min(num_pivots, sizes.max())):
        active = np.flatnonzero((group_size > rank) & ~dominated)
        candidate = coords[active]
        pivot = coords[group_start[active] + rank]
        best_corner = np.select(
            [pivot > candidate, pivot < candidate],
            [low[active], high[active]],
            candidate,
        )
        dominated[active] = (
            (pivot - candidate) * (best_corner - (pivot + candidate) / 2)
        ).sum(axis=1) > 0
    return order[~dominated]


def _argsort_by_cell(
    cells: np.ndarray, values: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices that sort by cell and then by value, and each cell's start offset in that order."""
    order = np.lexsort((values, *cells.T))
    return order, np.flatnonzero(np.diff(cells[order], axis=0, prepend=-1).any(axis=1))
