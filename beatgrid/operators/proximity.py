"""Spatial joins between points and site buffers.

Each site is replicated to the dozen or so grid cells its buffer overlaps, so a point needs only one lookup, in its
own cell. Points are never replicated or deduplicated, and may be streaming DataFrames.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from beatgrid.frames import evaluate_once, exprs
from beatgrid.functions.buffers import in_buffer
from beatgrid.functions.geometry import double, length
from beatgrid.functions.grid import cell_key, explode_cell_keys, scale_for_cell_size
from beatgrid.operators.lookup import Lookup


class BufferIndex:
    """Finds the sites whose buffer strictly contains a point. Sites with null coordinates are ignored."""

    matched = "distance IS NOT NULL"

    def __init__(self, sites: DataFrame, radius: float):
        self._radius = radius
        self._cells = Lookup(explode_to_cells(sites, radius))

    def join(self, points: DataFrame, keep_outside: bool = False) -> DataFrame:
        """Return one row per point and matching site, with the site's non-coordinate columns and the `distance`.

        With `keep_outside`, a point outside all buffers is kept as a single unmatched row.
        """
        pairs = self._probe(points, "left" if keep_outside else "inner")
        return pairs.selectExpr(
            "* EXCEPT (_x, _y)", f"{length('x - _x', 'y - _y')} AS distance"
        )

    def outside(self, points: DataFrame) -> DataFrame:
        """Return the points that are not inside any buffer."""
        return self._probe(points, "left_anti")

    def _probe(self, points: DataFrame, how: str) -> DataFrame:
        return self._cells.join(
            points,
            cell_join_keys(self._radius),
            how,
            in_buffer("x - _x", "y - _y", self._radius),
        )


class BufferUnionIndex:
    """Groups sites by `keys` and finds the groups with at least one buffer containing a point.

    Each cell has one entry per group, so overlapping buffers yield a single match without deduplicating by point ID.
    """

    matched = "sites > 0"

    def __init__(self, sites: DataFrame, keys: Sequence[str], radius: float):
        self._radius = radius
        locations = sites.groupBy(*keys, "x", "y").agg(*exprs("count(1) AS sites"))
        cells = explode_to_cells(locations, radius).groupBy(*keys, "_cell_x", "_cell_y")
        single_location_aggs = [f"min(_{axis}) AS _only_{axis}" for axis in "xy"]
        self._cells = Lookup(
            cells.agg(
                *exprs(
                    "collect_list(struct(_x, _y, sites)) AS _places",
                    *single_location_aggs,
                )
            )
        )

    def join(self, points: DataFrame, keep_outside: bool = False) -> DataFrame:
        """Return one row per point and matching group, with the group's keys and its count of matching `sites`.

        With `keep_outside`, every point appears at least once, and some rows may not satisfy `matched`.
        """
        if keep_outside:
            return self._count_sites(points, "left")
        return self._count_sites(points, "inner").filter(self.matched)

    def _count_sites(self, points: DataFrame, how: str) -> DataFrame:
        # Most entries have a single location, which the join tests in generated code. Only the rest need `aggregate`.
        in_single_buffer = in_buffer("x - _only_x", "y - _only_y", self._radius)
        in_location_buffer = in_buffer("x - place._x", "y - place._y", self._radius)
        sum_matches = f"aggregate(_places, 0L, (total, place) -> total + IF({in_location_buffer}, place.sites, 0))"
        candidates = self._cells.join(
            points,
            cell_join_keys(self._radius),
            how,
            f"size(_places) > 1 OR {in_single_buffer}",
        )
        site_count = evaluate_once(
            sites=f"IF(size(_places) = 1, _places[0].sites, {sum_matches})"
        )
        return candidates.selectExpr("* EXCEPT (_places, _only_x, _only_y)", site_count)


class CoverageIndex(BufferUnionIndex):
    """Checks whether a point is inside any site's buffer."""

    def __init__(self, sites: DataFrame, radius: float):
        super().__init__(sites, [], radius)

    def flag(self, points: DataFrame, flag_col: str) -> DataFrame:
        """Return one row per point, with a boolean `flag_col` indicating whether it is inside any buffer."""
        return self._count_sites(points, "left").selectExpr(
            "* EXCEPT (sites)", f"coalesce(sites, 0) > 0 AS {flag_col}"
        )


def explode_to_cells(sites: DataFrame, radius: float) -> DataFrame:
    """Explode sites into one row per cell (`_cell_x`, `_cell_y`) within `radius`, renaming coordinates to `_x`, `_y`."""
    cells = sites.filter("x IS NOT NULL AND y IS NOT NULL").withColumnsRenamed(
        {"x": "_x", "y": "_y"}
    )
    for axis in "xy":
        low = f"_{axis} - {double(radius)}"
        high = f"_{axis} + {double(radius)}"
        cells = cells.selectExpr(
            "*",
            f"{explode_cell_keys(low, high, scale_for_cell_size(radius))} AS _cell_{axis}",
        )
    return cells


def cell_join_keys(radius: float) -> dict[str, str]:
    """Return the keys for joining points (`x`, `y`) to the output of `explode_to_cells`."""
    return {
        f"_cell_{axis}": cell_key(axis, scale_for_cell_size(radius)) for axis in "xy"
    }
