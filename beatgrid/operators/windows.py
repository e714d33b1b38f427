"""Z-order partitioning and indexing, so that map window (bounding box) queries can skip most points."""

from __future__ import annotations

from pyspark.sql import DataFrame

from beatgrid.functions.geometry import double
from beatgrid.functions.grid import (
    cell_key,
    clamped_floor,
    explode_cell_keys,
    scale_for_cell_size,
    z_order,
)
from beatgrid.operators.lookup import Lookup
from beatgrid.sources.scratch import checkpoint_and_measure

# The Z-order curve spans 2^23 cells per axis, each about 6 metres wide, centered on the origin.
_CURVE_BITS = 23
_CURVE_SCALE = 2**14

_MIN_PARTITIONS = 16
_BYTES_PER_RANGE = 2**27
_CELLS_ACROSS_WINDOW = 16


def partition_by_z_order(points: DataFrame, input_bytes: int = 0) -> DataFrame:
    """Range-partition points evenly along a Z-order curve, so that each output file covers a small area.

    The partition count scales with `input_bytes`. A hash of the row and its input partition ID breaks ties.
    This salt spreads a heavily skewed point over several partitions even if its rows are duplicates, and is
    deterministic across task retries.
    """
    num_partitions = max(_MIN_PARTITIONS, input_bytes // _BYTES_PER_RANGE)
    cell_indexes = [
        f"{clamped_floor(f'{axis} * {_CURVE_SCALE} + {2 ** (_CURVE_BITS - 1)}', 0, 2**_CURVE_BITS - 1)} AS _{axis}"
        for axis in "xy"
    ]
    return (
        points.selectExpr("*", "hash(*, spark_partition_id()) AS _tie", *cell_indexes)
        .selectExpr(
            "* EXCEPT (_x, _y)", f"{z_order('_x', '_y', _CURVE_BITS)} AS _curve"
        )
        .repartitionByRange(num_partitions, "_curve", "_tie")
        .sortWithinPartitions("_curve")
        .drop("_curve", "_tie")
    )


def in_window(min_x: float, min_y: float, max_x: float, max_y: float) -> str:
    """Build an inclusive bounding box filter that supports Parquet predicate pushdown."""
    return f"x >= {double(min_x)} AND x <= {double(max_x)} AND y >= {double(min_y)} AND y <= {double(max_y)}"


class WindowIndex:
    """Spatial index that matches points to the windows (`min_x`, `min_y`, `max_x`, `max_y`) containing them.

    Bounds are inclusive. Rows with null bounds are dropped; the `windows` attribute holds the remaining rows.
    """

    def __init__(self, windows: DataFrame):
        extent_aggs = {
            f"{agg}_{axis}": f"coalesce({agg}({agg}_{axis}), 0)"
            for agg in ("min", "max")
            for axis in "xy"
        }
        max_side = "max(greatest(max_x - min_x, max_y - min_y))"
        windows, metrics = checkpoint_and_measure(
            windows, widest=max_side, **extent_aggs
        )
        self.windows = cells = windows.filter("min_x IS NOT NULL")
        self._in_any = in_window(*[metrics[bound] for bound in extent_aggs])
        self._scale = scale_for_cell_size(
            (metrics["widest"] or 1) / _CELLS_ACROSS_WINDOW
        )
        for axis in "xy":
            cells = cells.selectExpr(
                "*",
                f"{explode_cell_keys(f'min_{axis}', f'max_{axis}', self._scale)} AS _cell_{axis}",
            )
        self._cells = Lookup(cells)

    def join(self, points: DataFrame) -> DataFrame:
        """Return one row per point and containing window. Table scans are pruned to the windows' overall extent."""
        join_keys = {f"_cell_{axis}": cell_key(axis, self._scale) for axis in "xy"}
        in_bounds = "x >= min_x AND x <= max_x AND y >= min_y AND y <= max_y"
        return self._cells.join(points.filter(self._in_any), join_keys, where=in_bounds)
