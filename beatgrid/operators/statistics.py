"""Spatial statistics: kernel density, the local Gi* score and the global Moran's I."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from beatgrid.frames import exprs
from beatgrid.functions.geometry import double, squared_length
from beatgrid.functions.grid import (
    CELL_KEYS,
    block_offsets,
    cell_center,
    explode_offsets,
)
from beatgrid.operators.lookup import Lookup
from beatgrid.sources.scratch import checkpoint, checkpoint_and_measure


def kernel_density(points: DataFrame, scale: int, bandwidth: float) -> DataFrame:
    """Compute the quartic kernel `density` at each cell center that has `points` within the bandwidth.

    Point contributions are aggregated map-side, so only per-cell totals are shuffled.
    """
    # Offsets are relative to the point's nearest grid corner, which minimizes the number of candidate cells.
    cell_radius = bandwidth * scale
    offsets = [
        (dx, dy)
        for dx, dy in block_offsets(math.ceil(cell_radius) + 1)
        if math.hypot(abs(dx + 0.5) - 0.5, abs(dy + 0.5) - 0.5) < cell_radius
    ]
    squared_distance = squared_length(
        *[f"{axis} - {cell_center(f'cell_{axis}', scale)}" for axis in "xy"]
    )
    weight = f"(1 - squared / {double(bandwidth**2)})"
    density = (
        f"sum({weight} * {weight}) * {double(3 / math.pi / bandwidth**2)} AS density"
    )
    return (
        points.selectExpr(
            "x",
            "y",
            *[
                f"bigint(rint({axis} * {double(scale)})) AS corner_{axis}"
                for axis in "xy"
            ],
        )
        .selectExpr("*", explode_offsets(offsets))
        .selectExpr("x", "y", "corner_x + dx AS cell_x", "corner_y + dy AS cell_y")
        .selectExpr(*CELL_KEYS, f"{squared_distance} AS squared")
        .filter(f"squared < {double(bandwidth**2)}")
        .groupBy(*CELL_KEYS)
        .agg(*exprs("count(1) AS points", density))
    )


def block_sums(cells: DataFrame, value_cols: Sequence[str]) -> DataFrame:
    """Add the cell count (`block_cells`) and the sums of `value_cols` over the 3x3 block around each cell.

    Input cells must be distinct. The sum of the numeric column `v` is named `block_v`. All other columns
    must be numeric too.
    """
    passthrough = [
        f"max(IF(dx = 0 AND dy = 0, {col}, NULL)) AS {col}"
        for col in cells.columns
        if col not in CELL_KEYS
    ]
    return (
        cells.selectExpr("*", explode_offsets(block_offsets(1)))
        .groupBy(*exprs("cell_x + dx AS cell_x", "cell_y + dy AS cell_y"))
        .agg(
            *exprs(
                *passthrough,
                "count(1) AS block_cells",
                *[f"sum({col}) AS block_{col}" for col in value_cols],
                "bool_or(dx = 0 AND dy = 0) AS _listed",
            )
        )
        .filter("_listed")
        .drop("_listed")
    )


def gi_star(cells: DataFrame, count_col: str) -> DataFrame:
    """Add each cell's block sum and Getis-Ord Gi* `score`.

    The score is null if all counts are equal or the block contains every cell.
    """
    decimal_col = f"CAST({count_col} AS decimal(18, 0))"
    cells, metrics = checkpoint_and_measure(
        cells, total=f"sum({count_col})", squares=f"sum({decimal_col} * {decimal_col})"
    )
    n = max(metrics["rows"], 1)
    total = metrics["total"] or 0
    sum_squares = int(metrics["squares"] or 0)
    mean = total / n
    stddev = math.sqrt(n * sum_squares - total**2) / n
    std_error = f"{double(stddev)} * sqrt(block_cells * ({n}L - block_cells) / {max(n - 1, 1)}L)"
    score = f"try_divide(block_{count_col} - {double(mean)} * block_cells, {std_error}) AS score"
    return block_sums(cells, [count_col]).selectExpr("* EXCEPT (block_cells)", score)


def morans_i(
    df: DataFrame,
    key: str,
    period_col: str,
    value_col: str,
    units: DataFrame,
    pairs: DataFrame,
) -> DataFrame:
    """Compute Moran's I (`moran_i`) for each period in `df`, along with the counts of `units` and `pairs`.

    Missing unit values are treated as 0. `pairs` has one row per unit and `neighbor`, both from `units`.
    """
    unit_lookup = Lookup(units.selectExpr(f"{key} AS _unit"))
    pair_lookup = Lookup(pairs.selectExpr(f"{key} AS _unit", "neighbor"))
    df, metrics = checkpoint_and_measure(
        df.select(key, period_col, value_col), periods=f"collect_set({period_col})"
    )
    exploded_periods = F.explode(F.lit(metrics["periods"]).cast("array<int>")).alias(
        period_col
    )
    zeros = unit_lookup.frame.select(
        F.col("_unit").alias(key), exploded_periods, F.lit(0.0).alias(value_col)
    )
    observed = unit_lookup.join(df, {"_unit": key}, "left_semi")
    filled = checkpoint(
        zeros.union(observed)
        .groupBy(key, period_col)
        .agg(*exprs(f"sum({value_col}) AS value"))
    )

    neighbors = filled.selectExpr(f"{key} AS neighbor", period_col, "value AS other")
    pair_values = pair_lookup.join(filled, {"_unit": key}).join(
        neighbors, ["neighbor", period_col]
    )
    moments = filled.groupBy(period_col).agg(
        *exprs(
            "avg(value) AS mean",
            "IF(min(value) < max(value), var_pop(value), NULL) AS variance",
        )
    )
    return (
        moments.join(pair_values, period_col, "left")
        .groupBy(period_col, "variance")
        .agg(*exprs("avg((value - mean) * (other - mean)) AS covariance"))
        .selectExpr(
            period_col,
            f"{unit_lookup.stats['rows']}L AS units",
            f"{pair_lookup.stats['rows']}L AS pairs",
            "try_divide(covariance, variance) AS moran_i",
        )
    )
