"""Window operations on aggregated series: cumulative shares, period changes, outliers and interval merging.

These operators take pre-aggregated counts, not raw events. Each window spans the hours of a day, calendar days
or the members of a dimension, so its size does not grow with event volume.
"""

from __future__ import annotations

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import DataFrame

from beatgrid.frames import exprs


def top_by_cumulative_share(
    df: DataFrame,
    group_col: str,
    value_col: str,
    tiebreakers: Sequence[str],
    output_col: str,
    threshold: float = 0.5,
) -> DataFrame:
    """Return each group's top rows by value, up to and including the one whose cumulative share reaches `threshold`.

    Rows with equal values are ordered by `tiebreakers`, nulls last. The cumulative share is added as `output_col`.
    """
    order_by = ", ".join(
        [f"{value_col} DESC", *(f"{column} NULLS LAST" for column in tiebreakers)]
    )
    ratio = Fraction(str(threshold))
    return (
        df.selectExpr(
            "*",
            f"sum({value_col}) OVER (PARTITION BY {group_col} ORDER BY {order_by} ROWS UNBOUNDED PRECEDING) AS _running",
            f"sum({value_col}) OVER (PARTITION BY {group_col}) AS _total",
        )
        .filter(
            f"(_running - {value_col}) * {ratio.denominator} < _total * {ratio.numerator}"
        )
        .selectExpr("* EXCEPT (_running, _total)", f"_running / _total AS {output_col}")
    )


def add_period_change(
    df: DataFrame, key: str, period_col: str, value_col: str, output_col: str
) -> DataFrame:
    """Add the period-over-period change, or null if the immediately preceding period is missing."""
    window = f"OVER (PARTITION BY {key} ORDER BY {period_col})"
    change = f"IF(lag({period_col}) {window} = {period_col} - 1, {value_col} - lag({value_col}) {window}, NULL)"
    return df.selectExpr("*", f"{change} AS {output_col}")


def add_shortfall_from_mean(
    df: DataFrame, value_col: str, output_col: str
) -> DataFrame:
    """Add the column mean minus each row's value. The series is short, so it is collected into one row to compute it once."""
    series = df.selectExpr(
        "collect_list(struct(*)) AS _rows", f"avg({value_col}) AS _mean"
    )
    return series.selectExpr("_mean", "inline(_rows)").selectExpr(
        *df.columns, f"_mean - {value_col} AS {output_col}"
    )


def filter_above_group_mean(
    df: DataFrame, group_col: str, count_col: str, factor: float
) -> DataFrame:
    """Return the rows whose count exceeds `factor` times their group's mean, using exact integer arithmetic."""
    ratio = Fraction(str(factor))
    window = f"OVER (PARTITION BY {group_col})"
    is_above = f"{count_col} * count(1) {window} * {ratio.denominator} > sum({count_col}) {window} * {ratio.numerator}"
    return df.selectExpr("*", f"{is_above} AS _above").filter("_above").drop("_above")


def detect_spikes(
    df: DataFrame,
    key: str,
    period_col: str,
    count_col: str,
    lookback: int,
    z_threshold: int,
) -> DataFrame:
    """Return the rows whose count is more than `z_threshold` standard deviations above the rolling mean.

    The baseline covers the previous `lookback` periods, with missing periods counted as 0. The comparison uses exact
    integer arithmetic, so a count equal to the threshold is never a spike.
    Adds `baseline_mean` and `baseline_sd` (population standard deviation).
    """
    window = f"OVER (PARTITION BY {key} ORDER BY {period_col} RANGE BETWEEN {lookback} PRECEDING AND 1 PRECEDING)"

    def square(expr: str) -> str:
        return f"CAST({expr} AS decimal(16, 0)) * CAST({expr} AS decimal(16, 0))"

    scaled_deviation = f"({lookback} * {count_col} - _sum)"
    scaled_variance = f"({lookback} * _squares - {square('_sum')})"
    return (
        df.selectExpr(
            "*",
            f"coalesce(sum({count_col}) {window}, 0) AS _sum",
            f"coalesce(sum({square(count_col)}) {window}, 0) AS _squares",
        )
        .filter(
            f"{scaled_deviation} > 0 AND {square(scaled_deviation)} > {z_threshold**2} * {scaled_variance}"
        )
        .selectExpr(
            "* EXCEPT (_sum, _squares)",
            f"_sum / {lookback} AS baseline_mean",
            f"sqrt({scaled_variance}) / {lookback} AS baseline_sd",
        )
    )


def merge_intervals(
    intervals: DataFrame,
    keys: Sequence[str],
    start_col: str,
    end_col: str,
    count_col: str,
    gap: int,
) -> DataFrame:
    """Merge each key's intervals that overlap or are less than `gap` apart, summing their counts."""
    window_spec = f"PARTITION BY {', '.join(keys)} ORDER BY {start_col}, {end_col}"
    prev_max_end = f"max({end_col}) OVER ({window_spec} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    return (
        intervals.selectExpr("*", f"{start_col} - {prev_max_end} >= {gap} AS _starts")
        .selectExpr("*", f"count_if(_starts) OVER ({window_spec}) AS _run")
        .groupBy(*keys, "_run")
        .agg(
            *exprs(
                f"min({start_col}) AS {start_col}",
                f"max({end_col}) AS {end_col}",
                f"sum({count_col}) AS {count_col}",
            )
        )
        .drop("_run")
    )
