"""Detect space-time clusters with more crime than the local baseline and citywide trend predict.

Implements the space-time permutation scan statistic of Kulldorff et al. (2005) over square windows of grid
cells and consecutive weeks. Expected counts assume each square has a constant share of the city's reports.
Instead of Monte Carlo simulation, significance uses the Chernoff bound with a Bonferroni correction for the
number of squares and periods tested, which is conservative and needs only one pass.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from beatgrid.frames import exprs
from beatgrid.functions.calendar import (
    NUM_DAYS,
    START_DATE,
    date_from_day_number,
    day_number,
)
from beatgrid.functions.geometry import double
from beatgrid.functions.grid import CELL_KEYS, cell_columns
from beatgrid.sources.scratch import checkpoint
from beatgrid.warehouse.city import City, RawCity

# Scan windows are built from cells about 400 metres wide.
SCAN_SCALE = 256

# Weeks start on Monday, and week 0 contains START_DATE.
_DAYS_BEFORE_FIRST = START_DATE.weekday()
_WEEKS = (NUM_DAYS + _DAYS_BEFORE_FIRST + 6) // 7


def space_time_clusters(
    spark: SparkSession,
    source: City | str,
    significance: float = 0.01,
    max_side: int = 2,
    max_weeks: int = 8,
) -> DataFrame:
    """Return significant clusters of reports by descending score, keeping only the top-scoring one where they overlap.

    Each row has the square's center and side length in degrees, the date range, observed and expected counts,
    the log-likelihood ratio as `score`, and an upper bound on the p-value adjusted for multiple testing.
    Results are filtered by significance only; use `relative_risk` to filter by effect size. Squares are up to
    `max_side` cells wide, and periods last 1, 2, 4, ... up to `max_weeks` weeks. A larger outbreak is reported
    as its highest-scoring parts.
    """
    sides = range(1, max_side + 1)
    durations = sorted(
        {max_weeks, *(2**power for power in range(max_weeks.bit_length()))}
    )
    city = RawCity.of(spark, source)
    zones = city.zones()
    week_expr = f"int(({day_number('fecha')} + {_DAYS_BEFORE_FIRST}) DIV 7) AS week"
    counts = checkpoint(
        zones.inside(city.reports())
        .groupBy(*exprs(*cell_columns(SCAN_SCALE), week_expr))
        .count()
    )
    num_tests = (
        max(counts.select(*CELL_KEYS).distinct().count(), 1)
        * sum(side**2 for side in sides)
        * _WEEKS
        * len(durations)
    )
    significant = _score_candidates(counts, sides, durations).filter(
        f"score > {double(math.log(num_tests / significance))}"
    )
    clusters = _suppress_overlaps(significant).selectExpr(
        *[f"(cell_{axis} + side / 2) / {SCAN_SCALE} AS {axis}" for axis in "xy"],
        f"side / {SCAN_SCALE} AS side",
        f"{date_from_day_number(f'greatest(0, 7 * first_week - {_DAYS_BEFORE_FIRST})')} AS first_date",
        f"{date_from_day_number(f'least({NUM_DAYS - 1}, 7 * week + 6 - {_DAYS_BEFORE_FIRST})')} AS last_date",
        "observed",
        "expected",
        "observed / expected AS relative_risk",
        "score",
        f"{num_tests}L * exp(-score) AS p_value",
    )
    by_cluster = zones.join(clusters, keep_outside=True).groupBy(*clusters.columns)
    return by_cluster.agg(*exprs("min(neighborhood) AS neighborhood")).orderBy(
        F.desc("score")
    )


def _score_candidates(
    counts: DataFrame, sides: Sequence[int], durations: Sequence[int]
) -> DataFrame:
    """Compute the log-likelihood ratio of each scan window with more reports than expected.

    A window is a square, keyed by its south-west cell, and a period ending in a week in which it has reports.
    """
    weekly_counts = dict(counts.groupBy("week").sum("count").collect())
    prefix_sums = [
        0,
        *itertools.accumulate(weekly_counts.get(week, 0) for week in range(_WEEKS)),
    ]
    total = double(max(prefix_sums[-1], 1))
    prefix_sums_expr = f"array({', '.join(map(double, prefix_sums))})"

    offsets = [
        (side, dx, dy) for side in sides for dx in range(side) for dy in range(side)
    ]
    offset_structs = ", ".join(
        f"named_struct('side', {side}, 'dx', {dx}, 'dy', {dy})"
        for side, dx, dy in offsets
    )
    square_window = "PARTITION BY side, cell_x, cell_y"
    periods = ", ".join(
        f"""named_struct('first_week', greatest(0, week - {weeks - 1}), 'observed',
            sum(count) OVER ({square_window} ORDER BY week RANGE {weeks - 1} PRECEDING))"""
        for weeks in durations
    )
    outside_term = (
        f"({total} - observed) * log1p((expected - observed) / ({total} - expected))"
    )
    return (
        counts.selectExpr("*", f"inline(array({offset_structs}))")
        .groupBy(
            "side", *exprs("cell_x - dx AS cell_x", "cell_y - dy AS cell_y"), "week"
        )
        .agg(*exprs("sum(count) AS count"))
        .selectExpr(
            "side",
            *CELL_KEYS,
            "week",
            f"sum(count) OVER ({square_window}) AS usual",
            f"array({periods}) AS periods",
        )
        .selectExpr("* EXCEPT (periods)", "inline(periods)")
        .selectExpr(
            "*",
            f"usual * ({prefix_sums_expr}[week + 1] - {prefix_sums_expr}[first_week]) / {total} AS expected",
        )
        .filter("observed > expected")
        .selectExpr(
            "* EXCEPT (usual)",
            f"observed * ln(observed / expected) + {outside_term} AS score",
        )
    )


def _suppress_overlaps(candidates: DataFrame) -> DataFrame:
    """Apply non-maximum suppression: keep candidates that rank first in every cell and week they cover."""
    exploded = (
        candidates.selectExpr(
            "*", "explode(sequence(cell_x, cell_x + side - 1)) AS at_x"
        )
        .selectExpr("*", "explode(sequence(cell_y, cell_y + side - 1)) AS at_y")
        .selectExpr("*", "explode(sequence(first_week, week)) AS at_week")
    )
    rank_window = "PARTITION BY at_x, at_y, at_week ORDER BY score DESC, side, week, first_week DESC, cell_x, cell_y"
    by_candidate = exploded.selectExpr(
        "*", f"row_number() OVER ({rank_window}) AS place"
    ).groupBy(*candidates.columns)
    return (
        by_candidate.agg(*exprs("max(place) AS place"))
        .filter("place = 1")
        .drop("place")
    )
