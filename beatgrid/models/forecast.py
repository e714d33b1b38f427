"""Monthly forecasts per neighborhood.

A single neighborhood's monthly counts are too noisy to estimate seasonality or level. Both are therefore estimated
citywide, and the city forecast is allocated top-down using the trend in each neighborhood's share.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from beatgrid.frames import exprs
from beatgrid.functions.calendar import START_DATE, END_DATE
from beatgrid.functions.geometry import double
from beatgrid.sources.scratch import checkpoint
from beatgrid.warehouse.city import City, RawCity

_MONTHS = 12

# Candidate decay factors for the citywide level: each year's weight relative to the next. A slower decay is chosen
# only if it beats a faster one in the backtest by more than the margin.
_YEARLY_DECAYS = (0.0, 0.25, 0.5, 0.75, 1.0)
_BACKTEST_MARGIN = 1.25

# Prior scale for the yearly drift in a neighborhood's share. Trends that noise could explain are shrunk.
_TYPICAL_DRIFT = 0.08

# When estimating shares, monthly counts are capped at this many standard deviations above the expected count.
_SPIKE_LIMIT = 3


def forecast_neighborhood_months(
    spark: SparkSession, source: City | str, year: int = END_DATE.year
) -> DataFrame:
    """Forecast each neighborhood's monthly report counts for `year` from earlier years.

    `actual` and `previous` (the count for the same month a year earlier) are included to evaluate the forecast.
    """
    city = RawCity.of(spark, source)
    located_reports = city.zones().join(city.reports())
    counts = checkpoint(
        located_reports.groupBy(
            "neighborhood", "year", *exprs("month(fecha) AS month")
        ).count()
    )
    history = counts.filter(f"year < {year}")
    totals = np.zeros((max(year - START_DATE.year, 1), _MONTHS))
    for past_year, month, total in (
        history.groupBy("year", "month").sum("count").collect()
    ):
        totals[past_year - START_DATE.year, month - 1] = total

    observed = counts.groupBy("neighborhood", "month").agg(
        *exprs(
            f"sum(IF(year = {year}, count, 0)) AS actual",
            f"sum(IF(year = {year - 1}, count, 0)) AS previous",
        )
    )
    return (
        city.neighborhoods()
        .select("neighborhood")
        .join(_fit_share_trends(history, totals), "neighborhood", "left")
        .selectExpr("*", f"explode(sequence(1, {_MONTHS})) AS month")
        .join(observed, ["neighborhood", "month"], "left")
        .selectExpr(
            "neighborhood",
            "month",
            "coalesce(actual, 0) AS actual",
            "coalesce(previous, 0) AS previous",
            f"greatest(share + drift * (month - 1), 0) * {_array_literal(_forecast_city_totals(totals))}[month - 1] AS forecast",
        )
    )


def _forecast_city_totals(totals: np.ndarray) -> np.ndarray:
    """Forecast next year's monthly totals. Medians make both seasonality and level robust to a few outlier months."""
    has_reports = totals.any(axis=1)
    if not has_reports.any():
        return np.zeros(_MONTHS)
    totals = totals[has_reports]
    seasonality = np.median(totals / totals.mean(axis=1, keepdims=True), axis=0)
    if not seasonality.any():
        return totals.mean(axis=0)
    levels = np.median(
        totals[:, seasonality > 0] / seasonality[seasonality > 0], axis=1
    )
    return _exponential_average(levels, _select_decay_by_backtest(levels)) * seasonality


def _exponential_average(levels: np.ndarray, decay: float) -> float:
    return np.average(levels, weights=decay ** np.arange(len(levels))[::-1])


def _select_decay_by_backtest(levels: np.ndarray) -> float:
    """Return the smallest decay factor whose one-year-ahead backtest error is within the margin of the best."""
    years = range(1, len(levels))
    errors = [
        sum(
            abs(_exponential_average(levels[:year], decay) - levels[year])
            for year in years
        )
        for decay in _YEARLY_DECAYS
    ]
    return next(
        decay
        for decay, error in zip(_YEARLY_DECAYS, errors)
        if error <= _BACKTEST_MARGIN * min(errors)
    )


def _fit_share_trends(history: DataFrame, totals: np.ndarray) -> DataFrame:
    """Estimate each neighborhood's `share` of city reports in the first forecast month, and its monthly `drift`.

    Both come from a linear regression on past shares, weighted by citywide report counts. Missing months need
    no zero-filling, because a count of 0 would contribute nothing to the sums.
    """
    city_totals = totals.ravel()
    months = np.arange(totals.size)
    # Cap the weights so that a citywide outlier month counts no more than an ordinary busy month.
    weights = (
        np.minimum(city_totals, 2 * np.median(city_totals[city_totals > 0]))
        if city_totals.any()
        else np.ones(totals.size)
    )
    mean_month = np.average(months, weights=weights)
    sum_of_squares = weights @ (months - mean_month) ** 2

    month_index = f"(year - {START_DATE.year}) * {_MONTHS} + month - 1"
    expected = f"city * sum(weight * count / city) OVER (PARTITION BY neighborhood) / {double(weights.sum())}"
    capped_count = f"least(count, expected + {_SPIKE_LIMIT} * sqrt(expected + pow(expected / 8, 2)) + 1)"
    ridge_penalty = f"{double((_MONTHS / _TYPICAL_DRIFT) ** 2)} / mean"
    return (
        history.selectExpr("neighborhood", "count", f"{month_index} AS t")
        .selectExpr(
            "*",
            f"{_array_literal(city_totals)}[t] AS city",
            f"{_array_literal(weights)}[t] AS weight",
        )
        .selectExpr("*", f"{expected} AS expected")
        .selectExpr(
            "neighborhood",
            f"t - {double(mean_month)} AS t",
            f"weight * {capped_count} / city AS part",
        )
        .groupBy("neighborhood")
        .agg(
            *exprs(
                f"sum(part) / {double(weights.sum())} AS mean",
                "sum(part * t) AS moment",
            )
        )
        .selectExpr(
            "*", f"moment / ({double(sum_of_squares)} + {ridge_penalty}) AS drift"
        )
        .selectExpr(
            "neighborhood",
            f"mean + drift * {double(totals.size - mean_month)} AS share",
            "drift",
        )
    )


def _array_literal(values: np.ndarray) -> str:
    return f"array({', '.join(map(double, values))})"
