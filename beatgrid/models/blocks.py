"""Models of report counts per city block."""

from __future__ import annotations

import itertools
import math
from fractions import Fraction

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from beatgrid.frames import exprs, create_small_dataframe
from beatgrid.functions.calendar import START_DATE, END_DATE
from beatgrid.functions.geometry import double
from beatgrid.functions.grid import CELL_KEYS, center_columns
from beatgrid.operators.keys import add_row_numbers
from beatgrid.operators.proximity import CoverageIndex
from beatgrid.operators.statistics import block_sums
from beatgrid.plans.hotspots import BLOCK_SCALE, city_blocks
from beatgrid.sources.scratch import checkpoint_and_measure
from beatgrid.warehouse.city import City, RawCity
from beatgrid.warehouse.places import POLICE_RADIUS, SCHOOL_RADIUS, SUBWAY_RADIUS

SITE_TYPES = ("subway", "police", "school")

# The prior and a block's own history get equal weight when the prior predicts this many reports.
_PRIOR_REPORTS = 3

# Weight of the similar-block mean in the prior, as an equivalent number of neighbors.
_SIMILAR_BLOCKS = 2


def proximity_risk_model(spark: SparkSession, source: City | str) -> DataFrame:
    """Estimate report rate ratios for blocks near a subway station, a police station or a school.

    The rate ratios come from one Poisson regression, and are null if it has no unique finite fit. The model
    is fitted on block totals for each of the eight combinations of nearby site types.
    """
    city = RawCity.of(spark, source)
    blocks = _with_nearby_sites(city, city_blocks(city, reports="count(1)"))
    totals = (
        blocks.groupBy(*SITE_TYPES).agg(*exprs("count(1)", "sum(reports)")).collect()
    )
    table = np.array([[1, *row] for row in totals], dtype=float).reshape(
        -1, len(SITE_TYPES) + 3
    )
    design = table[:, :-2]
    cells = table[:, -2]
    reports = table[:, -1]
    coefficients = _fit_poisson(design, cells, reports)
    rows = [
        (
            term,
            int(cells @ design[:, i]),
            None if coefficients is None else math.exp(coefficients[i]),
        )
        for i, term in enumerate(["intercept", *SITE_TYPES])
    ]
    return create_small_dataframe(
        spark, rows, "term string, cells bigint, rate_ratio double"
    )


def predict_hot_cells(
    spark: SparkSession,
    source: City | str,
    year: int = END_DATE.year,
    flagged_share: float = 0.05,
) -> DataFrame:
    """Predict each block's `risk` (expected reports in `year`) from earlier years and mark the highest as `flagged`.

    A block's history, with an outlier peak year capped, is shrunk towards a prior built from its neighbors and from
    blocks near the same site types. The higher the prior, the more weight the block's own history gets.
    """
    city = RawCity.of(spark, source)
    yearly_counts = {
        f"in_{past_year}": f"count_if(year = {past_year})"
        for past_year in range(min(START_DATE.year, year - 2), year)
    }
    blocks = _with_nearby_sites(
        city, city_blocks(city, actual=f"count_if(year = {year})", **yearly_counts)
    )
    past_total = f"({' + '.join(yearly_counts)})"
    peak = f"greatest({', '.join(yearly_counts)})"
    baseline = f"({past_total} - {peak}) / {len(yearly_counts) - 1}"
    site_masks = range(2 ** len(SITE_TYPES))
    blocks, metrics = checkpoint_and_measure(
        blocks.selectExpr(
            *CELL_KEYS,
            f"{past_total} AS past_reports",
            "actual",
            f"{past_total} - {peak} + least({peak}, ceil(2 * {baseline} + 3 * sqrt({baseline} + 1))) AS history",
            f"{' + '.join(f'{2**i} * int({site})' for i, site in enumerate(SITE_TYPES))} AS kind",
        ),
        **{
            f"kind_{mask}": f"coalesce(avg(IF(kind = {mask}, history, NULL)), 0)"
            for mask in site_masks
        },
    )
    similar_mean = f"array({', '.join(double(metrics[f'kind_{mask}']) for mask in site_masks)})[kind]"
    prior = f"(block_history - history + {_SIMILAR_BLOCKS} * {similar_mean}) / (block_cells - 1 + {_SIMILAR_BLOCKS})"
    risk = f"(history + {_PRIOR_REPORTS}) * prior / (prior + {_PRIOR_REPORTS}) / {len(yearly_counts)} AS risk"
    scored = block_sums(blocks, ["history"]).selectExpr("*", f"{prior} AS prior")
    ranked = add_row_numbers(
        scored.selectExpr(*CELL_KEYS, "past_reports", "actual", risk),
        [F.desc("risk"), *CELL_KEYS],
        "place",
    )
    num_flagged = math.ceil(Fraction(str(flagged_share)) * metrics["rows"])
    return ranked.selectExpr("* EXCEPT (place)", f"place <= {num_flagged} AS flagged")


def _with_nearby_sites(city: City, blocks: DataFrame) -> DataFrame:
    """Add a flag per site type indicating whether the block's center lies within the buffer of such a site."""
    indexes = {
        "police": CoverageIndex(city.police_stations(), POLICE_RADIUS),
        "school": CoverageIndex(city.schools(), SCHOOL_RADIUS),
        "subway": CoverageIndex(city.subway_stations(), SUBWAY_RADIUS),
    }
    blocks = blocks.selectExpr("*", *center_columns(BLOCK_SCALE))
    for site, index in indexes.items():
        blocks = index.flag(blocks, site)
    return blocks


def _fit_poisson(
    design: np.ndarray, exposure: np.ndarray, counts: np.ndarray
) -> np.ndarray | None:
    """Return maximum-likelihood coefficients for a small binary design matrix, or None without a unique finite fit."""
    num_terms = design.shape[1]
    if len(design) < num_terms or np.linalg.matrix_rank(design) < num_terms:
        return None
    # Check for separation: there is no finite fit if a direction lowers zero-count rows and leaves the rest unchanged.
    # With four binary terms, it is enough to search directions with small integer components.
    projections = (
        design @ np.array(list(itertools.product(range(-2, 3), repeat=num_terms))).T
    )
    if (
        (projections[counts > 0] == 0).all(axis=0)
        & (projections <= 0).all(axis=0)
        & projections.any(axis=0)
    ).any():
        return None
    coefficients = np.zeros(num_terms)
    coefficients[0] = math.log(counts.sum() / exposure.sum())
    for _ in range(500):
        expected = exposure * np.exp(design @ coefficients)
        step = np.linalg.solve(
            design.T @ (design * expected[:, None]), design.T @ (counts - expected)
        )
        coefficients += step / max(1, np.abs(design @ step).max())
        if np.abs(step).max() < 1e-12:
            break
    return coefficients
