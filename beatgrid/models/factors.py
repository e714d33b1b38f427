"""A classifier that multiplies each class prior by one learned factor per feature group.

Factors are fitted sequentially, each as the ratio of observed to expected counts given the earlier factors, and
shrunk towards 1 where data is sparse. Fitting needs only counts, and prediction needs only lookups.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from beatgrid.frames import exprs
from beatgrid.operators.lookup import Lookup
from beatgrid.sources.scratch import checkpoint_and_measure


class FactorModel:
    """A classifier fitted on `examples`: feature columns, a `label` from 0 to `classes` - 1, and a row `count`.

    Each entry in `factors` pairs feature columns with a prior weight: the row count at which the observed data
    and the earlier factors' prediction get equal weight. Null is treated as a regular feature value.
    """

    def __init__(
        self,
        examples: DataFrame,
        classes: int,
        factors: Sequence[tuple[Sequence[str], int]],
    ):
        self._classes = range(classes)
        features = dict.fromkeys(name for columns, _ in factors for name in columns)
        class_counts = [
            f"sum(IF(label = {k}, count, 0)) AS seen_{k}" for k in self._classes
        ]
        counts, totals = checkpoint_and_measure(
            examples.groupBy(*features).agg(
                *exprs("sum(count) AS seen", *class_counts)
            ),
            **{f"seen_{k}": f"coalesce(sum(seen_{k}), 0)" for k in self._classes},
        )
        self._totals = [totals[f"seen_{k}"] for k in self._classes]
        self._factors: list[tuple[str, Lookup]] = []
        for columns, prior_weight in factors:
            key = f"struct({', '.join(columns)})"
            ratios = [
                f"coalesce(try_divide(sum(seen_{k}), sum(seen * probabilities[{k}])), 1)"
                for k in self._classes
            ]
            smoothed = ", ".join(
                f"(sum(seen) * {ratio} + {prior_weight}) / (sum(seen) + {prior_weight})"
                for ratio in ratios
            )
            factor_table = (
                self.predict(counts)
                .groupBy(*exprs(f"{key} AS _key"))
                .agg(*exprs(f"array({smoothed}) AS _factor"))
            )
            self._factors.append((key, Lookup(factor_table)))

    def predict(self, df: DataFrame) -> DataFrame:
        """Add a `probabilities` array column, whose elements are null if the training data was empty."""
        scores = [f"_score_{k}" for k in self._classes]
        scored = df.selectExpr(
            "*", *[f"{total}D AS {score}" for total, score in zip(self._totals, scores)]
        )
        for key, factor in self._factors:
            scored = factor.join(scored, {"_key": key}, "left").selectExpr(
                *df.columns,
                *[
                    f"{score} * coalesce(_factor[{k}], 1) AS {score}"
                    for k, score in enumerate(scores)
                ],
            )
        probabilities = ", ".join(f"try_divide({score}, _total)" for score in scores)
        return scored.selectExpr("*", f"{' + '.join(scores)} AS _total").selectExpr(
            *df.columns, f"array({probabilities}) AS probabilities"
        )
