"""Predict report attributes. Models are trained on the years before `year` and applied to that year."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from beatgrid.frames import exprs
from beatgrid.functions.calendar import (
    HOURS_PER_DAY,
    END_DATE,
    before_year,
    in_year,
    is_weekend,
    iso_weekday,
)
from beatgrid.functions.geometry import double
from beatgrid.functions.grid import CELL_KEYS, cell_key
from beatgrid.models.factors import FactorModel
from beatgrid.operators.lookup import Lookup
from beatgrid.sources.layouts import CRIMES_V2
from beatgrid.sources.scratch import checkpoint, checkpoint_and_measure
from beatgrid.warehouse.city import City, RawCity
from beatgrid.warehouse.reports import BASE_REPORT_COLUMNS, conform_reports

# Local crime distributions are estimated on cells about 800 metres wide.
_DISTRICT_SCALE = 128

# Smoothing pseudocounts: at this many reports, an hour's or district's type counts weigh as much as the prior.
_HOUR_WEIGHT = 20
_DISTRICT_WEIGHT = 200

_FEATURES = [
    f"{is_weekend(iso_weekday('fecha'))} AS weekend",
    *[f"{cell_key(axis, _DISTRICT_SCALE)} AS cell_{axis}" for axis in "xy"],
]


def predict_weapon_use(
    spark: SparkSession, source: City | str, year: int = END_DATE.year
) -> DataFrame:
    """Predict the probability of weapon use for each report in `year` from the v2 layout, which records weapons."""
    raw = RawCity.of(spark, source).sources.read(CRIMES_V2)
    armed_expr = "CASE uso_armas WHEN 'SI' THEN true WHEN 'NO' THEN false END AS armed"
    reports = conform_reports({2: raw}).selectExpr("*", armed_expr, *_FEATURES)
    train_df = reports.filter(f"{before_year('fecha', year)} AND armed IS NOT NULL")
    model = FactorModel(
        train_df.selectExpr("*", "int(armed) AS label", "1L AS count"),
        classes=2,
        factors=[
            (["type"], 5),
            (["hour"], 50),
            (["type", "subtype"], 200),
            (CELL_KEYS, 400),
        ],
    )
    return model.predict(reports.filter(in_year("fecha", year))).selectExpr(
        "source_id",
        "fecha",
        "hour",
        "x",
        "y",
        "type",
        "armed",
        "probabilities[1] AS probability",
    )


def predict_crime_type(
    spark: SparkSession, source: City | str, year: int = END_DATE.year
) -> DataFrame:
    """Predict the most likely crime type for each report in `year`, using only time and location.

    Uses naive Bayes over all types, with hour and district distributions smoothed towards the class priors.
    A type unseen in a district can be predicted there only if it is already the top type for the hour, so counts
    stay in long format and each district scores only its observed types plus that one.
    """
    reports = (
        RawCity.of(spark, source)
        .reports()
        .selectExpr(*BASE_REPORT_COLUMNS, "type", *_FEATURES)
    )
    reports = reports.selectExpr("*", f"hour + {HOURS_PER_DAY} * int(weekend) AS slot")
    train_df = reports.filter(f"{before_year('fecha', year)} AND type IS NOT NULL")
    counts, metrics = checkpoint_and_measure(
        train_df.groupBy("slot", *CELL_KEYS, "type").count(), all="sum(count)"
    )
    priors = counts.groupBy("type").agg(
        *exprs(f"sum(count) / {double(metrics['all'] or 1)} AS share")
    )

    def count_types_by(*features: str) -> DataFrame:
        return counts.groupBy(*features, "type").agg(F.sum("count").alias("seen"))

    slots = priors.selectExpr(
        "*", f"explode(sequence(0, {2 * HOURS_PER_DAY - 1})) AS slot"
    )
    slot_scores = checkpoint(
        slots.join(count_types_by("slot"), ["slot", "type"], "left").selectExpr(
            "slot",
            "type",
            "share",
            f"coalesce(seen, 0) + {_HOUR_WEIGHT} * share AS score",
        )
    )
    by_district = Lookup(slot_scores.withColumnRenamed("type", "_type")).join(
        count_types_by(*CELL_KEYS), {"_type": "type"}
    )
    district_scores = by_district.withColumn(
        "score", F.expr(f"score * (1 + seen / share / {_DISTRICT_WEIGHT})")
    )
    predictions = reports.filter(in_year("fecha", year))
    for name, scores, features in (
        ("anywhere", slot_scores, ["slot"]),
        ("here", district_scores, ["slot", *CELL_KEYS]),
    ):
        grouped = scores.groupBy(
            *exprs(*[f"{feature} AS _{feature}" for feature in features])
        )
        top_types = Lookup(
            grouped.agg(*exprs(f"min(struct(-score AS cost, type)) AS {name}"))
        )
        predictions = top_types.join(
            predictions, {f"_{feature}": feature for feature in features}, "left"
        )
    return predictions.selectExpr(
        *BASE_REPORT_COLUMNS, "type", "least(anywhere, here).type AS predicted_type"
    )
