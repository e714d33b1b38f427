"""The ETL stages from raw crime rows to facts, each exposed as a separate result for inspection."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from beatgrid.frames import exprs, union_all
from beatgrid.operators.lookup import Lookup
from beatgrid.sources.scratch import checkpoint
from beatgrid.warehouse import dimensions
from beatgrid.warehouse.city import City, RawCity
from beatgrid.warehouse.reports import (
    LOADED,
    BASE_REPORT_COLUMNS,
    CLEANING_REJECT_REASONS,
    REPORT_COLUMNS,
    clean,
    fate,
)


def clean_crime_rows(spark: SparkSession, source: City | str) -> DataFrame:
    """Return the raw rows of both layouts, excluding those with an invalid hour or no-data coordinates."""
    return clean(RawCity.of(spark, source).raw_crimes())


def conform_crime_reports(spark: SparkSession, source: City | str) -> DataFrame:
    """Conform both layouts to one typed schema, keeping rows with a valid hour, date and location."""
    return RawCity.of(spark, source).reports().selectExpr(*REPORT_COLUMNS)


def dim_crime_type(spark: SparkSession, source: City | str) -> DataFrame:
    """Build the crime type dimension, with surrogate keys, from all cleaned rows."""
    return dimensions.build_crime_types(RawCity.of(spark, source).classifications())


def dim_crime_subtype(spark: SparkSession, source: City | str) -> DataFrame:
    """Build the crime subtype dimension, with surrogate keys and parent types, from all cleaned rows."""
    classifications = checkpoint(RawCity.of(spark, source).classifications())
    return dimensions.build_crime_subtypes(
        classifications, dimensions.build_crime_types(classifications)
    )


def crime_neighborhood_join(spark: SparkSession, source: City | str) -> DataFrame:
    """Join each report to every neighborhood that contains it (point-in-polygon join)."""
    city = RawCity.of(spark, source)
    return city.zones().join(city.reports().selectExpr(*BASE_REPORT_COLUMNS))


def crime_load_reconciliation(spark: SparkSession, source: City | str) -> DataFrame:
    """Reconcile raw crime row counts with fact counts, by layout and load outcome (loaded or reject reason)."""
    outcomes = union_all(
        df.selectExpr(
            f"{layout} AS layout",
            f"{fate(layout)} AS fate",
            "tipo_delito AS type",
            "subtipo_delito AS subtype",
        )
        for layout, df in RawCity.of(spark, source).raw_crimes().items()
    )
    # Subtypes are also derived from these counts, so the raw rows are scanned only once.
    counts = checkpoint(outcomes.groupBy(*outcomes.columns).count())
    classifications = (
        counts.filter(~counts.fate.isin(*CLEANING_REJECT_REASONS))
        .select("type", "subtype")
        .distinct()
    )
    by_subtype = dimensions.filter_subtype_pairs(classifications).groupBy(
        *exprs("subtype AS _subtype")
    )
    parent_counts = by_subtype.agg(*exprs("count(1) AS types"))
    fact_count = f"sum(IF(fate = '{LOADED}', count * coalesce(types, 1), 0)) AS facts"
    joined = Lookup(parent_counts).join(counts, {"_subtype": "subtype"}, "left")
    return joined.groupBy("layout", "fate").agg(
        *exprs("sum(count) AS source_rows", fact_count)
    )
