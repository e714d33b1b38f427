"""The calendar, crime type and crime subtype dimensions."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from beatgrid.functions.calendar import (
    START_DATE,
    HOURS_PER_DAY,
    END_DATE,
    hour_from_key,
    is_weekend,
    iso_weekday,
)
from beatgrid.operators.keys import add_row_numbers
from beatgrid.operators.lookup import Lookup

# Month and day names are right-padded with spaces to the length of the longest name, matching SQL's to_char.
_NAME_WIDTH = 9


def build_calendar(
    spark: SparkSession, start_date: date = START_DATE, end_date: date = END_DATE
) -> DataFrame:
    """Build the calendar dimension: one row per hour in the inclusive date range, with keys starting at 1."""
    hours = spark.range(
        1, ((end_date - start_date).days + 1) * HOURS_PER_DAY + 1, numPartitions=1
    ).selectExpr(
        "id AS date_key",
        f"{hour_from_key('id')} AS time_range",
        f"date_add(DATE '{start_date}', int((id - 1) DIV {HOURS_PER_DAY})) AS date",
    )
    return hours.selectExpr(
        "*",
        "day(date) AS daynbmonth",
        "month(date) AS month",
        f"rpad(date_format(date, 'MMMM'), {_NAME_WIDTH}) AS month_name",
        f"{iso_weekday('date')} AS daynbweek",
        f"rpad(date_format(date, 'EEEE'), {_NAME_WIDTH}) AS daynameweek",
        f"{is_weekend(iso_weekday('date'))} AS is_weekend",
        "year(date) AS year",
    )


def classifications(cleaned: DataFrame) -> DataFrame:
    """Return the distinct (`type`, `subtype`) pairs in the cleaned rows, including nulls."""
    return cleaned.selectExpr(
        "tipo_delito AS type", "subtipo_delito AS subtype"
    ).distinct()


def filter_subtype_pairs(pairs: DataFrame) -> DataFrame:
    """Keep pairs with a non-null type and subtype. The same description under two types counts as two subtypes."""
    return pairs.filter("type IS NOT NULL AND subtype IS NOT NULL")


def build_crime_types(pairs: DataFrame) -> DataFrame:
    """Build the type dimension (`type_id`, `description`), numbered alphabetically. A null type also gets a row."""
    return add_row_numbers(
        pairs.selectExpr("type AS description").distinct(), ["description"], "type_id"
    )


def build_crime_subtypes(pairs: DataFrame, types: DataFrame) -> DataFrame:
    """Build the subtype dimension (`subtype_id`, parent `type_id` and `type`, `description`), numbered alphabetically."""
    type_lookup = Lookup(types.selectExpr("description AS _type", "type_id"))
    subtypes = add_row_numbers(
        filter_subtype_pairs(pairs), ["type", "subtype"], "subtype_id"
    )
    with_parent = type_lookup.join(subtypes, {"_type": "type"})
    return with_parent.selectExpr(
        "subtype_id", "type_id", "type", "subtype AS description"
    )
