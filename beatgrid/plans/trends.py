"""Crime trends by year, month and hour of day."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from beatgrid.concurrency import run_concurrently
from beatgrid.frames import exprs
from beatgrid.functions.calendar import (
    HOURS_PER_DAY,
    date_key,
    count_dates_on_weekday,
    day_number,
    in_year,
    is_weekend,
    iso_weekday,
)
from beatgrid.operators.series import (
    filter_above_group_mean,
    add_period_change,
    add_shortfall_from_mean,
    detect_spikes,
)
from beatgrid.warehouse.city import City, RawCity
from beatgrid.warehouse.dimensions import build_calendar


def commune_trend(spark: SparkSession, source: City | str) -> DataFrame:
    """Count crimes per commune and year, with the unweighted mean density of the neighborhoods that had crimes."""
    city = City.of(spark, source)
    return (
        city.yearly_densities()
        .join(city.neighborhoods().select("neighborhood", "commune"), "neighborhood")
        .groupBy("commune", "year")
        .agg(
            *exprs(
                "sum(crimes_count) AS crimes_count",
                "avg(crimes_per_square_km) AS crimes_per_square_km",
            )
        )
        .orderBy(F.desc_nulls_first("crimes_per_square_km"))
    )


def peak_year(spark: SparkSession, source: City | str) -> DataFrame:
    """Return the year with the most crimes inside the city, breaking ties by earliest year."""
    city_totals = City.of(spark, source).statistics().filter("neighborhood IS NULL")
    return (
        city_totals.orderBy(F.desc("crimes_count"), "year")
        .limit(1)
        .select("year", "crimes_count", "crimes_per_square_km")
    )


def type_breakdown_peak_year(spark: SparkSession, source: City | str) -> DataFrame:
    """Count the peak year's crimes by top-level type, including those outside all neighborhoods.

    The breakdown is defined over the full classification, so it is empty if there are no subtypes.
    """
    city = City.of(spark, source)
    peak, facts = run_concurrently(
        spark, [lambda: peak_year(spark, city).first(), city.classified_facts]
    )
    # Filter on a literal year to enable partition pruning for stored facts and row group skipping for raw ones.
    has_breakdown = peak and city.has_subtypes()
    in_peak_year = (
        f"year = {peak.year} AND {in_year('fecha', peak.year)}"
        if has_breakdown
        else "false"
    )
    peak_year_facts = facts.filter(f"{in_peak_year} AND type IS NOT NULL")
    return peak_year_facts.groupBy("type").agg(*exprs("count(1) AS crimes_amount"))


def yoy_change(spark: SparkSession, source: City | str) -> DataFrame:
    """Return the mean year-over-year change in crime count across neighborhoods with crimes in both years."""
    changes = add_period_change(
        City.of(spark, source).yearly_densities(),
        "neighborhood",
        "year",
        "crimes_count",
        "change",
    )
    return (
        changes.groupBy("year")
        .agg(*exprs("avg(change) AS avg_difference"))
        .orderBy("year")
    )


def monthly_deviation(spark: SparkSession, source: City | str) -> DataFrame:
    """Count crimes per calendar month across all years, with each month's shortfall from the monthly mean."""
    monthly_counts = City.of(spark, source).count_facts(
        "crimes_amount", "month(fecha) AS month"
    )
    return add_shortfall_from_mean(monthly_counts, "crimes_amount", "difference")


def hourly_hotspots(
    spark: SparkSession, source: City | str, factor: float = 1.8
) -> DataFrame:
    """Return the hours of day when a neighborhood's count exceeds `factor` times its mean over hours with crimes."""
    city = City.of(spark, source)
    totals = city.count_facts(
        "total_crimes", "hour AS time_range", "neighborhood", index=city.zones()
    )
    return filter_above_group_mean(
        totals, "neighborhood", "total_crimes", factor
    ).orderBy("neighborhood", "time_range")


def weekly_hour_profile(spark: SparkSession, source: City | str) -> DataFrame:
    """Return each crime type's distribution over the 168 hours of the week, including hours with no crimes."""
    slot_counts = (
        City.of(spark, source)
        .classified_facts()
        .groupBy(
            "type",
            *exprs(f"({iso_weekday('fecha')} - 1) * {HOURS_PER_DAY} + hour AS slot"),
        )
        .count()
    )
    counts_by_type = slot_counts.groupBy("type").agg(
        *exprs(
            "map_from_entries(collect_list(struct(slot, count))) AS counts",
            "sum(count) AS total",
        )
    )
    hourly_counts = counts_by_type.selectExpr(
        "*", f"explode(sequence(0, {7 * HOURS_PER_DAY - 1})) AS slot"
    ).selectExpr(
        "type",
        "total",
        f"int(slot DIV {HOURS_PER_DAY}) + 1 AS daynbweek",
        f"slot % {HOURS_PER_DAY} AS time_range",
        "coalesce(counts[slot], 0) AS crimes_count",
    )
    return hourly_counts.selectExpr(
        "type",
        "daynbweek",
        "time_range",
        f"{is_weekend('daynbweek')} AS is_weekend",
        "crimes_count",
        "crimes_count / total AS share",
        f"crimes_count / {count_dates_on_weekday('daynbweek')} AS per_day",
    )


def calendar_crime_counts(spark: SparkSession, source: City | str) -> DataFrame:
    """Return the hourly calendar dimension with crime counts, filling hours without crimes with zero."""
    counts = City.of(spark, source).count_facts(
        "count", f"{date_key('fecha', 'hour')} AS date_key"
    )
    hourly_counts = build_calendar(spark).join(counts, "date_key", "left")
    return hourly_counts.selectExpr(
        "* EXCEPT (count)", "coalesce(count, 0) AS crimes_count"
    )


def daily_crime_spikes(
    spark: SparkSession,
    source: City | str,
    days: int = 28,
    deviations: int = 3,
    min_reports: int = 3,
) -> DataFrame:
    """Return the dates on which a neighborhood's report count spikes relative to the preceding `days` days.

    The first days of the calendar have an incomplete baseline window and are never flagged.
    """
    city = RawCity.of(spark, source)
    counts = (
        city.zones()
        .join(city.reports())
        .groupBy("neighborhood", "fecha")
        .agg(*exprs("count(1) AS reports"))
    )
    daily_series = counts.selectExpr("*", f"{day_number('fecha')} AS day")
    spikes = detect_spikes(
        daily_series, "neighborhood", "day", "reports", days, deviations
    )
    return spikes.filter(f"day >= {days} AND reports >= {min_reports}").drop("day")
