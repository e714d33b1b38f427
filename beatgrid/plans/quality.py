"""Source data quality checks: key violations, label mismatches, duplicate reports and suspicious locations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from beatgrid.frames import exprs, union_all
from beatgrid.operators.constraints import find_duplicate_keys, find_orphan_keys
from beatgrid.operators.frequent import find_frequent_points
from beatgrid.sources.layouts import (
    COMMUNES,
    CRIMES_V1,
    CRIMES_V2,
    NEIGHBORHOODS,
    POLICE_STATIONS,
    SCHOOL_PATHS,
    SUBWAY_STATIONS,
)
from beatgrid.warehouse.city import City, RawCity

_PRIMARY_KEYS = [
    (COMMUNES, "commune"),
    (NEIGHBORHOODS, "neighborhood"),
    (SUBWAY_STATIONS, "id"),
    (POLICE_STATIONS, "id"),
    (POLICE_STATIONS, "nombre"),
    (CRIMES_V1, "id"),
    (CRIMES_V2, "id_mapa"),
]

# Each entry is (child table, foreign key column, parent table, parent key).
_FOREIGN_KEYS = [
    (NEIGHBORHOODS, "commune", COMMUNES, "commune"),
    (POLICE_STATIONS, "barrio", NEIGHBORHOODS, "neighborhood"),
    (SCHOOL_PATHS, "barrio", NEIGHBORHOODS, "neighborhood"),
    (CRIMES_V1, "barrio", NEIGHBORHOODS, "neighborhood"),
    (CRIMES_V2, "barrio", NEIGHBORHOODS, "neighborhood"),
]

_LABEL_MATCH_STATUSES = ("unlabelled", "same", "respelled", "elsewhere", "unrecognized")


def dq_unique_keys(spark: SparkSession, source: City | str) -> DataFrame:
    """Find duplicate and missing keys in every source, with the row count for each."""
    read = RawCity.of(spark, source).sources.read
    primary_key_violations = [
        find_duplicate_keys(read(layout), [key]).selectExpr(
            f"'{layout.name}.{key}' AS rule", f"string({key}) AS key_value", "row_count"
        )
        for layout, key in _PRIMARY_KEYS
    ]
    school_violations = find_duplicate_keys(
        read(SCHOOL_PATHS), ["cue", "school_name"], primary=False
    ).selectExpr(
        f"'{SCHOOL_PATHS.name}.cue_name' AS rule",
        "concat(cue, '|', school_name) AS key_value",
        "row_count",
    )
    return union_all([*primary_key_violations, school_violations])


def dq_foreign_keys(spark: SparkSession, source: City | str) -> DataFrame:
    """Find foreign key values that reference an unknown commune or neighborhood, with the row count for each."""
    read = RawCity.of(spark, source).sources.read
    return union_all(
        find_orphan_keys(read(child), foreign_key, read(parent), parent_key).selectExpr(
            f"'{child.name}' AS table_name",
            "string(missing_value) AS missing_value",
            "orphan_rows",
        )
        for child, foreign_key, parent, parent_key in _FOREIGN_KEYS
    )


def neighborhood_label_audit(spark: SparkSession, source: City | str) -> DataFrame:
    """Count the reports located in each neighborhood by how their manually entered label matches its name.

    Reports outside the city are counted under a null neighborhood.
    """
    city = RawCity.of(spark, source)
    labels = (
        city.zones()
        .join(city.reports(), keep_outside=True)
        .groupBy("neighborhood", "barrio")
        .count()
    )
    known_names = (
        city.neighborhoods().selectExpr("upper(trim(neighborhood)) AS known").distinct()
    )
    match_status = """CASE
        WHEN barrio IS NULL THEN 'unlabelled'
        WHEN barrio = neighborhood THEN 'same'
        WHEN known = upper(trim(neighborhood)) THEN 'respelled'
        WHEN known IS NOT NULL THEN 'elsewhere'
        ELSE 'unrecognized'
    END AS fit"""
    status_counts = [
        f"sum(IF(fit = '{status}', count, 0)) AS {status}"
        for status in _LABEL_MATCH_STATUSES
    ]
    classified = labels.join(
        known_names, *exprs("upper(trim(barrio)) = known"), "left"
    ).selectExpr("*", match_status)
    return classified.groupBy("neighborhood").agg(
        *exprs("sum(count) AS reports", *status_counts)
    )


def double_report_groups(spark: SparkSession, source: City | str) -> DataFrame:
    """Find groups of duplicate reports, with the row count and number of distinct report IDs in each."""
    crime_keys = ["fecha", "hour", "x", "y", "type", "subtype"]
    counts_by_id = (
        RawCity.of(spark, source)
        .reports()
        .groupBy(*crime_keys, "layout", "source_id")
        .count()
    )
    crimes = counts_by_id.groupBy(*crime_keys).agg(
        *exprs("sum(count) AS reports", "count(source_id) AS ids")
    )
    return crimes.filter("reports > 1")


def approx_repeat_locations(
    spark: SparkSession, source: City | str, share: float = 0.001
) -> DataFrame:
    """Find exact coordinates with a suspiciously high `share` of all reports, such as a geocoder's default."""
    points = find_frequent_points(RawCity.of(spark, source).reports(), share)
    return points.selectExpr(
        "x", "y", "estimate AS estimated_reports", "total AS total_reports"
    )
