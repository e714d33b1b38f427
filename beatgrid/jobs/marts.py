"""Precomputed aggregates. Each job overwrites the table at `target` and reads its result from the stored table."""

from __future__ import annotations

import itertools

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from beatgrid.concurrency import run_concurrently
from beatgrid.frames import checksum, exprs
from beatgrid.sources.layouts import CRIME_LAYOUTS
from beatgrid.sources.scratch import checkpoint_and_measure, resolve_output_folder
from beatgrid.sources.tables import Table
from beatgrid.warehouse import mart
from beatgrid.warehouse.city import City, RawCity
from beatgrid.warehouse.mart import MART_KEY

# The cube's dimension hierarchies, each ordered from coarse to fine.
HIERARCHIES = {
    "place": ("commune", "neighborhood"),
    "time": ("year", "month"),
    "type": ("type", "subtype"),
}

# Sketches of 2^14 registers have a standard error of 0.8%.
_SKETCH_PRECISION = 14


def mart_crime_statistics(
    spark: SparkSession, source: City | str, target: str | None = None
) -> DataFrame:
    """Write crime counts and densities per neighborhood and year, with subtotals per neighborhood and per year."""
    city = City.of(spark, source)
    stats_df = mart.crime_statistics(city.detail_counts(), city.neighborhoods())
    stored_df = Table(
        spark, resolve_output_folder(spark, target, "crime_statistics")
    ).replace(stats_df)
    return stored_df.orderBy(*map(F.asc_nulls_last, MART_KEY))


def merge_facts_into_mart(
    table: Table, city: City, facts: DataFrame, delivery: str
) -> DataFrame:
    """Merge a named delivery of facts into a stored mart without recomputing earlier deliveries.

    Replaying a merged delivery is a no-op; reusing its name with a different checksum raises `ValueError`.
    `outcome` marks each row as `inserted`, `updated` or `kept` by the latest delivery.
    """
    detail_counts = mart.detail_counts(city.zones(), facts)
    detail_counts, metrics = checkpoint_and_measure(
        detail_counts, content=checksum(*detail_counts.columns)
    )
    merged_labels = table.labels
    label = f"{delivery}: {metrics['content']}"
    if label in merged_labels:
        return table.read()
    if any(
        merged_label.rpartition(": ")[0] == delivery for merged_label in merged_labels
    ):
        raise ValueError(
            f"'{delivery}' was merged with other facts; name a new delivery, or rebuild the mart"
        )
    counts = mart.with_subtotals(detail_counts).selectExpr("*", "true AS is_new")
    if table.version:
        counts = counts.unionByName(
            table.read().selectExpr(*MART_KEY, "crimes_count", "false AS is_new")
        )
    outcome_expr = "IF(bool_and(is_new), 'inserted', IF(bool_or(is_new), 'updated', 'kept')) AS outcome"
    totals = counts.groupBy(*MART_KEY).agg(
        *exprs("sum(crimes_count) AS crimes_count", outcome_expr)
    )
    stats_df = mart.with_densities(
        totals, mart.areas_with_city_total(city.neighborhoods())
    )
    return table.replace(
        stats_df.selectExpr("* EXCEPT (outcome)", "outcome"), [*merged_labels, label]
    )


def merge_crime_statistics(
    spark: SparkSession,
    source: City | str,
    target: str | None = None,
    delivery: str = "first",
) -> DataFrame:
    """Merge a named delivery into the mart: first the facts of layout 1, then those of layout 2.

    Each later delivery needs a separate source and a new name. Reusing a name with different facts raises an error.
    """
    city = City.of(spark, source)
    facts, _ = run_concurrently(spark, [city.facts, city.zones])
    table = Table(spark, resolve_output_folder(spark, target, "crime_statistics"))
    for layout in CRIME_LAYOUTS:
        merge_facts_into_mart(
            table,
            city,
            facts.filter(f"layout = {layout}"),
            f"{delivery}, layout {layout}",
        )
    return table.read()


def crime_cube(
    spark: SparkSession, source: City | str, target: str | None = None
) -> DataFrame:
    """Write a drill-down cube of crime counts for all 27 combinations of place, time and type levels.

    A level is the number of grouped columns in its hierarchy, which distinguishes null values from subtotals.
    """
    city = City.of(spark, source)
    # Pre-aggregate at the finest grain so that only the counts are expanded across the 27 grouping sets.
    base_counts = (
        city.zones()
        .join(city.classified_facts())
        .groupBy(
            "neighborhood", "year", *exprs("month(fecha) AS month"), "type", "subtype"
        )
        .count()
        .join(city.neighborhoods().select("neighborhood", "commune"), "neighborhood")
    )
    hierarchy_prefixes = [
        [columns[:depth] for depth in range(len(columns) + 1)]
        for columns in HIERARCHIES.values()
    ]
    grouping_sets = [
        list(itertools.chain(*combination))
        for combination in itertools.product(*hierarchy_prefixes)
    ]
    columns = grouping_sets[-1]
    level_exprs = [
        f"int(2 - grouping({coarse}) - grouping({fine})) AS {name}_level"
        for name, (coarse, fine) in HIERARCHIES.items()
    ]
    cube = base_counts.groupingSets(grouping_sets, *columns).agg(
        *exprs(*level_exprs, "sum(count) AS crimes_count")
    )
    output_df = cube.selectExpr(
        *[f"{name}_level" for name in HIERARCHIES], *columns, "crimes_count"
    )
    return Table(spark, resolve_output_folder(spark, target, "crime_cube")).replace(
        output_df
    )


def approx_distinct_locations(
    spark: SparkSession, source: City | str, target: str | None = None
) -> DataFrame:
    """Estimate the number of distinct report locations per neighborhood and year, with subtotals for each.

    The table holds one HyperLogLog sketch per neighborhood and year. Subtotals merge the stored sketches.
    """
    city = RawCity.of(spark, source)
    # Adding 0 normalizes -0.0 to 0.0.
    sketch_expr = (
        f"hll_sketch_agg(xxhash64(x + 0D, y + 0D), {_SKETCH_PRECISION}) AS sketch"
    )
    sketches = (
        city.zones()
        .join(city.reports())
        .groupBy(*MART_KEY)
        .agg(*exprs("count(1) AS reports", sketch_expr))
    )
    stored_df = Table(
        spark, resolve_output_folder(spark, target, "location_sketches")
    ).replace(sketches)
    locations_expr = (
        "least(hll_sketch_estimate(hll_union_agg(sketch)), sum(reports)) AS locations"
    )
    return stored_df.groupingSets(mart.GROUPING_SETS, *MART_KEY).agg(
        *exprs("sum(reports) AS reports", locations_expr)
    )
