"""Row-level data quality checks for fact and source tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession

from beatgrid.frames import create_small_dataframe, union_all
from beatgrid.functions.geometry import on_globe
from beatgrid.operators.constraints import find_failing_rows, count_rule_outcomes
from beatgrid.sources.layouts import CRIMES_V2, POLICE_STATIONS
from beatgrid.sources.scratch import checkpoint, resolve_output_folder
from beatgrid.sources.tables import Table
from beatgrid.warehouse import dimensions
from beatgrid.warehouse.city import City, RawCity
from beatgrid.warehouse.facts import EXCLUSIVE_KEYS, build_fact_rows

FACT_RULES = {"exclusive_keys": EXCLUSIVE_KEYS, "crime_point": on_globe()}
POLICE_RULES = {
    "police_point": f"IF(lon IS NULL OR lat IS NULL, NULL, {on_globe('lon', 'lat')})"
}
EXTRACT_RULES = {"extract_year": "anio = year(fecha)"}


def dq_row_checks(
    spark: SparkSession, source: City | str, target: str | None = None
) -> DataFrame:
    """Count passed, failed and unknown rows per rule, and write the failing rows with the rule they violate."""
    city = RawCity.of(spark, source)
    pairs = checkpoint(city.classifications())
    crime_types = dimensions.build_crime_types(pairs)
    checks = [
        (
            build_fact_rows(
                city.reports(),
                crime_types,
                dimensions.build_crime_subtypes(pairs, crime_types),
            ).drop("id"),
            FACT_RULES,
        ),
        (city.sources.read(POLICE_STATIONS), POLICE_RULES),
        (city.sources.read(CRIMES_V2), EXTRACT_RULES),
    ]
    # Collect the counts as observed metrics while writing the failing rows, so each table is built and scanned once.
    observations = [Observation() for _ in checks]
    failures = union_all(
        find_failing_rows(df.observe(observation, count_rule_outcomes(rules)), rules)
        for (df, rules), observation in zip(checks, observations)
    )
    Table(spark, resolve_output_folder(spark, target, "failing_rows")).replace(failures)
    outcomes = [
        outcome
        for observation in observations
        for outcome in observation.get["outcomes"]
    ]
    return create_small_dataframe(
        spark,
        outcomes,
        "rule string, passed bigint, failed bigint, unknown_rows bigint",
    )
