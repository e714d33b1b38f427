"""Ad hoc SQL queries and storage cleanup for a stored warehouse. `source` is the warehouse directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from beatgrid.frames import create_small_dataframe
from beatgrid.warehouse.store import Warehouse

CRIMES_BY_YEAR_WEEKEND_AND_TYPE = """
WITH daily AS (
    SELECT d.year, d.is_weekend, d.date, t.description AS type, count(1) AS crimes
    FROM crimes c
    JOIN datetime d ON d.date_key = c.date_key
    LEFT JOIN crime_subtype s ON s.subtype_id = c.subtype_key
    LEFT JOIN crime_type t ON t.type_id = coalesce(c.type_key, s.type_id)
    GROUP BY ALL
)
SELECT daily.year, is_weekend, type, sum(crimes) AS crimes_count, count(1) AS days, max(city.crimes_count) AS city_count
FROM daily LEFT JOIN crime_statistics city ON city.year = daily.year AND city.neighborhood IS NULL
GROUP BY ALL
"""


def warehouse_ad_hoc_query(
    spark: SparkSession, source: str, statement: str = CRIMES_BY_YEAR_WEEKEND_AND_TYPE
) -> DataFrame:
    """Register the warehouse's current tables as views under their own names and run a SQL statement on them."""
    Warehouse(spark, source).register_views()
    return spark.sql(statement)


def warehouse_cleanup(spark: SparkSession, source: str, spare: int = 1) -> DataFrame:
    """List the folders of obsolete table versions and delete those written by this process.

    Each table retains its current version, `spare` previous versions, and any version pinned by another table.
    Folders from earlier runs are only listed, with `deleted` set to false, and may be removed by a retention policy.
    Must not run while a load is writing to the warehouse.
    """
    warehouse, results = Warehouse(spark, source), []
    table_names = warehouse.names()
    pins = [warehouse.pins(name) for name in table_names]
    for name in table_names:
        table = warehouse.table(name)
        pinned_versions = {versions[name] for versions in pins if name in versions}
        obsolete = table.obsolete_folders(spare, pinned_versions)
        table.clean(spare, pinned_versions)
        remaining = table.obsolete_folders(spare, pinned_versions)
        results += [(name, folder, folder not in remaining) for folder in obsolete]
    return create_small_dataframe(
        spark, results, "table_name string, folder string, deleted boolean"
    )
