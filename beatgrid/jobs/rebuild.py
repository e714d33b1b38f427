"""Entry points that load all or part of the warehouse and return the stored results.

`source` is a folder of raw tables. `target` is the warehouse folder and defaults to a new folder under the
cluster's shared folder.
"""

from __future__ import annotations

import logging
from collections.abc import Iterable
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from beatgrid.concurrency import run_concurrently
from beatgrid.frames import count_table_rows, union_all
from beatgrid.functions.calendar import START_DATE, END_DATE
from beatgrid.functions.geometry import shape_counts
from beatgrid.jobs.loading import loading
from beatgrid.operators.constraints import (
    cascade_delete,
    find_orphan_keys,
    require_no_violations,
)
from beatgrid.sources.layouts import CRIME_LAYOUTS, Layout
from beatgrid.warehouse.dimensions import build_calendar
from beatgrid.warehouse.store import TABLES

_log = logging.getLogger(__name__)


def warehouse_rebuild(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    run_id: str = "",
    match_type: bool = False,
    layouts: Iterable[Layout] = (),
) -> DataFrame:
    """Refresh all eleven tables from the sources, resuming any interrupted run, and return their row counts."""
    with loading(
        spark, source, target, layouts, run_id=run_id, match_type=match_type
    ) as load:
        base_tables = [name for name in TABLES if name != "crime_statistics"]
        run_concurrently(
            spark, [lambda: load.tables(base_tables), load.checked_neighborhoods]
        )
        return count_table_rows(dict(zip(TABLES, load.tables(TABLES))), "table_name")


def load_communes(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    layouts: Iterable[Layout] = (),
) -> DataFrame:
    """Load the communes with their boundaries and count the components of each geometry."""
    with loading(spark, source, target, layouts) as load:
        return load.communes().selectExpr("* EXCEPT (shape)", *shape_counts("shape"))


def load_neighborhoods(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    layouts: Iterable[Layout] = (),
) -> DataFrame:
    """Load the neighborhoods with their boundaries and flag those that reference an unknown commune."""
    with loading(spark, source, target, layouts) as load:
        return load.checked_neighborhoods().selectExpr(
            "* EXCEPT (shape, orphan)", *shape_counts("shape"), "orphan"
        )


def load_subway_stations(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    layouts: Iterable[Layout] = (),
) -> DataFrame:
    """Load the subway stations, each with the neighborhood that contains it."""
    with loading(spark, source, target, layouts) as load:
        return load.subway_stations().select(
            "source_id", "neighborhood", "id", "station", "line", "x", "y"
        )


def load_police_stations(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    layouts: Iterable[Layout] = (),
) -> DataFrame:
    """Load the police stations that have a unique name and do not reference an unknown neighborhood."""
    with loading(spark, source, target, layouts) as load:
        return load.police_stations()


def load_calendar(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    first_date: date = START_DATE,
    last_date: date = END_DATE,
    layouts: Iterable[Layout] = (),
) -> DataFrame:
    """Load the hourly calendar dimension for a date range and count the raw crime rows outside that range.

    The count is logged and stored in `warnings/outside_calendar`. Facts always use the default range's date keys.
    """
    with loading(spark, source, target, layouts) as load:
        dates = union_all(
            load.sources.read(layout).select("fecha")
            for layout in CRIME_LAYOUTS.values()
        )
        out_of_range_df = dates.filter(
            ~dates.fecha.between(first_date, last_date)
        ).selectExpr("count(1) AS crime_rows")
        if (
            out_of_range_count := load.warehouse.table("warnings/outside_calendar")
            .replace(out_of_range_df)
            .first()
            .crime_rows
        ):
            _log.warning(
                "%d raw crime rows are dated outside %s to %s",
                out_of_range_count,
                first_date,
                last_date,
            )
        if (first_date, last_date) == (START_DATE, END_DATE):
            return load.datetime()
        return load.warehouse.table("datetime").replace(
            build_calendar(spark, first_date, last_date)
        )


def load_crime_facts(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    match_type: bool = False,
    layouts: Iterable[Layout] = (),
) -> DataFrame:
    """Load the crimes of both layouts with their type and subtype dimensions, and return the classified facts."""
    keyed_by_expr = "CASE WHEN type_key IS NOT NULL THEN 'type' WHEN subtype_key IS NOT NULL THEN 'subtype' ELSE 'none' END"
    with loading(spark, source, target, layouts, match_type=match_type) as load:
        load.crimes()
        return load.stored.classified_facts().selectExpr(
            "id",
            "layout",
            "source_id",
            "x",
            "y",
            "date_key",
            f"{keyed_by_expr} AS keyed_by",
            "type",
            "subtype",
        )


def load_school_paths(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    layouts: Iterable[Layout] = (),
) -> DataFrame:
    """Normalize the school path file into schools and path-to-school links, and return each school with its link."""
    with loading(spark, source, target, layouts) as load:
        load.paths()
        return load.stored.schools()


def cascade_school_delete(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    layouts: Iterable[Layout] = (),
) -> DataFrame:
    """Delete schools located outside all neighborhoods, cascade to their path links, and return the remaining links.

    Schools are loaded first if the warehouse has none. Links are deleted before schools to keep referential integrity.
    """
    with loading(spark, source, target, layouts) as load:
        warehouse = load.warehouse
        if not warehouse.has("paths"):
            load.paths()
    valid_schools = load.stored.zones().inside(warehouse.read("schools"))
    links = warehouse.table("paths").replace(
        cascade_delete(warehouse.read("paths"), "school_id", valid_schools, "school_id")
    )
    schools = warehouse.table("schools").replace(
        valid_schools,
        audit=lambda df: require_no_violations(
            {"dangling links": find_orphan_keys(links, "school_id", df, "school_id")}
        ),
    )
    return links.join(schools, "school_id", "left").select("path_id", "cue", "name")
