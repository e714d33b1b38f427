"""Conform raw crime rows from both layouts into reports: typed rows with a valid hour, date and coordinates.

`raw` always maps a layout ID to its DataFrame. Every transformation here is a filter or a projection.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame

from beatgrid.frames import evaluate_once, union_all
from beatgrid.functions.calendar import in_calendar, in_year
from beatgrid.functions.geometry import is_finite
from beatgrid.functions.text import parse_decimal, full_match

# The base columns identify a report; `REPORT_COLUMNS` adds its classification.
BASE_REPORT_COLUMNS = ["layout", "source_id", "fecha", "hour", "x", "y"]
REPORT_COLUMNS = [*BASE_REPORT_COLUMNS, "type", "subtype"]
REPORT_SCHEMA = "layout int, source_id string, fecha date, hour int, x double, y double, type string, subtype string"

# Sentinel value for "no data" in the source files.
NO_DATA = "SD"

# The load status of a row that becomes a report, and the reject reasons that also exclude a row from the dimensions.
LOADED = "loaded"
CLEANING_REJECT_REASONS = ("junk_hour", "sd_point")

_HOUR_IS_DIGITS = full_match("franja_horaria", "[0-9]+")
_IS_HOUR = full_match("franja_horaria", "0*(?:1?[0-9]|2[0-3])")


def source_id(layout: int) -> str:
    """Return a SQL expression for a raw row's report ID as a string."""
    return "string(id)" if layout == 1 else "id_mapa"


def in_yearly_extract(layout: int, year: int | None) -> str:
    """Return a SQL predicate for the rows of a yearly extract, using the date in layout 1 and `anio` in layout 2."""
    if layout == 1:
        return in_year("fecha", year)
    return "anio IS NULL" if year is None else f"anio = {year}"


def fate(layout: int) -> str:
    """Return a SQL expression for a raw row's load status: the first matching reject reason, or `LOADED`."""
    return f"""CASE
        WHEN NOT {_HOUR_IS_DIGITS} THEN 'junk_hour'
        WHEN {_has_no_data_point(layout)} THEN 'sd_point'
        WHEN {_IS_HOUR} IS NOT TRUE THEN 'no_hour'
        WHEN {in_calendar("fecha")} IS NOT TRUE THEN 'no_date'
        WHEN {_is_point(*_coordinates(layout))} IS NOT TRUE THEN 'no_point'
        ELSE '{LOADED}'
    END"""


def clean(raw: Mapping[int, DataFrame]) -> DataFrame:
    """Drop rows with non-digit characters in the hour or `NO_DATA` coordinates. Nulls alone do not reject a row."""
    return union_all(
        df.filter(passes_cleaning(layout)).selectExpr(
            f"{layout} AS layout",
            f"{source_id(layout)} AS source_id",
            "fecha",
            "franja_horaria",
            "tipo_delito",
            "subtipo_delito",
        )
        for layout, df in raw.items()
    )


def conform_reports(raw: Mapping[int, DataFrame]) -> DataFrame:
    """Return the valid reports, including duplicates, with `REPORT_COLUMNS`, `year` and extra source columns.

    The extra columns are the manually entered `barrio` and, in layout 2, `uso_armas` and `extract_year`.
    """
    has_valid_datetime = f"{in_calendar('fecha')} AND {_IS_HOUR}"
    return union_all(
        _with_point(df.filter(has_valid_datetime), layout).selectExpr(
            *_report_columns(layout),
            "barrio",
            f"{'string(NULL)' if layout == 1 else 'uso_armas'} AS uso_armas",
            f"{'int(NULL)' if layout == 1 else 'anio'} AS extract_year",
        )
        for layout, df in raw.items()
    )


def passes_cleaning(layout: int) -> str:
    """Return a SQL predicate that excludes rows with non-digit characters in the hour or `NO_DATA` coordinates."""
    return f"(NOT {_HOUR_IS_DIGITS} OR {_has_no_data_point(layout)}) IS NOT TRUE"


def as_reports(df: DataFrame, layout: int, *extra_exprs: str) -> DataFrame:
    """Project every raw row to `REPORT_COLUMNS`, `year`, a `usable` flag and any `extra_exprs`.

    This lets jobs process both valid and rejected rows in a single pass.
    """
    x, y = _coordinates(layout)
    is_valid = (
        f"({in_calendar('fecha')} AND {_IS_HOUR} AND {_is_point('x', 'y')}) IS TRUE"
    )
    flagged = df.selectExpr("*", evaluate_once(x=x, y=y)).selectExpr(
        "*", evaluate_once(usable=is_valid)
    )
    return flagged.selectExpr(*_report_columns(layout), "usable", *extra_exprs)


def _report_columns(layout: int) -> list[str]:
    return [
        f"{layout} AS layout",
        f"{source_id(layout)} AS source_id",
        "fecha",
        "try_cast(franja_horaria AS int) AS hour",
        "x",
        "y",
        "tipo_delito AS type",
        "subtipo_delito AS subtype",
        "year(fecha) AS year",
    ]


def _has_no_data_point(layout: int) -> str:
    return "false" if layout == 1 else f"(lat = '{NO_DATA}' OR lon = '{NO_DATA}')"


def _coordinates(layout: int) -> list[str]:
    return [
        column if layout == 1 else parse_decimal(column) for column in ("lon", "lat")
    ]


def _is_point(x: str, y: str) -> str:
    return f"({is_finite(x)} AND {is_finite(y)})"


def _with_point(df: DataFrame, layout: int) -> DataFrame:
    x, y = _coordinates(layout)
    point_exprs = (
        [f"{x} AS x", f"{y} AS y"] if layout == 1 else [evaluate_once(x=x, y=y)]
    )
    return df.selectExpr("*", *point_exprs).filter(_is_point("x", "y"))
