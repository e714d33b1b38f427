"""Test helpers for comparing results and building small city datasets."""

from __future__ import annotations

import math
import os
from collections.abc import Callable, Iterable, Mapping, Sequence
from datetime import date
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema

from beatgrid.definitions import get_definition_sql, prepend_definitions
from beatgrid.sources.layouts import CRIME_LINES, WAREHOUSE_SOURCES

LAYOUTS = {layout.name: layout for layout in (*WAREHOUSE_SOURCES, CRIME_LINES)}


def data_folder(name: str) -> str:
    """Return the path of a generated test dataset."""
    return str(Path(os.environ["TEST_DATA_DIR"], name))


def get_selected_names(
    request: pytest.FixtureRequest, test_func: Callable, **param_filters: str
) -> list[str]:
    """Return the `name` values selected for a test, so that a fixture can compute their results concurrently."""
    param_sets = [
        item.callspec.params
        for item in request.session.items
        if item.function is test_func
    ]
    return [
        params["name"]
        for params in param_sets
        if param_filters.items() <= params.items()
    ]


def run_sql(folder: str, query: str) -> pa.Table:
    """Run a self-contained query in DuckDB against the raw tables in a folder."""
    with duckdb.connect() as conn:
        for name in LAYOUTS:
            conn.execute(f"CREATE VIEW {name} AS FROM '{folder}/{name}.parquet'")
        return pa.table(conn.sql(query))


def run_sql_definition(folder: str, name: str) -> pa.Table:
    """Run the named SQL definition and return its result."""
    return run_sql(folder, get_definition_sql(name))


def query_definitions(folder: str, dependencies: str, query: str) -> list[tuple]:
    """Run a query that depends on the given SQL definitions and return its rows."""
    return collect_rows(
        run_sql(folder, prepend_definitions(f"-- uses: {dependencies}\n{query}"))
    )


def collect_rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect a DataFrame or Arrow table as tuples, preserving row order."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    return list(zip(*(column.to_pylist() for column in table.columns)))


def assert_results_equal(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that two results have the same column names, types and rows."""
    actual, expected = (
        result.toArrow() if isinstance(result, DataFrame) else result
        for result in (actual, expected)
    )
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert_rows_equal(actual, collect_rows(expected))


def assert_rows_equal(actual: DataFrame | pa.Table, expected: Iterable[tuple]) -> None:
    """Assert that a result has exactly the expected rows in any order, comparing doubles to nine significant digits."""
    actual_rows, expected_rows = (
        sorted(rows, key=_row_sort_key) for rows in (collect_rows(actual), expected)
    )
    for row, other in zip(actual_rows, expected_rows):
        assert len(row) == len(other) and all(
            map(_values_equal, row, other)
        ), f"{row} != {other}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"


def _values_equal(value: object, other: object) -> bool:
    if isinstance(value, float) and isinstance(other, float):
        return (
            math.isclose(value, other, rel_tol=1e-9, abs_tol=1e-15)
            or math.isnan(value)
            and math.isnan(other)
        )
    return value == other


def _row_sort_key(row: tuple) -> tuple:
    doubles = [value for value in row if isinstance(value, float)]
    exact_values = [repr(value) for value in row if not isinstance(value, float)]
    return exact_values, [f"{value + 0:.5e}" for value in doubles], doubles


def square_ring_wkt(west: float, south: float, side: float) -> str:
    """Return a square ring as WKT."""
    corners = [(0, 0), (1, 0), (1, 1), (0, 1), (0, 0)]
    return f"({', '.join(f'{west + i * side} {south + j * side}' for i, j in corners)})"


def make_crime_row(
    x: float, y: float, day: date = date(2016, 6, 1), **overrides: object
) -> dict:
    """Build a valid crime row in the v1 schema."""
    return {
        "id": 1,
        "fecha": day,
        "franja_horaria": "12",
        "tipo_delito": "Theft",
        "lon": x,
        "lat": y,
        **overrides,
    }


def write_city(folder: Path, **tables: Sequence[Mapping]) -> str:
    """Write all raw tables, passed without the `raw_` prefix. Omitted tables are empty and omitted columns are null."""
    folder.mkdir(parents=True, exist_ok=True)
    for name, layout in LAYOUTS.items():
        rows = list(tables.pop(name.removeprefix("raw_"), []))
        pq.write_table(
            pa.Table.from_pylist(rows, to_arrow_schema(layout.schema)),
            folder / f"{name}.parquet",
        )
    assert not tables, f"unknown tables {list(tables)}"
    return str(folder)
