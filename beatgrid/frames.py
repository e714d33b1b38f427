"""General-purpose DataFrame utilities."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Mapping, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name. All inputs must have the same columns."""
    return reduce(lambda a, b: a.unionByName(b), dfs)


def exprs(*expressions: str) -> list[Column]:
    """Convert SQL expression strings to Columns for `groupBy` and `agg`, which do not parse expressions."""
    return [F.expr(expression) for expression in expressions]


def evaluate_once(**columns: str) -> str:
    """Wrap expensive expressions in a generator so that `selectExpr` evaluates them once per row.

    Catalyst inlines a column's expression into every filter and semi join that it pushes down,
    but it does not push them through the generator that produces the column.
    """
    return f"stack(1, {', '.join(columns.values())}) AS ({', '.join(columns)})"


def checksum(*columns: str) -> str:
    """Return an order-independent checksum aggregate: the row count and the sum of row hashes, as a string."""
    hash_args = ", ".join(f"{name}, {name} IS NULL" for name in columns)
    return (
        f"concat_ws('/', count(1), sum(cast(xxhash64({hash_args}) AS decimal(28, 0))))"
    )


def repartition_per_core(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition by `keys` into one partition per core, for expensive work on data too small to split by size."""
    return df.repartition(df.sparkSession.sparkContext.defaultParallelism, *keys)


def count_table_rows(tables: Mapping[str, DataFrame], name_col: str) -> DataFrame:
    """Return one row per table with its name and `row_count`."""
    return union_all(
        df.selectExpr(f"'{name}' AS {name_col}", "count(1) AS row_count")
        for name, df in tables.items()
    )


def create_small_dataframe(
    spark: SparkSession, rows: Sequence[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame from a few local rows, using Arrow to avoid starting Python workers to read them."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def chunk_batches(
    batches: Iterator[pa.RecordBatch], target_rows: int
) -> Iterator[pa.Table]:
    """Combine a task's Arrow batches into tables of about `target_rows` rows to bound memory usage."""
    buffer, row_count = [], 0
    for batch in batches:
        buffer.append(batch)
        row_count += len(batch)
        if row_count >= target_rows:
            yield pa.Table.from_batches(buffer)
            buffer, row_count = [], 0
    if row_count:
        yield pa.Table.from_batches(buffer)
