"""Shared helpers for document tables, which have an integer `doc_id` and a `text` column.

A document is keyed by its id and a hash of its text. Rows with the same key are repeat deliveries of one document:
they get the same result and are not treated as duplicates of each other. Different texts with the same id are
separate documents, and documents with a null id sort last.
"""

from __future__ import annotations

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F

from beatgrid.llm.words import CHUNK_BYTES, ROW_BYTES, iter_chunk_slices
from beatgrid.operators.lookup import Lookup
from beatgrid.sources.scratch import checkpoint

DOC_KEY_COLUMNS = ["doc", "version"]
DOC_KEY_SCHEMA = "doc bigint, version bigint"
DOC_KEY_EXPRS = {
    "doc": f"coalesce(bigint(doc_id), {2**63 - 1}L)",
    "version": "xxhash64(text)",
}

_ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
_TASKS_PER_CORE, _GROUPS_PER_TASK = 16, 32


def select_with_doc_key(docs: DataFrame, *columns: str) -> DataFrame:
    """Select `DOC_KEY_COLUMNS` and the given expressions. The key is never null and defines the document order."""
    return docs.selectExpr(
        *(f"{expr} AS {name}" for name, expr in DOC_KEY_EXPRS.items()), *columns
    )


def join_to_documents(
    docs: DataFrame, results: DataFrame | Lookup, how: str = "left"
) -> DataFrame:
    """Join results on `DOC_KEY_COLUMNS`, nesting each document row in a `document` struct to avoid name collisions."""
    nested = docs.selectExpr(
        "struct(*) AS document",
        *(f"{expr} AS own_{name}" for name, expr in DOC_KEY_EXPRS.items()),
    )
    join_keys = {name: f"own_{name}" for name in DOC_KEY_COLUMNS}
    lookup = results if isinstance(results, Lookup) else Lookup(results)
    return lookup.join(nested, join_keys, how, skewed=False).withColumnsRenamed(
        {alias: name for name, alias in join_keys.items()}
    )


def unwrap_documents(joined: DataFrame, *columns: str) -> DataFrame:
    """Flatten the `document` struct, adding or overwriting its fields with the top-level `text` and given columns.

    If the documents have an `n_chars` column, it is recomputed from the new text.
    """
    updates = {name: F.col(name) for name in ("text", *columns)}
    if "n_chars" in joined.schema["document"].dataType.names:
        updates["n_chars"] = F.length("text").cast("bigint")
    document = F.col("document")
    for name, value in updates.items():
        document = document.withField(name, value)
    return joined.select(document.alias("document")).select("document.*")


def checkpoint_and_release_shuffles(df: DataFrame) -> DataFrame:
    """Checkpoint the small result of large shuffles and free the shuffle files without waiting for Spark's cleanup."""
    result = checkpoint(df)
    df._jdf.queryExecution().toRdd().cleanShuffleDependencies(True)
    return result


def use_small_batches(spark: SparkSession) -> None:
    """Limit Arrow batches sent to Python to 8 MB for the rest of the session, unless a limit is already configured.

    Several copies of each batch are held off-heap and in the Python worker, which adds up on small executors.
    """
    if spark.conf.get(_ARROW_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES_CONF, "8m")


def measure_text_bytes(docs: DataFrame) -> int:
    """Return the total text size in bytes, including per-row overhead, for deciding how to partition the work."""
    return (
        docs.selectExpr(f"sum(coalesce(octet_length(text), 0) + {ROW_BYTES})").first()[
            0
        ]
        or 0
    )


def choose_num_partitions(spark: SparkSession, num_groups: int) -> int:
    """Choose a shuffle partition count for groups of bounded size: one per group, until each core has many tasks.

    Shuffle metadata grows with the product of map and reduce task counts, so millions of groups must share tasks.
    """
    return min(
        num_groups,
        max(
            _TASKS_PER_CORE * spark.sparkContext.defaultParallelism,
            num_groups // _GROUPS_PER_TASK,
        ),
    )


def repartition_and_group(df: DataFrame, num_groups: int, *keys: str) -> GroupedData:
    """Repartition and group by keys with about `num_groups` values. Tasks pass groups to Python one at a time."""
    return df.repartition(
        choose_num_partitions(df.sparkSession, num_groups), *keys
    ).groupBy(*keys)


def make_text_udf(
    func: Callable[..., pa.Array], return_type: str, chunk_bytes: int = CHUNK_BYTES
) -> Callable[..., Column]:
    """Create an Arrow UDF that calls `func` on each chunk of texts and the corresponding rows of any other columns."""

    def apply_in_chunks(*columns: pa.Array) -> pa.Array:
        results = [
            func(*(column[rows] for column in columns))
            for rows in iter_chunk_slices(columns[0], chunk_bytes)
        ]
        return pa.concat_arrays(results)

    return F.arrow_udf(apply_in_chunks, return_type)
