"""Approximate maximum inner product search using a distributed LSH forest.

Vectors are partitioned into cells by a short hash prefix, and each cell has its own `LSHForest`. A query searches its
own cell first. Its k-th best score there determines which prefix bits a true neighbor may differ in, and it probes
only the cells reached by flipping those bits. The cost therefore adapts to the data at the same recall: clustered
vectors need few cells and long prefixes, while unstructured vectors need most cells.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from beatgrid.frames import exprs
from beatgrid.llm.arrays import sizes_to_offsets, reuse_freed_memory
from beatgrid.llm.documents import repartition_and_group
from beatgrid.llm.forest import LSHForest, InnerProductSpace
from beatgrid.operators.lookup import Lookup
from beatgrid.sources.scratch import checkpoint, checkpoint_and_measure

_SQUARED_NORM_EXPR = "aggregate(embedding, 0D, (total, x) -> total + double(x) * x)"
_CELL_FAMILY = 0
# Fraction of the miss budget (1 - recall) allocated to cell pruning; the rest goes to the per-cell forest search.
_SKIPPING_SHARE = 0.25


def find_nearest_neighbors(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 20,
    recall: float = 0.98,
    num_trees: int = 64,
    task_rows: int = 8_192,
    seed: int = 0,
) -> DataFrame:
    """Return each query's approximate `k` nearest neighbors: `query_id`, 1-based `rank`, `vec_id` and exact `score`.

    Both inputs need `vec_id` and `embedding`; other columns are ignored. Self-matches are excluded. Each true neighbor
    is found with probability at least `recall`, and ties go to the smaller id. Rows with a null id are dropped, as are
    vectors that are null, zero, or have a null or non-finite component or squared norm. Shorter vectors are
    zero-padded. Duplicate rows count once. If several vectors share an id, the nearest is used; for queries, the
    maximum embedding is used. Empty input returns an empty DataFrame. Each task processes about `task_rows` vectors
    and as many queries.
    """
    stored, vector_stats = checkpoint_and_measure(
        _limit_duplicate_vectors(_filter_valid_vectors(vectors), k),
        size="max(size(embedding))",
        squared=f"max({_SQUARED_NORM_EXPR})",
    )
    unique_queries, query_stats = checkpoint_and_measure(
        _filter_valid_vectors(queries)
        .groupBy(F.col("vec_id").alias("query_id"))
        .agg(F.max("embedding").alias("query")),
        size="max(size(query))",
    )
    space = InnerProductSpace(
        max(vector_stats["size"] or 0, query_stats["size"] or 0),
        math.sqrt(vector_stats["squared"] or 1),
        seed,
    )
    min_cells = max(
        vector_stats["rows"] / task_rows,
        vectors.sparkSession.sparkContext.defaultParallelism,
        2,
    )
    num_bits = math.ceil(math.log2(min_cells))

    def assign_cell(column: str, to_unit_sphere: Callable[[np.ndarray], np.ndarray]):
        def compute_prefixes(embeddings: pa.Array) -> pa.Array:
            return pa.array(
                space.hashes(
                    to_unit_sphere(_to_matrix(embeddings, space)),
                    _CELL_FAMILY,
                    num_bits,
                )
            )

        return F.arrow_udf(compute_prefixes, "bigint")(column)

    def compute_probe_bits(embeddings: pa.Array, min_scores: pa.Array) -> pa.Array:
        return _select_probe_bits(
            space,
            _to_matrix(embeddings, space),
            min_scores.to_numpy(),
            num_bits,
            (1 - recall) * _SKIPPING_SHARE,
        )

    def search_task(cell_vectors: pa.Table, cell_queries: pa.Table) -> pa.Table:
        return _search_task(
            cell_vectors,
            cell_queries,
            space,
            num_trees,
            k,
            (1 - recall) * (1 - _SKIPPING_SHARE),
        )

    search = partial(
        _search_cells,
        stored.withColumn("cell", assign_cell("embedding", space.lifted)),
        search_task,
        task_rows,
    )
    initial_probes = unique_queries.withColumn(
        "cell", assign_cell("query", space.directions)
    )
    initial_neighbors = checkpoint(
        _select_top_k(search(initial_probes.withColumn("floor", F.lit(-math.inf))), k)
    )
    min_scores = initial_neighbors.filter(f"rank = {k}").selectExpr(
        "query_id", "score AS floor"
    )
    probe_queries = initial_probes.join(min_scores, "query_id", "left").fillna(
        -math.inf, "floor"
    )
    probe_queries = checkpoint(
        probe_queries.withColumn(
            "loose", F.arrow_udf(compute_probe_bits, "array<bigint>")("query", "floor")
        )
    )
    probe_cell = "aggregate(transform(loose, (bit, i) -> bit * getbit(choice, i)), cell, (other, bit) -> other ^ bit)"
    flip_combinations = probe_queries.selectExpr(
        "*", "explode(sequence(0, shiftleft(1L, size(loose)) - 1)) AS choice"
    )
    extra_probes = flip_combinations.filter("choice > 0").selectExpr(
        "query_id", "query", "floor", f"{probe_cell} AS cell"
    )
    return _select_top_k(
        initial_neighbors.drop("rank").unionByName(search(extra_probes)), k
    )


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    is_valid = (
        f"vec_id IS NOT NULL AND {_SQUARED_NORM_EXPR} BETWEEN 4.9E-324D AND 1.7E308D"
    )
    return vectors.selectExpr("bigint(vec_id) AS vec_id", "embedding").filter(is_valid)


def _limit_duplicate_vectors(vectors: DataFrame, k: int) -> DataFrame:
    """Keep the `k + 1` smallest ids per embedding. Identical vectors tie, so no others can appear in a result.

    Spark also applies this limit before the shuffle.
    """
    ranked = vectors.selectExpr(
        "*", "dense_rank() OVER (PARTITION BY embedding ORDER BY vec_id) AS copy"
    )
    return ranked.filter(f"copy <= {k + 1}").drop("copy").distinct()


def _search_cells(
    stored: DataFrame, search_task: Callable, task_rows: int, visits: DataFrame
) -> DataFrame:
    """Cogroup vectors and queries by cell and search each group.

    Skewed cells are salted: their vectors are split by `part` and their queries by `lane`.
    """
    combined = stored.selectExpr("cell", "true AS stored").unionByName(
        visits.selectExpr("cell", "false AS stored")
    )
    salt_counts = combined.groupBy(F.col("cell").alias("sized_cell")).agg(
        *exprs(
            f"ceil(count_if(stored) / {task_rows}) AS parts",
            f"ceil(count_if(NOT stored) / {task_rows}) AS lanes",
        )
    )
    salt_counts = Lookup(
        salt_counts.filter("parts > 0 AND lanes > 0"),
        tasks="coalesce(sum(parts * lanes), 1)",
    )

    def salt_and_group(df: DataFrame, *salt_exprs: str):
        salted = salt_counts.join(df, {"sized_cell": "cell"}).selectExpr(
            "* EXCEPT (parts, lanes)", *salt_exprs
        )
        return repartition_and_group(
            salted, 2 * salt_counts.stats["tasks"], "cell", "part", "lane"
        )

    vector_groups = salt_and_group(
        stored,
        "pmod(xxhash64(vec_id), parts) AS part",
        "explode(sequence(0, lanes - 1)) AS lane",
    )
    query_groups = salt_and_group(
        visits,
        "explode(sequence(0, parts - 1)) AS part",
        "pmod(xxhash64(query_id), lanes) AS lane",
    )
    return vector_groups.cogroup(query_groups).applyInArrow(
        search_task, "query_id bigint, vec_id bigint, score double"
    )


def _select_top_k(candidates: DataFrame, k: int) -> DataFrame:
    deduplicated = (
        candidates.repartition("query_id")
        .groupBy("query_id", "vec_id")
        .agg(F.max("score").alias("score"))
    )
    rank = (
        "row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id) AS rank"
    )
    return deduplicated.selectExpr("query_id", rank, "vec_id", "score").filter(
        f"rank <= {k}"
    )


def _search_task(
    vectors: pa.Table,
    queries: pa.Table,
    space: InnerProductSpace,
    num_trees: int,
    k: int,
    miss_prob: float,
) -> pa.Table:
    if not len(vectors) or not len(queries):
        return pa.table({})
    reuse_freed_memory()
    forest = LSHForest(
        space,
        num_trees,
        vectors["vec_id"].to_numpy(),
        _to_matrix(vectors["embedding"], space),
    )
    query_ids = queries["query_id"].to_numpy()
    results = forest.search(
        query_ids,
        _to_matrix(queries["query"], space),
        queries["floor"].to_numpy(),
        k,
        miss_prob,
    )
    neighbor_ids, scores = zip(*results)
    repeated_query_ids = np.repeat(query_ids, [len(ids) for ids in neighbor_ids])
    return pa.table(
        {
            "query_id": repeated_query_ids,
            "vec_id": np.concatenate(neighbor_ids),
            "score": np.concatenate(scores),
        }
    )


def _select_probe_bits(
    space: InnerProductSpace,
    queries: np.ndarray,
    min_scores: np.ndarray,
    num_bits: int,
    miss_prob: float,
) -> pa.ListArray:
    """Return the prefix bits to flip for each query in the multi-probe search.

    A vector at the query's minimum score differs in any of the remaining bits with probability at most `miss_prob`.
    """
    cosines = (min_scores / np.linalg.norm(queries, axis=1) / space.radius).clip(
        0, 1 - 1e-12
    )[:, None]
    margins = (
        np.abs(space.project(space.directions(queries), _CELL_FAMILY, num_bits))
        * cosines
        / np.sqrt(1 - cosines**2)
    )
    flip_probs = np.vectorize(math.erfc)(margins / math.sqrt(2)) / 2
    bit_order = np.argsort(flip_probs, axis=1)
    probe_mask = (
        np.take_along_axis(flip_probs, bit_order, axis=1).cumsum(axis=1) > miss_prob
    )
    return pa.ListArray.from_arrays(
        sizes_to_offsets(probe_mask.sum(axis=1)), 1 << bit_order[probe_mask]
    )


def _to_matrix(
    vectors: pa.Array | pa.ChunkedArray, space: InnerProductSpace
) -> np.ndarray:
    matrix = np.zeros((len(vectors), space.dimensions))
    value_mask = (
        np.arange(space.dimensions) < pc.list_value_length(vectors).to_numpy()[:, None]
    )
    matrix[value_mask] = pc.list_flatten(vectors).to_numpy()
    return matrix
