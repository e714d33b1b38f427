"""Connected components of graphs, adjacent grid cells and nearby points."""

from __future__ import annotations

import itertools
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from beatgrid.frames import exprs, chunk_batches
from beatgrid.functions.geometry import double
from beatgrid.functions.grid import (
    CELL_KEYS,
    block_offsets,
    explode_offsets,
    scale_for_cell_size,
)
from beatgrid.operators.lookup import Lookup
from beatgrid.operators.neighbors import filter_with_neighbor
from beatgrid.sources.scratch import checkpoint, checkpoint_and_measure

_EDGES_PER_CHUNK = 1_000_000


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Replace the bigint `node` column with `cluster`, the ID of the node's connected component.

    `edges` has endpoint columns `a` and `b`. In each iteration, every task contracts its local components,
    and each node takes its lowest-ranked root under a new random ranking. The graph shrinks by at least a
    constant factor, so even long chains converge in a logarithmic number of iterations.
    """
    clusters = nodes.withColumnRenamed("node", "cluster")
    for seed in itertools.count(1):
        canonical_edges = edges.filter("a != b").selectExpr(
            "least(a, b) AS a", "greatest(a, b) AS b"
        )
        edges, metrics = checkpoint_and_measure(canonical_edges.distinct())
        if not metrics["rows"]:
            return clusters
        # Coalesce because more edges per task means fewer iterations.
        coalesced = edges.coalesce(metrics["rows"] // _EDGES_PER_CHUNK + 1)
        local_roots = coalesced.mapInArrow(
            partial(_contract_local_components, seed=seed),
            "_node bigint, root bigint, rank bigint",
        )
        parents = Lookup(
            local_roots.groupBy("_node").agg(*exprs("min_by(root, rank) AS _parent"))
        )
        clusters = _replace_with_parent(parents, clusters, "cluster")
        edges = _replace_with_parent(
            parents, _replace_with_parent(parents, edges, "a"), "b"
        )


def cluster_adjacent_cells(cells: DataFrame) -> DataFrame:
    """Assign the same `cluster` to cells that share a side or corner. Input cells must be distinct."""
    nodes = checkpoint(cells.selectExpr("*", "monotonically_increasing_id() AS node"))
    return connected_components(nodes, _find_nearby_cell_pairs(nodes, 1))


def cluster_nearby_points(points: DataFrame, distance: float) -> DataFrame:
    """Assign the same `cluster` to points less than `distance` apart (single-linkage clustering).

    Graph nodes are cells small enough that all their points are connected, and one nearby pair of points
    is enough to link two cells. A dense group of points is therefore a single node rather than a clique.
    """
    scale = scale_for_cell_size(distance / 1.5)
    # Keep cell indexes as doubles so that even extreme coordinates map to their own cell.
    binned_points = checkpoint(
        points.selectExpr(
            "*", *[f"rint({axis} * {double(scale)}) AS cell_{axis}" for axis in "xy"]
        )
    )
    nodes = checkpoint(
        binned_points.select(*CELL_KEYS)
        .distinct()
        .selectExpr("*", "monotonically_increasing_id() AS node")
    )
    node_points = binned_points.join(nodes, CELL_KEYS).drop(*CELL_KEYS)
    distinct_points = checkpoint(node_points.select("node", "x", "y").distinct())
    probes = _find_nearby_cell_pairs(nodes, int(distance * scale) + 1).join(
        distinct_points.withColumnRenamed("node", "a"), "a"
    )
    edges = filter_with_neighbor(
        probes, distinct_points.withColumnRenamed("node", "b"), ["b"], distance
    )
    return connected_components(node_points, edges)


def _find_nearby_cell_pairs(nodes: DataFrame, max_offset: int) -> DataFrame:
    """Return node pairs (`a`, `b`) at most `max_offset` cells apart on both axes, each unordered pair once."""
    forward_offsets = [
        offset for offset in block_offsets(max_offset) if offset > (0, 0)
    ]
    shifted = nodes.selectExpr("*", explode_offsets(forward_offsets)).selectExpr(
        "node AS a", "cell_x + dx AS cell_x", "cell_y + dy AS cell_y"
    )
    return shifted.join(
        nodes.selectExpr("node AS b", *CELL_KEYS).hint("merge"), CELL_KEYS
    ).select("a", "b")


def _replace_with_parent(parents: Lookup, df: DataFrame, column: str) -> DataFrame:
    joined = parents.join(df, {"_node": column}, "left")
    return joined.selectExpr(
        f"* EXCEPT ({column}, _parent)", f"coalesce(_parent, {column}) AS {column}"
    )


def _contract_local_components(
    batches: Iterator[pa.RecordBatch], seed: int
) -> Iterator[pa.RecordBatch]:
    """Map each node in a chunk of edges to the node with the lowest random rank in its local component."""
    # Multiplication by an odd number and xorshift are both bijective, so ranks never collide.
    multipliers = (
        np.random.default_rng(seed).integers(2**62, size=2, dtype=np.uint64) * 2 + 1
    )
    for edges in chunk_batches(batches, _EDGES_PER_CHUNK):
        endpoints = np.concatenate([edges["a"].to_numpy(), edges["b"].to_numpy()])
        hashes = endpoints.astype(np.uint64) * multipliers[0]
        hashes = ((hashes ^ (hashes >> 32)) * multipliers[1]).astype(np.int64)
        ranks, first_indexes, inverse = np.unique(
            hashes, return_index=True, return_inverse=True
        )
        roots = label_components(len(ranks), *np.split(inverse, 2))
        yield pa.record_batch(
            {
                "_node": endpoints[first_indexes],
                "root": endpoints[first_indexes][roots],
                "rank": ranks[roots],
            }
        )


def label_components(num_nodes: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Label each node with the smallest node index in its connected component."""
    roots = np.arange(num_nodes)
    while (roots[a] != roots[b]).any():
        np.minimum.at(
            roots, np.maximum(roots[a], roots[b]), np.minimum(roots[a], roots[b])
        )
        while (roots != roots[roots]).any():
            roots = roots[roots]
    return roots
