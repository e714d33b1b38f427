"""Polygon adjacency based on exactly matching vertices and edges."""

from __future__ import annotations

from pyspark.sql import DataFrame

from beatgrid.frames import exprs
from beatgrid.functions.geometry import length
from beatgrid.operators.containment import shape_edges


def find_shared_borders(shapes: DataFrame, key: str) -> DataFrame:
    """Return one row per shape and `neighbor`, with their `shared_vertices` and the `shared_length` of their edges.

    Vertices are treated as zero-length edges, so a single self-join on endpoints matches both. The join
    produces only shapes that actually touch, with no candidate pairs to refine.
    """
    join_keys = ["x1", "y1", "x2", "y2"]
    segment_structs = ", ".join(
        f"named_struct('x1', x{a}, 'y1', y{a}, 'x2', x{b}, 'y2', y{b})"
        for a, b in ((1, 1), (1, 2), (2, 2))
    )
    segments = (
        shape_edges(shapes, [key])
        .selectExpr(key, f"inline(array({segment_structs}))")
        .distinct()
    )
    return (
        segments.join(
            segments.withColumnRenamed(key, "neighbor").hint("merge"), join_keys
        )
        .filter(f"{key} != neighbor")
        .groupBy(key, "neighbor")
        .agg(
            *exprs(
                "count_if(x1 = x2 AND y1 = y2) AS shared_vertices",
                f"sum({length('x2 - x1', 'y2 - y1')}) AS shared_length",
            )
        )
    )
