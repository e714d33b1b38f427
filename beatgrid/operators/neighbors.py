"""Distance-based semi join that avoids all-pairs comparisons in dense areas.

Neighbors are aggregated into a bounding box per grid cell. A box entirely out of range is pruned,
and a box with an entire side in range guarantees a match. Only the unresolved cells are expanded:
into finer cells while they remain dense, and finally into individual points.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from beatgrid.frames import exprs, union_all
from beatgrid.functions.geometry import double, length
from beatgrid.functions.grid import scale_for_cell_size
from beatgrid.operators.lookup import Lookup, find_hot_keys, shuffle_join
from beatgrid.sources.scratch import checkpoint, checkpoint_and_measure

_CELL = ["_cell_x", "_cell_y"]
_BBOX_AGGREGATES = {
    f"_{bound}_{axis}": f"{bound}(_{axis})" for bound in ("min", "max") for axis in "xy"
}

# Cell width for joining probes to boxes, in multiples of the search distance. Wide cells limit box replication.
_JOIN_CELL_WIDTH = 8

# Each iteration splits cells by this factor on both axes, until they are `_MAX_SCALE` times smaller than the distance.
_SPLIT_FACTOR = 4
_MAX_SCALE = 2**30

# Switch to comparing individual points once that takes at most this many comparisons per unresolved probe.
_COMPARISONS_PER_PROBE = 256


def filter_with_neighbor(
    probes: DataFrame,
    neighbors: DataFrame,
    keys: Sequence[str],
    distance: float,
    where: str = "true",
    summary: tuple[DataFrame, float] | None = None,
) -> DataFrame:
    """Return the probes that have a neighbor with the same `keys` closer than `distance`. Probe rows must be distinct.

    Both DataFrames need `x` and `y` columns. Neighbors may have additional low-cardinality columns, which the
    `where` condition compares with the probe's columns. To reuse precomputed `bounding_boxes`, pass them and
    their grid scale as `summary`.
    """
    probe_cols = probes.columns
    scale = summary[1] if summary else scale_for_cell_size(2 * distance)
    box_cols = [
        *_CELL,
        *(name for name in neighbors.columns if name not in (*keys, "x", "y")),
    ]
    join_cols, matches = [*box_cols, *keys], []
    neighbors = assign_cells(neighbors, scale)
    boxes = summary[0] if summary else bounding_boxes(neighbors, join_cols)
    join_scale = scale_for_cell_size(_JOIN_CELL_WIDTH * distance)
    keyed_probes = probes.selectExpr(
        "*", *[f"floor({axis} * {double(join_scale)}) AS _at_{axis}" for axis in "xy"]
    )
    pairs = _salted_join(
        keyed_probes,
        _explode_to_nearby_cells(boxes, join_scale, distance, "_at"),
        ["_at_x", "_at_y", *keys],
    )
    while True:
        probe_results, stats = checkpoint_and_measure(
            _summarize_probe_matches(
                pairs.filter(where), probe_cols, box_cols, distance
            ),
            doubts="count_if(NOT _proven)",
            comparisons="sum(IF(_proven, 0, _points))",
        )
        matches.append(probe_results.filter("_proven").selectExpr(*probe_cols))
        if not stats["doubts"]:
            return union_all(matches)

        unresolved = probe_results.filter("NOT _proven").selectExpr(
            *probe_cols, "inline(_boxes)"
        )
        candidate_cells = Lookup(
            unresolved.selectExpr(
                *[f"{name} AS _{name}" for name in join_cols]
            ).distinct()
        )
        neighbors = candidate_cells.join(
            neighbors, {f"_{name}": name for name in join_cols}, "left_semi"
        ).distinct()
        if (
            stats["comparisons"] <= _COMPARISONS_PER_PROBE * stats["doubts"]
            or scale * distance > _MAX_SCALE
        ):
            point_matches = _salted_join(
                unresolved,
                neighbors,
                join_cols,
                "left_semi",
                f"{length('x - _x', 'y - _y')} < {double(distance)}",
            )
            return union_all(
                [*matches, point_matches.selectExpr(*probe_cols).distinct()]
            )
        scale *= _SPLIT_FACTOR
        neighbors = checkpoint(assign_cells(neighbors.drop(*_CELL), scale))
        unresolved = _explode_to_nearby_cells(
            unresolved.drop(*_CELL), scale, 0, "_cell"
        ).drop(*_BBOX_AGGREGATES)
        pairs = _salted_join(
            unresolved, bounding_boxes(neighbors, join_cols), join_cols
        )


def assign_cells(neighbors: DataFrame, scale: float) -> DataFrame:
    """Rename the coordinates to `_x` and `_y` and add each point's grid cell."""
    neighbors = neighbors.withColumnsRenamed({"x": "_x", "y": "_y"})
    return neighbors.selectExpr(
        "*", *[f"floor(_{axis} * {double(scale)}) AS _cell_{axis}" for axis in "xy"]
    )


def bounding_boxes(neighbors: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Group the output of `assign_cells` by `keys` and compute each group's point count and bounding box."""
    bounds = [f"{aggregate} AS {name}" for name, aggregate in _BBOX_AGGREGATES.items()]
    return neighbors.groupBy(*keys).agg(*exprs("count(1) AS _points", *bounds))


def _explode_to_nearby_cells(
    boxes: DataFrame, scale: float, padding: float, prefix: str
) -> DataFrame:
    """Explode each box into one row per grid cell within `padding` of it."""
    for axis in "xy":
        low = f"_min_{axis} - {double(padding)}"
        high = f"_max_{axis} + {double(padding)}"
        cells = f"sequence(floor(({low}) * {double(scale)}), floor(({high}) * {double(scale)}))"
        boxes = boxes.selectExpr("*", f"explode({cells}) AS {prefix}_{axis}")
    return boxes


def _summarize_probe_matches(
    pairs: DataFrame,
    probe_cols: Sequence[str],
    box_cols: Sequence[str],
    distance: float,
) -> DataFrame:
    """Return one row per probe that has a box in range.

    `_proven` marks a guaranteed match. Otherwise, `_boxes` lists the unresolved boxes and `_points` counts their points.
    """
    gap_x, gap_y = (
        f"greatest(_min_{axis} - {axis}, {axis} - _max_{axis}, 0)" for axis in "xy"
    )
    near_x, near_y, far_x, far_y = (
        f"{func}(abs({axis} - _min_{axis}), abs({axis} - _max_{axis}))"
        for func in ("least", "greatest")
        for axis in "xy"
    )
    # Every side of a bounding box touches a point, so a side entirely in range guarantees a match.
    side_in_range = (
        f"least({length(near_x, far_y)}, {length(far_x, near_y)}) < {double(distance)}"
    )
    return (
        pairs.filter(f"{length(gap_x, gap_y)} < {double(distance)}")
        .selectExpr("*", f"{side_in_range} AS _proves")
        .groupBy(*probe_cols)
        .agg(
            *exprs(
                "bool_or(_proves) AS _proven",
                f"collect_list(IF(_proves, NULL, struct({', '.join([*box_cols, *_BBOX_AGGREGATES])}))) AS _boxes",
                "sum(_points) AS _points",
            )
        )
    )


def _salted_join(
    probes: DataFrame,
    side: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    where: str = "true",
) -> DataFrame:
    """Run a shuffle join, salting hot keys to spread the probes of dense cells across tasks."""
    keys = {f"_side_{name}": name for name in on}
    side = side.withColumnsRenamed({name: renamed for renamed, name in keys.items()})
    return shuffle_join(
        probes, side, keys, how, where, find_hot_keys(probes, side, keys)
    )
