"""Facility location operators: geometric median, k-means and greedy maximum coverage."""

from __future__ import annotations

import itertools
import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from beatgrid.frames import exprs, create_small_dataframe, union_all
from beatgrid.functions.buffers import in_buffer
from beatgrid.functions.geometry import double, length
from beatgrid.functions.grid import CELL_KEYS, block_offsets, cell_center, cell_columns
from beatgrid.operators.lookup import Lookup
from beatgrid.operators.nearest import NearestIndex
from beatgrid.sources.scratch import checkpoint, checkpoint_and_measure, staged


def geometric_medians(
    points: DataFrame, key: str, tolerance: float = 0.001
) -> DataFrame:
    """Return each group's approximate geometric median, its `mean_distance` and the number of `points`.

    Each iteration computes the exact mean distance of the group's current estimate and aggregates the points
    into a polar grid around it. Replacing points with their cell centroid can only lower the mean distance, so
    the weighted median of the cells gives both the next estimate and a lower bound on the optimum. A group
    converges once it is within the relative `tolerance` of that bound, usually in the second iteration.
    """
    # The absolute term allows for double precision, which limits how close an estimate can get to the optimum.
    converged = f"mean_distance <= better.floor * {double(1 + tolerance)} + 4e-16 * (abs(guess_x) + abs(guess_y))"
    with staged(points.select(key, "x", "y")) as staged_points:
        means = [
            f"least(greatest(avg({axis}), min({axis})), max({axis})) AS guess_{axis}"
            for axis in "xy"
        ]
        estimates = staged_points.groupBy(*exprs(f"{key} AS _key")).agg(*exprs(*means))
        results = []
        for iteration in itertools.count():
            num_sectors = 32 if iteration == 0 else 64 * (iteration + 1)
            refined = _refine_medians(
                Lookup(estimates).join(staged_points, {"_key": key}), key, num_sectors
            )
            evaluated, metrics = checkpoint_and_measure(
                refined.selectExpr("*", f"{converged} AS proven"),
                open="count_if(NOT proven)",
            )
            results.append(
                evaluated.filter("proven").selectExpr(
                    key, "points", "guess_x AS x", "guess_y AS y", "mean_distance"
                )
            )
            if not metrics["open"]:
                return union_all(results)
            estimates = evaluated.filter("NOT proven").selectExpr(
                f"{key} AS _key", "better.x AS guess_x", "better.y AS guess_y"
            )


def _refine_medians(points: DataFrame, key: str, num_sectors: int) -> DataFrame:
    """Compute each group's current `mean_distance` and its next estimate, `better`, from a bounded-size summary."""

    @F.arrow_udf("struct<x:double,y:double,floor:double>")
    def weighted_median_udf(summaries: pa.Array) -> pa.Array:
        medians = [
            _weighted_median(cells.values.flatten().to_numpy().reshape(-1, 3))
            for cells in summaries
        ]
        return pa.array(
            medians, pa.struct([(name, pa.float64()) for name in ("x", "y", "floor")])
        )

    polar_scale = double(num_sectors / math.tau)
    polar_keys = [
        f"floor(ln(distance) * {polar_scale})",
        f"floor(atan2(y - guess_y, x - guess_x) * {polar_scale})",
    ]
    centroid = [
        f"least(greatest(guess_{a} + avg({a} - guess_{a}), min({a})), max({a})) AS {a}"
        for a in "xy"
    ]
    return (
        points.selectExpr("*", f"{length('x - guess_x', 'y - guess_y')} AS distance")
        .groupBy(key, "guess_x", "guess_y", *exprs(*polar_keys))
        .agg(*exprs("count(1) AS points", "sum(distance) AS distance", *centroid))
        .groupBy(key, "guess_x", "guess_y")
        .agg(
            *exprs(
                "sum(points) AS points",
                "sum(distance) / sum(points) AS mean_distance",
                "sort_array(collect_list(array(x, y, double(points)))) AS cells",
            )
        )
        .withColumn("better", weighted_median_udf("cells"))
        .drop("cells")
    )


def _weighted_median(cells: np.ndarray) -> tuple[float, float, float]:
    """Return the geometric median of (x, y, weight) rows and a lower bound on the minimum mean distance.

    Uses the ellipsoid method, which, unlike Weiszfeld's algorithm, does not converge more slowly when the
    median is one of the input points.
    """
    coords = cells[:, :2]
    weights = cells[:, 2] / cells[:, 2].sum()
    origin = coords[weights.argmax()]
    offsets = coords - origin

    def compute_mean_distance(point: np.ndarray) -> float:
        return weights @ np.hypot(*(point - offsets).T)

    center = best = np.zeros(2)
    upper_bound = compute_mean_distance(center)
    lower_bound = 0.0
    axes = np.eye(2) * 2.01 * upper_bound
    while upper_bound - lower_bound > 1e-5 * upper_bound:
        deltas = center - offsets
        distances = np.hypot(*deltas.T)
        gradient = axes.T @ (
            (weights / np.where(distances > 0, distances, np.inf)) @ deltas
        )
        mean_distance = weights @ distances
        gradient_norm = np.hypot(*gradient)
        lower_bound = max(lower_bound, mean_distance - gradient_norm)
        if mean_distance < upper_bound:
            best, upper_bound = center, mean_distance
        if gradient_norm > 0:
            direction = gradient / gradient_norm
            center = center - axes @ direction / 3
            axes = axes * math.sqrt(4 / 3) + (2 / 3 - math.sqrt(4 / 3)) * np.outer(
                axes @ direction, direction
            )
    return (*(origin + best), lower_bound)


def relocate_sites(
    sites: DataFrame, key: str, points: DataFrame, iterations: int
) -> DataFrame:
    """Relocate sites with Lloyd's k-means. The `points` column is each site's cluster size in the last iteration.

    Ties are broken by the smallest key, and a site with no assigned points keeps its position.
    """
    centroid = [
        f"IF(sum(points) > 0, sum({axis} * points) / sum(points), max({axis})) AS {axis}"
        for axis in "xy"
    ]
    with staged(points.select("x", "y")) as staged_points:
        for _ in range(iterations):
            index = NearestIndex(sites.selectExpr(key, "x", "y"))
            assigned = index.join(staged_points).selectExpr(
                key, "x", "y", "1L AS points"
            )
            members = assigned.unionByName(index.sites.selectExpr("*", "0L AS points"))
            sites = members.groupBy(key).agg(*exprs(*centroid, "sum(points) AS points"))
        return checkpoint(sites)


def greedy_cover(
    points: DataFrame, scale: int, radius: float, max_sites: int
) -> DataFrame:
    """Greedily select cells, each time taking the one whose buffered center covers the most uncovered points.

    Candidates are the non-empty cells; ties are broken by the smallest cell indexes. Points are scanned once and
    pre-aggregated by cell and by the set of nearby centers that cover them, which is all the selection needs.
    """
    cell_radius = math.floor(radius * scale + 0.5)
    offsets = block_offsets(cell_radius)
    east, north = (f"{axis} - {cell_center(f'cell_{axis}', scale)}" for axis in "xy")
    coverage_flags = [
        f"{in_buffer(f'east - {double(dx / scale)}', f'north - {double(dy / scale)}', radius)} AS covers_{i}"
        for i, (dx, dy) in enumerate(offsets)
    ]
    centers = ", ".join(
        f"IF(covers_{i}, named_struct('at_x', cell_x + {dx}, 'at_y', cell_y + {dy}), NULL)"
        for i, (dx, dy) in enumerate(offsets)
    )
    groups, metrics = checkpoint_and_measure(
        points.selectExpr("x", "y", *cell_columns(scale))
        .selectExpr(
            *CELL_KEYS, f"coalesce({east}, 0) AS east", f"coalesce({north}, 0) AS north"
        )
        .groupBy(*CELL_KEYS, *exprs(*coverage_flags))
        .count()
        .selectExpr(*CELL_KEYS, "count", f"array_compact(array({centers})) AS centers"),
        points="coalesce(sum(count), 0)",
    )
    selected, remaining = [], metrics["points"]
    while remaining and len(selected) < max_sites:
        is_selected = " OR ".join(
            ["false", *(f"c.at_x = {x} AND c.at_y = {y}" for _, x, y, *_ in selected)]
        )
        ranked = (
            groups.selectExpr(
                *CELL_KEYS,
                f"IF(exists(centers, c -> {is_selected}), 0, count) AS open",
                "centers",
            )
            .selectExpr(*CELL_KEYS, "open", "inline(centers)")
            .groupBy("at_x", "at_y")
            .agg(
                *exprs(
                    "sum(open) AS covered",
                    "bool_or(at_x = cell_x AND at_y = cell_y) AS is_candidate",
                )
            )
            .filter("is_candidate")
            .orderBy(F.desc("covered"), "at_x", "at_y")
            .take(max_sites)
        )
        for rank, row in enumerate(ranked):
            # A candidate's count and rank stay valid if it is too far from higher-ranked ones to share a point.
            may_overlap = any(
                max(abs(row.at_x - x), abs(row.at_y - y)) <= 2 * cell_radius
                for x, y, *_ in ranked[:rank]
            )
            if may_overlap or not remaining or len(selected) == max_sites:
                break
            remaining -= row.covered
            selected.append(
                (len(selected) + 1, row.at_x, row.at_y, row.covered, remaining)
            )
    schema = "pick int, cell_x bigint, cell_y bigint, covered bigint, remaining bigint"
    return create_small_dataframe(points.sparkSession, selected, schema)
