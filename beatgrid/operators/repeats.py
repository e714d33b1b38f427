"""Near-repeat detection: events close in space and time to an earlier event with the same key."""

from __future__ import annotations

from pyspark.sql import DataFrame

from beatgrid.frames import exprs, union_all
from beatgrid.functions.grid import scale_for_cell_size
from beatgrid.operators.lookup import Lookup
from beatgrid.operators.neighbors import (
    bounding_boxes,
    assign_cells,
    filter_with_neighbor,
)
from beatgrid.sources.scratch import checkpoint, staged

# Extreme coordinates are clamped to the outermost cells, so points in those cells may be far apart.
_ON_GRID = (
    f"least(_cell_x, _cell_y) > {-(2**62)} AND greatest(_cell_x, _cell_y) < {2**62}"
)
_IS_SINGLE_POINT = "_min_x = _max_x AND _min_y = _max_y"


def count_repeats(events: DataFrame, key: str, distance: float, days: int) -> DataFrame:
    """Count `events` and `repeats` per `key` and `day`.

    A repeat is an event closer than `distance` to one with the same key from 1 to `days` days earlier.

    Events are aggregated once into a bounding box per small cell, key and day. In dense areas, most boxes are resolved
    by an earlier box in the same cell. Only unresolved boxes need a neighbor search, and only those with multiple
    distinct locations require rereading the events.
    """
    scale = scale_for_cell_size(distance / 1.5)
    box_keys = ["_cell_x", "_cell_y", key, "day"]
    # Join on periods several lookback windows long, so only events near the end of one are replicated to the next.
    period_days = 6 * days

    def explode_to_periods(df: DataFrame) -> DataFrame:
        periods = f"explode(sequence((day + 1) DIV {period_days}, (day + {days}) DIV {period_days})) AS period"
        return df.selectExpr("* EXCEPT (day)", periods, "day AS earlier_day")

    with staged(events.select(key, "day", "x", "y")) as points:
        gap_days = (
            f"day - lag(day) OVER (PARTITION BY _cell_x, _cell_y, {key} ORDER BY day)"
        )
        is_resolved = f"({gap_days} <= {days} AND {_ON_GRID}) IS TRUE AS settled"
        boxes = checkpoint(
            bounding_boxes(assign_cells(points, scale), box_keys).selectExpr(
                "*", is_resolved
            )
        )
        single_point_boxes = boxes.filter(f"NOT settled AND {_IS_SINGLE_POINT}").select(
            key, "day", "_min_x", "_min_y", "_points"
        )
        multi_point_boxes = boxes.filter(
            f"NOT settled AND NOT ({_IS_SINGLE_POINT})"
        ).selectExpr(*[f"{c} AS _{c}" for c in box_keys])
        box_points = Lookup(multi_point_boxes).join(
            assign_cells(points, scale), {f"_{c}": c for c in box_keys}, "left_semi"
        )
        unresolved = (
            box_points.groupBy(key, "day", *exprs("_x AS x", "_y AS y"))
            .count()
            .union(single_point_boxes)
        )
        probes = unresolved.selectExpr("*", f"day DIV {period_days} AS period")
        in_window = f"day - earlier_day BETWEEN 1 AND {days}"
        summary = (explode_to_periods(boxes.drop("settled")), scale)
        matches = filter_with_neighbor(
            probes,
            explode_to_periods(points),
            [key, "period"],
            distance,
            in_window,
            summary,
        )
        counts = union_all(
            [
                boxes.selectExpr(
                    key,
                    "day",
                    "_points AS events",
                    "IF(settled, _points, 0) AS repeats",
                ),
                matches.selectExpr(key, "day", "0L AS events", "count AS repeats"),
            ]
        )
        return checkpoint(
            counts.groupBy(key, "day").agg(
                *exprs("sum(events) AS events", "sum(repeats) AS repeats")
            )
        )
