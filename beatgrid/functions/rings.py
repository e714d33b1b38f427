"""Polygonization of a shape's unordered boundary edges. Runs on executors, once per shape."""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator, Sequence
from itertools import pairwise, product

import pyarrow as pa

Point = tuple[float, float]
Ring = list[Point]

ARROW_SHAPE = pa.list_(
    pa.list_(pa.list_(pa.struct([("x", pa.float64()), ("y", pa.float64())])))
)

# Edge endpoints within this distance, in degrees, are snapped to the same vertex.
_SNAP_TOLERANCE = 1e-12


def trace_polygons(edges: Sequence[Sequence[float]]) -> list[list[Ring]]:
    """Build polygons (a shell and its holes) from directed edges (x1, y1, x2, y2) with the interior on their left."""
    rings = [
        ring
        for walk in _trace_closed_walks(_build_snapped_adjacency(edges))
        for ring in _split_into_simple_rings(walk)
    ]
    polygons = [
        [ring] for ring in sorted(rings, key=_signed_area) if _signed_area(ring) > 0
    ]
    for hole in (ring for ring in rings if _signed_area(ring) < 0):
        (ax, ay), (bx, by) = max(pairwise(hole), key=lambda edge: math.dist(*edge))
        smallest_enclosing = next(
            polygon
            for polygon in polygons
            if _contains_point(polygon[0], (ax + bx) / 2, (ay + by) / 2)
        )
        smallest_enclosing.append(hole)
    return polygons


def _build_snapped_adjacency(
    edges: Sequence[Sequence[float]],
) -> dict[Point, list[Point]]:
    """Build a directed adjacency list, snapping nearby endpoints together and canceling opposite edges."""
    vertices: dict[tuple[int, int], Point] = {}
    # Far from the origin, the spacing between doubles exceeds the default tolerance.
    tolerance = max(
        _SNAP_TOLERANCE,
        2 * math.ulp(max(abs(value) for edge in edges for value in edge)),
    )

    def snap_vertex(x: float, y: float) -> Point:
        i = math.floor(x / tolerance)
        j = math.floor(y / tolerance)
        candidates = (
            vertices[cell]
            for cell in product((i, i - 1, i + 1), (j, j - 1, j + 1))
            if cell in vertices
        )
        return next(candidates, None) or vertices.setdefault((i, j), (x, y))

    adjacency = defaultdict(list)
    for x1, y1, x2, y2 in edges:
        start = snap_vertex(x1, y1)
        end = snap_vertex(x2, y2)
        if start in adjacency[end]:
            adjacency[end].remove(start)
        elif start != end:
            adjacency[start].append(end)
    return adjacency


def _trace_closed_walks(adjacency: dict[Point, list[Point]]) -> Iterator[Ring]:
    """Yield closed walks, always taking the sharpest left turn to separate polygons that touch at a point."""
    visited = set()
    for start, successors in adjacency.items():
        for end in successors:
            edge, walk = (start, end), [start]
            while edge not in visited:
                visited.add(edge)
                previous, current = edge
                walk.append(current)
                edge = current, max(
                    adjacency[current],
                    key=lambda candidate: _turn_angle(previous, current, candidate),
                )
            yield walk


def _split_into_simple_rings(walk: Ring) -> Iterator[Ring]:
    """Split a closed walk into simple rings at repeated vertices, such as where a hole touches its shell."""
    path: Ring = []
    positions: dict[Point, int] = {}
    for point in walk:
        if point in positions:
            yield [*path[positions[point] :], point]
            while path[-1] != point:
                del positions[path.pop()]
        else:
            positions[point] = len(path)
            path.append(point)


def _turn_angle(a: Point, b: Point, c: Point) -> float:
    ux = b[0] - a[0]
    uy = b[1] - a[1]
    vx = c[0] - b[0]
    vy = c[1] - b[1]
    return math.atan2(ux * vy - uy * vx, ux * vx + uy * vy)


def _signed_area(ring: Ring) -> float:
    x0, y0 = ring[0]
    return (
        sum(
            (ax - x0) * (by - y0) - (bx - x0) * (ay - y0)
            for (ax, ay), (bx, by) in pairwise(ring)
        )
        / 2
    )


def _contains_point(ring: Ring, x: float, y: float) -> bool:
    crossing_edges = ((a, b) for a, b in pairwise(ring) if (a[1] > y) != (b[1] > y))
    return (
        sum(
            x < ax + (bx - ax) * (y - ay) / (by - ay)
            for (ax, ay), (bx, by) in crossing_edges
        )
        % 2
        == 1
    )
