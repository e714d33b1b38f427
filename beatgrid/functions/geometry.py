"""Planar geometry as Spark SQL expressions.

A point is two doubles, `x` (longitude) and `y` (latitude). A ring is an array of points, a polygon an
array of rings with its shell first, and a shape an array of polygons. An empty shape has no polygons.
"""

from __future__ import annotations

SHAPE_TYPE = "array<array<array<struct<x:double,y:double>>>>"

# Area calculations approximate one degree as 100 km on both axes.
SQUARE_METERS_PER_SQUARE_DEGREE = 1e10
SQUARE_METERS_PER_SQUARE_KM = 1e6


def double(value: float) -> str:
    """Format a value as an exact DOUBLE literal. Spark would parse a bare `0.1` as a DECIMAL."""
    return f"({float(value)!r}D)"


def is_finite(value: str) -> str:
    """Check whether a value is finite: false for NaN and infinities, null for null."""
    return f"(abs({value}) < double('inf'))"


def point_columns(lon: str = "lon", lat: str = "lat") -> list[str]:
    """Derive `x` and `y` from two coordinate columns; both are null unless both inputs are finite."""
    both_finite = f"{is_finite(lon)} AND {is_finite(lat)}"
    return [
        f"IF({both_finite}, {lon}, NULL) AS x",
        f"IF({both_finite}, {lat}, NULL) AS y",
    ]


def on_globe(x: str = "x", y: str = "y") -> str:
    """Check whether two columns hold a valid longitude and latitude."""
    return f"(abs({x}) <= 180 AND abs({y}) <= 90)"


def squared_length(dx: str, dy: str) -> str:
    """Return the squared Euclidean length of a vector."""
    return f"(({dx}) * ({dx}) + ({dy}) * ({dy}))"


def length(dx: str, dy: str) -> str:
    """Return the Euclidean length of a vector."""
    return f"sqrt{squared_length(dx, dy)}"


def array_sum(values: str) -> str:
    """Return the sum of an array of doubles, or 0 if it is empty."""
    return f"aggregate({values}, 0D, (total, term) -> total + term)"


def next_vertices(ring: str) -> str:
    """Return the successor of each vertex in a ring, wrapping from the last to the first."""
    return f"concat(slice({ring}, 2, size({ring})), slice({ring}, 1, 1))"


def signed_ring_area(ring: str) -> str:
    """Return a ring's signed area using the shoelace formula; negative if the ring is clockwise.

    Coordinates are taken relative to the first vertex to avoid catastrophic cancellation.
    """
    x0, y0 = f"{ring}[0].x", f"{ring}[0].y"
    cross_product = (
        f"(a, b) -> (a.x - {x0}) * (b.y - {y0}) - (b.x - {x0}) * (a.y - {y0})"
    )
    return f"({array_sum(f'zip_with({ring}, {next_vertices(ring)}, {cross_product})')} / 2)"


def ring_length(ring: str) -> str:
    """Return the length of a ring in degrees."""
    return array_sum(
        f"zip_with({ring}, {next_vertices(ring)}, (a, b) -> {length('b.x - a.x', 'b.y - a.y')})"
    )


def shape_vertices(shape: str) -> str:
    """Flatten a shape into a single array of vertices."""
    return f"flatten(flatten({shape}))"


def shape_area(shape: str) -> str:
    """Return the area in square degrees (shells minus holes, regardless of winding order), or null if empty."""
    ring_areas = f"transform(polygon, (ring, i) -> IF(i = 0, 1, -1) * abs({signed_ring_area('ring')}))"
    return f"IF(size({shape}) > 0, {array_sum(f'flatten(transform({shape}, polygon -> {ring_areas}))')}, NULL)"


def shape_perimeter(shape: str) -> str:
    """Return the total length of all rings in degrees."""
    return array_sum(f"transform(flatten({shape}), ring -> {ring_length('ring')})")


def shape_counts(shape: str) -> list[str]:
    """Return the count columns `polygons`, `rings` and `vertices` for a shape."""
    return [
        f"size({shape}) AS polygons",
        f"size(flatten({shape})) AS rings",
        f"size({shape_vertices(shape)}) AS vertices",
    ]


def bounds(vertices: str) -> list[str]:
    """Return the bounding box columns `min_x`, `min_y`, `max_x` and `max_y` for an array of points."""
    return [
        f"array_{agg}({vertices}.{axis}) AS {agg}_{axis}"
        for agg in ("min", "max")
        for axis in "xy"
    ]
