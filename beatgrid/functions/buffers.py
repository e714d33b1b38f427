"""Point buffers, modeled as in spatial databases: a regular 32-gon with one vertex due east.

Predicates never materialize the buffer polygon. Its symmetry gives closed-form expressions that support codegen.
Side `k` runs counterclockwise from vertex `k` to the next.
"""

from __future__ import annotations

import math

from beatgrid.functions.geometry import SQUARE_METERS_PER_SQUARE_DEGREE, double

SIDES = 32
SIDE_ANGLE = 2 * math.pi / SIDES


def apothem(radius: float) -> float:
    """Return the distance from a buffer's center to the midpoint of a side."""
    return radius * math.cos(SIDE_ANGLE / 2)


def half_side(radius: float) -> float:
    """Return half the length of one side."""
    return radius * math.sin(SIDE_ANGLE / 2)


def buffer_area_m2(radius: float) -> float:
    """Return the area of a buffer in square meters."""
    return SIDES * apothem(radius) * half_side(radius) * SQUARE_METERS_PER_SQUARE_DEGREE


def side_normals() -> list[tuple[float, float]]:
    """Return the outward unit normal of each side. Normals of opposite sides are exact negatives."""
    half = [
        (math.cos((side + 0.5) * SIDE_ANGLE), math.sin((side + 0.5) * SIDE_ANGLE))
        for side in range(SIDES // 2)
    ]
    return half + [(-x, -y) for x, y in half]


def buffer_vertices(x: str, y: str, radius: float) -> str:
    """Return the buffer's vertices counterclockwise from due east, without a closing vertex."""
    angle = f"k * {double(SIDE_ANGLE)}"
    vertex = f"named_struct('x', {x} + {double(radius)} * cos({angle}), 'y', {y} + {double(radius)} * sin({angle}))"
    return f"transform(sequence(0, {SIDES - 1}), k -> {vertex})"


def in_buffer(dx: str, dy: str, radius: float) -> str:
    """Check whether the point at offset (`dx`, `dy`) from a buffer's center is strictly inside the buffer.

    Reflecting the point into the first octant leaves four sides to test instead of 32.
    """
    major = f"greatest(abs({dx}), abs({dy}))"
    minor = f"least(abs({dx}), abs({dy}))"
    conditions = [
        f"{major} * {double(x)} + {minor} * {double(y)} < {double(apothem(radius))}"
        for x, y in side_normals()[: SIDES // 8]
    ]
    return f"({major} < {double(radius)} AND {' AND '.join(conditions)})"


def side_parallel_half_chord(offset: str, radius: float) -> str:
    """Return half the length of the chord parallel to a side, at `offset` (at most the apothem) from the center."""
    return _half_chord(
        offset, radius, [(side + 1) * SIDE_ANGLE for side in range(SIDES // 4)]
    )


def _half_chord(offset: str, radius: float, angles: list[float]) -> str:
    """Return the half-chord length to the first side hit; `angles` are between the side normals and the offset."""
    distances = [
        f"({double(apothem(radius))} - abs({offset}) * {double(math.cos(angle))}) / {double(math.sin(angle))}"
        for angle in angles
    ]
    return f"least({', '.join(distances)})"
