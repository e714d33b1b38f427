"""Expressions for square spatial grids.

A grid's `scale` is its number of cells per degree. Scales are powers of two, so scaling a coordinate is
exact and rounding never assigns a point to the wrong cell.
"""

from __future__ import annotations

import math

from beatgrid.functions.geometry import double

CELL_KEYS = ["cell_x", "cell_y"]

_KEY_LIMIT = 2**31 - 16


def scale_for_cell_size(cell_size: float) -> float:
    """Return the scale of the coarsest grid whose cells are at most `cell_size` wide."""
    return 2.0 ** math.ceil(-math.log2(cell_size))


def cell_columns(scale: float) -> list[str]:
    """Derive `cell_x` and `cell_y` from the point columns `x` and `y`."""
    return [f"floor({axis} * {double(scale)}) AS cell_{axis}" for axis in "xy"]


def center_columns(scale: float) -> list[str]:
    """Derive the cell center's `x` and `y` from the columns `cell_x` and `cell_y`."""
    return [f"{cell_center(f'cell_{axis}', scale)} AS {axis}" for axis in "xy"]


def cell_center(index: str, scale: float) -> str:
    """Return the coordinate of a cell's center on one axis."""
    return f"((({index}) + 0.5D) * {double(1 / scale)})"


def clamped_floor(value: str, low: int, high: int) -> str:
    """Return the floor as an int clamped to [low, high]. Null maps to `low` and NaN to `high`."""
    return f"int(floor(least(greatest({value}, {double(low)}), {double(high)})))"


def cell_key(coordinate: str, scale: float) -> str:
    """Return a coordinate's cell index for use as a join key.

    The key is an int because Spark hashes a pair of ints as a single long. Extreme coordinates, such as
    those missing a decimal point, are clamped to the outermost cells to avoid overflow.
    """
    return clamped_floor(f"({coordinate}) * {double(scale)}", -_KEY_LIMIT, _KEY_LIMIT)


def explode_cell_keys(low: str, high: str, scale: float) -> str:
    """Generate one row per cell key between two coordinates on one axis."""
    return f"explode(sequence({cell_key(low, scale)}, {cell_key(high, scale)}))"


def block_offsets(radius: int) -> list[tuple[int, int]]:
    """Return the offsets of a square neighborhood that extends `radius` cells from its center."""
    return [
        (dx, dy)
        for dx in range(-radius, radius + 1)
        for dy in range(-radius, radius + 1)
    ]


def explode_offsets(offsets: list[tuple[int, int]]) -> str:
    """Generate one row (`dx`, `dy`) per offset."""
    structs = ", ".join(f"named_struct('dx', {dx}, 'dy', {dy})" for dx, dy in offsets)
    return f"inline(array({structs}))"


def z_order(index_x: str, index_y: str, num_bits: int) -> str:
    """Interleave the lowest `num_bits` bits of two cell indexes into a sort key that preserves spatial locality."""
    terms = [
        f"shiftleft({index} & {1 << bit}L, {bit + axis})"
        for bit in range(num_bits)
        for axis, index in enumerate((index_x, index_y))
    ]
    return f"({' | '.join(terms)})"
