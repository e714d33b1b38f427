"""Brute-force NumPy geometry functions used as reference implementations for the Spark operators."""

from __future__ import annotations

import json
import re
from fractions import Fraction

import numpy as np


def parse_wkt(wkt: str) -> list:
    """Parse well-formed WKT into nested lists of polygons, rings and coordinate pairs."""
    pairs = re.sub(r"([^\s(),]+)\s+([^\s(),]+)", r"[\1,\2]", wkt[wkt.index("(") :])
    coordinates = json.loads(pairs.replace("(", "[").replace(")", "]"), parse_int=float)
    return coordinates if "MULTI" in wkt.upper() else [coordinates]


def polygon_edges(polygons: list) -> list[tuple]:
    """Return all edges of the polygons as (x1, y1, x2, y2) tuples."""
    return [
        (*a, *b)
        for rings in polygons
        for ring in rings
        for a, b in zip(ring, ring[1:] + ring[:1])
    ]


def contains_exactly(polygons: list, x: float, y: float) -> bool:
    """Test point containment by the even-odd rule in exact rational arithmetic, excluding boundary points."""
    inside = False
    for edge in polygon_edges(polygons):
        if min(edge[1], edge[3]) <= y <= max(edge[1], edge[3]):
            x1, y1, x2, y2 = map(Fraction, edge)
            cross_product = (x2 - x1) * (Fraction(y) - y1) - (y2 - y1) * (
                Fraction(x) - x1
            )
            if cross_product == 0 and min(x1, x2) <= x <= max(x1, x2):
                return False
            inside ^= y < max(y1, y2) and cross_product * (y2 - y1) > 0
    return inside


def in_shape(polygons: list, points: np.ndarray) -> np.ndarray:
    """Return a mask of the points inside the polygons, using the even-odd rule."""
    x, y = points.T
    inside = np.zeros(len(points), bool)
    for x1, y1, x2, y2 in polygon_edges(polygons):
        if y1 != y2:
            inside ^= ((y1 > y) != (y2 > y)) & (
                x < x1 + (x2 - x1) * (y - y1) / (y2 - y1)
            )
    return inside


def buffer_depth(points: np.ndarray, center: np.ndarray, radius: float) -> np.ndarray:
    """Return each point's signed distance to the nearest side of a 32-sided buffer (negative outside)."""
    angles = (np.arange(32) + 0.5) * np.pi / 16
    return radius * np.cos(np.pi / 32) - (
        (points - center) @ np.array([np.cos(angles), np.sin(angles)])
    ).max(axis=1)


def in_buffers(points: np.ndarray, centers: np.ndarray, radius: float) -> np.ndarray:
    """Return a mask of the points strictly inside at least one buffer."""
    covered = np.zeros(len(points), bool)
    for center in centers:
        candidates = np.flatnonzero(np.abs(points[:, 0] - center[0]) < radius)
        covered[candidates] |= buffer_depth(points[candidates], center, radius) > 0
    return covered


def squared_distances(points: np.ndarray, other_points: np.ndarray) -> np.ndarray:
    """Return the matrix of pairwise squared distances between two sets of points."""
    return ((points[:, None] - other_points[None]) ** 2).sum(axis=2)


def ring_area(ring: list) -> float:
    """Return the unsigned area of a closed ring."""
    x, y = (np.array(ring) - ring[0]).T
    return abs(x[:-1] @ y[1:] - x[1:] @ y[:-1]) / 2


def as_points(rows: list) -> np.ndarray:
    """Convert coordinate pairs to an (n, 2) array, even if the input is empty."""
    return np.array(rows, float).reshape(-1, 2)
