"""Conversion between shapes and well-known text (WKT)."""

from __future__ import annotations

from beatgrid.functions.geometry import SHAPE_TYPE, is_finite, shape_vertices
from beatgrid.functions.text import DECIMAL, full_match


def _list_pattern(item: str) -> str:
    # Possessive quantifiers avoid a stack overflow in Java's regex engine, so shapes can be arbitrarily large.
    return rf"\s*+\({item}(?:,{item})*+\)\s*+"


_POLYGON_PATTERN = _list_pattern(_list_pattern(rf"\s*+{DECIMAL}\s++{DECIMAL}\s*+"))
_SHAPE_PATTERN = rf"(?i)\s*+(?:POLYGON{_POLYGON_PATTERN}|MULTIPOLYGON{_list_pattern(_POLYGON_PATTERN)})"


def shape_from_wkt(wkt: str) -> str:
    """Parse a 2D POLYGON or MULTIPOLYGON; return an empty shape for any other input.

    Vertices are preserved as written, including closing and duplicate vertices.
    """
    x, y = (
        f"double(substring_index(btrim(pair, ' ()'), ' ', {index}))"
        for index in (1, -1)
    )
    vertices = f"transform(split(ring, ','), pair -> named_struct('x', {x}, 'y', {y}))"
    rings = rf"transform(split(polygon, r'\) *,'), ring -> {vertices})"
    body = rf"regexp_replace({wkt}, r'\A[^(]+|[\s&&[^ ]]', ' ')"
    polygons = rf"transform(split({body}, r'\) *\) *,'), polygon -> {rings})"
    all_finite = f"forall({shape_vertices('parsed')}, v -> {is_finite('v.x')} AND {is_finite('v.y')})"
    # Filter a single-element array so that the WKT is parsed only once.
    validated = f"filter(array(IF({full_match(wkt, _SHAPE_PATTERN)}, {polygons}, NULL)), parsed -> {all_finite})"
    return f"CAST(coalesce(flatten({validated}), array()) AS {SHAPE_TYPE})"


def shape_to_wkt(shape: str) -> str:
    """Format a shape as MULTIPOLYGON WKT, with enough precision to round-trip every coordinate."""

    def format_list(items: str, lambda_var: str, item_expr: str) -> str:
        return f"concat('(', array_join(transform({items}, {lambda_var} -> {item_expr}), ', '), ')')"

    body = format_list(
        shape,
        "polygon",
        format_list(
            "polygon", "ring", format_list("ring", "v", "concat(v.x, ' ', v.y)")
        ),
    )
    return f"concat('MULTIPOLYGON ', IF(size({shape}) = 0, 'EMPTY', {body}))"
