"""Conversion between shapes and hex-encoded well-known binary (WKB).

Spark SQL cannot access the bytes of a double, so both conversions use Arrow UDFs and return Columns.
"""

from __future__ import annotations

import io
import math
import struct

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from beatgrid.functions.geometry import SHAPE_TYPE
from beatgrid.functions.rings import ARROW_SHAPE, Ring

# WKB geometry type codes, and the extended WKB (EWKB) flag indicating that an SRID follows.
_POLYGON = 3
_MULTIPOLYGON = 6
_HAS_SRID = 0x20000000


def shape_to_wkb(shape: Column | str) -> Column:
    """Encode a shape as a little-endian MultiPolygon in uppercase hex; return null if the shape is empty."""

    @F.arrow_udf("string")
    def encode_udf(shapes: pa.Array) -> pa.Array:
        return pa.array(
            [
                _encode(polygons) if polygons else None
                for polygons in shapes.to_pylist()
            ],
            pa.string(),
        )

    return encode_udf(shape)


def shape_from_wkb(wkb_hex: Column | str) -> Column:
    """Decode a 2D Polygon or MultiPolygon in either byte order; return an empty shape for any other input."""

    @F.arrow_udf(SHAPE_TYPE)
    def decode_udf(hex_strings: pa.Array) -> pa.Array:
        return pa.array(
            [_decode(value or "") for value in hex_strings.to_pylist()], ARROW_SHAPE
        )

    return decode_udf(wkb_hex)


def _encode(polygons: list) -> str:
    parts = [struct.pack("<BII", 1, _MULTIPOLYGON, len(polygons))]
    for rings in polygons:
        parts.append(struct.pack("<BII", 1, _POLYGON, len(rings)))
        for ring in rings:
            parts.append(
                struct.pack(
                    f"<I{2 * len(ring)}d",
                    len(ring),
                    *(v[axis] for v in ring for axis in "xy"),
                )
            )
    return b"".join(parts).hex().upper()


def _decode(wkb_hex: str) -> list[list[Ring]]:
    try:
        stream = io.BytesIO(bytes.fromhex(wkb_hex))
        polygons = _read_geometry(stream, (_POLYGON, _MULTIPOLYGON))
    except (ValueError, KeyError, struct.error):
        return []
    all_finite = all(
        math.isfinite(value)
        for rings in polygons
        for ring in rings
        for point in ring
        for value in point
    )
    return polygons if all_finite and not stream.read(1) else []


def _read_geometry(
    stream: io.BytesIO, allowed_types: tuple[int, ...]
) -> list[list[Ring]]:
    byte_order = {b"\x00": ">", b"\x01": "<"}[stream.read(1)]

    def read(fmt: str) -> tuple:
        return struct.unpack(
            byte_order + fmt, stream.read(struct.calcsize(byte_order + fmt))
        )

    def read_count_range() -> range:
        return range(*read("I"))

    (geometry_type,) = read("I")
    if geometry_type & _HAS_SRID:
        geometry_type -= _HAS_SRID
        read("I")
    if geometry_type not in allowed_types:
        raise ValueError(f"unsupported geometry type {geometry_type}")
    if geometry_type == _MULTIPOLYGON:
        return [
            polygon
            for _ in read_count_range()
            for polygon in _read_geometry(stream, (_POLYGON,))
        ]
    rings = [[read("2d") for _ in read_count_range()] for _ in read_count_range()]
    return [rings] if rings and all(rings) else []
