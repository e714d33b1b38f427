"""Sharded counting and lookup of 64-bit keys for tables that are too large to broadcast.

Each block of documents emits each distinct key once, which avoids hot keys, and batches all keys for a shard into one
row, called a packet. This shuffles a few bytes per key instead of a full row. Packets shrink as the number of shards
grows, so they are always encoded and decoded in bulk.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from beatgrid.llm.arrays import (
    sizes_to_offsets,
    concat_ranges,
    find_runs,
    sum_by_key,
    lookup_sorted,
)
from beatgrid.llm.documents import repartition_and_group

PACKET_SCHEMA = "block bigint, shard bigint, keys binary, counts binary"

# Reducing modulo a large prime first avoids skew for keys that are not hashes, such as packed bytes.
_PRIME = 2**31 - 1
_BYTES_PER_VALUE = 8


def build_packets(
    keys: np.ndarray, counts: np.ndarray, num_shards: int, block_id: int = 0
) -> pa.Table:
    """Pack a block's keys and counts into one packet per shard. `keys` must be sorted, distinct and non-empty."""
    key_shards = (keys % _PRIME % num_shards).astype(np.min_scalar_type(num_shards))
    order = np.argsort(key_shards, kind="stable")
    run_starts, sizes = find_runs(key_shards[order])
    packet_shards = key_shards[order[run_starts]].astype(np.int64)
    payload = {
        "keys": _encode(keys[order], sizes),
        "counts": _encode(counts[order], sizes),
    }
    return pa.table(
        {"block": np.full(len(sizes), block_id), "shard": packet_shards, **payload}
    )


def aggregate_packet_counts(sent: DataFrame, num_shards: int) -> DataFrame:
    """Return each distinct `key` in the packets with its total `count`."""
    return repartition_and_group(sent, num_shards, "shard").applyInArrow(
        _aggregate_shard, "key bigint, count bigint"
    )


def lookup_packet_values(
    sent: DataFrame, lookup_table: DataFrame, num_shards: int
) -> DataFrame:
    """Return one response per packet with the double `value` of each `key` in `lookup_table`, or 0 if it is missing."""
    stored = lookup_table.selectExpr(
        f"pmod(key, {_PRIME}) % {num_shards} AS shard", "key", "value"
    )
    requests, stored = (
        repartition_and_group(df, num_shards, "shard") for df in (sent, stored)
    )
    return requests.cogroup(stored).applyInArrow(
        _lookup_shard, "block bigint, keys binary, values binary"
    )


def decode_responses(responses: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Decode a block's lookup responses into sorted keys and their values."""
    return sum_by_key(
        _decode(responses["keys"]), _decode(responses["values"]).view(np.float64)
    )


def _aggregate_shard(sent: pa.Table) -> pa.Table:
    keys, counts = sum_by_key(_decode(sent["keys"]), _decode(sent["counts"]))
    return pa.table({"key": keys, "count": counts})


def _lookup_shard(sent: pa.Table, stored: pa.Table) -> pa.Table:
    stored = stored.sort_by("key")
    values = lookup_sorted(
        stored["key"].to_numpy(), stored["value"].to_numpy(), _decode(sent["keys"]), 0.0
    )
    return sent.select(["block", "keys"]).append_column(
        "values", _encode(values, _packet_sizes(sent["keys"]))
    )


def _encode(values: np.ndarray, sizes: np.ndarray) -> pa.Array:
    """Encode consecutive slices of `values` as binary packets of the given sizes."""
    data = np.empty(_BYTES_PER_VALUE * len(values), np.uint8)
    for positions, byte_plane in zip(
        _transposed_byte_positions(sizes),
        values.view(np.uint8).reshape(-1, _BYTES_PER_VALUE).T,
    ):
        data[positions] = byte_plane
    buffers = [
        None,
        pa.py_buffer(_BYTES_PER_VALUE * sizes_to_offsets(sizes)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(sizes), buffers).cast(
        pa.binary()
    )


def _decode(encoded: pa.ChunkedArray) -> np.ndarray:
    """Decode all packets into one concatenated int64 array."""
    data = np.frombuffer(b"".join(encoded.to_pylist()), np.uint8)
    values = np.empty(len(data) // _BYTES_PER_VALUE, np.int64)
    for positions, byte_plane in zip(
        _transposed_byte_positions(_packet_sizes(encoded)),
        values.view(np.uint8).reshape(-1, _BYTES_PER_VALUE).T,
    ):
        byte_plane[:] = data.take(positions)
    return values


def _packet_sizes(encoded: pa.ChunkedArray) -> np.ndarray:
    return pc.binary_length(encoded).to_numpy() // _BYTES_PER_VALUE


def _transposed_byte_positions(sizes: np.ndarray) -> Iterator[np.ndarray]:
    """Yield the buffer positions of each byte plane.

    A packet stores the first byte of every value, then the second and so on, which compresses far better in a shuffle.
    """
    positions = concat_ranges(_BYTES_PER_VALUE * sizes_to_offsets(sizes)[:-1], sizes)
    strides = np.repeat(sizes, sizes)
    for _ in range(_BYTES_PER_VALUE):
        yield positions
        positions += strides
