"""Vectorized word splitting for batches of text, with words represented as UTF-8 byte spans."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from beatgrid.llm.arrays import (
    GOLDEN_GAMMA,
    mix_hashes,
    sizes_to_offsets,
    reuse_freed_memory,
    slice_by_size,
)

WHITESPACE = b" \t\n\v\f\r"
NOT_ALPHANUMERIC = bytes(code for code in range(128) if not chr(code).isalnum())

# Sized so that a chunk's intermediate arrays fit in the CPU cache.
CHUNK_BYTES = 2**19
# Per-row overhead added to the text size, so that chunks of empty texts are also bounded.
ROW_BYTES = 64

_LANE_BYTES = 8
_LANE_MASKS = np.array(
    [2 ** (8 * size) - 1 for size in range(_LANE_BYTES + 1)], np.uint64
)
_LONG_WORD_BYTES = 4 * _LANE_BYTES


def iter_chunk_slices(
    texts: pa.Array | pa.ChunkedArray, target_bytes: int = CHUNK_BYTES
) -> Iterator[slice]:
    """Yield row slices of about `target_bytes` each to bound memory usage. Individual texts are never split."""
    reuse_freed_memory()
    return slice_by_size(
        pc.binary_length(texts).fill_null(0).to_numpy() + ROW_BYTES, target_bytes
    )


@dataclass(frozen=True)
class WordSpans:
    """Word `i` is `data[starts[i]:ends[i]]`. Text `t` starts at word index `bounds[t]` and byte `offsets[t]`."""

    data: bytes
    offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(
        cls,
        texts: pa.Array | pa.ChunkedArray,
        separators: bytes = WHITESPACE,
        lower: bool = False,
    ) -> WordSpans:
        """Split texts into words, optionally lowercasing ASCII. Nulls count as empty; each text gets a trailing space."""
        padded = [
            (text or b"") + b" " for text in texts.cast(pa.large_binary()).to_pylist()
        ]
        offsets = sizes_to_offsets([len(text) for text in padded])
        data = b"".join(padded)
        edges = np.flatnonzero(
            np.diff(_word_byte_mask(data, separators), prepend=False)
        )
        starts = edges[0::2].copy()
        ends = edges[1::2].copy()
        return cls(
            data.lower() if lower else data,
            offsets,
            starts,
            ends,
            np.searchsorted(starts, offsets),
        )

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    @property
    def owners(self) -> np.ndarray:
        """The index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def hashes(self, prefix_bytes: int | None = None) -> np.ndarray:
        """Return a 64-bit hash of each word, or of its first `prefix_bytes` bytes if given."""
        sizes = (self.ends - self.starts).clip(max=prefix_bytes)
        lanes = np.ndarray(
            len(self.data), "<u8", self.data + bytes(_LANE_BYTES), strides=(1,)
        )

        def read_lane(indices: np.ndarray | slice, offset: int) -> np.ndarray:
            return (
                lanes[self.starts[indices] + offset]
                & _LANE_MASKS[np.minimum(sizes[indices] - offset, _LANE_BYTES)]
            )

        hashes = mix_hashes(
            sizes.astype(np.uint64) * GOLDEN_GAMMA ^ read_lane(slice(None), 0)
        )
        pending = np.flatnonzero(sizes > _LANE_BYTES)
        for offset in range(_LANE_BYTES, _LONG_WORD_BYTES, _LANE_BYTES):
            hashes[pending] = mix_hashes(hashes[pending] ^ read_lane(pending, offset))
            pending = pending[sizes[pending] > offset + _LANE_BYTES]
        for index, start, size in zip(pending, self.starts[pending], sizes[pending]):
            hashes[index] = xxhash.xxh3_64_intdigest(self.data[start : start + size])
        return hashes

    def single_spaced(self) -> WordSpans:
        """Return a copy with exactly one space after each word. Assumes the words were split on whitespace."""
        keep_mask = _word_byte_mask(self.data, WHITESPACE).copy()
        keep_mask[self.ends] = True
        to_spaces = bytes.maketrans(WHITESPACE, b" " * len(WHITESPACE))
        data = (
            np.frombuffer(self.data, np.uint8)[keep_mask].tobytes().translate(to_spaces)
        )
        byte_offsets = sizes_to_offsets(self.ends - self.starts + 1)
        return WordSpans(
            data,
            byte_offsets[self.bounds],
            byte_offsets[:-1],
            byte_offsets[1:] - 1,
            self.bounds,
        )


def _word_byte_mask(data: bytes, separators: bytes) -> np.ndarray:
    return np.frombuffer(
        data.translate(bytes(code not in separators for code in range(256))), bool
    )
