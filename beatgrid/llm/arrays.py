"""NumPy idioms for the hashes and ragged arrays that tasks work on."""

from __future__ import annotations

import ctypes
import platform
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

_SAMPLE_STEP, _SAMPLES_PER_RANGE = 256, 256

# The numbers of two options of glibc's `mallopt`.
_TRIM_THRESHOLD, _MMAP_THRESHOLD = -1, -3


def reuse_freed_memory() -> None:
    """Let the allocator keep the arrays of one chunk for the next.

    By default glibc hands them back to the kernel. On a virtual machine, faulting them in again can cost several
    times as much as the work on them. Arrow is put on the same allocator, so that only one keeps a reserve.
    """
    if platform.libc_ver()[0] == "glibc":
        pa.set_memory_pool(pa.system_memory_pool())
        set_option = ctypes.CDLL(None).mallopt
        set_option(_MMAP_THRESHOLD, 2**24)
        set_option(_TRIM_THRESHOLD, 2**26)


def mix_hashes(values: np.ndarray) -> np.ndarray:
    """Scramble unsigned 64-bit values, one to one."""
    mixed = values ^ (values >> 30)
    mixed *= _MULTIPLIERS[0]
    mixed ^= mixed >> 27
    mixed *= _MULTIPLIERS[1]
    mixed ^= mixed >> 31
    return mixed


def combine_hashes(first: np.ndarray, second: np.ndarray | int) -> np.ndarray:
    """The hashes of ordered pairs."""
    return mix_hashes(
        first * GOLDEN_GAMMA + np.asarray(second).astype(np.uint64, copy=False)
    )


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """A hash of every `width` consecutive hashes, built by doubling."""
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        hashes = combine_hashes(hashes[:-step], hashes[step:])
        covered = covered + step
    return hashes


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Where each of some consecutive parts begins, and where the last one ends."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The numbers of many ranges, one range after the other."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def run_start_mask(*columns: np.ndarray) -> np.ndarray:
    """Which rows differ from the row before them; the first one does."""
    changed = np.zeros(len(columns[0]), bool)
    changed[:1] = True
    for column in columns:
        changed[1:] |= column[1:] != column[:-1]
    return changed


def find_runs(*columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The start and size of each run of equal rows."""
    starts = np.flatnonzero(run_start_mask(*columns))
    return starts, np.diff(starts, append=len(columns[0]))


def sum_by_key(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct keys in order, each with the sum of its counts."""
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    starts = np.flatnonzero(run_start_mask(keys))
    return keys[starts], np.add.reduceat(counts[order], starts)


def merge_sorted_counts(
    parts: Sequence[tuple[np.ndarray, np.ndarray]],
) -> tuple[np.ndarray, np.ndarray]:
    """The `totals` of parts that are each in order, a range of keys at a time so that no large array is sorted."""
    sample = np.sort(np.concatenate([keys[::_SAMPLE_STEP] for keys, _ in parts]))
    limits = sample[_SAMPLES_PER_RANGE::_SAMPLES_PER_RANGE]
    keys, counts = (
        [np.split(part[column], np.searchsorted(part[0], limits)) for part in parts]
        for column in (0, 1)
    )
    merged = [
        sum_by_key(np.concatenate(some), np.concatenate(their))
        for some, their in zip(zip(*keys), zip(*counts))
    ]
    return tuple(map(np.concatenate, zip(*merged)))


def lookup_sorted(
    keys: np.ndarray,
    values: np.ndarray,
    wanted: np.ndarray,
    missing: np.ndarray | float,
) -> np.ndarray:
    """The values of the `wanted` among sorted `keys`, and `missing` for those that are not there."""
    if not len(keys):
        return np.full(len(wanted), missing, values.dtype)
    places = np.searchsorted(keys, wanted).clip(max=len(keys) - 1)
    return np.where(keys[places] == wanted, values[places], missing)


def slice_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Consecutive slices whose sizes add up to `limit` at most. A larger element is a slice of its own."""
    offsets, start = sizes_to_offsets(sizes), 0
    while start < len(sizes):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop
