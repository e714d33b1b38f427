"""Recompression (Jeż 2015): each round replaces runs and then pairs of symbols with new symbols.

A new symbol's name is a hash of its children, and a hash of that name decides whether it can be the left or the right
side of a pair. All tasks therefore build the same global grammar without exchanging a dictionary. Identical passages
are parsed identically except near their boundaries, so each symbol tracks its context: the span of words it depends
on. If that context lies inside a window, the symbol appears at the same offset in every occurrence of the window.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from beatgrid.llm.arrays import GOLDEN_GAMMA, combine_hashes


class Symbols(NamedTuple):
    """Grammar symbols, each covering the words in [`start`, `end`) and depending only on those in [`low`, `high`)."""

    name: np.ndarray
    start: np.ndarray
    end: np.ndarray
    low: np.ndarray
    high: np.ndarray

    def take(self, indices: np.ndarray) -> Symbols:
        """Return the symbols at the given indices."""
        return Symbols(*(column[indices] for column in self))


def recompress(word_hashes: np.ndarray, rounds: int) -> Symbols:
    """Recompress a sequence of word hashes and return all new symbols in creation order."""
    positions = np.arange(len(word_hashes), dtype=np.int32)
    symbols = Symbols(word_hashes, positions, positions + 1, positions, positions + 1)
    new_symbols = [symbols.take(positions[:0])]
    for round_index in range(rounds):
        symbols, new_runs = _merge_symbols(
            _extend_context_for_runs(symbols, word_hashes),
            symbols.name[1:] == symbols.name[:-1],
        )
        is_left = (
            symbols.name * GOLDEN_GAMMA >> np.uint64(63 - round_index % 32)
        ) & 1 == 0
        symbols, new_pairs = _merge_symbols(
            _extend_context(symbols, ~is_left, is_left), is_left[:-1] & ~is_left[1:]
        )
        new_symbols += [new_runs, new_pairs]
    return Symbols(*map(np.concatenate, zip(*new_symbols)))


def select_window_anchors(
    word_hashes: np.ndarray, width: int, rounds: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the occurrence id and name of each window's anchor: its longest interior symbol, or else its first word.

    Identical windows select the same symbol at the same offset, regardless of the surrounding text.
    """
    num_windows = max(len(word_hashes) - width + 1, 0)
    if not num_windows:
        return np.zeros(0, np.int64), word_hashes[:0]
    symbols = recompress(word_hashes, rounds)
    first_window = np.maximum(symbols.high - width, 0)
    last_window = np.minimum(symbols.low, num_windows - 1)
    interior = np.flatnonzero(first_window <= last_window)
    symbols = symbols.take(interior)
    first_window = first_window[interior]
    last_window = last_window[interior]
    lengths = np.minimum(symbols.end - symbols.start, 255).astype(np.uint64)
    priorities = (
        lengths << 56
        | symbols.name >> 40 << 32
        | np.arange(num_windows, num_windows + len(lengths), dtype=np.uint64)
    )
    anchor_ids = (
        _range_maxima(
            np.arange(num_windows, dtype=np.uint64),
            first_window,
            last_window,
            priorities,
        )
        & 0xFFFFFFFF
    ).astype(np.int64)
    return (
        anchor_ids,
        np.concatenate([word_hashes[:num_windows], symbols.name])[anchor_ids],
    )


def _extend_context_for_runs(symbols: Symbols, word_hashes: np.ndarray) -> Symbols:
    """Extend contexts enough to test neighboring symbols for equality. The adjacent word usually rules out a match."""
    may_match_left = word_hashes[symbols.start - 1] == word_hashes[symbols.end - 1]
    may_match_right = (
        word_hashes.take(symbols.end, mode="clip") == word_hashes[symbols.start]
    )
    extended = _extend_context(symbols, may_match_left, may_match_right)
    return extended._replace(
        low=np.minimum(extended.low, extended.start - 1),
        high=np.maximum(extended.high, extended.end + 1),
    )


def _extend_context(
    symbols: Symbols, extend_left: np.ndarray, extend_right: np.ndarray
) -> Symbols:
    """Extend the context of each symbol whose merge decision depends on its left or right neighbor."""
    end_sentinel = symbols.end[-1:] + 1
    lows = np.concatenate([[-1], symbols.low, end_sentinel], dtype=np.int32)
    highs = np.concatenate([[-1], symbols.high, end_sentinel], dtype=np.int32)
    indices = np.arange(1, len(extend_left) + 1)
    left = indices - extend_left
    right = indices + extend_right
    low = np.minimum(symbols.low, np.minimum(lows[left], lows[right]))
    return symbols._replace(
        low=low, high=np.maximum(symbols.high, np.maximum(highs[left], highs[right]))
    )


def _merge_symbols(
    symbols: Symbols, merge_with_next: np.ndarray
) -> tuple[Symbols, Symbols]:
    """Merge adjacent symbols where `merge_with_next` is set. Return the compressed sequence and its new symbols."""
    group_starts = np.flatnonzero(np.concatenate([[True], ~merge_with_next]))
    group_sizes = np.diff(group_starts, append=len(symbols.name))
    merged = symbols.take(group_starts)
    new_indices = np.flatnonzero(group_sizes > 1)
    last_indices = group_starts[new_indices] + group_sizes[new_indices] - 1
    merged.name[new_indices] = combine_hashes(
        combine_hashes(merged.name[new_indices], group_sizes[new_indices]),
        symbols.name[last_indices],
    )
    merged.end[new_indices] = symbols.end[last_indices]
    source_indices = np.flatnonzero(merge_with_next) + 1
    target_indices = np.repeat(new_indices, group_sizes[new_indices] - 1)
    np.minimum.at(merged.low, target_indices, symbols.low[source_indices])
    np.maximum.at(merged.high, target_indices, symbols.high[source_indices])
    return merged, merged.take(new_indices)


def _range_maxima(
    initial: np.ndarray, first: np.ndarray, last: np.ndarray, values: np.ndarray
) -> np.ndarray:
    """Return the maximum value of the ranges covering each position, splitting each into two power-of-two blocks."""
    levels = np.log2(last - first + 1).astype(np.int64)
    sparse_table = np.zeros((levels.max(initial=0) + 1, len(initial)), initial.dtype)
    for start in (first, last + 1 - 2**levels):
        np.maximum.at(sparse_table.ravel(), levels * len(initial) + start, values)
    for level in range(len(sparse_table) - 1, 0, -1):
        half_width = 2 ** (level - 1)
        lower_level = sparse_table[level - 1]
        np.maximum(lower_level, sparse_table[level], out=lower_level)
        np.maximum(
            lower_level[half_width:],
            sparse_table[level, :-half_width],
            out=lower_level[half_width:],
        )
    return np.maximum(initial, sparse_table[0])
