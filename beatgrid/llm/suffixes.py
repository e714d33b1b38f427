"""A suffix array over a sequence of word ids, where 0 is a separator that matches cannot cross."""

from __future__ import annotations

import numpy as np

from beatgrid.llm.arrays import find_runs


class SuffixArray:
    """Word positions (`order`) sorted by suffix up to the next separator. The sequence must end with a separator."""

    def __init__(self, tokens: np.ndarray):
        """Sort by prefix doubling (Manber and Myers 1993); each pass sorts only the suffixes that are still tied."""
        self.tokens = tokens
        separators = np.flatnonzero(tokens == 0)
        # Separators get distinct ranks below all words, so comparisons never continue past one.
        ranks = np.zeros(len(tokens), np.int64)
        ranks[separators] = np.arange(len(separators))
        self.order = np.flatnonzero(tokens)
        tied = np.arange(len(self.order))
        keys = tokens[self.order]
        depth = 1
        while len(tied):
            by_key = np.argsort(keys)
            self.order[tied] = positions = self.order[tied][by_key]
            run_starts, sizes = find_runs(keys[by_key])
            ranks[positions] = np.repeat(tied[run_starts], sizes) + len(separators)
            tied = tied[np.repeat(sizes > 1, sizes)]
            positions = self.order[tied]
            keys = ranks[positions] * len(tokens) + ranks[positions + depth]
            depth = 2 * depth

    def search(
        self, patterns: np.ndarray, starts: np.ndarray, sizes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """For each `patterns[start:start + size]`, return the range of `order` whose suffixes have that prefix."""
        first_tokens = self.tokens[self.order]
        low, high = (
            np.searchsorted(first_tokens, patterns[starts], side)
            for side in ("left", "right")
        )
        for depth in range(1, sizes.max(initial=0)):
            active = np.flatnonzero((low < high) & (depth < sizes))
            targets = patterns[starts[active] + depth]
            low[active] = self._first_from(low[active], high[active], depth, targets)
            high[active] = self._first_from(
                low[active], high[active], depth, targets + 1
            )
        return low, high

    def _first_from(
        self, low: np.ndarray, high: np.ndarray, depth: int, targets: np.ndarray
    ) -> np.ndarray:
        """Binary-search each range for the lower bound: the first suffix whose word at `depth` is >= the target."""
        while len(pending := np.flatnonzero(low < high)):
            middle = (low[pending] + high[pending]) // 2
            below = self.tokens[self.order[middle] + depth] < targets[pending]
            low[pending[below]], high[pending[~below]] = (
                middle[below] + 1,
                middle[~below],
            )
        return low
