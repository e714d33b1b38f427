"""An LSH forest (Bawa, Condie and Ganesan 2005) over the vectors of a single task.

Each tree is a sorted array of hash codes, with each bit recording the side of a random hyperplane. Two vectors at angle
`t` agree on a bit with probability `1 - t / pi`, so rows that share a long prefix with a query are likely near it.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np

from beatgrid.llm.arrays import concat_ranges

HASH_BITS = 48

# Upper bound on the rounding error of a float32 dot product of unit vectors.
_FLOAT32_TOLERANCE = 1e-4


@dataclass(frozen=True)
class InnerProductSpace:
    """Reduces maximum inner product search to angular search, for vectors of size `dimensions` and norm <= `radius`.

    An extra coordinate lifts each stored vector onto a sphere, and is 0 for queries (Neyshabur and Srebro 2015).
    """

    dimensions: int
    radius: float
    seed: int

    def lifted(self, vectors: np.ndarray) -> np.ndarray:
        """Map stored vectors onto the unit sphere by scaling them and appending a coordinate."""
        scaled = vectors / self.radius
        return np.column_stack(
            [scaled, np.sqrt(np.maximum(1 - (scaled**2).sum(axis=1), 0))]
        )

    def directions(self, queries: np.ndarray) -> np.ndarray:
        """Normalize queries to unit length and append a zero coordinate."""
        return np.column_stack(
            [
                queries / np.linalg.norm(queries, axis=1, keepdims=True),
                np.zeros(len(queries)),
            ]
        )

    def project(self, unit_vectors: np.ndarray, family: int, bits: int) -> np.ndarray:
        """Project unit vectors onto random hyperplane normals, seeded by `family` to be identical in every task."""
        return unit_vectors @ np.random.default_rng(
            [self.seed, family]
        ).standard_normal((self.dimensions + 1, bits))

    def hashes(self, unit_vectors: np.ndarray, family: int, bits: int) -> np.ndarray:
        """Pack the signs of the projections into one integer hash per vector."""
        return (self.project(unit_vectors, family, bits) > 0) @ (1 << np.arange(bits))


class LSHForest:
    """An LSH index that stores all trees in one sorted array, with the tree number in the bits above each hash."""

    def __init__(
        self,
        space: InnerProductSpace,
        num_trees: int,
        ids: np.ndarray,
        vectors: np.ndarray,
    ):
        self._space = space
        self._trees = num_trees
        self._ids = ids
        self._vectors = vectors
        unit_vectors = space.lifted(vectors)
        codes = self._strings(unit_vectors).ravel()
        self._units = unit_vectors.astype(np.float32)
        order = np.argsort(codes)
        # Add sentinels at both ends so that every range has two neighbors.
        self._sorted = np.concatenate([[0], codes[order], [num_trees + 1 << HASH_BITS]])
        self._rows = np.concatenate([[0], order // num_trees])

    def search(
        self,
        query_ids: np.ndarray,
        queries: np.ndarray,
        min_scores: np.ndarray,
        k: int,
        miss_prob: float,
    ) -> list[tuple[np.ndarray, np.ndarray]]:
        """Return the ids and scores of each query's top `k` neighbors that meet its minimum score, excluding itself.

        Each true neighbor is missed with probability at most `miss_prob`.
        """
        directions = self._space.directions(queries)
        query_args = zip(
            query_ids,
            queries,
            directions.astype(np.float32),
            self._strings(directions),
            min_scores,
        )
        return [self._search(*args, k, miss_prob) for args in query_args]

    def _strings(self, unit_vectors: np.ndarray) -> np.ndarray:
        trees = range(1, self._trees + 1)
        return np.column_stack(
            [
                tree << HASH_BITS | self._space.hashes(unit_vectors, tree, HASH_BITS)
                for tree in trees
            ]
        )

    def _search(
        self,
        query_id: int,
        query: np.ndarray,
        direction: np.ndarray,
        codes: np.ndarray,
        min_score: float,
        k: int,
        miss_prob: float,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Descend to the longest matching prefix, then ascend all trees together until the `miss_prob` bound is met.

        Each step moves only halfway to the target depth, since new results may raise `min_score` and thus the target.
        """
        low = high = np.searchsorted(self._sorted, codes)
        seen = self._ids == query_id
        max_score = np.linalg.norm(query) * self._space.radius
        ids, scores = self._ids[:0], np.zeros(0)
        depth = (
            HASH_BITS
            + 1
            - int((self._sorted[np.stack([low - 1, high])] ^ codes).min()).bit_length()
        )
        while depth > (
            target_depth := self._safe_depth(min_score / max_score, miss_prob)
        ):
            depth = (depth + target_depth) // 2
            suffix_mask = 2 ** (HASH_BITS - depth) - 1
            new_low, new_high = np.searchsorted(
                self._sorted, [codes & ~suffix_mask, (codes | suffix_mask) + 1]
            )
            previously_seen = seen.copy()
            seen[
                self._rows[
                    concat_ranges(
                        np.append(new_low, high),
                        np.append(low - new_low, new_high - high),
                    )
                ]
            ] = True
            rows = np.flatnonzero(seen > previously_seen)
            low = new_low
            high = new_high
            # Prefilter in float32, which rules out most candidates at a third of the cost.
            rows = rows[
                self._units.take(rows, axis=0) @ direction
                >= min_score / max_score - _FLOAT32_TOLERANCE
            ]
            dot_products = np.einsum("ij,j->i", self._vectors[rows], query)
            meets_min = dot_products >= min_score
            ids = np.append(ids, self._ids[rows[meets_min]])
            scores = np.append(scores, dot_products[meets_min])
            top_k = np.lexsort([ids, -scores])[:k]
            ids, scores = ids[top_k], scores[top_k]
            min_score = scores[-1] if len(top_k) == k else min_score
        return ids, scores

    def _safe_depth(self, cosine: float, miss_prob: float) -> int:
        """Return the greatest depth at which all trees miss a vector at this angle with probability <= `miss_prob`."""
        bit_collision_prob = 1 - math.acos(min(max(cosine, -1), 1)) / math.pi
        min_tree_recall = 1 - miss_prob ** (1 / self._trees)
        return int(
            np.count_nonzero(
                bit_collision_prob ** np.arange(1, HASH_BITS + 1) >= min_tree_recall
            )
        )
