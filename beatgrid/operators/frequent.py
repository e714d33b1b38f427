"""Find the most frequent points (heavy hitters) without shuffling every distinct point."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from beatgrid.frames import exprs, chunk_batches
from beatgrid.sources.scratch import checkpoint_and_measure

_CHUNK_ROWS = 200_000


def find_frequent_points(points: DataFrame, min_support: float) -> DataFrame:
    """Return every point with relative frequency of at least `min_support`, with a count `estimate` and the row `total`.

    Each task builds a Misra-Gries summary, and the summaries are summed. Estimates never overcount, and
    undercount by at most `min_support * total / 4`, so no point with a frequency below `0.75 * min_support`
    is returned.
    """
    max_counters = math.ceil(4 / min_support)

    def summarize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        candidates = np.empty(0, np.complex128)
        counts = np.empty(0, np.int64)
        num_rows = 0
        for chunk in chunk_batches(batches, _CHUNK_ROWS):
            num_rows += len(chunk)
            chunk_points = chunk["x"].to_numpy() + 1j * chunk["y"].to_numpy()
            candidates, inverse = np.unique(
                np.concatenate([candidates, chunk_points]), return_inverse=True
            )
            counts = np.bincount(
                inverse, np.concatenate([counts, np.ones(len(chunk))])
            ).astype(np.int64)
            if len(candidates) > max_counters:
                counts -= np.partition(counts, -max_counters - 1)[-max_counters - 1]
                candidates = candidates[counts > 0]
                counts = counts[counts > 0]
        yield pa.record_batch(
            {"x": candidates.real, "y": candidates.imag, "count": counts}
        )
        # Assign the discarded counts to a null point so that all counts still sum to the row total.
        null_coord = pa.nulls(1, pa.float64())
        yield pa.record_batch(
            {"x": null_coord, "y": null_coord, "count": [num_rows - int(counts.sum())]}
        )

    summaries = points.select("x", "y").mapInArrow(
        summarize_partition, "x double, y double, count bigint"
    )
    estimates, metrics = checkpoint_and_measure(
        summaries.groupBy("x", "y").agg(*exprs("sum(count) AS estimate")),
        total="coalesce(sum(estimate), 0)",
    )
    total = metrics["total"]
    frequent = estimates.filter(
        f"x IS NOT NULL AND estimate >= {math.ceil(0.75 * min_support * total)}L"
    )
    return frequent.selectExpr("*", f"{total}L AS total")
