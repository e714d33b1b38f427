"""Sequence packing using best-fit decreasing, with lower bounds to decide what to repack.

Pieces are hashed into partitions of bounded size, and each partition is packed independently. A partition whose
sequence count meets its lower bound is certified optimal. The non-full sequences of all other partitions are
reshuffled and repacked. A certified partition contributes only its least-filled sequence to the next pass.
"""

from __future__ import annotations

import math
from collections import defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from beatgrid.frames import union_all
from beatgrid.llm.arrays import sizes_to_offsets
from beatgrid.llm.documents import repartition_and_group
from beatgrid.operators.lookup import Lookup
from beatgrid.sources.scratch import checkpoint_and_measure

_PLACEMENT_SCHEMA = "item bigint, size bigint, sequence_id bigint, offset bigint, certified boolean, offered boolean"
_ADDED_COLUMNS = ("sequence_id", "offset", "certified")

_STEP_FUNCTION_ORDERS = range(1, 9)
_CUTOFFS = 64


def pack_sequences(
    pieces: DataFrame,
    capacity: int,
    pieces_per_partition: int = 20_000,
    max_repack_passes: int = 3,
) -> DataFrame:
    """Assign each row a `sequence_id` and a contiguous `offset` within that sequence, based only on its `length`.

    `certified` indicates whether the last partition to pack the row met its lower bound. These three columns overwrite
    any with the same names; all others pass through. Duplicate rows are packed separately, and rows of equal length
    are packed in input order. Rows whose length is null or outside 1 to `capacity` are left unassigned. Empty input
    returns an empty DataFrame. Up to `max_repack_passes` additional passes run, stopping early when one fails to
    reduce the sequence count. Repacking never increases the count.
    """
    indexed = pieces.selectExpr(
        "struct(*) AS row", "monotonically_increasing_id() AS number"
    )
    indexed, stats = checkpoint_and_measure(indexed)
    valid_pieces = indexed.filter(f"row.length BETWEEN 1 AND {capacity}")
    pending = valid_pieces.selectExpr(
        "number AS item", "bigint(row.length) AS size", "number AS sequence_id"
    )
    num_items = stats["rows"]
    num_sequences = math.inf
    finalized = []

    def repack(partition: pa.Table) -> pa.Table:
        return _repack(partition, capacity)

    for pass_index in range(max_repack_passes + 1):
        num_partitions = max(1, math.ceil(num_items / pieces_per_partition))
        partitioned = pending.selectExpr(
            "*", f"pmod(xxhash64(sequence_id, {pass_index}), {num_partitions}) AS part"
        )
        placements, stats = checkpoint_and_measure(
            repartition_and_group(partitioned, num_partitions, "part").applyInArrow(
                repack, _PLACEMENT_SCHEMA
            ),
            sequences="count_if(offset = 0)",
            offered_items="count_if(offered)",
            offered_sequences="count_if(offered AND offset = 0)",
        )
        if (
            pass_index == max_repack_passes
            or num_partitions == 1
            or stats["sequences"] == num_sequences
        ):
            finalized.append(placements)
            break
        finalized.append(placements.filter("NOT offered"))
        pending = placements.filter("offered").select("item", "size", "sequence_id")
        num_items = stats["offered_items"]
        num_sequences = stats["offered_sequences"]
    joined = Lookup(union_all(finalized).select("item", *_ADDED_COLUMNS)).join(
        indexed, {"item": "number"}, "left", skewed=False
    )
    row = F.col("row")
    for name in _ADDED_COLUMNS:
        row = row.withField(name, F.col(name))
    return joined.select(row.alias("row")).select("row.*")


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per packed sequence, with its concatenated token `ids` and its pieces' `doc_ids` and `offsets`."""
    sorted_pieces = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "ids"))
    ).alias("parts")
    sequences = (
        packed.filter("sequence_id IS NOT NULL")
        .groupBy("sequence_id")
        .agg(sorted_pieces)
    )
    token_ids = "aggregate(parts.ids, X'', (joined, ids) -> concat(joined, ids)) AS ids"
    return sequences.selectExpr(
        "sequence_id", token_ids, "parts.doc_id AS doc_ids", "parts.offset AS offsets"
    )


def best_fit(sizes: np.ndarray, capacity: int) -> np.ndarray:
    """Assign each item, in input order, to the fullest bin it fits in, and return the bin indices."""
    bins_by_free_space = defaultdict(list)
    bin_ids = []
    num_bins = 0
    # Bit `r` is set while some bin has exactly `r` units of free space.
    free_space_mask = 0
    for size in sizes.tolist():
        if candidate_mask := free_space_mask >> size:
            free_space = size + (candidate_mask & -candidate_mask).bit_length() - 1
            bin_ids.append(bins_by_free_space[free_space].pop())
            if not bins_by_free_space[free_space]:
                free_space_mask ^= 1 << free_space
        else:
            bin_ids.append(num_bins)
            free_space, num_bins = capacity, num_bins + 1
        bins_by_free_space[free_space - size].append(bin_ids[-1])
        free_space_mask |= 1 << free_space - size
    return np.array(bin_ids, np.int64)


def lower_bound(sizes: np.ndarray, capacity: int) -> int:
    """Compute a lower bound on the bin count using the dual-feasible functions of Fekete and Schepers (2001).

    Sizes that fit in one bin still fit after applying such a function, so the mapped total also gives a bound. Two
    kinds are used: a threshold function, which drops sizes below a cutoff and rounds up those that leave less free
    space than the cutoff, and a step function.
    """
    unique_sizes, counts = np.unique(sizes, return_counts=True)
    cutoffs = np.linspace(0, capacity // 2, _CUTOFFS).astype(np.int64)[:, None]
    thresholded = np.where(
        unique_sizes > capacity - cutoffs,
        capacity,
        np.where(unique_sizes < cutoffs, 0, unique_sizes),
    )
    bounds = [-(-(thresholded @ counts).max() // capacity)]
    for num_steps in _STEP_FUNCTION_ORDERS:
        quotient, remainder = np.divmod(thresholded * (num_steps + 1), capacity)
        mapped = np.where(remainder == 0, thresholded * num_steps, quotient * capacity)
        bounds.append(-(-(mapped @ counts).max() // (capacity * num_steps)))
    return int(max(bounds))


def _repack(partition: pa.Table, capacity: int) -> pa.Table:
    """Repack a partition of complete sequences, keeping the existing packing if it uses fewer sequences.

    Each sequence takes the id of its first item.
    """
    partition = partition.sort_by([("size", "descending"), ("item", "ascending")])
    items = partition["item"].to_numpy()
    sizes = partition["size"].to_numpy()
    previous_bin_ids = np.unique(
        partition["sequence_id"].to_numpy(), return_inverse=True
    )[1]
    bin_ids = min(best_fit(sizes, capacity), previous_bin_ids, key=np.max)
    order = np.argsort(bin_ids, kind="stable")
    items = items[order]
    sizes = sizes[order]
    bin_ids = bin_ids[order]
    bin_starts = sizes_to_offsets(np.bincount(bin_ids))
    item_offsets = sizes_to_offsets(sizes)
    bin_loads = np.diff(item_offsets[bin_starts])
    meets_lower_bound = len(bin_loads) == lower_bound(sizes, capacity)
    needs_repack = (bin_loads < capacity) & (
        np.arange(len(bin_loads)) == bin_loads.argmin() if meets_lower_bound else True
    )
    return pa.table(
        {
            "item": items,
            "size": sizes,
            "sequence_id": items[bin_starts[bin_ids]],
            "offset": item_offsets[:-1] - item_offsets[bin_starts[bin_ids]],
            "certified": np.full(len(items), meets_lower_bound),
            "offered": needs_repack[bin_ids],
        }
    )
