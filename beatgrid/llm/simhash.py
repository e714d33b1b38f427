"""Near-duplicate detection with SimHash, using single-wildcard variants of fingerprint segments as join keys.

If two fingerprints within Hamming distance `d` are split into `d // 2 + 1` segments, some segment differs by at most
one bit. Masking that bit makes the segments equal, so an equi-join on all single-wildcard variants finds every match.
A variant has only about twenty bits, so with billions of documents every bucket contains many false positives. These
are filtered out by sorting on the remaining bits, which avoids an all-pairs comparison.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import combinations, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from beatgrid.frames import exprs
from beatgrid.llm.arrays import combine_hashes, concat_ranges, find_runs, slice_by_size
from beatgrid.llm.documents import (
    DOC_KEY_COLUMNS,
    join_to_documents,
    checkpoint_and_release_shuffles,
    select_with_doc_key,
    choose_num_partitions,
    make_text_udf,
)
from beatgrid.llm.words import WordSpans
from beatgrid.operators.clusters import connected_components, label_components
from beatgrid.operators.lookup import Lookup
from beatgrid.sources.scratch import checkpoint

_BITS = 64
_SEED = 42
_BYTE_TO_BITS = (np.arange(256)[:, None] >> np.arange(8) & 1).astype(float)
_COMPARISON_BATCH_SIZE = 2**18
_FINGERPRINTS_PER_GROUP = 2**14
_MEMBER_BATCH_SIZE = 2**16
_MAX_PAIRWISE_RUN_LENGTH = 32


def simhash(text: Column | str, shingle: int = 4) -> Column:
    """Compute a bigint fingerprint whose bits are those set in over half of the text's XXH64 shingle hashes.

    A-Z is lowercased, and words are split on whitespace and joined with single spaces. A text with fewer than
    `shingle` words forms a single shingle. Null texts and texts without words give 0.
    """
    return make_text_udf(partial(_compute_fingerprints, shingle=shingle), "bigint")(
        text
    )


def find_near_duplicate_groups(
    docs: DataFrame, shingle: int = 4, distance: int = 4
) -> DataFrame:
    """Cluster near duplicates, returning each row's key, `doc_id`, `fingerprint`, `component_id` and `leads`.

    Fingerprints that differ by at most `distance` bits are connected. `component_id` is the smallest id in the
    connected component, and `leads` flags its representative.

    Texts are not truncated, and null and empty texts are matched like any others. Duplicate rows get the same result.
    Rows with a null id are also matched, but only represent components where every id is null, in which case
    `component_id` is null. Other columns are ignored, and empty input gives empty output.
    """
    fingerprints = checkpoint(
        select_with_doc_key(docs, "doc_id", "text")
        .withColumn("fingerprint", simhash("text", shingle))
        .drop("text")
    )
    first_doc_expr = "min(struct(doc, version, doc_id)) AS first"
    nodes = checkpoint(
        fingerprints.groupBy("fingerprint").agg(
            *exprs(first_doc_expr, "count(1) AS copies")
        )
    )
    edges = checkpoint_and_release_shuffles(
        link_similar_fingerprints(nodes.select("fingerprint"), distance)
    )

    # Most documents have no exact or near duplicate and can skip clustering.
    connected_nodes = edges.selectExpr(
        "explode(array(a, b)) AS fingerprint", "true AS linked"
    ).distinct()
    duplicate_nodes = nodes.join(connected_nodes, "fingerprint", "left").filter(
        "linked OR copies > 1"
    )
    members = checkpoint(
        connected_components(
            duplicate_nodes.selectExpr("*", "fingerprint AS node"), edges
        )
    )
    representatives = Lookup(
        members.groupBy(F.col("cluster").alias("root")).agg(
            F.min("first").alias("leader")
        )
    )
    representative_by_member = Lookup(
        representatives.join(members, {"root": "cluster"}).selectExpr(
            "fingerprint AS member", "leader"
        )
    )
    return representative_by_member.join(
        fingerprints, {"member": "fingerprint"}, "left"
    ).selectExpr(
        "* EXCEPT (leader)",
        "coalesce(leader.doc_id, doc_id) AS component_id",
        "leader IS NULL OR leader.doc = doc AND leader.version = version AS leads",
    )


def drop_near_duplicates(
    docs: DataFrame, shingle: int = 4, distance: int = 4
) -> DataFrame:
    """Keep exactly one row with the smallest id per group from `find_near_duplicate_groups`, preserving all columns."""
    key_counts = (
        find_near_duplicate_groups(docs, shingle, distance)
        .groupBy(*DOC_KEY_COLUMNS, "leads")
        .count()
    )
    duplicates = Lookup(
        key_counts.filter("count > 1 OR NOT leads"), repeated_leaders="count_if(leads)"
    )
    deduplicated = join_to_documents(docs, duplicates, "left_anti")
    if duplicates.stats["repeated_leaders"]:
        deduplicated = deduplicated.unionByName(
            join_to_documents(
                docs, duplicates.frame.filter("leads"), "left_semi"
            ).dropDuplicates(DOC_KEY_COLUMNS)
        )
    return deduplicated.select("document.*")


def link_similar_fingerprints(
    fingerprints: DataFrame,
    distance: int,
    max_join_rows: int = 16,
    tile_rows: int = 65_536,
) -> DataFrame:
    """Return edges (`a`, `b`) between distinct fingerprints with the same components as all pairs within `distance` bits.

    Variants with up to `max_join_rows` fingerprints are self-joined and verified. Hot variants are salted into buckets
    of about `tile_rows`. Each pair of buckets (a tile) goes to one task, which returns a spanning forest instead of
    all pairs.
    """
    if not 0 <= distance < _BITS:
        raise ValueError(f"the distance must be from 0 to {_BITS - 1} bits")
    masks_expr = f"array({', '.join(f'{mask}L' for mask in _variant_masks(distance))})"
    # Repartition because Spark's partition sizing does not account for each row exploding into 64.
    num_partitions = choose_num_partitions(
        fingerprints.sparkSession, fingerprints.count() // _FINGERPRINTS_PER_GROUP + 1
    )
    repartitioned = fingerprints.repartition(num_partitions, "fingerprint")
    variants = repartitioned.selectExpr(
        "fingerprint", f"posexplode({masks_expr}) AS (wildcard, mask)"
    ).selectExpr("fingerprint", "wildcard", "fingerprint & mask AS variant")
    hot_key_counts = (
        variants.groupBy("wildcard", "variant")
        .count()
        .filter(f"count > {max_join_rows}")
    )
    hot_keys = Lookup(
        hot_key_counts.selectExpr(
            "wildcard AS bit", "variant AS value", f"ceil(count / {tile_rows}) AS parts"
        )
    )
    join_keys = {"bit": "wildcard", "value": "variant"}

    cold_variants = hot_keys.join(variants, join_keys, "left_anti")
    left, right = (
        cold_variants.withColumnRenamed("fingerprint", name) for name in "ab"
    )
    # A pair may share many variants, so emit it only for the first. If that variant is hot, the tiles below cover it.
    first_shared_expr = (
        f"array_position(transform({masks_expr}, mask -> (a ^ b) & mask), 0L) - 1"
    )
    match_condition = f"IF(a < b AND bit_count(a ^ b) <= {distance}, wildcard = {first_shared_expr}, false)"
    pairs = left.join(right.hint("merge"), ["wildcard", "variant"]).filter(
        match_condition
    )

    salted = hot_keys.join(variants, join_keys).selectExpr(
        "*",
        "pmod(xxhash64(fingerprint), parts) AS own",
        "explode(sequence(0, parts - 1)) AS other",
    )
    tiles = salted.groupBy(
        "wildcard", "variant", F.least("own", "other"), F.greatest("own", "other")
    )
    members = tiles.agg(F.collect_list("fingerprint").alias("members")).select(
        "members"
    )
    forests = members.mapInArrow(
        partial(_iter_spanning_forests, distance=distance), "a bigint, b bigint"
    )
    return pairs.select("a", "b").unionByName(forests)


def find_spanning_edges(
    fingerprints: np.ndarray, tile_sizes: np.ndarray, distance: int
) -> pa.RecordBatch:
    """Return spanning forest edges (`a`, `b`) that connect similar fingerprints in consecutive tiles of `tile_sizes`.

    Sorting by each block mask makes candidates adjacent. Short runs are verified pairwise. A long run indicates a large
    cluster of near duplicates, where breadth-first search needs far fewer comparisons than checking all pairs.
    """
    tile_ids = np.repeat(np.arange(len(tile_sizes)), tile_sizes)
    needs_bfs = np.zeros(len(fingerprints), bool)
    edges = []
    for mask in _block_masks(distance):
        keys = combine_hashes(fingerprints.view(np.uint64) & mask, tile_ids)
        order = np.argsort(keys)
        run_starts, run_lengths = find_runs(keys[order])
        in_long_run = np.repeat(run_lengths > _MAX_PAIRWISE_RUN_LENGTH, run_lengths)
        positions = np.arange(len(fingerprints))
        needs_bfs[order[in_long_run]] = True
        pair_counts = np.where(
            in_long_run,
            0,
            np.repeat(run_starts + run_lengths, run_lengths) - positions - 1,
        )
        pairs = fingerprints[order][
            np.stack(
                [
                    np.repeat(positions, pair_counts),
                    concat_ranges(positions + 1, pair_counts),
                ]
            )
        ]
        edges.append(pairs[:, _are_close(*pairs, distance)])
    for candidates in np.split(
        fingerprints[needs_bfs], find_runs(tile_ids[needs_bfs])[0][1:]
    ):
        edges += [
            np.stack([np.full_like(component, component[0]), component])
            for component in _iter_connected_components(np.sort(candidates), distance)
        ]
    nodes, endpoints = np.unique(np.hstack(edges), return_inverse=True)
    roots = nodes[label_components(len(nodes), *endpoints.reshape(2, -1))]
    return pa.record_batch({"a": roots[roots != nodes], "b": nodes[roots != nodes]})


def _block_masks(distance: int) -> np.ndarray:
    """Return a mask per pair of `distance + 2` interleaved bit blocks. Similar fingerprints match under at least one."""
    blocks = [
        sum(2**bit for bit in range(offset, _BITS, distance + 2))
        for offset in range(distance + 2)
    ]
    return np.array(
        [left | right for left, right in combinations(blocks, 2)], np.uint64
    )


def _variant_masks(distance: int) -> list[int]:
    """Return one signed 64-bit mask per bit, selecting the other bits in its segment."""
    num_segments = distance // 2 + 1
    boundaries = [_BITS * i // num_segments for i in range(num_segments + 1)]
    masks = [
        2**end - 2**start - 2**bit
        for start, end in pairwise(boundaries)
        for bit in range(start, end)
    ]
    return np.array(masks, np.uint64).view(np.int64).tolist()


def _compute_fingerprints(texts: pa.Array, shingle: int) -> pa.Array:
    words = WordSpans.of(texts, lower=True).single_spaced()
    shingle_counts = np.maximum(words.counts - shingle + 1, words.counts > 0)
    first_words = concat_ranges(words.bounds[:-1], shingle_counts)
    text_indices = np.repeat(np.arange(len(texts)), shingle_counts)
    last_words = np.minimum(first_words + shingle, words.bounds[text_indices + 1]) - 1
    data, digest = words.data, xxhash.xxh64_intdigest
    spans = zip(words.starts[first_words].tolist(), words.ends[last_words].tolist())
    hashes = np.array([digest(data[start:end], _SEED) for start, end in spans], "<u8")
    bit_counts = [
        np.bincount(
            text_indices * 256 + byte_plane, minlength=len(texts) * 256
        ).reshape(-1, 256)
        @ _BYTE_TO_BITS
        for byte_plane in hashes.view(np.uint8).reshape(-1, 8).T
    ]
    return pa.array(
        np.packbits(
            2 * np.hstack(bit_counts) > shingle_counts[:, None], bitorder="little"
        ).view("<i8")
    )


def _iter_spanning_forests(
    batches: Iterator[pa.RecordBatch], distance: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        tile_sizes = pc.list_value_length(batch["members"]).to_numpy()
        for chunk in slice_by_size(tile_sizes, _MEMBER_BATCH_SIZE):
            yield find_spanning_edges(
                batch["members"][chunk].flatten().to_numpy(),
                tile_sizes[chunk],
                distance,
            )


def _iter_connected_components(
    unvisited: np.ndarray, distance: int
) -> Iterator[np.ndarray]:
    """Yield components of two or more fingerprints by breadth-first search, comparing only against unvisited ones."""
    if len(unvisited) ** 2 <= _COMPARISON_BATCH_SIZE:
        unvisited = unvisited[
            _are_close(unvisited[:, None], unvisited, distance).sum(axis=0) > 1
        ]
    while len(unvisited) > 1:
        component = unvisited[:1]
        unvisited = unvisited[1:]
        num_expanded = 0
        while num_expanded < len(component) and len(unvisited):
            frontier = component[
                num_expanded : num_expanded
                + _COMPARISON_BATCH_SIZE // len(unvisited)
                + 1
            ]
            num_expanded += len(frontier)
            if (
                is_neighbor := _are_close(frontier[:, None], unvisited, distance).any(
                    axis=0
                )
            ).any():
                component = np.concatenate([component, unvisited[is_neighbor]])
                unvisited = unvisited[~is_neighbor]
        if len(component) > 1:
            yield component


def _are_close(some: np.ndarray, others: np.ndarray, distance: int) -> np.ndarray:
    return np.bitwise_count((some ^ others).view(np.uint64)) <= distance
