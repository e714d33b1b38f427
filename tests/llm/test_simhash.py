"""Test SimHash fingerprints and near-duplicate groups against a brute-force reference."""

from __future__ import annotations

import random

import numpy as np
import pytest
import xxhash

from beatgrid.frames import create_small_dataframe
from beatgrid.llm import simhash
from beatgrid.llm.queries import read_table, simhash_groups
from beatgrid.llm.simhash import (
    link_similar_fingerprints,
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from tests.llm.corpus import (
    make_documents_df,
    lower,
    edge_case_rows,
    generate_text,
    split_words,
)
from tests.support import assert_rows_equal, collect_rows


def fingerprint(text):
    words = split_words(lower(text))
    shingles = [
        " ".join(words[start : start + 4])
        for start in range(max(len(words) - 3, bool(words)))
    ]
    hashes = np.array(
        [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles],
        np.uint64,
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def reference_components(nodes, edges):
    component_ids = {node: node for node in nodes}
    while any(component_ids[a] != component_ids[b] for a, b in edges):
        for a, b in edges:
            component_ids[a] = component_ids[b] = min(
                component_ids[a], component_ids[b]
            )
    return component_ids


def brute_force_simhash_clusters(rows):
    fingerprints = {doc_id: fingerprint(text) for doc_id, text in rows}
    edges = [
        (a, b)
        for a in fingerprints
        for b in fingerprints
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= 4
    ]
    return [
        (doc_id, fingerprints[doc_id], component_id)
        for doc_id, component_id in reference_components(fingerprints, edges).items()
    ]


def test_groups_match_brute_force(spark, as_if_huge):
    groups_df = find_near_duplicate_groups(
        make_documents_df(spark, edge_case_rows())
    ).select("doc_id", "fingerprint", "component_id")
    actual = [
        (doc_id, bits % 2**64, component_id)
        for doc_id, bits, component_id in collect_rows(groups_df)
    ]
    assert sorted(actual) == sorted(brute_force_simhash_clusters(edge_case_rows()))


def test_query_matches_brute_force(spark, generated):
    expected = brute_force_simhash_clusters(
        collect_rows(read_table(spark, generated, "documents").select("doc_id", "text"))
    )
    assert_rows_equal(
        simhash_groups(spark, generated),
        [
            (doc_id, f"{bits:016x}", component_id)
            for doc_id, bits, component_id in expected
        ],
    )


@pytest.mark.parametrize(
    ("distance", "joined_rows", "tile_rows"),
    [(4, 1000, 1000), (4, 3, 12), (3, 0, 1000), (7, 8, 30)],
)
def test_mixed_dense_and_sparse_variants_preserve_connected_components(
    spark, distance, joined_rows, tile_rows
):
    rng, fingerprints = random.Random(distance), set()
    for _ in range(6):
        center = current = rng.getrandbits(64)
        for _ in range(30):
            current ^= sum(
                1 << bit
                for bit in rng.sample(
                    range(64), rng.randint(distance - 1, distance + 1)
                )
            )
            fingerprints |= {
                current,
                center
                ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 5))),
            }
    signed_df = create_small_dataframe(
        spark,
        [((bits + 2**63) % 2**64 - 2**63,) for bits in fingerprints],
        "fingerprint bigint",
    )
    edges = [
        (a % 2**64, b % 2**64)
        for a, b in collect_rows(
            link_similar_fingerprints(signed_df, distance, joined_rows, tile_rows)
        )
    ]
    similar_pairs = [
        (a, b)
        for a in fingerprints
        for b in fingerprints
        if (a ^ b).bit_count() <= distance
    ]
    assert reference_components(fingerprints, edges) == reference_components(
        fingerprints, similar_pairs
    )


def flip_random_bits(rng, fingerprints, max_flips):
    """Return the fingerprints with up to `max_flips` random bits flipped in each."""
    return fingerprints ^ np.bitwise_or.reduce(
        1 << rng.integers(64, size=(max_flips, len(fingerprints))), axis=0
    )


@pytest.mark.parametrize("distance", [0, 1, 4, 9])
def test_spanning_edges_match_all_pairs_components_in_mixed_density_tiles(distance):
    rng = np.random.default_rng(distance)
    random_fingerprints = rng.integers(-(2**63), 2**63, 300)
    clusters = [
        flip_random_bits(rng, np.repeat(random_fingerprints[:2], 150), max_flips)
        for max_flips in (2, 5)
    ]
    tiles = [
        np.unique(
            [
                *random_fingerprints,
                *flip_random_bits(rng, random_fingerprints, distance + 1),
                *cluster,
            ]
        )
        for cluster in clusters
    ]
    edge_table = simhash.find_spanning_edges(
        np.concatenate(tiles), np.array([len(tile) for tile in tiles]), distance
    )
    members = [tile.tolist() for tile in tiles]
    similar_pairs = [
        (a, b)
        for tile in members
        for a in tile
        for b in tile
        if ((a ^ b) % 2**64).bit_count() <= distance
    ]
    nodes = {*members[0], *members[1]}
    edges = list(zip(*edge_table.to_pydict().values()))
    assert len(edges) < len(nodes) and reference_components(
        nodes, edges
    ) == reference_components(nodes, similar_pairs)


def test_avoids_all_pairs_comparison_for_dissimilar_fingerprints_sharing_a_variant(
    monkeypatch,
):
    rng = np.random.default_rng(0)
    comparison_counts = []
    original_are_close = simhash._are_close

    def are_close_spy(left, right, distance):
        comparison_counts.append(np.broadcast(left, right).size)
        return original_are_close(left, right, distance)

    monkeypatch.setattr(simhash, "_are_close", are_close_spy)
    random_fingerprints = rng.integers(2**43, size=50_000) << 21
    members = np.unique(
        np.append(
            random_fingerprints, flip_random_bits(rng, random_fingerprints[:100], 4)
        )
    )
    assert len(simhash.find_spanning_edges(members, np.array([len(members)]), 4)) >= 100
    assert sum(comparison_counts) < 50 * len(members)


def test_keeps_exactly_one_row_per_group(spark):
    text_a = generate_text(1, 500)
    text_b = generate_text(2, 500)
    text_c = generate_text(3, 500)
    rows = [
        (5, text_a),
        (5, text_a),
        (3, text_a + " ka"),
        (3, text_a + " ka"),
        (None, text_a),
        (None, text_b),
        (None, text_c),
    ]
    docs_df = make_documents_df(spark, [*rows, (8, None), (9, "")])
    deduped_df = drop_near_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns
    assert_rows_equal(
        deduped_df.select("doc_id", "text"),
        [(3, text_a + " ka"), (None, text_b), (None, text_c), (8, None)],
    )


def test_empty_input(spark):
    assert collect_rows(drop_near_duplicates(make_documents_df(spark, []))) == []
