"""Test token chunking against the tokenizer, and sequence packing against its bounds and the true optimum."""

from __future__ import annotations

import os
import zlib
from collections import defaultdict
from itertools import accumulate, permutations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from beatgrid.frames import create_small_dataframe
from beatgrid.llm.packing import (
    assemble_sequences,
    best_fit,
    lower_bound,
    pack_sequences,
)
from beatgrid.llm.queries import TOKENIZER_FILE, read_table, sequence_packing
from beatgrid.llm.tokens import tokenize_into_pieces
from tests.llm.corpus import make_documents_df, edge_case_rows
from tests.support import assert_rows_equal, data_folder, collect_rows


def tokenizer_path(name=TOKENIZER_FILE):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def reference_token_chunks(rows, size, name=TOKENIZER_FILE):
    tokenizer = Tokenizer.from_file(tokenizer_path(name))
    for doc_id, text in rows:
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4"
        )
        for piece_index, start in enumerate(range(0, len(ids), size)):
            yield doc_id, piece_index, start, len(ids[start : start + size]), ids[
                start : start + size
            ].tobytes()


def count_valid_sequences(packed_df, capacity):
    sequences = defaultdict(list)
    for sequence_id, offset, length in collect_rows(
        packed_df.select("sequence_id", "offset", "length")
    ):
        sequences[sequence_id].append((offset, length))
    for pieces in sequences.values():
        offsets, lengths = zip(*sorted(pieces))
        assert (
            list(offsets) == [0, *accumulate(lengths)][:-1] and sum(lengths) <= capacity
        )
    return len(sequences)


@pytest.mark.parametrize("name", [TOKENIZER_FILE, "byte_bpe_50k.json"])
def test_piece_token_ids_match_tokenizer(spark, name):
    edge_case_text = "It's 2024:  ΟΔΟΣ é ́x 's a<|endoftext|>b ` c` \x85 \x1f 中文"
    rows = [
        *edge_case_rows(),
        (None, edge_case_text),
        (1, "twice"),
        (1, "twice"),
        (2, "a " * 63),
        (3, "a " * 64),
    ]
    pieces_df = tokenize_into_pieces(
        make_documents_df(spark, rows), tokenizer_path(name), 64, 1
    )
    assert_rows_equal(pieces_df, reference_token_chunks(rows, 64, name))


@settings(max_examples=100, deadline=None, database=None)
@given(st.lists(st.integers(1, 30), min_size=1, max_size=6))
def test_lower_bound_never_exceeds_optimum(sizes):
    optimum = min(
        best_fit(np.array(order), 30).max() + 1 for order in set(permutations(sizes))
    )
    assert -(-sum(sizes) // 30) <= lower_bound(np.array(sizes), 30) <= optimum


def test_lower_bound_is_tighter_than_total_size_bound():
    assert lower_bound(np.full(100, 34), 100) == 50
    assert lower_bound(np.array([70] * 10 + [35] * 10), 100) == 15


def test_best_fit_selects_fullest_bin_that_fits():
    assert best_fit(np.array([6, 7, 3, 4]), 10).tolist() == [0, 1, 1, 0]


def test_exchanges_reduce_sequence_count(spark, as_if_huge):
    lengths = np.random.default_rng(0).integers(10, 70, 3000)
    pieces_df = create_small_dataframe(
        spark, [(int(length),) for length in lengths], "length bigint"
    )
    baseline_count, optimized_count = (
        count_valid_sequences(pack_sequences(pieces_df, 100, 100, exchanges), 100)
        for exchanges in (0, 3)
    )
    assert lower_bound(lengths, 100) <= optimized_count < baseline_count


def test_assembled_sequences_preserve_document_tokens(spark):
    packed_df = pack_sequences(
        tokenize_into_pieces(
            make_documents_df(spark, edge_case_rows()), tokenizer_path(), 256, 1
        ),
        256,
    )
    unpacked_pieces = [
        (doc_id, ids[4 * start : 4 * end])
        for _, ids, doc_ids, offsets in collect_rows(assemble_sequences(packed_df))
        for doc_id, start, end in zip(doc_ids, offsets, [*offsets[1:], 256])
    ]
    assert sorted(unpacked_pieces) == sorted(
        (piece[0], piece[-1]) for piece in reference_token_chunks(edge_case_rows(), 256)
    )


def test_invalid_lengths_get_null_offset_and_extra_columns_are_preserved(spark):
    pieces_df = create_small_dataframe(
        spark, [(5,), (5,), (None,), (0,), (11,)], "length int"
    )
    packed_df = pack_sequences(
        pieces_df.selectExpr("*", "'a' AS row", "'b' AS number", "'c' AS offset"), 10
    )
    expected = [(5, 0), (5, 5), (None, None), (0, None), (11, None)]
    assert_rows_equal(
        packed_df.select("length", "offset", "row", "number"),
        [(*row, "a", "b") for row in expected],
    )


def test_empty_input(spark):
    assert (
        collect_rows(
            pack_sequences(
                tokenize_into_pieces(
                    make_documents_df(spark, []), tokenizer_path(), 64, 1
                ),
                64,
            )
        )
        == []
    )


def test_query_packs_all_pieces_near_optimally(spark):
    folder = data_folder("sf0.001")
    packed_df = sequence_packing(spark, folder)
    pieces = list(
        reference_token_chunks(
            collect_rows(
                read_table(spark, folder, "documents").select("doc_id", "text")
            ),
            4096,
        )
    )
    assert_rows_equal(
        packed_df.select(packed_df.columns[:5]),
        [(*piece[:-1], zlib.crc32(piece[-1])) for piece in pieces],
    )
    assert (
        count_valid_sequences(packed_df, 4096)
        <= lower_bound(np.array([piece[3] for piece in pieces]), 4096) + 1
    )
