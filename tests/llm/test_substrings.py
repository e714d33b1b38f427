"""Test substring deduplication against a brute-force reference, and check that recompression is consistent."""

from __future__ import annotations

import duckdb
import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from beatgrid.definitions import get_definition_sql
from beatgrid.llm.arrays import mix_hashes
from beatgrid.llm.queries import substring_dedup
from beatgrid.llm.recompression import select_window_anchors
from beatgrid.llm.substrings import remove_repeated_substrings
from tests.llm.corpus import (
    make_documents_df,
    edge_case_rows,
    generate_text,
    split_words,
)
from tests.support import assert_rows_equal, assert_results_equal, collect_rows


def brute_force_substring_dedup(rows, window):
    seen, results = set(), {}
    for doc_id, text in sorted(rows):
        words, removed = split_words(text), set()
        for start in range(len(words) - window + 1):
            if (ngram := tuple(words[start : start + window])) in seen:
                removed.update(range(start, start + window))
            seen.add(ngram)
        results[doc_id] = (
            len(words),
            len(removed),
            [word for pos, word in enumerate(words) if pos not in removed],
        )
    return results


@settings(max_examples=300, deadline=None, database=None)
@given(st.integers(0, 10**6), st.integers(1, 6), st.integers(1, 24), st.integers(0, 10))
def test_identical_windows_have_same_anchor_symbol_and_distinct_occurrences(
    seed, alphabet_size, width, rounds
):
    rng = np.random.default_rng(seed)
    passage = rng.integers(alphabet_size, size=40)
    parts = [
        part
        for _ in range(8)
        for part in (passage[rng.integers(15) :], rng.integers(alphabet_size, size=5))
    ]
    words = np.concatenate(parts)[: -rng.integers(1, 20)]
    symbol_by_window = {}
    occurrences, symbols = select_window_anchors(
        mix_hashes(words.astype(np.uint64) + np.uint64(seed + 1)), width, rounds
    )
    windows = [tuple(words[start : start + width]) for start in range(len(symbols))]
    assert all(
        symbol_by_window.setdefault(window, symbol) == symbol
        for window, symbol in zip(windows, symbols)
    )
    assert len(set(zip(windows, occurrences))) == len(windows)


def test_anchoring_shuffles_far_fewer_spans_than_windows():
    occurrences, _ = select_window_anchors(
        mix_hashes(np.arange(1, 50_000, dtype=np.uint64)), 20, 4
    )
    assert np.count_nonzero(np.diff(occurrences)) < len(occurrences) / 5


@pytest.mark.parametrize("window", [1, 3, 20])
def test_result_matches_brute_force(spark, window):
    result_df = remove_repeated_substrings(
        make_documents_df(spark, edge_case_rows()), window
    )
    actual = {
        row.doc_id: (row.n_words, row.n_removed, split_words(row.text))
        for row in result_df.collect()
    }
    assert actual == brute_force_substring_dedup(edge_case_rows(), window)


def test_result_is_unchanged_with_small_batches_and_no_broadcast(
    spark, as_if_huge, configure
):
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", "2")
    result_df = remove_repeated_substrings(
        make_documents_df(spark, edge_case_rows()), 12
    )
    actual = {
        row.doc_id: (row.n_words, row.n_removed, split_words(row.text))
        for row in result_df.collect()
    }
    assert actual == brute_force_substring_dedup(edge_case_rows(), 12)


def test_preserves_whitespace_and_extra_columns(spark):
    docs_df = make_documents_df(
        spark, [(1, "a b c"), (2, " x\n\ny a b\tc\nz\n"), (3, None), (4, "")]
    )
    result_df = remove_repeated_substrings(docs_df, 3)
    assert result_df.columns == docs_df.columns
    expected = [(1, "a b c"), (2, " x\n\ny z\n"), (3, None), (4, "")]
    assert_rows_equal(
        result_df.select("doc_id", "text", "spans", "`a.b`"),
        [(*row, "extra", "extra") for row in expected],
    )


def test_duplicate_rows_get_same_result_and_null_ids_sort_last(spark):
    text_a = generate_text(1, 30)
    text_b = generate_text(2, 30)
    rows = [
        (7, text_a),
        (7, text_a),
        (7, text_b),
        (8, text_b),
        (8, text_b),
        (None, text_a),
        (None, generate_text(3, 30)),
    ]
    result_df = remove_repeated_substrings(make_documents_df(spark, rows)).select(
        "doc_id", "n_removed"
    )
    assert_rows_equal(
        result_df, [(7, 0), (7, 0), (7, 0), (8, 30), (8, 30), (None, 30), (None, 0)]
    )


def test_empty_input(spark):
    assert collect_rows(remove_repeated_substrings(make_documents_df(spark, []))) == []


def test_query_matches_sql_definition(spark, generated):
    with duckdb.connect() as conn:
        conn.execute(f"CREATE VIEW documents AS FROM '{generated}/documents.parquet'")
        assert_results_equal(
            substring_dedup(spark, generated),
            pa.table(conn.sql(get_definition_sql("substring_dedup"))),
        )
