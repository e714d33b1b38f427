"""Test suffix arrays and benchmark matching against brute-force reference implementations."""

from __future__ import annotations

import hashlib
import re
from collections import defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from beatgrid.frames import create_small_dataframe
from beatgrid.llm.decontamination import find_benchmark_overlaps, drop_contaminated
from beatgrid.llm.queries import benchmark_contamination, read_table
from beatgrid.llm.suffixes import SuffixArray
from tests.llm.corpus import make_documents_df, lower, edge_case_rows, generate_text
from tests.support import assert_rows_equal, collect_rows

# Synthetic benchmark items: long, short, periodic, empty, duplicated and with a null ID.
BENCHMARK_ITEMS = [
    *[
        (2, generate_text(2, 70)),
        (2, generate_text(2, 70)),
        (10, generate_text(1, 300)[400:600].upper()),
        (3, "TWO, three!"),
        (4, "la " * 30),
    ],
    *[
        (5, None),
        (6, " - "),
        (None, "hum ho"),
        (7, generate_text(77, 50)),
        (8, generate_text(9, 200, vocabulary=3)),
    ],
]


def split_normalized_words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(text))


def brute_force_contamination(rows, items):
    ngram_index = defaultdict(set)
    for item_id, words in (
        (item_id, split_normalized_words(text)) for item_id, text in items
    ):
        for start in range(max(len(words) - 9, bool(words))):
            ngram_index[tuple(words[start : start + 10])].add(item_id)
    ngram_sizes = {len(ngram) for ngram in ngram_index}
    for doc_id, text in rows:
        words = split_normalized_words(text)
        matched_positions = set()
        matched_ids = set()
        for size in ngram_sizes:
            for start in range(len(words) - size + 1):
                if item_ids := ngram_index.get(tuple(words[start : start + size])):
                    matched_positions.update(range(start, start + size))
                    matched_ids |= item_ids
        yield doc_id, len(words), len(matched_positions), sorted(
            map(str, matched_ids - {None})
        )


def make_benchmark_df(spark, items):
    return create_small_dataframe(
        spark, items, "item_id bigint, text string"
    ).selectExpr("*", "1 AS doc_id")


@settings(max_examples=200, deadline=None, database=None)
@given(
    st.lists(st.integers(0, 3), max_size=80),
    st.lists(st.integers(1, 3), min_size=1, max_size=5),
)
def test_suffix_array_finds_all_occurrences(tokens, pattern):
    suffix_array = SuffixArray(np.array([*tokens, 0]))
    (low,), (high,) = suffix_array.search(
        np.array(pattern), np.array([0]), np.array([len(pattern)])
    )
    assert sorted(suffix_array.order[low:high]) == [
        i for i in range(len(tokens)) if tokens[i:][: len(pattern)] == pattern
    ]


@pytest.mark.parametrize("sizes", [{}, {"shard_bytes": 3000, "block_bytes": 1000}])
def test_overlaps_match_brute_force_across_shard_and_block_sizes(spark, sizes):
    overlaps_df = find_benchmark_overlaps(
        make_documents_df(spark, edge_case_rows()),
        make_benchmark_df(spark, BENCHMARK_ITEMS),
        **sizes,
    )
    assert_rows_equal(
        overlaps_df.select("doc_id", "n_words", "n_hit", "item_ids"),
        brute_force_contamination(edge_case_rows(), BENCHMARK_ITEMS),
    )


def test_reports_longest_matches_with_offsets(spark):
    docs = make_documents_df(spark, [(1, "x b c d e y a b c")])
    benchmark_df = make_benchmark_df(spark, [(9, "a b c d e f")])
    (matches,) = (
        find_benchmark_overlaps(docs, benchmark_df, window=3).select("matches").first()
    )
    assert [tuple(match) for match in matches] == [(1, 4, "9", 1), (6, 3, "9", 0)]


def test_duplicate_rows_with_many_matches_report_each_match_once(spark):
    docs = make_documents_df(spark, [(1, "one two three " * 100_000)] * 2)
    overlaps_df = find_benchmark_overlaps(
        docs, make_benchmark_df(spark, BENCHMARK_ITEMS)
    )
    assert_rows_equal(
        overlaps_df.selectExpr("size(matches)", "n_hit"), [(100_000, 200_000)]
    )


def test_drops_only_contaminated_rows(spark):
    clean_rows = [(1, "clean"), (1, "clean"), (None, "fine"), (2, None)]
    docs = make_documents_df(
        spark,
        [
            *clean_rows,
            (1, "two three"),
            (None, "so, two three"),
            (3, "two three"),
            (3, "two three"),
        ],
    )
    filtered_df = drop_contaminated(docs, make_benchmark_df(spark, BENCHMARK_ITEMS))
    assert filtered_df.columns == docs.columns
    assert_rows_equal(filtered_df.select("doc_id", "text"), clean_rows)


def test_empty_tables(spark):
    assert (
        collect_rows(
            find_benchmark_overlaps(
                make_documents_df(spark, []), make_benchmark_df(spark, BENCHMARK_ITEMS)
            )
        )
        == []
    )
    assert drop_contaminated(
        make_documents_df(spark, edge_case_rows()), make_benchmark_df(spark, [])
    ).count() == len(edge_case_rows())


def test_query_matches_brute_force(spark, generated):
    rows = collect_rows(
        read_table(spark, generated, "documents").select("doc_id", "text")
    )
    expected = [
        (
            doc_id,
            num_words,
            num_matched,
            len(item_ids),
            hashlib.sha256(",".join(item_ids).encode()).hexdigest(),
            num_matched > 0,
        )
        for doc_id, num_words, num_matched, item_ids in brute_force_contamination(
            rows, collect_rows(read_table(spark, generated, "benchmark"))
        )
    ]
    assert any(row[-1] for row in expected)
    assert_rows_equal(
        benchmark_contamination(spark, generated).drop("longest_match"), expected
    )
