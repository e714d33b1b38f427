"""Test line deduplication against a brute-force reference implementation."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline
from beatgrid.llm.lines import remove_repeated_lines
from beatgrid.llm.queries import line_dedup
from tests.llm.corpus import make_documents_df, edge_case_rows, generate_text
from tests.support import assert_rows_equal, collect_rows


def brute_force_line_dedup(rows, *window_sizes):
    seen = set()
    for doc_id, text in sorted(rows):
        lines, removed_indices = text.split("\n") if text else [], set()
        non_blank_lines = [
            (i, line.strip(" \t\r"))
            for i, line in enumerate(lines)
            if line.strip(" \t\r")
        ]
        for size in window_sizes:
            for start in range(len(non_blank_lines) - size + 1):
                indices, window = zip(*non_blank_lines[start : start + size])
                if window in seen:
                    removed_indices.update(range(indices[0], indices[-1] + 1))
                seen.add(window)
        deduped_text = "\n".join(
            line for i, line in enumerate(lines) if i not in removed_indices
        )
        yield doc_id, text and deduped_text, len(lines), len(removed_indices)


def shuffled_lines():
    """Generate documents from a few distinct lines so the same fingerprints appear in many contexts."""
    rng = random.Random(0)
    return [
        (-100 - n, "\n".join(rng.choices(["a", "b", "c", " c", "d", "e", ""], k=25)))
        for n in range(30)
    ]


@pytest.mark.parametrize(("min_lines", "gram"), [(1, 1), (3, 2), (5, 2)])
def test_result_matches_brute_force(spark, min_lines, gram):
    rows = edge_case_rows() + shuffled_lines()
    result_df = remove_repeated_lines(make_documents_df(spark, rows), min_lines, gram)
    assert_rows_equal(
        result_df.select("doc_id", "text", "n_lines", "n_removed"),
        brute_force_line_dedup(rows, min_lines),
    )


def test_query_and_stage_remove_one_and_two_line_duplicates(spark, tmp_path):
    # The passage, footer and duplicated lines are synthetic.
    passage = generate_text(7, 60).replace("\n", " ")
    footer = "Share this page"
    originals = [(1, passage), (2, "first half\nsecond half"), (3, footer)]
    duplicates = [
        (4, passage, ""),
        (5, f"before\n{passage}\nafter", "before\nafter"),
        (6, "first half\nsecond half", ""),
    ]
    duplicates += [(7, "top\nfirst half\n\nsecond half\n\nend", "top\n\nend")]
    duplicates += [(n, f"page {n}\n{footer}", f"page {n}") for n in range(10, 1_000)]
    docs = make_documents_df(
        spark, originals + [(n, text) for n, text, _ in duplicates]
    )
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    for result_df in (
        line_dedup(spark, str(tmp_path)),
        corpus_pipeline.line_dedup(spark, docs, str(tmp_path)),
    ):
        assert_rows_equal(
            result_df.select("doc_id", "text"),
            originals + [(n, expected) for n, _, expected in duplicates],
        )


def test_line_sequences_of_any_length_match_brute_force_without_broadcasts(
    spark, as_if_huge
):
    rows = edge_case_rows() + shuffled_lines()
    result_df = remove_repeated_lines(make_documents_df(spark, rows), min_lines=1)
    assert_rows_equal(
        result_df.select("doc_id", "text", "n_lines", "n_removed"),
        brute_force_line_dedup(rows, *range(1, 8)),
    )


def test_deduplicates_skewed_line_sequence_without_broadcasts(spark, as_if_huge):
    rows = [
        (n, f"{n}\nsame\nold\nstory" if n % 3 else f"{n}\n{n + 1}\n{n + 2}")
        for n in range(9_000)
    ]
    result_df = remove_repeated_lines(make_documents_df(spark, rows))
    assert_rows_equal(
        result_df.select("doc_id", "text", "n_lines", "n_removed"),
        brute_force_line_dedup(rows, 3),
    )


def test_duplicate_rows_match_null_ids_sort_last_and_extra_columns_are_preserved(spark):
    rows = [
        (7, "a\nb\nc"),
        (7, "a\nb\nc"),
        (7, "x\ny\nz"),
        (None, "new\na\nb\nc"),
        (None, None),
    ]
    docs = make_documents_df(spark, rows).selectExpr("*", "-1L AS n_chars")
    result_df = remove_repeated_lines(docs, with_counts=False)
    assert result_df.columns == docs.columns
    expected = [
        (7, "a\nb\nc", 5),
        (7, "a\nb\nc", 5),
        (7, "x\ny\nz", 5),
        (None, "new", 3),
        (None, None, None),
    ]
    assert_rows_equal(
        result_df.select("doc_id", "text", "n_chars", "n_removed"),
        [(*row, "extra") for row in expected],
    )


def test_large_document_with_many_duplicate_sequences(spark):
    rows = [(1, "".join(f"{n}\na\nb\nc\n" for n in range(50_000)))]
    result_df = remove_repeated_lines(make_documents_df(spark, rows))
    assert_rows_equal(
        result_df.select("doc_id", "text", "n_lines", "n_removed"),
        brute_force_line_dedup(rows, 3),
    )


def test_empty_input(spark):
    assert collect_rows(remove_repeated_lines(make_documents_df(spark, []))) == []
