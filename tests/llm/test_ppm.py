"""Test language model scores against a reference implementation of textbook PPM."""

from __future__ import annotations

import math
import zlib
from collections import Counter, defaultdict

import pytest

from beatgrid.llm import ppm
from beatgrid.llm.queries import language_model_scores, read_table
from tests.llm.corpus import (
    make_documents_df,
    lower,
    edge_case_rows,
    generate_text,
    split_words,
)
from tests.support import assert_rows_equal, data_folder, collect_rows


def count_context_symbols(text, order):
    data = b"\xff" * order + " ".join(split_words(lower(text))).encode() + b"\xff"
    return Counter(
        (data[pos - order : pos], data[pos]) for pos in range(order, len(data))
    ).items()


def probability(trie, context, symbol):
    escape_prob, excluded = 1.0, set()
    for node in (trie[context[start:]] for start in range(len(context) + 1)):
        if node:
            total = sum(
                count for candidate, count in node.items() if candidate not in excluded
            ) + len(node)
            if symbol in node:
                return escape_prob * node[symbol] / total
            escape_prob, excluded = escape_prob * len(node) / total, excluded | set(
                node
            )
    return escape_prob / (256 - len(excluded))


def reference_scores(training_rows, rows, order):
    trie = defaultdict(Counter)
    token_counts = Counter()
    for _, text in training_rows:
        token_counts.update([*split_words(lower(text)), None])
        for (context, symbol), count in count_context_symbols(text, order):
            for start in range(order + 1):
                trie[context[start:]][symbol] += count
    denominator = token_counts.total() + len(token_counts) + 1
    for doc_id, text in rows:
        counts = [token_counts[token] for token in [*split_words(lower(text)), None]]
        unigram_score = sum(math.log10((count + 1) / denominator) for count in counts)
        score = sum(
            count * math.log10(probability(trie, *ngram))
            for ngram, count in count_context_symbols(text, order)
        )
        yield doc_id, len(counts), sum(
            map(bool, counts)
        ), token_counts.total(), unigram_score, score


@pytest.mark.parametrize(("order", "block_bytes"), [(2, 2**24), (4, 20_000)])
def test_scores_match_reference_implementation(spark, order, block_bytes):
    rows = [
        *edge_case_rows(),
        (None, "without an id"),
        (1, "twice"),
        (1, "twice"),
        (2, "Ωμέγα"),
    ]
    training_rows = rows[:-1:2] + [(1, "twice")]
    model = ppm.train(make_documents_df(spark, training_rows), order, block_bytes)
    expected = [
        row[:3] + row[4:] for row in reference_scores(training_rows, rows, order)
    ]
    assert_rows_equal(
        ppm.score(make_documents_df(spark, rows), model, block_bytes), expected
    )


def test_in_distribution_text_scores_higher_than_reversed_text(spark):
    model = ppm.train(make_documents_df(spark, [(1, generate_text(1, 5000))]))
    docs_df = make_documents_df(
        spark, [(1, generate_text(2, 200)), (2, generate_text(2, 200)[::-1])]
    )
    scores = dict(collect_rows(ppm.score(docs_df, model).select("doc_id", "score")))
    assert scores[1] > scores[2] / 2


def test_empty_tables(spark):
    model = ppm.train(make_documents_df(spark, []))
    assert collect_rows(ppm.score(make_documents_df(spark, []), model)) == []
    assert_rows_equal(
        ppm.score(make_documents_df(spark, [(1, "ab")]), model),
        [(1, 2, 0, 0.0, -3 * math.log10(256))],
    )


def test_query_fits_model_on_training_fold_only(spark):
    folder = data_folder("sf0.001")
    rows = collect_rows(read_table(spark, folder, "documents").select("doc_id", "text"))
    held_out = {doc_id: zlib.crc32(str(doc_id).encode()) % 7 == 2 for doc_id, _ in rows}
    scores = reference_scores([row for row in rows if not held_out[row[0]]], rows, 4)
    assert_rows_equal(
        language_model_scores(spark, folder),
        [(doc_id, held_out[doc_id], *rest) for doc_id, *rest in scores],
    )
