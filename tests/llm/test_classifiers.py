"""Test the quality and toxicity classifiers on held-out labels and edge cases."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
import pytest

from beatgrid.frames import create_small_dataframe
from beatgrid.llm import convolution, toxicity
from beatgrid.llm.learning import fit_logistic, sample_labelled_texts, sigmoid
from beatgrid.llm.quality import (
    Ranker,
    drop_low_quality,
    learn_preferences,
    rank_quality,
)
from beatgrid.llm.queries import quality_scores, read_table, toxicity_scores
from beatgrid.operators.lookup import BROADCAST_LIMIT_SETTING
from tests.llm.corpus import make_documents_df, edge_case_rows, generate_text
from tests.support import assert_rows_equal, data_folder, collect_rows

# Synthetic placeholders for insults.
INSULTS = ["blorg", "snerf", "Grumbuzzle"]
EDGE_CASE_ROWS = [*edge_case_rows(), (None, "no id"), (-99, "twice"), (-99, "twice")]


def labels(spark, rows):
    return create_small_dataframe(spark, rows, "doc_id bigint, label int")


def generate_toxic_text(seed, num_words):
    rng = random.Random(seed)
    words = generate_text(seed, num_words).split(" ")
    for _ in range(2):
        words.insert(rng.randrange(len(words)), rng.choice(INSULTS))
    return " ".join(words)


@pytest.fixture(scope="module")
def insult_model(spark):
    docs = make_documents_df(
        spark,
        [
            (n, generate_toxic_text(n, 60) if n % 4 == 0 else generate_text(n, 60))
            for n in range(400)
        ],
    )
    label_rows = [(n, int(n % 4 == 0)) for n in range(400)] + [
        (1, None),
        (None, 1),
        (2, 7),
    ]
    return toxicity.train(
        docs.selectExpr("*", "array('aa', 'bb', NULL)[doc_id % 3] AS lang"),
        labels(spark, label_rows),
    )


@pytest.mark.parametrize(
    ("query", "label", "cut"),
    [(quality_scores, "quality", 0.7), (toxicity_scores, "toxic", 0.5)],
)
def test_held_out_accuracy_for_both_labels(spark, query, label, cut):
    sf_dir = data_folder("sf0.1")
    scores_df = query(spark, sf_dir)
    assert scores_df.count() == read_table(spark, sf_dir, "documents").count()
    held_out_df = scores_df.join(read_table(spark, sf_dir, "labels"), "doc_id").filter(
        "held_out"
    )
    y_true, quality, y_pred, scores = np.array(
        collect_rows(held_out_df.select(label, "quality", "predicted", "score"))
    ).T
    assert (y_pred == (scores >= cut)).all()
    # Corrupted documents stay labelled toxic even if every toxic word was removed, so perfect recall is impossible.
    assert y_pred[(y_true == 1) & (quality == 1)].mean() > 0.95
    assert y_pred[y_true == 1].mean() > 0.85 and y_pred[y_true == 0].mean() < 0.03


def test_sample_is_bounded_and_weighted(spark):
    docs = make_documents_df(
        spark, [(n, f"text {n:05}") for n in range(1000)] + [(1000, "x" * 5000)]
    )
    labels_df = labels(spark, [(n, int(n >= 900)) for n in range(1001)])
    for max_rows, max_bytes in [(40, 10**6), (10**6, 400)]:
        sample = sample_labelled_texts(docs, labels_df, max_rows, max_bytes)
        assert len(sample) == 40 and sum(sample["weight"].to_pylist()) == pytest.approx(
            1001
        )


def test_detects_insult_at_end_of_long_text(spark, insult_model):
    rows = [
        *EDGE_CASE_ROWS,
        (-50, generate_text(3, 30_000) + " BLORG!"),
        (None, "snerf snerf"),
    ]
    docs = make_documents_df(spark, rows).selectExpr(
        "*", "IF(doc_id % 2 = 0, 'aa', NULL) AS lang"
    )
    filtered_df = toxicity.drop_toxic(docs, insult_model)
    assert filtered_df.columns == docs.columns
    assert_rows_equal(filtered_df.select("doc_id", "text"), EDGE_CASE_ROWS)


def test_language_affects_threshold_but_not_score(spark, insult_model):
    docs = make_documents_df(spark, [(1, None), (2, "")]).selectExpr(
        "*", "explode(array('aa', 'bb', 'cc', NULL)) AS lang"
    )
    scores, thresholds = zip(
        *collect_rows(
            toxicity.classify(docs, insult_model).select("score", "threshold")
        )
    )
    assert len(set(scores)) == 1 and 0 < scores[0] < 0.5
    assert set(thresholds) == {
        0.5,
        insult_model.thresholds["aa"],
        insult_model.thresholds["bb"],
    }


@pytest.mark.parametrize("broadcast_bytes", [2**20, 0])
def test_unsampled_language_threshold_is_calibrated_on_all_its_labels(
    spark, configure, broadcast_bytes
):
    configure(BROADCAST_LIMIT_SETTING, str(broadcast_bytes))
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", "1")
    # The rare language's texts are too long to be sampled, and its toxic ones contain no insult known to the network.
    common_rows = [
        (n, generate_toxic_text(n, 20) if n % 2 else generate_text(n, 20))
        for n in range(200)
    ]
    rare_rows = [(n, generate_text(n, 20) + " " * 30_000) for n in range(200, 240)]
    docs = make_documents_df(spark, common_rows + rare_rows + rare_rows[:5]).selectExpr(
        "*", "IF(doc_id < 200, 'aa', 'zz') AS lang"
    )
    labels_df = labels(spark, [(n, n % 2) for n in range(240)])
    sample = sample_labelled_texts(docs, labels_df, 8_000, 60_000)
    assert sample["lang"].to_pylist() == ["aa"] * 200
    model = toxicity.train(docs, labels_df, sample_bytes=60_000)

    y_true = np.arange(40) % 2
    logits = model.network.logits(pa.array([text for _, text in rare_rows]))
    class_weights = 120 / (20 + np.bincount(sample["label"].to_numpy()[4::5]))
    (bias,) = fit_logistic(
        np.ones((40, 1)),
        y_true,
        class_weights[y_true] / class_weights.max(),
        2.0,
        logits,
    )
    assert model.thresholds["zz"] == pytest.approx(sigmoid(-bias), rel=1e-3)
    assert model.thresholds["zz"] < 0.25 < model.thresholds["aa"]


def test_wide_convolution_filters_learn_word_order():
    phrases = ["bites dog", "dog bites"]
    texts = pa.array(
        [
            f"{generate_text(n, 2, 4)} {phrases[n % 2]} {generate_text(-n, 2, 4)}"
            for n in range(3000)
        ]
    )
    y_true = np.arange(3000) % 2
    network = convolution.train(texts[:2800], y_true[:2800])
    assert ((network.logits(texts[2800:]) > 0) == y_true[2800:]).all()


def test_ranker_recovers_ranking_from_pairwise_preferences():
    rng = np.random.default_rng(0)
    features = rng.random((300, 2))
    true_scores = -abs(features[:, 0] - 0.5)
    left, right = rng.integers(300, size=(2, 3000))
    left_wins = true_scores[left] > true_scores[right]
    ranker = Ranker.fit(
        features, np.where(left_wins, left, right), np.where(left_wins, right, left)
    )
    assert np.corrcoef(ranker.strengths(features), true_scores)[0, 1] > 0.95


def make_preferences_df(spark, rows):
    return create_small_dataframe(
        spark, rows, "winner_id bigint, loser_id bigint"
    ).selectExpr("*", "0 AS count", "0 AS doc_id")


def test_quality_filter_follows_majority_preference(spark):
    rows = [
        (
            n,
            (
                generate_text(n, 200).replace(" ", "!! ")
                if n < 50
                else generate_text(n, 200)
            ),
        )
        for n in range(200)
    ]
    docs = make_documents_df(spark, rows + EDGE_CASE_ROWS)
    preferences = [(n, n % 30) for n in range(50, 150)]
    edge_case_pairs = [
        (None, 1),
        (60, 60),
        (10**9, 60),
        (-99, 1),
        *[(doc_id, 2) for doc_id, text in edge_case_rows() if not text],
    ]
    ranker = learn_preferences(
        docs,
        make_preferences_df(
            spark,
            3 * preferences + [pair[::-1] for pair in preferences] + edge_case_pairs,
        ),
    )
    filtered_df = drop_low_quality(make_documents_df(spark, rows), ranker, 0.25)
    assert filtered_df.columns == docs.columns
    assert_rows_equal(filtered_df.select("doc_id", "text"), rows[50:])
    assert_rows_equal(
        drop_low_quality(docs, ranker, 0).select("doc_id", "text"),
        rows + EDGE_CASE_ROWS,
    )


def test_empty_preferences_keep_all_documents(spark):
    for rows in (EDGE_CASE_ROWS, []):
        docs = make_documents_df(spark, rows)
        assert drop_low_quality(
            docs, learn_preferences(docs, make_preferences_df(spark, [])), 0.5
        ).count() == len(rows)


def test_quantile_cutoff_drops_requested_fraction_and_preserves_ties(spark):
    rows = [
        (
            n,
            (
                generate_text(n, 50 + n).replace(" ", "!! ")
                if n < 50
                else generate_text(n, 50 + n)
            ),
        )
        for n in range(300)
    ]
    docs = make_documents_df(spark, rows + EDGE_CASE_ROWS)
    labels_df = labels(spark, [(n, int(n >= 50)) for n in range(300)])
    ranked = rank_quality(docs, labels_df, drop_share=0.4).collect()
    assert len(ranked) == len(rows + EDGE_CASE_ROWS) and all(
        0 <= row.score <= 1 for row in ranked
    )
    assert 0.38 <= np.mean([not row.kept for row in ranked]) <= 0.4
    assert not any(row.kept for row in ranked if row.doc_id in range(50))
    assert len({row.score for row in ranked if row.doc_id == -99}) == 1


def test_empty_labels_keep_all_rows_and_empty_input_returns_no_rows(spark):
    for rows in (EDGE_CASE_ROWS, []):
        docs = make_documents_df(spark, rows)
        assert rank_quality(docs, labels(spark, [])).filter("kept").count() == len(rows)
        assert toxicity.drop_toxic(
            docs, toxicity.train(docs, labels(spark, []))
        ).count() == len(rows)
