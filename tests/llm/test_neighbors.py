"""Test the recall of the hash-prefix (LSH) forest against brute-force nearest neighbor search."""

from __future__ import annotations

import math

import numpy as np
import pytest

from beatgrid.frames import create_small_dataframe
from beatgrid.llm.neighbors import find_nearest_neighbors
from beatgrid.llm.queries import embedding_neighbors, read_table
from tests.support import assert_rows_equal, data_folder, collect_rows


def table(spark, rows):
    df = create_small_dataframe(
        spark, rows, "vec_id bigint, embedding array<double>"
    ).repartition(3)
    return df.selectExpr("*", "1 AS cell", "1 AS query_id", "1 AS score")


def compute_recall(result_df, rows, k):
    """Validate ranks and scores, then return the mean recall@k."""
    ids = np.array([row[0] for row in rows])
    vectors = np.array([row[1] for row in rows], float)
    result_rows = sorted(collect_rows(result_df))
    recalls = []
    for query_id, query_vector in zip(ids[ids % 20 == 0], vectors[ids % 20 == 0]):
        true_scores = dict(
            zip(ids[ids != query_id], vectors[ids != query_id] @ query_vector)
        )
        _, ranks, neighbors, scores = zip(
            *(row for row in result_rows if row[0] == query_id)
        )
        assert list(ranks) == list(range(1, k + 1)) and list(scores) == sorted(
            scores, reverse=True
        )
        assert scores == pytest.approx(
            [true_scores[neighbor] for neighbor in neighbors], rel=1e-12
        )
        recalls.append(
            len(set(neighbors) & set(sorted(true_scores, key=true_scores.get)[-k:])) / k
        )
    return np.mean(recalls)


@pytest.mark.parametrize(
    "shape", ["uniform", "clustered", "uneven lengths", "one crowd"]
)
def test_recall_over_many_cells(spark, shape):
    rng = np.random.default_rng(0)
    noise = rng.standard_normal((2000, 24))
    centers = rng.standard_normal((40, 24))
    vectors = {
        "uniform": noise,
        "clustered": centers[rng.integers(40, size=2000)] + noise / 10,
        "uneven lengths": noise * rng.lognormal(size=(2000, 1)),
        "one crowd": np.where(
            rng.random((2000, 1)) < 0.4, centers[0] + noise / 100, noise
        ),
    }[shape]
    rows = list(enumerate(vectors.tolist()))
    embeddings_df = table(spark, rows)
    assert (
        compute_recall(
            find_nearest_neighbors(
                embeddings_df,
                embeddings_df.filter("vec_id % 20 = 0"),
                k=10,
                task_rows=90,
            ),
            rows,
            10,
        )
        >= 0.93
    )


def test_query_recall(spark):
    sf_dir = data_folder("sf0.1")
    rows = collect_rows(
        read_table(spark, sf_dir, "embeddings").select("vec_id", "embedding")
    )
    assert compute_recall(embedding_neighbors(spark, sf_dir), rows, 20) >= 0.95


def test_breaks_ties_between_duplicate_vectors_by_lowest_id(spark):
    embeddings_df = table(spark, [(vec_id, [1.0, 2.0]) for vec_id in range(500)])
    result_df = find_nearest_neighbors(
        embeddings_df, embeddings_df.filter("vec_id IN (1, 400)"), k=2
    )
    assert_rows_equal(
        result_df, [(1, 1, 0, 5.0), (1, 2, 2, 5.0), (400, 1, 0, 5.0), (400, 2, 1, 5.0)]
    )


def test_skips_invalid_vectors_and_returns_all_candidates_when_fewer_than_k(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [math.nan, 1.0],
        [math.inf, 1.0],
    ]
    rows = [
        (1, [1.0, 0.0]),
        (1, [1.0, 0.0]),
        (2, [-3.0]),
        (3, [0.0, 2.0]),
        (None, [9.0, 9.0]),
        *enumerate(invalid_vectors, 4),
    ]
    expected = [
        (1, 1, 3, 0.0),
        (1, 2, 2, -3.0),
        (2, 1, 3, 0.0),
        (2, 2, 1, -3.0),
        (3, 1, 1, 0.0),
        (3, 2, 2, 0.0),
    ]
    assert_rows_equal(
        find_nearest_neighbors(table(spark, rows), table(spark, rows)), expected
    )


def test_empty_tables(spark):
    single_row_df = table(spark, [(1, [1.0])])
    empty_df = table(spark, [])
    assert (
        collect_rows(find_nearest_neighbors(empty_df, single_row_df))
        == collect_rows(find_nearest_neighbors(single_row_df, empty_df))
        == []
    )
