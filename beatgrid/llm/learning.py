"""Helpers for fitting small models on a bounded sample of labelled documents."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from beatgrid.frames import exprs, create_small_dataframe
from beatgrid.operators.lookup import Lookup
from beatgrid.sources.scratch import checkpoint_and_measure

_NEWTON_STEPS = 25


def sample_labelled_texts(
    docs: DataFrame, labels: DataFrame, max_rows: int, max_bytes: int
) -> pa.Table:
    """Return a stratified sample of distinct, untruncated texts with their `lang`.

    Each class gets half of the `max_rows` and `max_bytes` limits. `labels` has `doc_id` and `label` columns; labels
    other than 0 and 1 are ignored, and a text with both counts as 1. A text's `weight` is the number of labelled texts
    it represents. Sampling is deterministic and depends only on the texts.
    """
    label_lookup = Lookup(
        labels.filter("label IN (0, 1)").selectExpr(
            "doc_id AS labelled_id", "int(label) AS label"
        )
    )
    lang_expr = "string(lang)" if "lang" in docs.columns else "string(NULL)"
    texts = docs.selectExpr(
        "doc_id", "coalesce(text, '') AS text", f"{lang_expr} AS lang"
    )
    hashed = texts.withColumn("digest", F.xxhash64("text"))
    labelled = label_lookup.join(
        hashed.selectExpr("doc_id", "digest", "octet_length(text) AS bytes"),
        {"labelled_id": "doc_id"},
    )
    deduplicated = labelled.groupBy("digest", "bytes").agg(
        *exprs("max(label) AS label", "min(doc_id) AS doc_id")
    )
    deduplicated, metrics = checkpoint_and_measure(
        deduplicated, positive="count_if(label = 1)"
    )
    selected = []
    for label, class_size in enumerate(
        [metrics["rows"] - metrics["positive"], metrics["positive"]]
    ):
        remaining_bytes, class_sample = max_bytes // 2, []
        for row in (
            deduplicated.filter(f"label = {label}")
            .orderBy("digest")
            .take(max_rows // 2)
        ):
            if row.bytes <= remaining_bytes:
                remaining_bytes -= row.bytes
                class_sample.append(row)
        selected += [
            (row.doc_id, row.digest, label, class_size / len(class_sample))
            for row in class_sample
        ]
    sample_keys = create_small_dataframe(
        docs.sparkSession,
        selected,
        "doc_id bigint, digest bigint, label int, weight double",
    )
    sample = hashed.join(F.broadcast(sample_keys), ["doc_id", "digest"]).groupBy(
        "digest", "label", "weight"
    )
    return (
        sample.agg(*exprs("first(text) AS text", "min(lang) AS lang"))
        .toArrow()
        .sort_by("digest")
    )


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Convert log odds to probabilities without overflow."""
    return np.exp(-np.logaddexp(0, -logits))


def fit_logistic(
    features: np.ndarray,
    targets: np.ndarray,
    weights: np.ndarray,
    penalty: float,
    offsets: np.ndarray | float = 0.0,
) -> np.ndarray:
    """Fit a weighted logistic regression with an L2 penalty using damped Newton steps, and return the coefficients."""

    def compute_loss(candidate: np.ndarray) -> float:
        logits = features @ candidate + offsets
        return (
            weights @ (np.logaddexp(0, logits) - targets * logits)
            + penalty * candidate @ candidate / 2
        )

    coefficients = np.zeros(features.shape[1])
    for _ in range(_NEWTON_STEPS):
        probs = sigmoid(features @ coefficients + offsets)
        gradient = features.T @ (weights * (probs - targets)) + penalty * coefficients
        hessian = (
            features.T * (weights * probs * (1 - probs))
        ) @ features + penalty * np.eye(len(gradient))
        step = np.linalg.solve(hessian, gradient)
        current_loss = compute_loss(coefficients)
        while compute_loss(coefficients - step) > current_loss:
            step /= 2
        coefficients = coefficients - step
        if np.abs(step).max() < 1e-6:
            break
    return coefficients
