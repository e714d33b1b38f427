"""Score documents for toxicity with a convolutional network and filter them with per-language thresholds."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from beatgrid.frames import exprs, create_small_dataframe
from beatgrid.llm import convolution
from beatgrid.llm.documents import make_text_udf
from beatgrid.llm.learning import fit_logistic, sample_labelled_texts, sigmoid
from beatgrid.operators.lookup import Lookup
from beatgrid.sources.scratch import checkpoint

DEFAULT_THRESHOLD = 0.5

_CALIBRATE_EVERY = 5
# Regularization strength: keeps calibration close to the network's output unless many examples contradict it.
_CAUTION = 2.0
_BINS_PER_LOGIT = 16


@dataclass(frozen=True)
class ToxicityModel:
    """A text-only network and per-language score thresholds at which a text becomes more likely toxic than not."""

    network: convolution.TextCNN
    thresholds: dict[str, float]


def train(
    docs: DataFrame,
    labels: DataFrame,
    sample_rows: int = 8_000,
    sample_bytes: int = 2**24,
) -> ToxicityModel:
    """Train on documents with a `label` of 0 or 1; `sample_rows` and `sample_bytes` cap the network's sample.

    A fifth of the sample is held out to calibrate scores across all languages. The threshold for each `lang` is the
    score with a 50% probability of being toxic, estimated from all its labelled texts outside the training set,
    whether sampled or not. Without labels, nothing is classified as toxic.
    """
    sample = sample_labelled_texts(docs, labels, sample_rows, sample_bytes)
    is_holdout = np.arange(len(sample)) % _CALIBRATE_EVERY == _CALIBRATE_EVERY - 1
    train_set = sample.filter(~is_holdout)
    network = convolution.train(train_set["text"], train_set["label"].to_numpy())

    sample = sample.filter(is_holdout)
    logits = network.logits(sample["text"])
    targets = sample["label"].to_numpy()
    weights = sample["weight"].to_numpy()
    weights = weights / weights.max(initial=1)
    ones = np.ones((len(sample), 1))
    logit_scale = max(np.abs(logits).max(initial=0), 1)
    coefficient, intercept = fit_logistic(
        np.column_stack([logits / logit_scale, ones]),
        targets,
        weights,
        _CAUTION,
        logits,
    )
    slope = 1 + coefficient / logit_scale
    network.output, network.bias = (
        network.output * slope,
        network.bias * slope + intercept,
    )

    if "lang" not in docs.columns:
        return ToxicityModel(network, {})
    return ToxicityModel(
        network,
        _calibrate_thresholds(
            _count_holdout_bins(docs, labels, network, train_set), train_set
        ),
    )


def classify(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return each row's `doc_id`, `score` from 0 to 1, language-specific `threshold` and `rejected` flag.

    Texts are scored in full, and null is treated as empty. Scores at or above the threshold are rejected. A null,
    unknown or missing `lang` uses the default threshold. Every row is scored, including duplicates and rows with a
    null id. Other columns are ignored, and empty input produces empty output.
    """
    score = _score_column(docs, model.network)
    threshold = _threshold_column(docs, model)
    scored = docs.select("doc_id", score.alias("score"), threshold.alias("threshold"))
    return scored.selectExpr("*", "score >= threshold AS rejected")


def drop_toxic(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return the rows that `classify` does not reject, unchanged and without a shuffle."""
    return docs.where(
        _score_column(docs, model.network) < _threshold_column(docs, model)
    )


def _count_holdout_bins(
    docs: DataFrame,
    labels: DataFrame,
    network: convolution.TextCNN,
    train_set: pa.Table,
) -> pa.Table:
    """Count labelled `texts` outside `train_set` and average their `logit` by `lang`, `label` and narrow logit bin.

    Texts are deduplicated within each language, and conflicting labels resolve to 1.
    """
    label_lookup = Lookup(
        labels.where("label IN (0, 1)").selectExpr(
            "doc_id AS labelled_id", "int(label) AS label"
        )
    )
    train_digests = create_small_dataframe(
        docs.sparkSession,
        [(digest,) for digest in train_set["digest"].to_pylist()],
        "digest bigint",
    )
    texts = docs.selectExpr(
        "doc_id", "coalesce(text, '') AS text", "string(lang) AS lang"
    )
    holdout = texts.withColumn("digest", F.xxhash64("text")).join(
        F.broadcast(train_digests), "digest", "left_anti"
    )
    logit = _score_column(docs, network, np.asarray)
    join_keys = {"labelled_id": "doc_id"}
    # If the join needs a shuffle, score first to avoid shuffling the text.
    if label_lookup.is_small:
        scored = label_lookup.join(holdout, join_keys).withColumn("logit", logit)
    else:
        scored = label_lookup.join(
            checkpoint(holdout.withColumn("logit", logit).drop("text")), join_keys
        )
    deduplicated = scored.groupBy("digest", "lang").agg(
        *exprs("max(label) AS label", "max(logit) AS logit")
    )
    bins = deduplicated.groupBy(
        *exprs("lang", "label", f"floor(logit * {_BINS_PER_LOGIT}) AS bin")
    )
    # Aggregate as decimals so the result does not depend on row order.
    counts = bins.agg(
        *exprs(
            "count(1) AS texts", "double(avg(cast(logit AS decimal(18, 6)))) AS logit"
        )
    )
    return counts.toArrow().sort_by([("label", "ascending"), ("bin", "ascending")])


def _calibrate_thresholds(counts: pa.Table, train_set: pa.Table) -> dict[str, float]:
    """Fit per-language thresholds, reweighting because training used a different fraction of each class."""
    bins = counts.to_pandas()
    train_counts = np.bincount(train_set["label"].to_numpy(), minlength=2)
    class_weights = 1 + train_counts[bins["label"]] / bins.groupby("label")[
        "texts"
    ].transform("sum")
    bins["weight"], thresholds = bins["texts"] * class_weights / class_weights.max(), {}
    for language, language_bins in bins.groupby("lang"):
        targets, weights, logits = (
            language_bins[["label", "weight", "logit"]].to_numpy().T
        )
        (intercept,) = fit_logistic(
            np.ones((len(language_bins), 1)), targets, weights, _CAUTION, logits
        )
        thresholds[language] = float(sigmoid(-intercept))
    return thresholds


def _score_column(
    docs: DataFrame, network: convolution.TextCNN, activation: Callable = sigmoid
) -> Column:
    """Build the score column. The network's bucket count is capped, which keeps its broadcast under 10 MB."""
    weights = docs.sparkSession.sparkContext.broadcast(vars(network))

    def score_texts(texts: pa.Array) -> pa.Array:
        return pa.array(activation(convolution.TextCNN(**weights.value).logits(texts)))

    return make_text_udf(score_texts, "double")("text")


def _threshold_column(docs: DataFrame, model: ToxicityModel) -> Column:
    if "lang" not in docs.columns or not model.thresholds:
        return F.lit(DEFAULT_THRESHOLD)
    by_language = F.map_from_arrays(
        F.lit(list(model.thresholds)), F.lit(list(model.thresholds.values()))
    )
    return F.coalesce(
        by_language[F.col("lang").cast("string")], F.lit(DEFAULT_THRESHOLD)
    )
