"""Rank documents by quality with a Bradley-Terry model and filter them at a quantile threshold.

A document's strength is linear in features of its text, and the probability of preferring one document to another is
the logistic function of their difference in strength. Preferences identify strengths only up to an additive constant,
so the threshold is a quantile of the whole corpus.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from beatgrid.llm.arrays import run_start_mask, window_hashes
from beatgrid.llm.documents import make_text_udf
from beatgrid.llm.learning import fit_logistic, sample_labelled_texts
from beatgrid.llm.words import WordSpans, iter_chunk_slices
from beatgrid.operators.lookup import Lookup
from beatgrid.sources.scratch import checkpoint

# The fraction of a text in each character class is used as a feature.
_CHAR_CLASSES = (
    b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    b"0123456789",
    b".,;:'\"()-",
    b"!?",
    b"#$%&*+/<=>@[\\]^_`{|}~",
    b"\n",
)
_BYTE_CLASS_MATRIX = np.array(
    [[byte in char_class for char_class in _CHAR_CLASSES] for byte in range(256)], float
)
_SHORT_WORD, _LONG_WORD, _PHRASE = 3, 20, 4
_HASH_BITS = 40

# Each statistic gets a piecewise-linear encoding with knots at these quantiles, so both extremes can be penalized.
_KNOTS = (0.0, 0.05, 0.2, 0.4, 0.6, 0.8, 0.95, 1.0)
_NUM_SAMPLE_PAIRS = 20_000
_RIDGE_PENALTY = 0.1
_QUANTILES = 2000
_STEPS_PER_UNIT = 1000
_PAIR_ID_COLUMNS = ("winner_id", "loser_id")


@dataclass(frozen=True)
class Ranker:
    """A Bradley-Terry model with `weights` for the ramp features between the `knots` of each text statistic."""

    knots: np.ndarray
    weights: np.ndarray

    @classmethod
    def fit(
        cls,
        statistics: np.ndarray,
        winners: np.ndarray,
        losers: np.ndarray,
        votes: np.ndarray | int = 1,
    ) -> Ranker:
        """Fit to pairs of rows in `statistics` by minimizing the logistic loss on their feature differences."""
        knots = np.quantile(
            statistics if len(statistics) else np.zeros((1, statistics.shape[1])),
            _KNOTS,
            axis=0,
        )
        features = _ramp_features(statistics, knots)
        ones = np.ones(len(winners))
        # Cap the total weight at the document count, since extra pairs add no independent evidence.
        sample_weights = ones * votes
        sample_weights *= min(1, len(statistics) / max(sample_weights.sum(), 1))
        return cls(
            knots,
            fit_logistic(
                features[winners] - features[losers],
                ones,
                sample_weights,
                _RIDGE_PENALTY,
            ),
        )

    def strengths(self, statistics: np.ndarray) -> np.ndarray:
        """Return the log odds that each document is preferred to one of strength 0."""
        return (_ramp_features(statistics, self.knots) * self.weights).sum(axis=1)


def learn_preferences(
    docs: DataFrame, preferences: DataFrame, sample_pairs: int = _NUM_SAMPLE_PAIRS
) -> Ranker:
    """Fit a ranker to at most `sample_pairs` distinct (`winner_id`, `loser_id`) preference pairs.

    Pairs are weighted by frequency, so opposing votes offset each other. Self-pairs, pairs with a null or unknown id,
    and other columns are ignored. Texts are not truncated, and null is treated as empty. If an id has several texts,
    the one with the smallest hash is used. With no valid pairs, all documents tie.
    """
    known_ids = Lookup(docs.selectExpr("doc_id AS known_id").distinct())
    pairs = (
        preferences.filter("winner_id != loser_id").groupBy(*_PAIR_ID_COLUMNS).count()
    )
    for id_column in _PAIR_ID_COLUMNS:
        pairs = known_ids.join(pairs, {"known_id": id_column}, "left_semi")
    sample = checkpoint(
        pairs.orderBy(F.xxhash64(*_PAIR_ID_COLUMNS), *_PAIR_ID_COLUMNS).limit(
            sample_pairs
        )
    )

    sampled_ids = Lookup(
        sample.select(F.explode(F.array(*_PAIR_ID_COLUMNS)).alias("judged_id"))
    )
    statistics_udf = make_text_udf(
        lambda batch: pa.array(compute_text_statistics(batch).tolist()), "array<double>"
    )
    texts = sampled_ids.join(
        docs.select("doc_id", "text"), {"judged_id": "doc_id"}, "left_semi"
    )
    text_stats = texts.select(
        "doc_id",
        F.xxhash64("text").alias("digest"),
        statistics_udf("text").alias("statistics"),
    )
    doc_stats = (
        text_stats.groupBy("doc_id")
        .agg(F.min_by("statistics", "digest").alias("row"))
        .toArrow()
        .sort_by("doc_id")
    )

    statistics = np.vstack(
        [compute_text_statistics(pa.nulls(0)), *doc_stats["row"].to_pylist()]
    )
    votes = sample.toArrow()
    winners, losers = (
        np.searchsorted(doc_stats["doc_id"].to_numpy(), votes[id_column].to_numpy())
        for id_column in _PAIR_ID_COLUMNS
    )
    return Ranker.fit(statistics, winners, losers, votes["count"].to_numpy())


def drop_low_quality(docs: DataFrame, ranker: Ranker, drop_share: float) -> DataFrame:
    """Drop the lowest-ranked rows, up to a fraction `drop_share`. Other rows are unchanged, and no text is shuffled.

    Texts are not truncated, and null is treated as empty. Tied rows, such as duplicates, are kept or dropped together.
    Empty input gives empty output.
    """
    (threshold,) = strength_quantiles(
        docs.select(_strength_column(ranker).alias("strength")), [drop_share]
    )
    return docs.filter(_strength_column(ranker) >= float(threshold))


def rank_quality(
    docs: DataFrame,
    labels: DataFrame,
    drop_share: float | None = None,
    score_threshold: float = 0.7,
    sample_rows: int = 8_000,
    sample_bytes: int = 2**24,
) -> DataFrame:
    """Return each row's `doc_id`, `strength`, `score` from 0 to 1, and `kept` flag.

    The ranker learns to prefer `label` 1 to 0 from a sample limited by `sample_rows` and `sample_bytes`. The strength
    threshold is the `drop_share` quantile, or by default the quantile that best separates the labels, and maps to a
    score of `score_threshold`.

    Texts are not truncated, and null is treated as empty. Identical texts tie, so they are kept or dropped together.
    Every row is scored, including duplicates and rows with a null id, and other columns are ignored. If either class
    is missing, all rows tie and are kept. Empty input gives empty output.
    """
    sample = sample_labelled_texts(docs, labels, sample_rows, sample_bytes)
    texts = sample["text"]
    is_positive = sample["label"].to_numpy() == 1
    statistics = np.vstack(
        [
            compute_text_statistics(texts[chunk])
            for chunk in [slice(0), *iter_chunk_slices(texts)]
        ]
    )
    rng = np.random.default_rng(0)
    num_pairs = _NUM_SAMPLE_PAIRS if 0 < is_positive.sum() < len(is_positive) else 0
    ranker = Ranker.fit(
        statistics,
        *(
            rng.choice(np.flatnonzero(class_mask), num_pairs)
            for class_mask in (is_positive, ~is_positive)
        ),
    )

    ranked = checkpoint(
        docs.select("doc_id", _strength_column(ranker).alias("strength"))
    )
    candidates = strength_quantiles(
        ranked,
        np.arange(_QUANTILES) / _QUANTILES if drop_share is None else [drop_share],
    )
    signs = np.where(is_positive, 1, -1)
    strengths = ranker.strengths(statistics)
    weights = sample["weight"].to_numpy()
    threshold = min(
        np.unique(candidates),
        key=lambda candidate: weights
        @ np.logaddexp(0, signs * (candidate - strengths)),
    )
    score = 1 / (
        1 + F.exp(float(threshold) - F.col("strength")) * (1 / score_threshold - 1)
    )
    return ranked.withColumn("score", score).withColumn(
        "kept", F.col("score") >= score_threshold
    )


def strength_quantiles(
    ranked: DataFrame, fractions: np.ndarray | list[float]
) -> np.ndarray:
    """For each fraction, return a threshold midway between two strengths with at most that fraction of rows below it.

    Strengths are binned to three decimals. Ramp features lie in [0, 1], so the histogram stays small at any scale.
    """
    histogram = (
        ranked.groupBy(F.floor(F.col("strength") * _STEPS_PER_UNIT).alias("step"))
        .count()
        .toArrow()
        .sort_by("step")
    )
    if not len(histogram):
        return np.zeros(len(fractions))
    bins = histogram["step"].to_numpy()
    cumulative_counts = np.cumsum(histogram["count"].to_numpy())
    thresholds = (
        np.concatenate([bins[:1] - 1, (bins[:-1] + 1 + bins[1:]) / 2, [math.inf]])
        / _STEPS_PER_UNIT
    )
    return thresholds[
        np.searchsorted(
            cumulative_counts, np.multiply(fractions, cumulative_counts[-1]), "right"
        )
    ]


def compute_text_statistics(texts: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Return one row per text: character class fractions, word count and length statistics, and repetition rates."""
    words = WordSpans.of(texts)
    data = np.frombuffer(words.data, np.uint8)
    text_indices = words.owners
    hashes = words.hashes()
    histograms = [
        np.bincount(data[start:end], minlength=256)
        for start, end in zip(words.offsets, words.offsets[1:])
    ]
    char_fractions = (
        np.reshape(histograms, (-1, 256))
        @ _BYTE_CLASS_MATRIX
        / np.diff(words.offsets)[:, None]
    )

    def mean_per_word(
        indices: np.ndarray, values: np.ndarray | None = None
    ) -> np.ndarray:
        return np.bincount(indices, values, len(texts)) / np.maximum(words.counts, 1)

    def duplicate_ngram_rate(width: int) -> np.ndarray:
        ngram_hashes = window_hashes(hashes, width) >> 64 - _HASH_BITS
        start_texts = text_indices[: len(ngram_hashes)]
        end_texts = text_indices[width - 1 :]
        packed_keys = np.sort(
            (start_texts << _HASH_BITS | ngram_hashes.view(np.int64))[
                start_texts == end_texts
            ]
        )
        return mean_per_word(packed_keys[~run_start_mask(packed_keys)] >> _HASH_BITS)

    word_lengths = words.ends - words.starts
    length_stats = [
        mean_per_word(text_indices, values)
        for values in (
            np.log(word_lengths),
            word_lengths <= _SHORT_WORD,
            word_lengths > _LONG_WORD,
        )
    ]
    adjacent_repeat_rate = mean_per_word(
        text_indices[~run_start_mask(text_indices, hashes)]
    )
    return np.column_stack(
        [
            char_fractions,
            np.log1p(words.counts),
            *length_stats,
            adjacent_repeat_rate,
            duplicate_ngram_rate(1),
            duplicate_ngram_rate(_PHRASE),
        ]
    )


def _strength_column(ranker: Ranker) -> Column:
    return make_text_udf(
        lambda texts: pa.array(ranker.strengths(compute_text_statistics(texts))),
        "double",
    )("text")


def _ramp_features(statistics: np.ndarray, knots: np.ndarray) -> np.ndarray:
    widths = np.diff(knots, axis=0)
    ramps = (statistics[:, None] - knots[:-1]) / np.where(widths > 0, widths, np.inf)
    return ramps.clip(0, 1).reshape(len(statistics), widths.size)
