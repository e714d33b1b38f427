"""License notice detection using logistic regression on each paragraph's unigrams and bigrams.

The model is trained on noisy copies of known notices, plus a bounded corpus sample for the `unknown` class. It is
small and sparse enough to embed as a literal, so scanning is a single Spark SQL pass with no shuffle. Each predicted
notice is then compared with every license family, and must contain most of one of a family's templates to confirm it.
"""

from __future__ import annotations

import json
import re
from collections import Counter
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from beatgrid.frames import evaluate_once, exprs
from beatgrid.llm.learning import fit_logistic
from beatgrid.llm.license_notices import NOTICES, NEGATIVE_EXAMPLES
from beatgrid.operators.lookup import Lookup

UNKNOWN = "unknown"

# Split at a blank line or after a line that ends a sentence, so a line-wrapped header stays in one paragraph.
_PARAGRAPH_END = r"\n(?:(?<=[.!?]\r?\n)|[ \t\r]*\n)"
_WORD_SEPARATOR = r"[\x00-/:-`{-\x7f]+"

_COPIES, _LOST_WORDS = 32, 0.08
_STEPS = 300
_RATE = 2.0
_MOMENTUM = 0.95
_LASSO = 1e-4
_CALIBRATE_EVERY = 4


@dataclass(frozen=True)
class LicenseModel:
    """Per-family `biases` and n-gram `weights` relative to the `unknown` class, plus `templates` stored as bigrams.

    `slope` and `intercept` calibrate the log odds of any family versus `unknown`. `marks` holds each template's
    distinctive n-grams: the unigrams and bigrams that distinguish its family from all others.
    """

    families: list[str]
    biases: list[float]
    weights: dict[str, list[float]]
    templates: list[list[list[str]]]
    slope: float
    intercept: float
    marks: list[list[list[str]]]


def train(
    docs: DataFrame,
    notices: Mapping[str, Sequence[str]] = NOTICES,
    sample_size: int = 1_000,
    seed: int = 0,
) -> LicenseModel:
    """Train a classifier for the families in `notices`, using up to `sample_size` corpus paragraphs as negatives.

    Sampled paragraphs containing at least half of a notice are excluded. If the corpus is empty, only the built-in
    examples are used.
    """
    tokens_by_family = [
        [_tokenize(notice) for notice in family] for family in notices.values()
    ]
    templates = [
        [sorted(_extract_bigrams(words)) for words in family]
        for family in tokens_by_family
    ]
    paragraphs = (
        _split_paragraphs(docs)
        .orderBy(F.xxhash64("doc_id", "paragraph"), "text")
        .limit(sample_size)
    )
    samples = [
        set(row.grams)
        for row in _with_ngrams(paragraphs, templates).select("grams").collect()
    ]
    all_templates = [template for family in templates for template in family]
    negatives = [
        ngrams
        for ngrams in samples
        if all(2 * len(ngrams & {*bigrams}) < len(bigrams) for bigrams in all_templates)
    ]

    examples = list(
        _generate_training_examples(
            tokens_by_family, [set(), *negatives], np.random.default_rng(seed)
        )
    )
    vocabulary = sorted(
        {
            ngram
            for family in tokens_by_family
            for words in family
            for ngram in _extract_ngrams(words)
        }
    )
    features = np.array(
        [[ngram in ngrams for ngram in vocabulary] for ngrams, _ in examples],
        np.float32,
    )
    targets = np.array([label for _, label in examples])[:, None] == np.arange(
        len(notices)
    )
    is_holdout = np.arange(len(examples)) % _CALIBRATE_EVERY == _CALIBRATE_EVERY - 1
    weights, biases = _fit_softmax(features[~is_holdout], targets[~is_holdout])

    log_odds = np.logaddexp.reduce(features[is_holdout] @ weights + biases, axis=1)
    ones = np.ones(is_holdout.sum())
    slope_delta, intercept = fit_logistic(
        np.column_stack([log_odds, ones]),
        targets[is_holdout].any(axis=1),
        ones,
        1.0,
        log_odds,
    )
    nonzero_weights = {
        ngram: row.astype(float).round(4).tolist()
        for ngram, row in zip(vocabulary, weights)
        if row.any()
    }
    distinctive_ngrams = _find_distinctive_ngrams(tokens_by_family)
    return LicenseModel(
        list(notices),
        biases.tolist(),
        nonzero_weights,
        templates,
        float(1 + slope_delta),
        float(intercept),
        distinctive_ngrams,
    )


def scan_paragraphs(
    docs: DataFrame, model: LicenseModel, min_similarity: float = 0.6
) -> DataFrame:
    """Return `doc_id`, 0-based `paragraph`, `family` and `probability` for paragraphs with notice probability > 0.5.

    Each paragraph gets a row for its most likely family and for every other `confirmed` family, and its probability
    is split across families. `similarity` is the largest fraction of a family template's bigrams in the paragraph.
    A template confirms its family if it reaches `min_similarity` and at least half of its distinctive n-grams are
    present. A match without them, such as GPL wording inside an LGPL notice, counts only if the family's logit is
    positive or the highest, and the match does not overlap that of a more likely or more strongly confirmed family.
    Ties between families go to the one listed first.
    """
    paragraphs = _with_ngrams(_split_paragraphs(docs), model.templates)
    weights = _typed_literal(model.weights, "map<string, array<double>>")
    weighted_ngrams = F.expr(
        f"filter(grams, gram -> gram IN ({_to_sql_literals(model.weights)}))"
    )
    logits = F.aggregate(
        weighted_ngrams,
        F.lit(model.biases),
        lambda acc, ngram: F.zip_with(acc, weights[ngram], F.try_add),
    )
    log_odds = "array_max(logits) + ln(aggregate(logits, 0D, (total, logit) -> total + exp(logit - array_max(logits))))"
    scored = paragraphs.select(
        "*", F.stack(F.lit(1), logits).alias("logits")
    ).selectExpr("*", evaluate_once(odds=log_odds))
    notice_prob = 1 / (1 + F.exp(-model.slope * F.col("odds") - model.intercept))
    is_top_family = "number = array_position(logits, array_max(logits)) - 1"
    other_is_more_likely = (
        "rival.logit > logit OR rival.logit = logit AND rival.number < number"
    )
    other_ranks_higher = (
        f"{other_is_more_likely} OR rival.marked AND rival.similarity > similarity"
    )
    overlaps_better_match = f"exists(matches, rival -> ({other_ranks_higher}) AND arrays_overlap(rival.wording, held))"
    is_confirmed = f"marked OR similarity >= {min_similarity}D AND (logit > 0 OR {is_top_family}) AND NOT {overlaps_better_match}"
    matches = _with_template_matches(
        scored.filter(notice_prob > 0.5), model, min_similarity
    ).selectExpr("*", "inline(matches)")
    detections = matches.selectExpr("*", f"{is_confirmed} AS confirmed").filter(
        f"confirmed OR {is_top_family}"
    )
    return detections.select(
        "doc_id",
        "paragraph",
        F.lit(model.families)[F.col("number")].alias("family"),
        (notice_prob * F.expr("exp(logit - odds)")).alias("probability"),
        "similarity",
        "confirmed",
    )


def classify_document_licenses(
    docs: DataFrame, model: LicenseModel, min_similarity: float = 0.6
) -> DataFrame:
    """Return each row's `doc_id`, confirmed `families`, and the `license`, `paragraph` and scores of its best notice.

    Notices are ranked by similarity, then probability, then earliest position. Documents with no notice, including
    those with null or empty text, are `unknown`. Text is never truncated. Rows with the same id, or a null id, are
    classified together and get the same result. Other columns are ignored. Empty input returns an empty DataFrame.
    """
    notice_struct = "struct(family, paragraph, probability, similarity)"
    confirmed = scan_paragraphs(docs, model, min_similarity).filter("confirmed")
    detections = confirmed.groupBy(F.array("doc_id").alias("found_in")).agg(
        *exprs(
            f"max_by({notice_struct}, struct(similarity, probability, -paragraph)) AS best",
            "sort_array(collect_set(family)) AS families",
        )
    )
    joined = Lookup(detections).join(
        docs.select("doc_id"), {"found_in": "array(doc_id)"}, "left"
    )
    return joined.selectExpr(
        "doc_id",
        f"coalesce(best.family, '{UNKNOWN}') AS license",
        "coalesce(families, array()) AS families",
        "best.paragraph",
        "best.probability",
        "best.similarity",
    )


def _split_paragraphs(docs: DataFrame) -> DataFrame:
    return docs.select(
        "doc_id",
        F.posexplode(F.split("text", _PARAGRAPH_END)).alias("paragraph", "text"),
    )


def _with_ngrams(paragraphs: DataFrame, templates: list[list[list[str]]]) -> DataFrame:
    """Replace `text` with `grams`: its distinct unigrams and bigrams, limited to words in the template vocabulary."""
    vocabulary = {
        word
        for family in templates
        for bigrams in family
        for bigram in bigrams
        for word in bigram.split()
    }
    words = F.split(
        F.expr("replace(lower(text), 'licenc', 'licens')"), _WORD_SEPARATOR
    ).alias("words")
    known_words = f"transform(words, word -> IF(word IN ({_to_sql_literals(vocabulary)}), word, NULL))"
    bigrams = "transform(known, (word, i) -> IF(word IS NULL, NULL, word || ' ' || get(known, i + 1)))"
    tokenized = paragraphs.select("doc_id", "paragraph", words).selectExpr(
        "* EXCEPT (words)", evaluate_once(known=known_words)
    )
    ngrams = f"array_union(array_compact(known), array_compact({bigrams}))"
    return tokenized.selectExpr("* EXCEPT (known)", evaluate_once(grams=ngrams))


def _with_template_matches(
    scored: DataFrame, model: LicenseModel, min_similarity: float
) -> DataFrame:
    """Add `matches`, an array with one struct per family holding its index (`number`), `logit` and template overlap.

    `held` lists the bigrams the paragraph shares with the family's most similar template, and `wording` those it
    shares with any of the family's templates. `marked` is true if a template reaches `min_similarity` and at least
    half of its distinctive n-grams are present.
    """
    array_type = "array<array<array<string>>>"
    literals = {
        "templates": _typed_literal(model.templates, array_type),
        "marks": _typed_literal(model.marks, array_type),
    }
    overlap = "array_intersect(pairs, grams)"
    similarity = f"size({overlap}) / size(pairs)"
    best_match = f"array_max(transform(family, pairs -> struct({similarity} AS similarity, {overlap} AS held)))"
    has_distinctive_ngrams = "2 * size(array_intersect(marks[i][j], grams)) >= greatest(size(marks[i][j]), 1)"
    is_distinctive_match = f"array_contains(transform(family, (pairs, j) -> {similarity} >= {min_similarity}D AND {has_distinctive_ngrams}), true)"
    fields = f"{best_match}.similarity AS similarity, {best_match}.held AS held, {is_distinctive_match} AS marked"
    family_overlap = "array_intersect(flatten(family), grams) AS wording"
    matches = f"transform(templates, (family, i) -> struct(i AS number, logits[i] AS logit, {fields}, {family_overlap}))"
    return scored.withColumns(literals).selectExpr(
        "* EXCEPT (templates, marks)", evaluate_once(matches=matches)
    )


def _find_distinctive_ngrams(
    tokens_by_family: list[list[list[str]]],
) -> list[list[list[str]]]:
    """Return each notice's n-grams that are unique to its family, excluding bigrams found in the negative examples."""
    family_counts = Counter(
        ngram
        for family in tokens_by_family
        for ngram in set().union(*map(_extract_ngrams, family))
    )
    negative_bigrams = set().union(
        *(_extract_bigrams(_tokenize(text)) for text in NEGATIVE_EXAMPLES)
    )
    distinctive_ngrams = {
        ngram for ngram, count in family_counts.items() if count == 1
    } - negative_bigrams
    return [
        [sorted(_extract_ngrams(words) & distinctive_ngrams) for words in family]
        for family in tokens_by_family
    ]


def _to_sql_literals(ngrams: Iterable[str]) -> str:
    """Format n-grams as SQL literals. No escaping is needed because quotes and backslashes are word separators."""
    return ", ".join(f"'{ngram}'" for ngram in sorted(ngrams))


def _typed_literal(value: object, data_type: str) -> Column:
    return F.from_json(F.lit(json.dumps(value)), data_type)


def _tokenize(text: str) -> list[str]:
    return re.sub(
        _WORD_SEPARATOR, " ", text.lower().replace("licenc", "licens")
    ).split()


def _extract_bigrams(words: Sequence[str]) -> set[str]:
    return {" ".join(pair) for pair in pairwise(words)} or set(words)


def _extract_ngrams(words: Sequence[str]) -> set[str]:
    return {*words, *_extract_bigrams(words)}


def _generate_training_examples(
    tokens_by_family: list[list[list[str]]],
    negatives: list[set[str]],
    rng: np.random.Generator,
) -> Iterable[tuple[set[str], int]]:
    """Yield (n-grams, label) pairs, where the label is the family index or -1 for `unknown`.

    Notices and hard negatives are augmented with word dropout and, half the time, mixed with a corpus paragraph.
    """
    yield from ((ngrams, -1) for ngrams in negatives)
    labeled_notices = [
        (words, label)
        for label, family in enumerate(tokens_by_family)
        for words in family
    ]
    # A single word or a few non-adjacent words should not be classified as a notice.
    vocabulary = sorted({word for words, _ in labeled_notices for word in words})
    yield from (({word, *rng.choice(vocabulary, 2)}, -1) for word in vocabulary)
    for words, label in labeled_notices + [
        (_tokenize(text), -1) for text in NEGATIVE_EXAMPLES
    ]:
        for _ in range(_COPIES):
            noisy_words = [word if rng.random() > _LOST_WORDS else "" for word in words]
            yield _extract_ngrams(noisy_words) | negatives[
                rng.integers(len(negatives)) * rng.integers(2)
            ], label


def _fit_softmax(
    features: np.ndarray, targets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Fit L1-regularized softmax regression by proximal gradient descent, with a reference class fixed at logit 0."""
    features = np.column_stack([features, np.ones(len(features), np.float32)])
    weights = lookahead = np.zeros((features.shape[1], targets.shape[1]), np.float32)
    for _ in range(_STEPS):
        logits = features @ lookahead
        probs = np.exp(
            logits - np.logaddexp.reduce(logits, axis=1, keepdims=True, initial=0)
        )
        new_weights = lookahead - _RATE * (features.T @ (probs - targets)) / len(
            features
        )
        new_weights[:-1] -= new_weights[:-1].clip(-_RATE * _LASSO, _RATE * _LASSO)
        weights, lookahead = new_weights, new_weights + _MOMENTUM * (
            new_weights - weights
        )
    return weights[:-1], weights[-1]
