"""A convolutional text classifier (Kim 2014) in NumPy: hashed embeddings, several filter widths and max pooling."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from beatgrid.llm.arrays import combine_hashes, sizes_to_offsets, lookup_sorted
from beatgrid.llm.learning import sigmoid
from beatgrid.llm.words import NOT_ALPHANUMERIC, WordSpans, iter_chunk_slices

WIDTHS = (1, 2, 3)
FILTERS_PER_WIDTH = 8
DIMENSIONS = 8
# k-max pooling (Kalchbrenner et al. 2014) lets a filter distinguish one isolated word from several occurrences.
POOLING_TOP_K = 2

_MAX_WIDTH = max(WIDTHS)
# All filters are padded to the maximum width; this mask selects each filter's active weights.
_FILTER_MASK = (
    np.arange(_MAX_WIDTH * DIMENSIONS)
    < DIMENSIONS * np.repeat(WIDTHS, FILTERS_PER_WIDTH)[:, None]
)
_STEM_BYTES = 6
_MAX_BUCKETS = 2**18
_PADDING_INDEX = -1

_EPOCHS, _BATCH = 4, 32
_RATE, _EMBEDDING_RATE = 0.003, 0.002
_CUE_PASSES = 12
_CUE_DOUBT = 3.0
_PURITY_POWER = 4


@dataclass
class TextCNN:
    """A text CNN that embeds each word as the sum of the `embeddings` of two 32-bit hash `buckets`: word and prefix.

    Only buckets seen in training are stored. Unknown buckets and trailing padding map to the all-zero last row.
    """

    buckets: np.ndarray
    embeddings: np.ndarray
    filters: np.ndarray
    filter_biases: np.ndarray
    output: np.ndarray
    bias: np.ndarray

    def logits(self, texts: pa.Array | pa.ChunkedArray) -> np.ndarray:
        """Return the log odds of label 1 for each text."""
        chunk_logits = [
            self._forward(self._rows(texts[chunk]))[0]
            for chunk in iter_chunk_slices(texts)
        ]
        return np.concatenate([np.zeros(0), *chunk_logits])

    def _rows(self, texts: pa.Array | pa.ChunkedArray) -> list[np.ndarray]:
        """Encode each text as an array with two embedding row indices per word."""
        buckets, word_ids, offsets = _hash_to_buckets(texts)
        order = np.argsort(buckets, axis=None)
        indices = np.empty(buckets.size, np.int32)
        bucket_indices = np.arange(len(self.buckets), dtype=np.int32)
        indices[order] = lookup_sorted(
            self.buckets, bucket_indices, buckets.ravel()[order], _PADDING_INDEX
        )
        return np.split(indices.reshape(-1, 2).take(word_ids, axis=0), offsets[1:-1])

    def _forward(self, texts: Sequence[np.ndarray]) -> tuple[np.ndarray, ...]:
        """Return the logits, pooled activations, and inputs and embedding indices of each filter's top-k windows."""
        padding = np.full((_MAX_WIDTH + POOLING_TOP_K, 2), _PADDING_INDEX, np.int32)
        indices = np.concatenate([part for text in texts for part in (text, padding)])
        vectors = self.embeddings.take(indices[:, 0], axis=0) + self.embeddings.take(
            indices[:, 1], axis=0
        )
        windows = np.lib.stride_tricks.sliding_window_view(
            vectors.ravel(), _MAX_WIDTH * DIMENSIONS
        )[::DIMENSIONS].copy()
        spans = zip(
            sizes_to_offsets([len(text) + len(padding) for text in texts]),
            (max(len(text), POOLING_TOP_K) for text in texts),
        )
        top_k = np.array(
            [
                pos + _top_k_positions(self.filters @ windows[pos : pos + size].T)
                for pos, size in spans
            ]
        )
        inputs = windows[top_k]
        pooled = np.maximum(
            (inputs * self.filters).sum(axis=-1) + self.filter_biases, 0
        )
        logits = (pooled * self.output).sum(axis=(1, 2)) + self.bias
        return logits, pooled, inputs, indices[top_k[..., None] + np.arange(_MAX_WIDTH)]


def train(
    texts: pa.Array | pa.ChunkedArray, labels: np.ndarray, seed: int = 0
) -> TextCNN:
    """Train a network by backpropagation, using Adam for the filters and output layer and SGD for the embeddings.

    Max pooling passes gradients to only a few words per text, so a randomly initialized network memorizes long texts
    before learning their shared features. One embedding dimension is therefore initialized with `_fit_noisy_or`.
    """
    rng = np.random.default_rng(seed)
    network = _init_network(_select_frequent_buckets(texts), rng)
    encoded = [
        text
        for chunk in iter_chunk_slices(texts)
        for text in network._rows(texts[chunk])
    ]
    network.embeddings[:_PADDING_INDEX, 0] = _fit_noisy_or(
        encoded, labels, len(network.buckets)
    )
    dense_params = [
        network.filters,
        network.filter_biases,
        network.output,
        network.bias,
    ]
    first_moments, second_moments = (
        [np.zeros_like(weights) for weights in dense_params] for _ in range(2)
    )
    order = np.concatenate([rng.permutation(len(encoded)) for _ in range(_EPOCHS)])
    for step, start in enumerate(range(0, len(order), _BATCH), 1):
        batch = order[start : start + _BATCH]
        grads, embedding_indices, word_grads = _compute_gradients(
            network, [encoded[i] for i in batch], labels[batch]
        )
        for weights, grad, first_moment, second_moment in zip(
            dense_params, grads, first_moments, second_moments
        ):
            first_moment += 0.1 * (grad - first_moment)
            second_moment += 0.001 * (grad**2 - second_moment)
            weights -= (
                _RATE
                * first_moment
                / (1 - 0.9**step)
                / (np.sqrt(second_moment / (1 - 0.999**step)) + 1e-8)
            )
        np.subtract.at(
            network.embeddings,
            embedding_indices,
            _EMBEDDING_RATE * word_grads[..., None, :],
        )
        network.embeddings[_PADDING_INDEX] = 0
    return network


def _compute_gradients(
    network: TextCNN, texts: Sequence[np.ndarray], labels: np.ndarray
) -> tuple[list[np.ndarray], np.ndarray, np.ndarray]:
    """Compute gradients of the summed logistic loss for the dense weights and the words in the top-k windows."""
    logits, pooled, inputs, indices = network._forward(texts)
    errors = sigmoid(logits) - labels.astype(logits.dtype)
    d_conv = errors[:, None, None] * network.output * (pooled > 0)
    d_filters = (d_conv[..., None] * inputs).sum(axis=(0, 1)) * _FILTER_MASK
    d_output = np.tensordot(errors, pooled, 1)
    d_words = (d_conv[..., None] * network.filters).reshape(
        *indices.shape[:-1], DIMENSIONS
    )
    return (
        [d_filters, d_conv.sum(axis=(0, 1)), d_output, errors.sum(keepdims=True)],
        indices,
        d_words,
    )


def _top_k_positions(activations: np.ndarray) -> np.ndarray:
    """Return the positions of each filter's top-k activations, overwriting those activations with `-inf`."""
    top_k = np.empty((POOLING_TOP_K, len(activations)), np.int64)
    for positions in top_k:
        activations[
            np.arange(len(activations)), activations.argmax(axis=1, out=positions)
        ] = -np.inf
    return top_k


def _init_network(buckets: np.ndarray, rng: np.random.Generator) -> TextCNN:
    """Initialize small random weights and connect embedding dimension 0 to the output via one filter per width."""
    embeddings = np.vstack(
        [rng.normal(0, 0.01, (len(buckets), DIMENSIONS)), np.zeros(DIMENSIONS)]
    )
    filters = rng.normal(0, 0.2, _FILTER_MASK.shape) * _FILTER_MASK
    output = rng.normal(0, 0.2, (POOLING_TOP_K, len(filters)))
    filters[::FILTERS_PER_WIDTH, 0], output[:, ::FILTERS_PER_WIDTH] = 2, 1
    weights = embeddings, filters, np.zeros(len(filters)), output, np.array([-3])
    return TextCNN(buckets, *(array.astype(np.float32) for array in weights))


def _hash_to_buckets(
    texts: pa.Array | pa.ChunkedArray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the bucket pair of each distinct word, each token's index into those pairs, and the text offsets."""
    words = WordSpans.of(texts, NOT_ALPHANUMERIC, lower=True)
    encoded = pa.array(words.hashes()).dictionary_encode()
    word_ids = encoded.indices.to_numpy()
    stems = np.empty(len(encoded.dictionary), np.uint64)
    stems[word_ids] = words.hashes(_STEM_BYTES)
    return (
        np.column_stack(
            [encoded.dictionary.to_numpy(), combine_hashes(stems, 1)]
        ).astype(np.uint32),
        word_ids,
        words.bounds,
    )


def _select_frequent_buckets(texts: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Return the buckets with the highest document frequency, excluding those found in only one text."""
    buckets_per_text = [np.zeros(0, np.uint32)]
    for chunk in iter_chunk_slices(texts):
        buckets, word_ids, offsets = _hash_to_buckets(texts[chunk])
        buckets_per_text += [
            _distinct(text) for text in np.split(buckets[word_ids], offsets[1:-1])
        ]
    buckets, counts = np.unique(np.concatenate(buckets_per_text), return_counts=True)
    top_indices = np.argsort(-counts, kind="stable")[:_MAX_BUCKETS]
    return np.sort(buckets[top_indices[counts[top_indices] > 1]])


def _fit_noisy_or(
    texts: Sequence[np.ndarray], labels: np.ndarray, num_buckets: int
) -> np.ndarray:
    """Fit a noisy-OR model by expectation maximization to estimate each bucket's probability of causing label 1.

    A bucket that almost always occurs with label 1 keeps a high score even if other buckets explain all its texts.
    """
    buckets_per_text = [_distinct(text[text != _PADDING_INDEX]) for text in texts]
    positives = [indices for indices, label in zip(buckets_per_text, labels) if label]
    empty = np.zeros(0, np.int32)
    indices = np.concatenate([empty, *positives])
    text_ids = np.repeat(np.arange(len(positives)), [*map(len, positives)])
    smoothed_counts = (
        np.bincount(np.concatenate([empty, *buckets_per_text]), minlength=num_buckets)
        + _CUE_DOUBT
    )
    probs = purity = np.bincount(indices, minlength=num_buckets) / smoothed_counts
    for _ in range(_CUE_PASSES):
        text_probs = -np.expm1(np.bincount(text_ids, np.log1p(-probs)[indices]) - 0.01)
        probs = (
            probs
            * np.bincount(indices, 1 / text_probs[text_ids], num_buckets)
            / smoothed_counts
        )
    return np.maximum(probs, purity**_PURITY_POWER)


def _distinct(values: np.ndarray) -> np.ndarray:
    return pc.unique(values.ravel()).to_numpy()
