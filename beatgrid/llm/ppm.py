"""Score documents with a byte-level PPM model (Cleary and Witten 1984; escape method C of Moffat 1990).

Each byte is encoded in the longest context in which it was observed. Every longer context first emits an escape, whose
count is the number of distinct symbols in that context, and those symbols are excluded from shorter contexts. The
empty context falls back to a uniform distribution over 256 symbols. A word-unigram model with add-one smoothing
serves as a baseline.

Both models lowercase A-Z, collapse whitespace and append an end-of-text marker. Counts are not pruned and the full
model is never broadcast: the trie is partitioned by the last two context bytes, and only the levels above that (at
most 65,536 counts) are sent to every task.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from beatgrid.frames import exprs
from beatgrid.llm.arrays import (
    merge_sorted_counts,
    sizes_to_offsets,
    concat_ranges,
    find_runs,
    sum_by_key,
    lookup_sorted,
)
from beatgrid.llm.documents import repartition_and_group, measure_text_bytes
from beatgrid.llm.shards import (
    PACKET_SCHEMA,
    decode_responses,
    lookup_packet_values,
    build_packets,
    aggregate_packet_counts,
)
from beatgrid.llm.words import WordSpans, iter_chunk_slices
from beatgrid.sources.scratch import checkpoint_and_measure

# This byte never occurs in UTF-8. It marks the end of a text and pads the context at its start.
_END_SYMBOL = 0xFF
# A key is either a context and its symbol as packed bytes, or a word hash with the sign bit set.
_WORD_BIT = np.int64(-(2**63))
_TRIE_BRANCH_EXPR = "shiftright(key, 8) & 65535"
_OWNER_BITS = 23
_CHUNKS_PER_MERGE = 16


@dataclass(frozen=True)
class LanguageModel:
    """Training statistics: the `count` of every `key`, the total token count and the vocabulary size."""

    order: int
    counts: DataFrame
    tokens: int
    vocabulary: int


def train(docs: DataFrame, order: int = 4, block_bytes: int = 2**24) -> LanguageModel:
    """Count the words and byte n-grams (with `order` bytes of context) in each `text`, without truncation.

    Null texts contribute only an end-of-text marker. Duplicate rows are all counted. Empty input gives an empty model.
    """
    if not 2 <= order <= 4:
        raise ValueError(
            "the order must be from 2 to 4, which bounds a branch of the trie by 2^24 counts"
        )
    num_shards = _parts(docs, block_bytes)

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in iter_chunk_slices(batch["text"], 2 * block_bytes):
                yield from build_packets(
                    *_count_keys(batch["text"][chunk], order), num_shards
                ).to_batches()

    counts, metrics = checkpoint_and_measure(
        aggregate_packet_counts(
            docs.select("text").mapInArrow(count_partition, PACKET_SCHEMA), num_shards
        ),
        tokens="coalesce(sum(IF(key < 0, count, 0)), 0)",
        vocabulary="count_if(key < 0)",
    )
    return LanguageModel(order, counts, metrics["tokens"], metrics["vocabulary"])


def score(docs: DataFrame, model: LanguageModel, block_bytes: int = 2**24) -> DataFrame:
    """Return each row's `doc_id`, `n_tokens`, `n_known` and log10 probabilities `base_score` (unigram) and `score` (PPM).

    Texts are not truncated. A null text is treated as empty, so its only token is the end-of-text marker. Duplicate
    rows and rows with a null id are all scored. Other columns are ignored, and empty input gives empty output.
    Documents are hash-partitioned into blocks of about `block_bytes`, and each block looks up only its distinct keys.
    """
    num_partitions = _parts(docs, block_bytes)
    order = model.order
    denominator = model.tokens + model.vocabulary + 1
    num_shards = max(num_partitions, math.ceil(model.counts.count() * 16 / block_bytes))
    docs_with_block = docs.selectExpr(
        "bigint(doc_id) AS doc_id",
        "text",
        f"pmod(xxhash64(doc_id, text), {num_partitions}) AS block",
    )
    blocks = repartition_and_group(docs_with_block, num_partitions, "block")

    def build_requests(block: pa.Table) -> pa.Table:
        keys, counts = _count_keys(block["text"], order)
        return build_packets(
            keys, np.zeros_like(counts), num_shards, block["block"][0].as_py()
        )

    def score_block(block: pa.Table, block_responses: pa.Table) -> pa.Table:
        keys, values = decode_responses(block_responses)
        scores = [
            _score_texts(block["text"][chunk], order, keys, values, denominator)
            for chunk in iter_chunk_slices(block["text"])
        ]
        return pa.concat_tables(scores).add_column(0, "doc_id", block["doc_id"])

    requests = blocks.applyInArrow(build_requests, PACKET_SCHEMA)
    word_counts = model.counts.filter("key < 0").selectExpr(
        "key", "double(count) AS value"
    )
    lookup_table = _compute_log_probabilities(
        aggregate_packet_counts(requests, num_shards), model, num_shards
    ).unionByName(word_counts)
    responses = repartition_and_group(
        lookup_packet_values(requests, lookup_table, num_shards),
        num_partitions,
        "block",
    )
    output_schema = "doc_id bigint, n_tokens bigint, n_known bigint, base_score double, score double"
    return blocks.cogroup(responses).applyInArrow(score_block, output_schema)


def _parts(docs: DataFrame, block_bytes: int) -> int:
    return max(
        docs.sparkSession.sparkContext.defaultParallelism,
        math.ceil(measure_text_bytes(docs) / block_bytes),
    )


def _compute_log_probabilities(
    requested_keys: DataFrame, model: LanguageModel, num_partitions: int
) -> DataFrame:
    """Return the log10 symbol probability (`value`) of each requested n-gram `key`. Requests must have `count` 0."""
    ngrams = model.counts.filter("key >= 0")
    order = model.order
    bigram_table = (
        ngrams.groupBy(*exprs("key & 65535 AS key"))
        .agg(F.sum("count").alias("count"))
        .toArrow()
    )
    bigrams = bigram_table["key"].to_numpy(), bigram_table["count"].to_numpy()

    def score_branches(branches: pa.Table) -> pa.Table:
        keys = branches["key"].to_numpy()
        counts = branches["count"].to_numpy()
        query_keys = np.sort(keys[counts == 0])
        observed = (keys[counts > 0], counts[counts > 0])
        levels = [bigrams, bigrams, *[observed] * (order - 1)]
        return pa.table(
            {
                "key": query_keys,
                "value": np.log10(_compute_probabilities(query_keys, levels)),
            }
        )

    nodes = ngrams.unionByName(requested_keys.filter("key >= 0")).selectExpr(
        "*", f"pmod(hash({_TRIE_BRANCH_EXPR}), {num_partitions}) AS part"
    )
    return repartition_and_group(nodes, num_partitions, "part").applyInArrow(
        score_branches, "key bigint, value double"
    )


def _compute_probabilities(
    query_keys: np.ndarray, levels: list[tuple[np.ndarray, np.ndarray]]
) -> np.ndarray:
    """Compute PPM probabilities from the trie root down, aggregating each level from sufficiently long n-grams.

    A context's symbols are a subset of its parent's. Excluding them rescales the parent's remaining probabilities by
    a common factor, so a context either predicts the symbol directly or scales its parent's probability.
    """
    probabilities = np.full(len(query_keys), 1 / 256)
    parent_keys = np.arange(256)
    parent_counts = np.ones(256)
    parent_totals = np.full(256, 256)
    parent_mask = 255
    for depth, (keys, counts) in enumerate(levels):
        mask = 256 ** (depth + 1) - 1
        keys, counts = sum_by_key(keys & mask, counts)
        context_starts, escape_counts = find_runs(keys >> 8)
        node_totals = np.add.reduceat(counts, context_starts) + escape_counts
        parent_indices = np.searchsorted(parent_keys, keys & parent_mask)
        backoff_totals = parent_totals[parent_indices[context_starts]]
        excluded = np.add.reduceat(parent_counts[parent_indices], context_starts)
        backoff_weights = (
            escape_counts / node_totals * backoff_totals / (backoff_totals - excluded)
        )
        backoff_probs = probabilities * lookup_sorted(
            keys[context_starts] >> 8, backoff_weights, (query_keys & mask) >> 8, 1.0
        )
        parent_keys = keys
        parent_counts = counts
        parent_totals = np.repeat(node_totals, escape_counts)
        parent_mask = mask
        probabilities = lookup_sorted(
            keys, counts / parent_totals, query_keys & mask, backoff_probs
        )
    return probabilities


def _word_keys(words: WordSpans) -> np.ndarray:
    """Return the key of every token. The end-of-text key has only the sign bit set."""
    return np.insert(words.hashes().view(np.int64), words.bounds[1:], 0) | _WORD_BIT


def _byte_keys(words: WordSpans, order: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the n-gram key of every symbol and the number of symbols in each text."""
    normalized = words.single_spaced()
    symbols = np.insert(
        np.frombuffer(normalized.data, np.uint8),
        normalized.offsets[:-1][words.counts == 0],
        _END_SYMBOL,
    )
    sizes = np.maximum(np.diff(normalized.offsets), 1)
    offsets = sizes_to_offsets(sizes)
    symbols[offsets[1:] - 1] = _END_SYMBOL
    byte_windows = np.ndarray(
        len(symbols), ">i8", bytes(7) + symbols.tobytes(), strides=(1,)
    )
    keys = byte_windows & 256 ** (order + 1) - 1
    key_space = 256 ** (order + 1)
    # Pad the leading contexts so they do not include bytes from the previous text.
    prefix_sizes = np.minimum(sizes, order)
    keys[concat_ranges(offsets[:-1], prefix_sizes)] |= key_space - 256 ** concat_ranges(
        np.ones_like(prefix_sizes), prefix_sizes
    )
    return keys, sizes


def _count_keys(
    texts: pa.Array | pa.ChunkedArray, order: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct keys in `texts` and their counts."""
    partial_counts = []
    for chunk in iter_chunk_slices(texts):
        words = WordSpans.of(texts[chunk], lower=True)
        keys = np.sort(np.concatenate([_word_keys(words), _byte_keys(words, order)[0]]))
        run_starts, counts = find_runs(keys)
        partial_counts.append((keys[run_starts], counts))
        if len(partial_counts) > _CHUNKS_PER_MERGE or chunk.stop == len(texts):
            partial_counts = [merge_sorted_counts(partial_counts)]
    return partial_counts[0]


def _score_texts(
    texts: pa.ChunkedArray,
    order: int,
    keys: np.ndarray,
    values: np.ndarray,
    denominator: int,
) -> pa.Table:
    words = WordSpans.of(texts, lower=True)
    unique_keys, inverse = np.unique(_word_keys(words), return_inverse=True)
    counts = values[np.searchsorted(keys, unique_keys)][inverse]
    text_starts = sizes_to_offsets(words.counts + 1)[:-1]
    ngrams, sizes = _byte_keys(words, order)
    packed_keys = np.sort(
        ngrams << _OWNER_BITS | np.repeat(np.arange(len(texts)), sizes)
    )
    run_starts, run_lengths = find_runs(packed_keys >> _OWNER_BITS)
    log_probs = np.repeat(
        values[np.searchsorted(keys, packed_keys[run_starts] >> _OWNER_BITS)],
        run_lengths,
    )
    return pa.table(
        {
            "n_tokens": words.counts + 1,
            "n_known": np.add.reduceat(counts > 0, text_starts, dtype=np.int64),
            "base_score": np.add.reduceat(
                np.log10((counts + 1) / denominator), text_starts
            ),
            "score": np.bincount(packed_keys & 2**_OWNER_BITS - 1, log_probs),
        }
    )
