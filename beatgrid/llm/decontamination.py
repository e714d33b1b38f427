"""Benchmark decontamination: find and remove training documents that contain benchmark text, using suffix arrays.

Tasks split the corpus into shards, build a suffix array per shard, and binary-search it for every suffix of every
benchmark item, so the corpus text is never shuffled. ASCII letters are lowercased, and words are split on
non-alphanumeric ASCII characters and compared by 64-bit hash.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from beatgrid.frames import exprs, union_all
from beatgrid.llm.arrays import sizes_to_offsets, concat_ranges, slice_by_size
from beatgrid.llm.documents import (
    DOC_KEY_COLUMNS,
    join_to_documents,
    select_with_doc_key,
    measure_text_bytes,
    make_text_udf,
)
from beatgrid.llm.suffixes import SuffixArray
from beatgrid.llm.words import NOT_ALPHANUMERIC, WordSpans, iter_chunk_slices
from beatgrid.sources.scratch import checkpoint

_MATCH_RESULT_SCHEMA = "n_words bigint, matches array<struct<start: bigint, length: bigint, item_id: string, item_start: bigint>>"
_OCCURRENCE_BATCH_SIZE = 2**19

_MATCHED_WORD_COUNT_EXPR = """aggregate(matches, named_struct('hit', 0L, 'reached', 0L), (so_far, match) -> named_struct(
    'hit', so_far.hit + greatest(match.start + match.length - greatest(match.start, so_far.reached), 0),
    'reached', greatest(match.start + match.length, so_far.reached))).hit"""


@dataclass(frozen=True)
class _BenchmarkBlock:
    """A block of benchmark items, encoded as separator-delimited token ids over a vocabulary of word hashes."""

    ids: pa.Array
    vocabulary: pa.Array
    tokens: np.ndarray
    counts: np.ndarray


def find_benchmark_overlaps(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 10,
    shard_bytes: int = 2**22,
    block_bytes: int = 2**23,
) -> DataFrame:
    """Return each document's key, `doc_id`, `n_words`, verbatim `matches`, matched word count `n_hit` and `item_ids`.

    A match is maximal and spans at least `window` words, or the whole of a shorter item. It has a `start`, `length`,
    string `item_id` and `item_start`; lengths and zero-based offsets are in words. Texts are searched in full, and
    null or empty texts have no words. Duplicate rows in either table count once. Documents with a null id are searched
    normally; items with a null id count toward `n_hit` but are omitted from `item_ids`. Other columns are ignored.
    An empty corpus returns no rows, and an empty benchmark produces no matches. The benchmark is broadcast in blocks
    of about `block_bytes`, based on its measured size, with one pass over the corpus per block.
    """
    block_results = []
    for block in _iter_benchmark_blocks(benchmark, block_bytes):
        broadcast_block = docs.sparkSession.sparkContext.broadcast(vars(block))
        search_udf = make_text_udf(
            partial(_search_shard, shared=broadcast_block, window=window),
            _MATCH_RESULT_SCHEMA,
            shard_bytes,
        )
        results = select_with_doc_key(docs, "doc_id", "text").withColumn(
            "found", search_udf("text")
        )
        block_results.append(
            checkpoint(results.select(*DOC_KEY_COLUMNS, "doc_id", "found.*"))
        )
        broadcast_block.unpersist()
    matches_expr = "sort_array(flatten(collect_set(sort_array(matches)))) AS matches"
    merged = (
        union_all(block_results)
        .groupBy(*DOC_KEY_COLUMNS, "doc_id", "n_words")
        .agg(*exprs(matches_expr))
    )
    item_ids_expr = "sort_array(array_distinct(array_compact(matches.item_id)))"
    return merged.selectExpr(
        "*", f"{_MATCHED_WORD_COUNT_EXPR} AS n_hit", f"{item_ids_expr} AS item_ids"
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window: int = 10
) -> DataFrame:
    """Drop documents matched by `find_benchmark_overlaps`, leaving all other rows unchanged, including duplicates."""
    contaminated = (
        find_benchmark_overlaps(docs, benchmark, window)
        .filter("size(matches) > 0")
        .select(*DOC_KEY_COLUMNS)
    )
    return join_to_documents(docs, contaminated, "left_anti").select("document.*")


def _iter_benchmark_blocks(
    benchmark: DataFrame, block_bytes: int
) -> Iterator[_BenchmarkBlock]:
    items = checkpoint(
        benchmark.selectExpr("string(item_id) AS item_id", "text").distinct()
    )
    num_blocks = max(1, math.ceil(measure_text_bytes(items) / block_bytes))
    for block_index in range(num_blocks):
        table = items.filter(
            F.pmod(F.xxhash64("item_id", "text"), F.lit(num_blocks)) == block_index
        ).toArrow()
        hashes, counts = _hash_words(table["text"])
        vocabulary = pc.unique(hashes)
        yield _BenchmarkBlock(
            table["item_id"].combine_chunks(),
            vocabulary,
            _encode_word_ids(hashes, counts, vocabulary),
            counts,
        )


def _hash_words(texts: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes of all words and the word count of each text."""
    chunks = (
        WordSpans.of(texts[rows], NOT_ALPHANUMERIC, lower=True)
        for rows in [slice(0), *iter_chunk_slices(texts)]
    )
    hashes, counts = zip(*((words.hashes(), words.counts) for words in chunks))
    return np.concatenate(hashes), np.concatenate(counts)


def _encode_word_ids(
    hashes: np.ndarray, word_counts: np.ndarray, vocabulary: pa.Array
) -> np.ndarray:
    """Encode words as 1-based vocabulary ids, using 0 for out-of-vocabulary words and as a separator around texts."""
    word_ids = pc.index_in(hashes, vocabulary).fill_null(-1).to_numpy() + 1
    return np.insert(word_ids, sizes_to_offsets(word_counts), 0)


def _text_start_offsets(word_counts: np.ndarray) -> np.ndarray:
    return sizes_to_offsets(word_counts + 1) + 1


def _search_shard(
    texts: pa.Array, shared: Broadcast[dict], window: int
) -> pa.StructArray:
    block = _BenchmarkBlock(**shared.value)
    hashes, counts = _hash_words(texts)
    shard_pos, block_pos, lengths = _find_maximal_matches(
        SuffixArray(_encode_word_ids(hashes, counts, block.vocabulary)), block, window
    )
    doc_starts = _text_start_offsets(counts)
    item_starts = _text_start_offsets(block.counts)
    doc = np.searchsorted(doc_starts, shard_pos, "right") - 1
    item = np.searchsorted(item_starts, block_pos, "right") - 1
    fields = [
        shard_pos - doc_starts[doc],
        lengths,
        block.ids.take(item),
        block_pos - item_starts[item],
    ]
    matches = pa.StructArray.from_arrays(
        fields, ["start", "length", "item_id", "item_start"]
    ).take(np.argsort(doc))
    matches_by_doc = pa.ListArray.from_arrays(
        sizes_to_offsets(np.bincount(doc, minlength=len(texts))), matches
    )
    return pa.StructArray.from_arrays([counts, matches_by_doc], ["n_words", "matches"])


def _find_maximal_matches(
    shard: SuffixArray, block: _BenchmarkBlock, window: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the shard position, benchmark block position and length of each maximal match.

    A matching window starts a match if the preceding words differ, and ends one if the following words differ.
    For a given alignment of the two sequences, starts and ends alternate, so sorting pairs them up.
    """
    window_counts = np.maximum(block.counts - window + 1, block.counts > 0)
    starts = concat_ranges(_text_start_offsets(block.counts)[:-1], window_counts)
    sizes = np.repeat(np.minimum(block.counts, window), window_counts)
    low, high = shard.search(block.tokens, starts, sizes)

    def find_boundaries(shard_pos: np.ndarray, block_pos: np.ndarray) -> np.ndarray:
        is_boundary = (shard.tokens[shard_pos] != block.tokens[block_pos]) | (
            block.tokens[block_pos] == 0
        )
        return np.stack([shard_pos[is_boundary], (shard_pos - block_pos)[is_boundary]])

    left_bounds = [np.zeros((2, 0), np.int64)]
    right_bounds = [np.zeros((2, 0), np.int64)]
    for batch in slice_by_size(high - low, _OCCURRENCE_BATCH_SIZE):
        hit_counts = high[batch] - low[batch]
        shard_pos, block_pos = shard.order[
            concat_ranges(low[batch], hit_counts)
        ], np.repeat(starts[batch], hit_counts)
        hit_sizes = np.repeat(sizes[batch], hit_counts)
        left_bounds.append(find_boundaries(shard_pos - 1, block_pos - 1))
        right_bounds.append(
            find_boundaries(shard_pos + hit_sizes, block_pos + hit_sizes)
        )
    (left, shift), (right, _) = (
        bounds[:, np.lexsort(bounds)]
        for bounds in (np.hstack(left_bounds), np.hstack(right_bounds))
    )
    return left + 1, left + 1 - shift, right - left - 1
