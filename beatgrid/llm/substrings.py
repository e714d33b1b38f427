"""Exact substring deduplication across a corpus, using recompression symbols as shuffle keys.

Each word window is anchored at its longest interior symbol, and consecutive windows with the same anchor form a
segment. Only segments are shuffled, about one per seven words. A segment with a unique symbol has no duplicates, and
one that equals an earlier segment is entirely a duplicate. The rest are ambiguous: they share a symbol but differ in
context, as at the boundaries of a copied passage. Only their windows are compared individually. Words are compared
by 64-bit hashes, and windows by 128-bit hashes of the word hashes.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from beatgrid.frames import exprs
from beatgrid.llm.arrays import (
    run_start_mask,
    combine_hashes,
    concat_ranges,
    find_runs,
    window_hashes,
)
from beatgrid.llm.documents import (
    DOC_KEY_COLUMNS,
    DOC_KEY_SCHEMA,
    join_to_documents,
    checkpoint_and_release_shuffles,
    select_with_doc_key,
    unwrap_documents,
    make_text_udf,
)
from beatgrid.llm.recompression import select_window_anchors
from beatgrid.llm.words import WordSpans, iter_chunk_slices
from beatgrid.operators.series import merge_intervals

_SEGMENT_SCHEMA = f"{DOC_KEY_SCHEMA}, start int, windows int, symbol bigint, content bigint, repeated boolean, doubtful boolean"
_LOCAL_DEDUP_BYTES = 2**24


def remove_repeated_substrings(
    docs: DataFrame, window: int = 20, rounds: int = 4
) -> DataFrame:
    """Remove every word covered by a sequence of `window` words that also starts earlier in the corpus.

    Occurrences are ordered by document id, then by position. Words are split on whitespace and removed with their
    trailing whitespace; everything else is preserved, regardless of text length. Every row is returned with the
    updated `text`, the original word count `n_words` and `n_removed`, overwriting columns of those names. Null and
    empty texts have no words and are unchanged. Duplicate rows get the same result, null ids are ordered last, and
    empty input produces empty output. `rounds` affects performance but not the result.
    """
    remove_spans_udf = make_text_udf(
        _remove_spans, "text string, n_words bigint, n_removed bigint"
    )
    docs_with_spans = join_to_documents(docs, find_repeated_spans(docs, window, rounds))
    results = docs_with_spans.select(
        "document", remove_spans_udf("document.text", "spans").alias("result")
    )
    return unwrap_documents(
        results.select("document", "result.*"), "n_words", "n_removed"
    )


def find_repeated_spans(
    docs: DataFrame, window: int = 20, rounds: int = 4
) -> DataFrame:
    """Return the key and sorted maximal `spans` (`size` words from `start`) of each document with repeated text."""
    if window < 1:
        raise ValueError("a window has at least one word")
    segments = _find_duplicate_candidates(
        select_with_doc_key(docs, "text"),
        partial(_build_segments, window=window, rounds=rounds),
    )
    candidates = checkpoint_and_release_shuffles(_merge_segments(segments, gap=2))
    ambiguous_docs = join_to_documents(
        docs.select("doc_id", "text"),
        _collect_spans(candidates.filter("NOT repeated"), 1),
        "inner",
    )
    windows = _find_duplicate_candidates(
        ambiguous_docs.select(*DOC_KEY_COLUMNS, "document.text", "spans"),
        partial(_expand_ambiguous_segments, window=window),
    )
    return checkpoint_and_release_shuffles(
        _collect_spans(
            _merge_segments(
                candidates.unionByName(windows).filter("repeated"), gap=window + 1
            ),
            window,
        )
    )


def _merge_segments(segments: DataFrame, gap: int) -> DataFrame:
    """Merge a document's segments with the same `repeated` flag whose windows start less than `gap` words apart."""
    return merge_intervals(
        segments.repartition(*DOC_KEY_COLUMNS),
        [*DOC_KEY_COLUMNS, "repeated"],
        "start",
        "last",
        "windows",
        gap,
    )


def _collect_spans(segments: DataFrame, last_window_size: int) -> DataFrame:
    span = f"named_struct('start', start, 'size', last - start + {last_window_size})"
    return segments.groupBy(*DOC_KEY_COLUMNS).agg(
        *exprs(f"sort_array(collect_list({span})) AS spans")
    )


def _find_duplicate_candidates(
    texts: DataFrame, cut: Callable[[pa.RecordBatch], dict[str, np.ndarray]]
) -> DataFrame:
    """Return the segments produced by `cut` that are `repeated` or share their symbol with different content.

    Tasks resolve duplicates locally first, so even a frequent symbol is shuffled only once per batch of text.
    """
    window_spec = "PARTITION BY symbol ORDER BY content, doc, version, start"
    unbounded_spec = (
        f"{window_spec} ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING"
    )
    matches_prev = {
        name: f"lag({name}) OVER ({window_spec}) = {name}"
        for name in ("content", *DOC_KEY_COLUMNS, "start")
    }
    is_duplicate = f"{matches_prev['content']} AND NOT ({matches_prev['doc']} AND {matches_prev['version']} AND {matches_prev['start']})"
    is_ambiguous = f"NOT {matches_prev['content']} OR max(content) OVER ({unbounded_spec}) != content OR max(doubtful) OVER ({unbounded_spec})"
    segments = texts.mapInArrow(
        partial(_mark_partition_duplicates, cut=cut), _SEGMENT_SCHEMA
    )
    flag_exprs = [
        f"(repeated OR {is_duplicate}) IS TRUE AS repeated",
        f"{is_ambiguous} AS doubtful",
    ]
    flagged = segments.selectExpr(
        *DOC_KEY_COLUMNS, "start", "start + windows - 1 AS last", "windows", *flag_exprs
    )
    return flagged.filter("repeated OR doubtful").drop("doubtful")


def _mark_partition_duplicates(
    batches: Iterator[pa.RecordBatch], cut: Callable
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for block in (
            batch[rows] for rows in iter_chunk_slices(batch["text"], _LOCAL_DEDUP_BYTES)
        ):
            parts = [cut(block[rows]) for rows in iter_chunk_slices(block["text"])]
            yield _mark_duplicates(
                **{
                    name: np.concatenate([part[name] for part in parts])
                    for name in parts[0]
                }
            )


def _mark_duplicates(**segments: np.ndarray) -> pa.RecordBatch:
    """Flag duplicate and ambiguous segments per symbol, then salt the symbol of all but the first to avoid skew."""
    by_symbol = np.argsort(segments["symbol"])
    _, sizes = find_runs(segments["symbol"][by_symbol])
    shared = by_symbol[np.repeat(sizes > 1, sizes)]
    sort_keys = ("symbol", "content", *DOC_KEY_COLUMNS, "start")
    shared = shared[
        np.lexsort([segments[name][shared] for name in reversed(sort_keys)])
    ]
    symbol, content, *location = (segments[name][shared] for name in sort_keys)
    run_starts, sizes = find_runs(symbol)
    repeated, ambiguous = np.zeros((2, len(by_symbol)), bool)
    repeated[shared] = ~run_start_mask(symbol, content) & run_start_mask(*location)
    ambiguous[shared] = np.repeat(
        content[run_starts] != content[run_starts + sizes - 1], sizes
    )
    salted_symbol = combine_hashes(
        combine_hashes(symbol.view(np.uint64), location[0] ^ location[1]), location[2]
    ).view(np.int64)
    segments["symbol"][shared] = np.where(run_start_mask(symbol), symbol, salted_symbol)
    return pa.record_batch({**segments, "repeated": repeated, "doubtful": ambiguous})


def _build_segments(
    docs: pa.RecordBatch, window: int, rounds: int
) -> dict[str, np.ndarray]:
    words = WordSpans.of(docs["text"])
    hashes, doc_indices = words.hashes(), words.owners
    occurrences, symbols = select_window_anchors(hashes, window, rounds)
    valid_starts = np.flatnonzero(
        doc_indices[: len(symbols)] == doc_indices[window - 1 :]
    )
    run_starts, sizes = find_runs(occurrences[valid_starts], doc_indices[valid_starts])
    starts = valid_starts[run_starts]
    content_hashes = window_hashes(hashes, window)
    # Every window in a segment contains the anchor, so the first and last windows cover the whole segment.
    content = combine_hashes(
        combine_hashes(content_hashes[starts], sizes),
        content_hashes[starts + sizes - 1],
    )
    return _build_segment_columns(docs, words, starts, sizes, symbols[starts], content)


def _expand_ambiguous_segments(
    docs: pa.RecordBatch, window: int
) -> dict[str, np.ndarray]:
    """Expand ambiguous segments into single-window segments, each identified by two independent hashes."""
    words = WordSpans.of(docs["text"])
    hashes = words.hashes()
    starts = concat_ranges(*_flatten_spans(docs["spans"], words))
    symbol, content = (
        window_hashes(combine_hashes(hashes, seed), window)[starts] for seed in (1, 2)
    )
    return _build_segment_columns(
        docs, words, starts, np.ones_like(starts), symbol, content
    )


def _build_segment_columns(
    docs: pa.RecordBatch,
    words: WordSpans,
    starts: np.ndarray,
    sizes: np.ndarray,
    symbol: np.ndarray,
    content: np.ndarray,
) -> dict[str, np.ndarray]:
    doc_indices = words.owners[starts]
    return {
        **{name: docs[name].to_numpy()[doc_indices] for name in DOC_KEY_COLUMNS},
        "start": (starts - words.bounds[doc_indices]).astype(np.int32),
        "windows": sizes.astype(np.int32),
        "symbol": symbol.view(np.int64),
        "content": content.view(np.int64),
    }


def _flatten_spans(
    spans: pa.ListArray, words: WordSpans
) -> tuple[np.ndarray, np.ndarray]:
    """Flatten per-text spans into start indices (relative to all words in the batch) and sizes."""
    word_offsets = np.repeat(
        words.bounds[:-1], pc.list_value_length(spans).fill_null(0).to_numpy()
    )
    start, size = (field.to_numpy() for field in spans.flatten().flatten())
    return word_offsets + start, size


def _remove_spans(texts: pa.Array, spans: pa.ListArray) -> pa.StructArray:
    words = WordSpans.of(texts)
    starts, sizes = _flatten_spans(spans, words)
    num_bins = len(words.starts) + 1
    removed = np.flatnonzero(
        np.cumsum(
            np.bincount(starts, None, num_bins)
            - np.bincount(starts + sizes, None, num_bins)
        )
    )
    doc_indices = words.owners[removed]
    run_starts, sizes = find_runs(removed - np.arange(len(removed)), doc_indices)
    byte_offsets = np.append(words.starts, len(words.data))
    ends = words.offsets[1:] - 1
    retained_parts = [[] for _ in ends]
    cursors = words.offsets[:-1].copy()
    for doc_index, first_word, size in zip(
        doc_indices[run_starts], removed[run_starts], sizes
    ):
        retained_parts[doc_index].append(
            words.data[cursors[doc_index] : byte_offsets[first_word]]
        )
        cursors[doc_index] = byte_offsets[first_word + size]
    cleaned_texts = [
        b"".join([*parts, words.data[start:end]])
        for parts, start, end in zip(retained_parts, cursors, ends)
    ]
    text = pa.array(
        cleaned_texts, pa.binary(), mask=texts.is_null().to_numpy(zero_copy_only=False)
    ).view(pa.string())
    counts = words.counts, np.bincount(doc_indices, minlength=len(ends))
    return pa.StructArray.from_arrays([text, *counts], ["text", "n_words", "n_removed"])
