"""Tokenize documents and split them into pieces that fit a training sequence."""

from __future__ import annotations

import json
import os
from collections.abc import Callable, Iterator, Sequence
from functools import partial
from itertools import batched, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from beatgrid.llm.arrays import sizes_to_offsets, concat_ranges, lookup_sorted
from beatgrid.llm.words import WordSpans, iter_chunk_slices

_PIECE_SCHEMA = "doc_id bigint, piece int, start bigint, length bigint, ids binary"
_TOKEN_ID_DTYPE = np.dtype("<u4")

# Each task tokenizes a distinct word once, so larger tasks get a higher cache hit rate.
_TASK_BYTES = 2**27
_CHUNK_BYTES = 2**20
_MAX_CACHED_IDS = 10 * 2**20

# Tokenizer call overhead exceeds the cost of one word, so words are batched, each followed by a marker.
_WORD_BATCH_SIZE = 128
_MARKER = b" ` "

# Pre-tokenizers that split on all whitespace and drop it; the regex is the one used by end-of-word BPE vocabularies.
_WORD_SPLITTERS = ("Whitespace", "WhitespaceSplit")
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_WORD_SPLIT = {
    "type": "Split",
    "pattern": {"Regex": _WORD_PATTERN},
    "behavior": "Removed",
    "invert": True,
}
# Normalizers that preserve whitespace and treat each word independently.
_WORD_SAFE_NORMALIZERS = ("NFC", "NFD", "Lowercase")
_COLLAPSE_WHITESPACE = {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "}


def tokenize_into_pieces(
    docs: DataFrame, tokenizer_file: str, max_tokens: int, end_id: int
) -> DataFrame:
    """Tokenize each full text, append `end_id`, and split sequences over `max_tokens` into pieces within that limit.

    Each piece has a `doc_id`, a zero-based `piece` index, a `start` token offset, a `length` and its `ids` encoded as
    little-endian uint32. Null or empty text yields only `end_id`. Every row is tokenized, including duplicates and
    rows with a null id. Other columns are ignored, and empty input produces empty output.
    """
    sc = docs.sparkSession.sparkContext
    definition = sc.broadcast(Path(tokenizer_file).read_text(encoding="utf-8"))
    # Spark defaults to a huge size when it has no estimate, which makes the coalesce a no-op.
    estimated_bytes = int(
        str(docs._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
    )
    num_partitions = min(
        max(sc.defaultParallelism, estimated_bytes // _TASK_BYTES), 2**30
    )
    encoder_cls = (
        _CachedWordEncoder
        if _supports_word_level_encoding(json.loads(definition.value))
        else _TextEncoder
    )
    tokenize_partition = partial(
        _pieces,
        new_encoder=lambda: encoder_cls(definition.value),
        max_tokens=max_tokens,
        end_id=end_id,
    )
    return (
        docs.selectExpr("bigint(doc_id) AS doc_id", "text")
        .coalesce(num_partitions)
        .mapInArrow(tokenize_partition, _PIECE_SCHEMA)
    )


def _pieces(
    batches: Iterator[pa.RecordBatch],
    new_encoder: Callable[[], _TextEncoder],
    max_tokens: int,
    end_id: int,
) -> Iterator[pa.RecordBatch]:
    encoder = new_encoder()
    for docs in (
        batch[rows]
        for batch in batches
        for rows in iter_chunk_slices(batch["text"], _CHUNK_BYTES)
    ):
        ids, counts = encoder.encode(docs["text"])
        ids, counts = np.insert(ids, np.cumsum(counts), end_id), counts + 1
        piece_counts = -(-counts // max_tokens)
        doc_indices = np.repeat(np.arange(len(docs)), piece_counts)
        piece_indices = concat_ranges(np.zeros_like(piece_counts), piece_counts)
        lengths = np.minimum(
            counts[doc_indices] - piece_indices * max_tokens, max_tokens
        )
        yield pa.record_batch(
            {
                "doc_id": docs["doc_id"].take(doc_indices),
                "piece": piece_indices.astype(np.int32),
                "start": piece_indices * max_tokens,
                "length": lengths,
                "ids": [
                    ids[start:end].tobytes()
                    for start, end in pairwise(sizes_to_offsets(lengths))
                ],
            }
        )


def _supports_word_level_encoding(definition: dict) -> bool:
    """Return whether encoding word by word is known to produce the same ids as encoding the full text."""

    def get_steps(component: dict | None, key: str) -> list[dict]:
        return component.get(key, [component]) if component else []

    normalizers = get_steps(definition["normalizer"], "normalizers")
    pre_tokenizers = get_steps(definition["pre_tokenizer"], "pretokenizers")
    return (
        all(
            step["type"] in _WORD_SAFE_NORMALIZERS or step == _COLLAPSE_WHITESPACE
            for step in normalizers
        )
        and any(
            step["type"] in _WORD_SPLITTERS or step == _WORD_SPLIT
            for step in pre_tokenizers[:1]
        )
        and all(step["type"] == "ByteLevel" for step in pre_tokenizers[1:])
        and all(
            token["content"].split() == [token["content"]]
            for token in definition["added_tokens"]
        )
    )


class _TextEncoder:
    """Tokenizes whole texts."""

    def __init__(self, definition: str):
        # Each task has one core, so extra threads would only add overhead.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and the token count of each text."""
        return self._tokenize(texts.fill_null("").cast(pa.large_binary()).to_pylist())

    def _tokenize(self, texts: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
        ids = [self._ids_of(text) for text in texts]
        return np.concatenate(ids), np.array([len(text_ids) for text_ids in ids])

    def _ids_of(self, text: bytes) -> np.ndarray:
        (encoding,) = self._tokenizer.encode_batch_fast(
            [text.decode(errors="replace")], add_special_tokens=False
        )
        return np.array(encoding.ids, _TOKEN_ID_DTYPE)


class _CachedWordEncoder(_TextEncoder):
    """Caches token ids by 64-bit word hash and tokenizes only cache misses. The cache is cleared when full."""

    def __init__(self, definition: str):
        super().__init__(definition)
        self._marker = self._ids_of(_MARKER)
        self._forget()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        if self._offsets[-1] + len(self._hashes) > _MAX_CACHED_IDS:
            self._forget()
        words = WordSpans.of(texts)
        encoded = pa.array(words.hashes()).dictionary_encode()
        hashes = encoded.dictionary.to_numpy()
        dict_indices = encoded.indices.to_numpy()
        order = np.argsort(hashes)
        entries = np.empty(len(hashes), np.int64)
        entries[order] = lookup_sorted(self._hashes, self._entries, hashes[order], -1)
        misses = order[entries[order] < 0]
        word_indices = np.empty(len(hashes), np.int64)
        word_indices[dict_indices] = np.arange(len(dict_indices))
        spans = zip(
            words.starts[word_indices[misses]].tolist(),
            words.ends[word_indices[misses]].tolist(),
        )
        entries[misses] = self._learn(
            hashes[misses], [words.data[start:end] for start, end in spans]
        )
        starts = self._offsets[entries]
        sizes = (self._offsets[entries + 1] - starts)[dict_indices]
        return self._ids[concat_ranges(starts[dict_indices], sizes)], np.diff(
            sizes_to_offsets(sizes)[words.bounds]
        )

    def _learn(self, hashes: np.ndarray, words: list[bytes]) -> np.ndarray:
        """Tokenize and cache `words`, which must be sorted by hash, and return their cache entry indices."""
        ids, counts = zip(
            *map(self._tokenize_together, [(), *batched(words, _WORD_BATCH_SIZE)])
        )
        entries = len(self._hashes) + np.arange(len(words))
        positions = np.searchsorted(self._hashes, hashes)
        self._hashes, self._entries = np.insert(
            self._hashes, positions, hashes
        ), np.insert(self._entries, positions, entries)
        offset = int(self._offsets[-1])
        ids = np.concatenate(ids)
        self._offsets = np.concatenate(
            [self._offsets, offset + np.cumsum(np.concatenate(counts))], dtype=np.int32
        )
        if offset + len(ids) > len(self._ids):
            self._ids = np.resize(self._ids, offset + len(ids))
        self._ids[offset : offset + len(ids)] = ids
        return entries

    def _tokenize_together(
        self, words: Sequence[bytes]
    ) -> tuple[np.ndarray, np.ndarray]:
        """Tokenize words in one call, falling back to one call per word if any word contains the marker's id."""
        ids = self._ids_of(_MARKER.join([*words, b""]))
        ends = (
            np.flatnonzero(ids == self._marker) if len(self._marker) == 1 else ids[:0]
        )
        if len(ends) != len(words):
            return self._tokenize(words)
        return np.delete(ids, ends), np.diff(ends, prepend=-1) - 1

    def _forget(self) -> None:
        self._hashes, self._entries = np.zeros(0, np.uint64), np.zeros(0, np.int32)
        self._ids, self._offsets = np.empty(_MAX_CACHED_IDS, _TOKEN_ID_DTYPE), np.zeros(
            1, np.int32
        )
