"""Assemble CSV lines into records, with the same result regardless of how files are split across tasks.

A line that ends inside a quoted field starts a multiline record only if that record ends within the layout's
`record_lines` and has the expected field count. Otherwise it is a record by itself, so an unmatched quote
affects only one line.

A task does not know the parser state at the end of the previous split. It assembles the records between its first
and last safe boundaries (positions no record can span) and emits the remaining lines as `edge` fragments, which
are later merged with those of adjacent splits.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import partial
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, DataFrameReader
from pyspark.sql.streaming import DataStreamReader

from beatgrid.functions.text import OPEN_FIELD, lenient_field_pattern
from beatgrid.sources.layouts import Layout

FILE_ID = "xxhash64(_metadata.file_path)"

_FRAGMENT_SCHEMA = "file bigint, record string, edge struct<split: bigint, is_head: boolean, lines: array<string>>"
_SPLIT_BOUNDARY_TYPE = pa.struct(
    {"split": pa.int64(), "is_head": pa.bool_(), "lines": pa.list_(pa.string())}
)


def read_fragments(
    reader: DataFrameReader | DataStreamReader, paths: str | list[str], layout: Layout
) -> DataFrame:
    """Read rows with a `file` ID and either a complete `record` or an `edge` fragment, skipping headers."""
    lines = reader.text(paths, lineSep="\n").selectExpr(
        f"{FILE_ID} AS file",
        "_metadata.file_block_start AS split",
        "make_valid_utf8(value) AS value",
    )
    return lines.mapInArrow(partial(_parse_splits, layout=layout), _FRAGMENT_SCHEMA)


def reassemble_boundary_records(fragments: DataFrame, layout: Layout) -> DataFrame:
    """Merge the `edge` fragments of adjacent splits into (`file`, `record`) rows."""

    def merge_edges(edges: pa.Table) -> pa.Table:
        line_groups = [[]]
        for edge in sorted(
            edges["edge"].to_pylist(),
            key=lambda edge: (edge["split"], not edge["is_head"]),
        ):
            line_groups[-1] += edge["lines"]
            if edge["is_head"]:
                line_groups.append([])
        arrays = [pa.array(lines, pa.string()) for lines in line_groups]
        records = pa.chunked_array(
            [
                _join_multiline_records(
                    lines, _find_multiline_spans(lines, layout), 0, len(lines)
                )
                for lines in arrays
            ]
        )
        return pa.table(
            {"file": pa.repeat(edges["file"][0], len(records)), "record": records}
        )

    edges = fragments.filter("edge IS NOT NULL").select("file", "edge")
    return edges.groupBy("file").applyInArrow(merge_edges, "file bigint, record string")


def _parse_splits(
    batches: Iterator[pa.RecordBatch], layout: Layout
) -> Iterator[pa.RecordBatch]:
    for (file_id, split_offset), chunks in groupby(
        _iter_lines_by_split(batches), key=lambda chunk: chunk[0]
    ):
        for fragment in _parse_split(
            (lines for _, lines in chunks), split_offset, layout
        ):
            dtypes = pa.string(), _SPLIT_BOUNDARY_TYPE
            record, edge = (
                fragment if fragment.type == dtype else pa.nulls(len(fragment), dtype)
                for dtype in dtypes
            )
            yield pa.record_batch(
                {
                    "file": np.full(len(fragment), file_id),
                    "record": record,
                    "edge": edge,
                }
            )


def _iter_lines_by_split(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[tuple[int, int], pa.Array]]:
    for batch in filter(len, batches):
        split_keys = np.column_stack([batch["file"], batch["split"]])
        for start, end in pairwise(
            [
                0,
                *np.flatnonzero(np.diff(split_keys, axis=0).any(axis=1)) + 1,
                len(batch),
            ]
        ):
            yield tuple(split_keys[start].tolist()), batch["value"][start:end].cast(
                pa.string()
            )


def _parse_split(
    chunks: Iterator[pa.Array], split_offset: int, layout: Layout
) -> Iterator[pa.Array]:
    """Yield a split's leading edge (if any), arrays of complete records, and then its trailing edge."""
    pending = pa.array([], pa.string())
    is_aligned = split_offset == 0
    for index, chunk in enumerate(chunks):
        pending = pa.concat_arrays(
            [pending, chunk[1:] if split_offset == index == 0 else chunk]
        )
        spans = _find_multiline_spans(pending, layout)
        is_safe_boundary = np.arange(len(pending)) <= len(pending) - layout.record_lines
        is_safe_boundary[: 0 if is_aligned else layout.record_lines] = False
        for first, last in spans:
            is_safe_boundary[first + 1 : last + 1] = False
        if is_safe_boundary.any():
            start, stop = np.flatnonzero(is_safe_boundary)[[0, -1]]
            if not is_aligned:
                yield pa.array(
                    [(split_offset, True, pending[:start].to_pylist())],
                    _SPLIT_BOUNDARY_TYPE,
                )
            yield _join_multiline_records(pending, spans, start, stop)
            pending, is_aligned = pending[stop:], True
    yield pa.array([(split_offset, False, pending.to_pylist())], _SPLIT_BOUNDARY_TYPE)


def _find_multiline_spans(lines: pa.Array, layout: Layout) -> list[tuple[int, int]]:
    """Return the first and last line index of every candidate multiline record. Candidates may overlap."""
    field = lenient_field_pattern(layout.separator)
    separator = re.escape(layout.separator)
    unclosed_pattern = f"(?:{field}{separator})*{OPEN_FIELD}"
    record_pattern = rf"(?:{field}{separator}){{{len(layout.columns) - 1}}}{field}\r?"
    # Arrow's regex engine never backtracks and does not support possessive quantifiers.
    has_unclosed_quote = pc.match_substring_regex(
        lines, f"^{unclosed_pattern}$".replace("++", "+").replace("*+", "*")
    )
    spans = []
    for first in pc.indices_nonzero(has_unclosed_quote).to_pylist():
        lookahead = range(first + 1, min(first + layout.record_lines, len(lines)))
        last = next(
            (
                index
                for index in lookahead
                if not re.fullmatch(unclosed_pattern, f'"{lines[index]}')
            ),
            None,
        )
        if last and re.fullmatch(
            record_pattern, "\n".join(lines[first : last + 1].to_pylist())
        ):
            spans.append((first, last))
    return spans


def _join_multiline_records(
    lines: pa.Array, spans: list[tuple[int, int]], start: int, stop: int
) -> pa.Array:
    """Assemble the records between two safe boundaries, ignoring spans that start inside another record."""
    is_record_start = np.ones(len(lines) + 1, bool)
    for first, last in spans:
        is_record_start[first + 1 : last + 1] &= ~is_record_start[first]
    return pc.binary_join(
        pa.ListArray.from_arrays(
            np.flatnonzero(is_record_start[start : stop + 1]) + start, lines
        ),
        "\n",
    )
