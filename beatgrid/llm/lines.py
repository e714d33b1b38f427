"""Corpus-wide deduplication of runs of lines using winnowing (Schleimer, Wilkerson and Aiken 2003).

The minimum of each sliding window of line n-gram hashes is selected as a fingerprint. Any sufficiently long run
contains a full window, so all of its occurrences share a fingerprint. Implemented entirely in Spark SQL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from beatgrid.frames import evaluate_once, exprs, union_all
from beatgrid.llm.documents import (
    DOC_KEY_COLUMNS,
    join_to_documents,
    select_with_doc_key,
    unwrap_documents,
)
from beatgrid.operators.lookup import Lookup
from beatgrid.sources.scratch import checkpoint

_TRIMMED_LINE_EXPR = r"btrim(line, ' \t\r')"
_POSITION_STRUCT = "struct(doc, version, first)"


def remove_repeated_lines(
    docs: DataFrame, min_lines: int = 3, ngram_size: int = 2, with_counts: bool = True
) -> DataFrame:
    """Remove every run of at least `min_lines` lines that duplicates a run starting earlier in the corpus.

    The corpus is ordered by document id (nulls last), then line number. Lines are trimmed and compared by 64-bit
    hash. Blank lines are ignored when matching and removed only when inside a removed run.

    Every row is returned with its updated `text`, regardless of length. `with_counts` adds `n_lines` (the original
    line count) and `n_removed`, overwriting any existing columns with those names. Null and empty texts have no lines
    and are unchanged. Duplicate rows get the same result, and empty input returns an empty DataFrame.

    `ngram_size` is the number of lines per hash. It affects only performance, unless both it and `min_lines` are 1:
    each line is then matched individually, so all blank lines are kept.
    """
    split_lines = r"IF(document.text != '', split(document.text, '\n'), array())"
    docs_with_runs = join_to_documents(
        docs, find_repeated_runs(docs, min_lines, ngram_size)
    ).selectExpr("*", evaluate_once(lines=split_lines))
    start = "coalesce(get(runs, i - 1).last + 1, 0)"
    stop = "coalesce(get(runs, i).first, size(lines))"
    lines_between_runs = (
        f"IF({start} < {stop}, {_slice_array('lines', start, f'{stop} - 1')}, array())"
    )
    retained_lines = (
        f"flatten(transform(sequence(0, size(runs)), i -> {lines_between_runs}))"
    )
    deduplicated = docs_with_runs.selectExpr(
        "document",
        rf"IF(runs IS NULL, document.text, array_join({retained_lines}, '\n')) AS text",
        "bigint(size(lines)) AS n_lines",
        "coalesce(aggregate(runs, 0L, (total, run) -> total + run.last - run.first + 1), 0) AS n_removed",
    )
    return (
        unwrap_documents(deduplicated, "n_lines", "n_removed")
        if with_counts
        else unwrap_documents(deduplicated)
    )


def find_repeated_runs(
    docs: DataFrame, min_lines: int = 3, ngram_size: int = 2
) -> DataFrame:
    """Return the key and sorted maximal `runs` (0-based `first` and `last` line) of each document with duplicates."""
    if min_lines < 1 or not 1 <= ngram_size <= max(min_lines, 2):
        raise ValueError(
            "a run needs a line, and a hash must cover from one line to a whole run or a pair of lines"
        )
    hashed_lines = checkpoint(_hash_lines(docs).filter(f"size(hashes) >= {min_lines}"))
    # A single line has no bigram, so it is its own fingerprint. Bigrams are still needed to cover blank lines in a run.
    run_lengths = sorted({min_lines, max(min_lines, ngram_size)})
    fingerprints = union_all(
        _select_fingerprints(hashed_lines, length, min(ngram_size, length))
        for length in run_lengths
    )
    counts = fingerprints.groupBy(F.col("fingerprint").alias("shared")).count()
    repeated_fingerprints = Lookup(counts.filter("count > 1").drop("count")).join(
        fingerprints, {"shared": "fingerprint"}, "left_semi"
    )
    # Group identical candidates instead of comparing pairs, so the cost stays linear even for very common fingerprints.
    candidate_runs = checkpoint(_extend_fingerprints(repeated_fingerprints))
    groups = candidate_runs.groupBy(*exprs("fingerprint AS shared", "content AS same"))
    first_occurrences = (
        groups.agg(*exprs(f"min({_POSITION_STRUCT}) AS earliest", "count(1) AS count"))
        .filter("count > 1")
        .drop("count")
    )
    duplicate_runs = Lookup(first_occurrences).join(
        candidate_runs,
        {"shared": "fingerprint", "same": "content"},
        where=f"earliest < {_POSITION_STRUCT}",
    )
    return _merge_into_maximal_runs(duplicate_runs)


def _hash_lines(docs: DataFrame) -> DataFrame:
    """Return the `hashes` and line `numbers` of each document's non-blank lines."""
    line_struct = f"IF({_TRIMMED_LINE_EXPR} = '', NULL, named_struct('hash', xxhash64({_TRIMMED_LINE_EXPR}), 'number', number))"
    lines = (
        rf"array_compact(transform(split(text, '\n'), (line, number) -> {line_struct}))"
    )
    hashed = select_with_doc_key(docs, "text").selectExpr(
        *DOC_KEY_COLUMNS, evaluate_once(lines=lines)
    )
    return hashed.selectExpr(
        *DOC_KEY_COLUMNS, "lines.hash AS hashes", "lines.number AS numbers"
    )


def _select_fingerprints(
    hashed_lines: DataFrame, min_lines: int, ngram_size: int
) -> DataFrame:
    """Return each selected `fingerprint` with the line `hashes` and `numbers` of the `length`-line runs covering it."""
    max_offset = min_lines - ngram_size
    adjacent_hashes = ", ".join(f"hashes[i + {offset}]" for offset in range(ngram_size))
    ngram_hashes = f"transform(sequence(0, size(hashes) - {ngram_size}), i -> xxhash64({adjacent_hashes}))"
    window = f"array({', '.join(f'grams[i + {offset}]' for offset in range(max_offset + 1))})"
    min_hash_index = f"i - 1 + int(array_position({window}, array_min({window})))"
    selected_indices = f"array_distinct(transform(sequence(0, size(hashes) - {min_lines}), i -> {min_hash_index}))"
    context_bounds = (
        f"greatest(at - {max_offset}, 0)",
        f"least(at + {min_lines}, size(hashes)) - 1",
    )
    fingerprint_struct = f"struct(grams[at], {_slice_array('hashes', *context_bounds)}, {_slice_array('numbers', *context_bounds)})"
    fingerprints = f"inline(transform({selected_indices}, at -> {fingerprint_struct})) AS (fingerprint, hashes, numbers)"
    with_ngrams = hashed_lines.filter(f"size(hashes) >= {min_lines}").selectExpr(
        "*", evaluate_once(grams=ngram_hashes)
    )
    return with_ngrams.selectExpr(
        *DOC_KEY_COLUMNS, f"{min_lines} AS length", fingerprints
    )


def _extend_fingerprints(fingerprints: DataFrame) -> DataFrame:
    """Expand each fingerprint into every minimum-length run that contains it, with the run's hash as `content`."""
    return fingerprints.selectExpr(
        "*", "explode(sequence(0, size(hashes) - length)) AS shift"
    ).selectExpr(
        *DOC_KEY_COLUMNS,
        "fingerprint",
        "xxhash64(slice(hashes, shift + 1, length)) AS content",
        "numbers[shift] AS first",
        "numbers[shift + length - 1] AS last",
    )


def _merge_into_maximal_runs(matches: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent matches within each document."""
    over_clause = "OVER (PARTITION BY doc, version ORDER BY first, last)"
    boundaries = matches.selectExpr(
        *DOC_KEY_COLUMNS,
        f"IF(lag(last) {over_clause} + 1 >= first, NULL, first) AS opens",
        f"IF(lead(first) {over_clause} <= last + 1, NULL, last) AS closes",
    )
    boundaries_by_doc = boundaries.groupBy(*DOC_KEY_COLUMNS).agg(
        *exprs(
            "sort_array(collect_list(opens)) AS first",
            "sort_array(collect_list(closes)) AS last",
        )
    )
    return boundaries_by_doc.select(
        *DOC_KEY_COLUMNS, F.arrays_zip("first", "last").alias("runs")
    )


def _slice_array(array: str, first: str, last: str) -> str:
    """Build a SQL expression for the array elements from `first` to `last`, inclusive.

    Avoids the built-in `slice`, which copies the whole array inside a lambda and so is quadratic on long texts.
    """
    return f"transform(sequence({first}, {last}), place -> {array}[place])"
