"""Queries that run each operator with its production parameters on a directory of Parquet tables.

The tables are `documents` (doc_id, text, lang), `labels` (doc_id, quality, toxic), `benchmark` (item_id, text) and
`embeddings` (vec_id, embedding). Texts and token ids are reported as checksums to keep the results small.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from beatgrid.llm import licenses, ppm, toxicity
from beatgrid.llm.decontamination import find_benchmark_overlaps
from beatgrid.llm.lines import remove_repeated_lines
from beatgrid.llm.neighbors import find_nearest_neighbors
from beatgrid.llm.packing import pack_sequences
from beatgrid.llm.quality import rank_quality
from beatgrid.llm.simhash import find_near_duplicate_groups
from beatgrid.llm.substrings import remove_repeated_substrings
from beatgrid.llm.tokens import tokenize_into_pieces

SEQUENCE_TOKENS = 4096
END_ID = 1
TOKENIZER_FILE = "word_bpe_49k.json"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the Parquet table `name` from `folder`."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def substring_dedup(spark: SparkSession, source: str, window: int = 20) -> DataFrame:
    """Remove repeated passages and return each document's word counts and a checksum of its remaining text."""
    deduplicated = remove_repeated_substrings(
        read_table(spark, source, "documents").select("doc_id", "text"), window
    )
    normalized_text = F.trim(
        F.regexp_replace("text", r"[\t-\r][ \t-\r]*| [ \t-\r]+", " ")
    )
    return deduplicated.select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(F.nvl(normalized_text, F.lit("")), 256).alias("kept_sha256"),
    )


def simhash_groups(
    spark: SparkSession, source: str, shingle: int = 4, distance: int = 4
) -> DataFrame:
    """Return each document's SimHash fingerprint and the smallest id in its near-duplicate group."""
    groups = find_near_duplicate_groups(
        read_table(spark, source, "documents"), shingle, distance
    )
    return groups.selectExpr(
        "doc_id",
        "lpad(lower(hex(fingerprint)), 16, '0') AS fingerprint",
        "component_id",
    )


def license_scan(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's license family, or `unknown`, and the paragraph that declares it."""
    docs = read_table(spark, source, "documents")
    return licenses.classify_document_licenses(docs, licenses.train(docs)).withColumn(
        "families", F.array_join("families", ",")
    )


def sequence_packing(
    spark: SparkSession, source: str, tokenizer_dir: str = ""
) -> DataFrame:
    """Pack document pieces into 4,096-token training sequences and return each piece's position."""
    return pack_sequences(
        build_training_pieces(
            read_table(spark, source, "documents"), tokenizer_dir
        ).drop("ids"),
        SEQUENCE_TOKENS,
    )


def language_model_scores(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's log probability under PPM and unigram models trained on six of seven folds."""
    docs = read_table(spark, source, "documents")
    held_out = _in_fold(2, of=7)
    model = ppm.train(docs.filter(~held_out))
    train_tokens = F.lit(model.tokens).cast("bigint").alias("train_tokens")
    return ppm.score(docs, model).select(
        "doc_id", held_out, "n_tokens", "n_known", train_tokens, "base_score", "score"
    )


def embedding_neighbors(
    spark: SparkSession, source: str, every: int = 20, k: int = 20
) -> DataFrame:
    """Find `k` approximate nearest neighbors by inner product for each vector whose id is a multiple of `every`."""
    vectors = read_table(spark, source, "embeddings")
    return find_nearest_neighbors(vectors, vectors.filter(f"vec_id % {every} = 0"), k)


def benchmark_contamination(
    spark: SparkSession, source: str, window: int = 10
) -> DataFrame:
    """Report each document's benchmark overlap: matched word count, matched items and longest match."""
    docs = read_table(spark, source, "documents")
    benchmark = read_table(spark, source, "benchmark")
    return find_benchmark_overlaps(docs, benchmark, window).selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "bigint(size(item_ids)) AS n_items",
        "sha2(array_join(item_ids, ','), 256) AS items_sha256",
        "n_hit > 0 AS contaminated",
        "coalesce(array_max(matches.length), 0) AS longest_match",
    )


def quality_scores(spark: SparkSession, source: str) -> DataFrame:
    """Score document quality with a ranker trained on 75% of the labels, using a score threshold of 0.7."""
    held_out = _in_fold(2, of=4)
    ranked = rank_quality(
        read_table(spark, source, "documents"),
        _read_labels(spark, source, "quality", held_out),
    )
    return ranked.select(
        "doc_id",
        held_out,
        "score",
        F.col("kept").cast("int").alias("predicted"),
        "strength",
    )


def toxicity_scores(spark: SparkSession, source: str) -> DataFrame:
    """Score each document's toxicity and classify it at both the default and the per-language threshold."""
    docs = read_table(spark, source, "documents")
    scored = toxicity.classify(docs, train_toxicity_model(docs, source))
    predicted = (
        (F.col("score") >= toxicity.DEFAULT_THRESHOLD).cast("int").alias("predicted")
    )
    return scored.select(
        "doc_id", _in_toxicity_holdout(), "score", predicted, "threshold", "rejected"
    )


def line_dedup(spark: SparkSession, source: str, min_lines: int = 1) -> DataFrame:
    """Deduplicate lines and runs of lines, returning each document with its original and removed line counts."""
    return remove_repeated_lines(
        read_table(spark, source, "documents").select("doc_id", "text"), min_lines
    )


def train_toxicity_model(docs: DataFrame, source: str) -> toxicity.ToxicityModel:
    """Train a toxicity classifier on `docs` using 80% of the labels in `source`."""
    return toxicity.train(
        docs, _read_labels(docs.sparkSession, source, "toxic", _in_toxicity_holdout())
    )


def build_training_pieces(docs: DataFrame, tokenizer_dir: str = "") -> DataFrame:
    """Tokenize documents into pieces with checksums. `tokenizer_dir` defaults to $TOKENIZER_DIR."""
    tokenizer_path = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    return tokenize_into_pieces(
        docs, tokenizer_path, SEQUENCE_TOKENS, END_ID
    ).withColumn("ids_crc32", F.crc32("ids"))


def _in_fold(fold: int, of: int) -> Column:
    """Flag rows in the given holdout fold. Rows with a null id are never held out."""
    return F.expr(f"crc32(string(doc_id)) % {of} <=> {fold}").alias("held_out")


def _in_toxicity_holdout() -> Column:
    return _in_fold(0, of=5)


def _read_labels(
    spark: SparkSession, folder: str, name: str, held_out: Column
) -> DataFrame:
    return (
        read_table(spark, folder, "labels")
        .filter(~held_out)
        .select("doc_id", F.col(name).alias("label"))
    )
