"""Pipeline that transforms raw documents into packed training sequences.

Each stage takes a SparkSession, the full output of the previous stage, and the directory containing the `labels` and
`benchmark` tables. Every stage except the last preserves its input columns. Null text is treated as empty, text is
never truncated, extra columns pass through regardless of their names, and empty input produces empty output.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from beatgrid.llm.decontamination import drop_contaminated
from beatgrid.llm.documents import use_small_batches
from beatgrid.llm.lines import remove_repeated_lines
from beatgrid.llm.packing import pack_sequences
from beatgrid.llm.queries import (
    SEQUENCE_TOKENS,
    read_table,
    train_toxicity_model,
    build_training_pieces,
)
from beatgrid.llm.simhash import drop_near_duplicates
from beatgrid.llm.toxicity import drop_toxic
from beatgrid.sources.files import Folder, digest
from beatgrid.sources.scratch import new_scratch_folder
from beatgrid.sources.tables import Table

INPUTS = ("documents", "labels", "benchmark")


def toxicity(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents at or above their language's toxicity threshold. Each row is scored independently."""
    use_small_batches(spark)
    return drop_toxic(docs, train_toxicity_model(docs, sf_dir))


def line_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove previously seen lines and line sequences. No rows are dropped, and duplicate rows get the same edits."""
    return remove_repeated_lines(docs, min_lines=1, with_counts=False)


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row, with the lowest ID, per SimHash cluster. Duplicate rows form a cluster, as do empty texts."""
    use_small_batches(spark)
    return drop_near_duplicates(docs, shingle=4, distance=4)


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows that share ten consecutive words with a benchmark item, or contain a shorter item in full."""
    use_small_batches(spark)
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"), window=10)


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each document chunk a position in a training sequence, including empty rows and rows with a null ID.

    Chunks include their token `ids`, so `beatgrid.llm.packing.assemble_sequences` needs no other input.
    """
    use_small_batches(spark)
    return pack_sequences(build_training_pieces(docs), SEQUENCE_TOKENS)


STAGES = [
    ("toxicity", toxicity),
    ("line_dedup", line_dedup),
    ("simhash_near_dedup", near_dedup),
    ("benchmark_decontamination", decontamination),
    ("best_fit_packing", packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir`, materializing each result in shared scratch storage."""
    docs = read_table(spark, sf_dir, "documents")
    previous_dir = None
    for name, stage in STAGES:
        stage_df = stage(spark, docs, sf_dir)
        stage_dir = new_scratch_folder(spark, name)
        stage_df.write.parquet(stage_dir.path)
        if previous_dir:
            previous_dir.discard()
        docs = spark.read.schema(stage_df.schema).parquet(stage_dir.path)
        previous_dir = stage_dir
    return docs


def run_into(spark: SparkSession, sf_dir: str, target: str) -> DataFrame:
    """Like `run`, but persist each result under `target` as a table named after its stage.

    An interrupted run resumes after the last completed stage. If the input tables have changed, all stages rerun.
    """
    source_dir = Folder(spark, sf_dir)
    input_dfs = {name: read_table(spark, sf_dir, name) for name in INPUTS}
    input_versions = [
        digest(
            source_dir.fingerprint(f"{name}.parquet"),
            sorted(input_dfs[name].inputFiles()),
        )
        for name in INPUTS
    ]
    docs = input_dfs["documents"]
    for name, stage in STAGES:
        table = Table(spark, f"{target}/{name}")
        docs = table.refresh(input_versions, partial(stage, spark, docs, sf_dir))
        input_versions = [table.version]
    return docs
