"""Test the corpus pipeline on synthetic cases, edge-case rows and an empty corpus."""

from __future__ import annotations

import os
import subprocess
import sys

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from beatgrid.__main__ import format_command_list
from beatgrid.llm.__main__ import COMMAND_GROUPS
from beatgrid.llm.packing import assemble_sequences
from beatgrid.sources.tables import Table
from tests.llm.corpus import make_documents_df, generate_text
from tests.llm.test_packing import reference_token_chunks
from tests.support import assert_rows_equal, collect_rows

# "blorg" is a placeholder for a toxic word. The benchmark item is also synthetic.
ITEM = generate_text(999, 40)
FOOTER = "\nabout us\ncontact\nterms of use"
CLEAN_ROWS = [(n, generate_text(n, 120) + FOOTER) for n in range(100)]
TOXIC_ROWS = [
    (n, f"{generate_text(n, 60)} blorg {generate_text(-n, 60)}")
    for n in range(100, 130)
]
SINGLE_LINE_TEXT = generate_text(500, 3000).replace("\n", " ")
# Line dedup empties duplicate document 202, which is then retained because it has the lowest ID among the empty texts.
DUPLICATE_AND_CONTAMINATED_ROWS = [
    (200, SINGLE_LINE_TEXT),
    (201, SINGLE_LINE_TEXT + " ka"),
    (202, SINGLE_LINE_TEXT),
    (203, f"{generate_text(203, 50)} {ITEM}"),
]
EDGE_CASE_ROWS = [
    (300, None),
    (301, ""),
    (302, "twice"),
    (302, "twice"),
    (None, "without an id"),
    (303, generate_text(303, 30_000)),
]


@pytest.fixture
def folder(tmp_path):
    labels = [
        {"doc_id": doc_id, "toxic": int("blorg" in text)}
        for doc_id, text in CLEAN_ROWS + TOXIC_ROWS
    ]
    pq.write_table(pa.Table.from_pylist(labels), tmp_path / "labels.parquet")
    pq.write_table(
        pa.table({"item_id": [1], "text": [ITEM]}), tmp_path / "benchmark.parquet"
    )
    return str(tmp_path)


def test_each_stage_drops_expected_rows_and_preserves_schema(spark, folder):
    docs_df = make_documents_df(
        spark,
        CLEAN_ROWS + TOXIC_ROWS + DUPLICATE_AND_CONTAMINATED_ROWS + EDGE_CASE_ROWS,
    ).selectExpr("*", "string(NULL) AS lang")
    dropped_ids_by_stage = [
        [doc_id for doc_id, _ in TOXIC_ROWS],
        [],
        [201, 300, 301, 302],
        [203],
    ]
    for (name, stage), dropped_ids in zip(corpus_pipeline.STAGES, dropped_ids_by_stage):
        stage(spark, docs_df, folder).write.parquet(f"{folder}/{name}")
        output_df = spark.read.parquet(f"{folder}/{name}")
        assert output_df.dtypes == docs_df.dtypes
        assert (
            sorted(
                doc_id
                for (doc_id,) in collect_rows(
                    docs_df.select("doc_id").exceptAll(output_df.select("doc_id"))
                )
            )
            == dropped_ids
        )
        docs_df = output_df
    assert collect_rows(
        docs_df.filter(docs_df.text.contains("terms of use")).select("doc_id")
    ) == [(0,)]
    assert_rows_equal(
        docs_df.filter("doc_id IN (200, 202)").select("doc_id", "text"),
        [(200, SINGLE_LINE_TEXT), (202, "")],
    )


@pytest.mark.parametrize(
    ("rows", "kept"),
    [
        (
            CLEAN_ROWS + TOXIC_ROWS + DUPLICATE_AND_CONTAMINATED_ROWS + EDGE_CASE_ROWS,
            {*range(100), 200, 202, 302, 303, None},
        ),
        ([], set()),
    ],
)
def test_full_pipeline_packs_retained_documents(spark, folder, rows, kept):
    make_documents_df(spark, rows).write.parquet(f"{folder}/documents.parquet")
    assert {
        doc_id
        for (doc_id,) in collect_rows(
            corpus_pipeline.run(spark, folder).select("doc_id")
        )
    } == kept


def test_interrupted_run_resumes_and_outputs_token_ids_of_cleaned_text(
    spark, folder, monkeypatch
):
    make_documents_df(
        spark, CLEAN_ROWS + TOXIC_ROWS + DUPLICATE_AND_CONTAMINATED_ROWS
    ).write.parquet(f"{folder}/documents.parquet")
    stages = corpus_pipeline.STAGES
    target = f"{folder}/corpus"

    def interrupt(*_):
        raise InterruptedError

    def run_with_allowed_stages(allowed_stages):
        patched_stages = [
            (name, stage if (name, stage) in allowed_stages else interrupt)
            for name, stage in stages
        ]
        monkeypatch.setattr(corpus_pipeline, "STAGES", patched_stages)
        return corpus_pipeline.run_into(spark, folder, target)

    with pytest.raises(InterruptedError):
        run_with_allowed_stages(stages[:2])
    packed_df = run_with_allowed_stages(stages[2:])
    cleaned_df = (
        Table(spark, f"{target}/benchmark_decontamination")
        .read()
        .select("doc_id", "text")
    )
    pieces = list(reference_token_chunks(collect_rows(cleaned_df), 4096))
    assert {piece[0] for piece in pieces} == {*range(100), 200, 202}
    assert_rows_equal(
        packed_df.select("doc_id", "piece", "start", "length", "ids"), pieces
    )
    assert sum(len(row.ids) for row in assemble_sequences(packed_df).collect()) == sum(
        len(piece[-1]) for piece in pieces
    )

    pq.write_table(
        pa.table({"item_id": [1, 2], "text": [ITEM, "another"]}),
        f"{folder}/benchmark.parquet",
    )
    with pytest.raises(InterruptedError):
        run_with_allowed_stages([])


def test_cli_lists_all_operators():
    assert len(format_command_list(COMMAND_GROUPS).strip().splitlines()) == 1 + 10


def test_runs_without_package_installed_on_executors(spark, folder):
    make_documents_df(spark, CLEAN_ROWS + TOXIC_ROWS).write.parquet(
        f"{folder}/documents.parquet"
    )
    script = f"""
import sys
sys.path.insert(0, {os.path.dirname(corpus_pipeline.__file__)!r})
import corpus_pipeline
from beatgrid.session import build_session
spark = build_session(settings={{"spark.master": "local[2]", "spark.sql.shuffle.partitions": "2"}})
assert corpus_pipeline.run(spark, {folder!r}).count() == {len(CLEAN_ROWS)}
"""
    subprocess.run(
        [sys.executable, "-c", script],
        cwd=folder,
        env={**os.environ, "PYTHONPATH": ""},
        check=True,
    )
