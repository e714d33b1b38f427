"""Test license detection on wordings not seen in training. All notices here are synthetic."""

from __future__ import annotations

from itertools import combinations

import pytest

from beatgrid.llm import licenses
from beatgrid.llm.license_notices import NOTICES
from beatgrid.llm.queries import license_scan, read_table
from tests.llm.corpus import make_documents_df, edge_case_rows, generate_text
from tests.support import assert_rows_equal, data_folder, collect_rows

HOLDOUT_EXAMPLES = [
    (
        "Copyright 2020 Ada Example. This tool is RELEASED UNDER THE MIT LICENCE, see the file COPYING.",
        "MIT",
    ),
    (
        '# Licensed under the Apache License,\n# Version 2.0 (the "License"); you may not use this file',
        "Apache",
    ),
    ("This work is licensed under the GNU General Public License, version 2.", "GPL"),
    ("The library is licensed under the GNU Lesser General Public License.", "LGPL"),
    ("// SPDX-License-Identifier: MPL-2.0", "MPL"),
    ("Photos are licensed under CC BY-SA 3.0.", "CC-BY-SA"),
    ("Licensed under CC BY-NC 3.0", "CC-BY-NC"),
    ("(c) 1999 Example Ltd - all rights reserved", "Proprietary"),
    ("He lost his fishing license under the bridge.", "unknown"),
    ("Sie kam mit dem Zug.", "unknown"),
    ("The general public has rights, and all of them matter.", "unknown"),
    ("The pub is licensed under the old rules.", "unknown"),
    ("Licensed under the Example Widget License.", "unknown"),
]


@pytest.fixture(scope="module")
def model(spark):
    return licenses.train(make_documents_df(spark, edge_case_rows()))


def test_classifies_known_and_unseen_notices(spark, model):
    cases = HOLDOUT_EXAMPLES + [
        (notice, family) for family, notices in NOTICES.items() for notice in notices
    ]
    rows = [
        (n, f"{generate_text(n, 30)}.\n{text}\n\n{generate_text(-n, 30)}")
        for n, (text, _) in enumerate(cases)
    ]
    predictions = dict(
        collect_rows(
            licenses.classify_document_licenses(
                make_documents_df(spark, rows), model
            ).select("doc_id", "license")
        )
    )
    assert [(text, predictions[n]) for n, (text, _) in enumerate(cases)] == cases


def test_handles_edge_case_rows_and_multiple_notices(spark, model):
    multi_notice_text = f"{generate_text(3, 30_000)}.\nAll rights reserved.\nReleased under the MIT License."
    rows = [
        *edge_case_rows(),
        (-50, multi_notice_text),
        (-50, multi_notice_text),
        (None, "All rights reserved."),
    ]
    result_df = licenses.classify_document_licenses(
        make_documents_df(spark, rows), model
    ).select("doc_id", "families")
    expected = [(-50, ["MIT", "Proprietary"])] * 2 + [(None, ["Proprietary"])]
    assert_rows_equal(
        result_df, [(doc_id, []) for doc_id, _ in edge_case_rows()] + expected
    )


def predict_license_families(spark, model, texts):
    predictions_df = licenses.classify_document_licenses(
        make_documents_df(spark, list(enumerate(texts))), model
    )
    return {texts[row.doc_id]: row.families for row in predictions_df.collect()}


def test_notice_pairs_in_one_paragraph_return_exactly_their_families(spark, model):
    notices = [
        (notice.rstrip("."), family)
        for family, notices in NOTICES.items()
        for notice in notices
    ]
    cases = {
        f"{notice_a}; {notice_b}.": sorted({family_a, family_b})
        for (notice_a, family_a), (notice_b, family_b) in combinations(notices, 2)
    }
    assert predict_license_families(spark, model, list(cases)) == cases


def test_detects_dual_licenses_and_ignores_shared_boilerplate(spark, model):
    cases = {
        "Copyright X. All rights reserved. Licensed under the MIT License.": [
            "MIT",
            "Proprietary",
        ],
        "Licensed under the MIT License or the Apache License, Version 2.0.": [
            "Apache",
            "MIT",
        ],
        "SPDX-License-Identifier: MIT OR Apache-2.0": ["Apache", "MIT"],
        "SPDX-License-Identifier: Apache-2.0 OR MIT": ["Apache", "MIT"],
        "Photos are licensed under CC BY 3.0; for the text, all rights reserved.": [
            "CC-BY",
            "Proprietary",
        ],
        "Distributed under the terms of the Apache License, Version 2.0.": ["Apache"],
        **{
            text: [] if family == licenses.UNKNOWN else [family]
            for text, family in HOLDOUT_EXAMPLES
        },
    }
    assert predict_license_families(spark, model, list(cases)) == cases


def test_detects_notice_when_top_prediction_is_unconfirmed(spark, model):
    text = "Redistribution and use in source and binary forms: see the BSD 3-clause terms. All rights reserved."
    predictions = (
        licenses.scan_paragraphs(make_documents_df(spark, [(1, text)]), model)
        .orderBy("probability")
        .collect()
    )
    assert [(row.family, row.confirmed) for row in predictions] == [
        ("Proprietary", True),
        ("BSD", False),
    ]


def test_scan_plan_has_no_python_udfs_or_shuffles(spark, model, generated):
    scan_df = licenses.scan_paragraphs(read_table(spark, generated, "documents"), model)
    plan = scan_df._jdf.queryExecution().executedPlan().toString()
    assert not any(node in plan for node in ("Python", "Arrow", "Exchange"))


def test_empty_input(spark):
    docs = make_documents_df(spark, [])
    assert (
        collect_rows(licenses.classify_document_licenses(docs, licenses.train(docs)))
        == []
    )


def test_query_detects_licenses_within_error_tolerance(spark):
    keywords = {
        "MIT": "MIT License",
        "Apache": "Apache License",
        "GPL": "GNU General",
        "CC-BY-NC": "CC BY-NC",
    }
    keywords["Proprietary"] = "All rights reserved"
    sf_dir = data_folder("sf0.1")
    docs = read_table(spark, sf_dir, "documents")
    predictions = collect_rows(
        license_scan(spark, sf_dir).join(docs, "doc_id").select("text", "families")
    )
    ground_truth = [
        ",".join(
            sorted(family for family, keyword in keywords.items() if keyword in text)
        )
        for text, _ in predictions
    ]
    num_errors = sum(
        expected != actual for expected, (_, actual) in zip(ground_truth, predictions)
    )
    assert num_errors <= 0.02 * sum(map(bool, ground_truth))
