"""Test license detection on wordings not seen in training. All notices here are synthetic test data."""

import textwrap
from itertools import product

import pytest
from pyspark.sql import functions as F

from paysieve.llm.license_notices import NOTICES
from paysieve.llm.licenses import LicenseClassifier, find_notices, scan_licenses
from paysieve.sources.inputs import read_input
from tests.llm.corpora import (
    create_documents_df,
    drop_null_ids,
    build_edge_case_rows,
    load_document_rows,
)
from tests.support import assert_rows, get_executed_plan, create_df, scale_dir

HOLDOUT_EXAMPLES = {
    "# Copyright 2020 Example Ltd. All rights reserved. Released under the MIT License.": "MIT",
    "Our library is licensed under the terms of the MIT license; enjoy!": "MIT",
    'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except so.': "Apache",
    "// SPDX-License-Identifier: BSD-3-Clause": "BSD",
    "THIS WORK IS LICENSED UNDER THE GNU GENERAL PUBLIC LICENSE, VERSION 2": "GPL",
    "Foo is licensed under the GNU Lesser General Public License v3": "LGPL",
    "The server is licensed under the GNU Affero General Public License, version 3.": "AGPL",
    "/* SPDX-License-Identifier: MPL-2.0 */": "MPL",
    "Photo by a reader, licensed under CC BY 4.0": "CC-BY",
    "Posts are licensed under CC BY-SA 3.0": "CC-BY-SA",
    "Licensed under a Creative Commons Attribution-NonCommercial 4.0 License": "CC-BY-NC",
    "Maps licensed under CC BY-ND 4.0 unless noted": "CC-BY-ND",
    "The data is released under CC0 1.0": "public-domain",
    "© 1999 Example Press. All Rights Reserved": "proprietary",
    "My cousin teaches at MIT.": "unknown",
    "The Apache helicopter flew in version 2 of the film.": "unknown",
    "Renew your fishing license before the public holiday.": "unknown",
    "Human rights are not reserved for some.": "unknown",
    "A general strike closed the public schools.": "unknown",
}


@pytest.fixture(scope="module")
def classifier(spark):
    return LicenseClassifier.fit(spark)


def test_detects_unseen_notices_among_other_paragraphs(spark, classifier):
    rows = [
        (n, f"Some text before.\n{notice}\nAnd some after.")
        for n, notice in enumerate(HOLDOUT_EXAMPLES)
    ]
    license_by_id = dict(
        scan_licenses(create_documents_df(spark, rows), classifier)
        .select("doc_id", "license")
        .collect()
    )
    assert {
        notice: license_by_id[n] for n, notice in enumerate(HOLDOUT_EXAMPLES)
    } == HOLDOUT_EXAMPLES


def test_classifier_is_accurate_and_calibrated(spark, classifier):
    paragraphs_df = create_df(
        spark,
        "paragraph string, truth string",
        [*HOLDOUT_EXAMPLES.items(), ("", "unknown")],
    )
    is_correct = (F.col("family") == F.col("truth")).cast("int")
    accuracy, confidence = (
        classifier.classify(paragraphs_df)
        .agg(F.avg(is_correct), F.avg("probability"))
        .first()
    )
    assert accuracy >= 0.85 and confidence == pytest.approx(accuracy, abs=0.12)


def test_prediction_without_template_match_is_reported_as_unknown(spark, classifier):
    docs_df = create_documents_df(
        spark,
        [(1, "We compared the GNU Affero General idea, or Affero, with the GNU AGPL.")],
    )
    [notice] = find_notices(docs_df, classifier).collect()
    assert (notice.family, notice.confirmed) == ("AGPL", False)
    assert_rows(scan_licenses(docs_df, classifier), [(1, "unknown", None, [], 1)])


def test_handles_edge_cases_multiple_notices_and_wrapped_paragraphs(spark, classifier):
    multi_license_text = f"{dict(build_edge_case_rows())[2000]}\nAll rights reserved.\nReleased under the BSD License."
    rows = [*build_edge_case_rows(), (1, multi_license_text), (1, multi_license_text)]
    expected = [
        (n, ["BSD", "proprietary"] if n == 1 else []) for n, _ in drop_null_ids(rows)
    ]
    assert_rows(
        scan_licenses(create_documents_df(spark, rows), classifier).select(
            "doc_id", "families"
        ),
        expected,
    )
    wrapped_df = create_documents_df(
        spark,
        [(1, "Intro\n\n * Licensed under\n * the Apache\n * License, Version\n * 2.0")],
    )
    assert_rows(
        find_notices(wrapped_df, classifier, r"\n\s*\n").select(
            "paragraph_no", "family"
        ),
        [(1, "Apache")],
    )


def test_notice_in_multiline_comment_is_treated_as_one_paragraph(spark, classifier):
    cases = list(
        product(["MIT", "BSD", "GPL", "LGPL", "AGPL"], [50, 72], ["\n * ", "\r\n# "])
    )
    headers = [
        line_break.join(
            [
                "Tools for widgets",
                "",
                *textwrap.wrap(max(NOTICES[family], key=len), width),
                "",
                "code",
            ]
        )
        for family, width, line_break in cases
    ]
    licenses_df = scan_licenses(
        create_documents_df(spark, list(enumerate(headers))), classifier
    ).select("doc_id", "families")
    assert_rows(licenses_df, [(n, [family]) for n, (family, *_) in enumerate(cases)])


def test_scans_sample_corpus_without_python_workers(spark, classifier):
    markers = {
        "MIT L": "MIT",
        "Apache": "Apache",
        "GNU G": "GPL",
        "BY-NC": "CC-BY-NC",
        "rights res": "proprietary",
    }
    rows = load_document_rows("sf0.01")
    expected = [
        (n, sorted(family for marker, family in markers.items() if marker in text))
        for n, text in rows
    ]
    licenses_df = scan_licenses(
        read_input(spark, scale_dir("sf0.01"), "documents"), classifier
    ).select("doc_id", "families")
    assert_rows(licenses_df, expected)
    plan = get_executed_plan(licenses_df)
    assert not [
        keyword for keyword in ("Python", "Arrow", "Pandas", "RDD") if keyword in plan
    ]
