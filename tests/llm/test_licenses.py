"""Tests for the license classifier on synthetic, held-out notices."""

import pytest

from ledgerlake.llm.license_templates import TEMPLATES
from ledgerlake.llm.licenses import fit_license_model, scan_licenses
from tests.llm.corpus import (
    make_documents,
    plan_uses_python,
    edge_case_documents,
    edge_case_rows,
    generate_text,
)
from tests.support import sort_rows, collect_rows

HELD_OUT_CASES = {
    "Copyright 2020 Ann Example. All Rights Reserved.": ["Proprietary"],
    "This project is licenced under the MIT licence, see the file for details.": [
        "MIT"
    ],
    '# Licensed under the Apache License,\n# Version 2.0 (the "License"); you may not use this file.': [
        "Apache"
    ],
    "The tool is licensed under the GNU General Public License, version 2 or later.": [
        "GPL"
    ],
    "This library is licensed under the GNU Lesser General Public License v2.1.": [
        "LGPL"
    ],
    "Our server is licensed under the GNU Affero General Public License 3.": ["AGPL"],
    "Photo by Bob, licensed under CC BY 2.0.": ["CC-BY"],
    "Photo by Bob, licensed under CC BY-SA 3.0.": ["CC-BY-SA"],
    "LICENSED UNDER CC BY-NC 3.0!": ["CC-BY-NC"],
    "Code is released under the BSD 3-clause license.\nText is licensed under CC BY-ND 4.0.": [
        "BSD",
        "CC-BY-ND",
    ],
    "Code is released under the MIT License. Text is licensed under CC BY-NC 4.0.": [
        "CC-BY-NC",
        "MIT",
    ],
    "SPDX-License-Identifier: MIT\nSPDX-License-Identifier: GPL-3.0": ["GPL", "MIT"],
    "Licensed under the Apache License, Version 2.0. Parts are licensed under the GNU General Public License, and "
    "icons are licensed under CC BY-SA 4.0.": ["Apache", "CC-BY-SA", "GPL"],
    "Licensed under the GNU Lesser General Public License as published by the Free Software Foundation.": [
        "LGPL"
    ],
    "Released under the MIT License, and served by the Apache web server.": ["MIT"],
    "He lost his fishing license, and the rights to the lake were sold.": [],
    "An Apache helicopter was shown to the general public at MIT.": [],
    "Licensed under the Example Corporation Evaluation Agreement.": [],
}


@pytest.fixture(scope="module")
def model(spark):
    background = [
        generate_text(seed) + ".\nReleased under the MIT License." * (seed % 3 == 0)
        for seed in range(300)
    ]
    return fit_license_model(make_documents(spark, [*background, None]))


def detect_license_families(spark, model, texts: list[str]) -> list[list[str]]:
    return [
        families
        for _, families in collect_rows(
            scan_licenses(make_documents(spark, texts), model), "doc_id", "licenses"
        )
    ]


def test_detects_held_out_notices_among_other_paragraphs(spark, model):
    texts = [
        f"{generate_text(1000)}.\n{notice}\n\n{generate_text(1001)}"
        for notice in HELD_OUT_CASES
    ]
    assert (
        dict(zip(HELD_OUT_CASES, detect_license_families(spark, model, texts)))
        == HELD_OUT_CASES
    )


def test_classifies_all_templates_without_background_corpus(spark):
    notices = {text: [family] for family, texts in TEMPLATES.items() for text in texts}
    assert (
        dict(
            zip(
                notices,
                detect_license_families(
                    spark, fit_license_model(make_documents(spark, [])), list(notices)
                ),
            )
        )
        == notices
    )


def test_prediction_without_similar_template_is_unconfirmed(spark, model):
    scanned_df = scan_licenses(
        make_documents(spark, ["Hello.\nSee the Affero licence (AGPL 3) from GNU."]),
        model,
    )
    assert not plan_uses_python(scanned_df)
    row = scanned_df.first()
    (notice,) = row.license_notices
    assert (row.licenses, notice.paragraph, notice.family, notice.confirmed) == (
        [],
        1,
        "AGPL",
        False,
    )
    assert 0 < notice.similarity < 0.7 and 0.5 < notice.chance < 1


def test_handles_edge_case_rows(spark, model):
    notice = "All rights reserved."
    docs = edge_case_documents(spark, notice)
    scanned_df = scan_licenses(docs, model)
    assert scanned_df.columns == [*docs.columns, "license_notices", "licenses"]
    expected = [
        (doc_id, "Proprietary" * (notice in (text or "")))
        for doc_id, text, _ in edge_case_rows(notice)
    ]
    assert collect_rows(
        scanned_df.selectExpr("doc_id", "array_join(license_notices.family, ',')")
    ) == sort_rows(expected)
    assert scan_licenses(scanned_df.limit(0), model).collect() == []
