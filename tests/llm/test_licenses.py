"""Tests for license detection on notice wordings not seen during training."""

import pytest
from pyspark.sql.functions import get

from namesake.llm.licenses import scan_licenses, train_license_model
from namesake.llm.queries import license_families
from tests.llm.corpora import EDGE_CASE_ROWS, LONG_TEXT, documents, prose
from tests.support.compare import assert_same_rows, get_physical_plan, read_table_rows

# Synthetic license notices and negative examples.
UNSEEN_NOTICES = {
    "This project is made available under the MIT licence; see the file for details.": "MIT",
    "Copyright 2020 Acme. All rights reserved. Licensed under the MIT License.": "MIT",
    "# Licensed under the Apache License,\n# Version 2.0 (the 'License')": "Apache",
    "You may modify it under the terms of the GNU General Public License, version 2.": "GPL",
    "Code is released under the GNU Lesser General Public License v2.1.": "LGPL",
    "// SPDX-License-Identifier: AGPL-3.0-or-later": "AGPL",
    "Redistribution and use in source and binary forms, with or without\nmodification, are"
    " permitted.": "BSD",
    "Photos are licensed under CC BY-SA 3.0.": "CC-BY-SA",
    "CONTENT LICENSED UNDER CC BY-NC 4.0": "CC-BY-NC",
    "This article is licensed under a Creative Commons Attribution 4.0 License.": "CC-BY",
    "© 2024 Acme Ltd. All rights reserved.": "proprietary",
    "Licensed under the Frobnitz Research License.": "unknown",
    "The general public renewed their licenses at the office.": None,
    "He studied at MIT and flew an Apache.": None,
    "All seats are reserved.": None,
}
INJECTED_LICENSES = {
    "GNU General": "GPL",
    "All rights": "proprietary",
    "CC BY-NC": "CC-BY-NC",
    "MIT License": "MIT",
    "Apache License": "Apache",
}


@pytest.fixture(scope="module")
def model(spark):
    return train_license_model(documents(spark, [(n, prose(n)) for n in range(200)]))


def test_classifies_unseen_notices(spark, model):
    result_df = scan_licenses(documents(spark, enumerate(UNSEEN_NOTICES)), model)
    assert "Exchange" not in get_physical_plan(
        result_df
    ) and "Python" not in get_physical_plan(result_df)
    families = dict(result_df.select("doc_id", get("notices.family", 0)).collect())
    assert {
        text: families[n] for n, text in enumerate(UNSEEN_NOTICES)
    } == UNSEEN_NOTICES


def test_scans_every_paragraph_of_long_text(spark, model):
    text = f"All rights reserved.\r\n\r\n{LONG_TEXT}\nReleased under the ISC License."
    (row,) = scan_licenses(documents(spark, [(1, text)]), model).collect()
    assert [notice[:2] for notice in row.notices] == [(0, "proprietary"), (2, "ISC")]
    assert all(
        0.5 <= notice.probability <= notice.similarity == 1 for notice in row.notices
    )


def test_detects_licenses_in_sample_documents(spark, medium_dir):
    expected = [
        (
            row["doc_id"],
            next(
                (
                    family
                    for phrase, family in INJECTED_LICENSES.items()
                    if phrase in row["text"]
                ),
                "none",
            ),
        )
        for row in read_table_rows(medium_dir, "documents")
    ]
    assert_same_rows(
        license_families(spark, medium_dir).select("doc_id", "license"), expected
    )


def test_handles_edge_case_rows(awkward_docs):
    assert_same_rows(
        scan_licenses(awkward_docs), [(row[0], []) for row in EDGE_CASE_ROWS]
    )
