"""Tests for the license classifier on unseen notices and on the notices in the corpus."""

import pytest

from adtally.llm.licenses import find_licenses, train_license_model
from adtally.llm.queries import read_corpus
from tests.llm.corpus import (
    DOCUMENT,
    by_id,
    make_documents,
    make_edge_case_rows,
    make_text,
    table,
)
from tests.support import get_physical_plan

# Synthetic notices and hard negatives, none of which appear in the training set.
UNSEEN_NOTICES = {
    "The code in this folder is offered under the MIT licence.": "MIT",
    "Everything here is distributed under the Apache License (version 2.0), see NOTICE.": "Apache",
    "You can share it under the GNU General Public License, version 3 or later.": "GPL",
    "This library is released under the GNU Lesser General Public License v2.1.": "LGPL",
    "Our server is licensed under the GNU Affero General Public License v3.": "AGPL",
    "Photos on this page are licensed under CC BY-NC 4.0": "CC-BY-NC",
    "Text is available under CC BY-SA 4.0 unless otherwise noted; more terms may apply.": "CC-BY-SA",
    "The figures are licensed under CC BY 4.0.": "CC-BY",
    "© 2019 Example Press. ALL RIGHTS RESERVED.": "proprietary",
    "She lost her driving license last year.": "unknown",
    "Er kommt mit dem Zug.": "unknown",
    "The general public was released under a new rule.": "unknown",
    "We reserved all the tables.": "unknown",
    "Apache 2.0 is installed on the server at MIT.": "unknown",
}

CORPUS_NOTICES = {
    "GNU General Public License": "GPL",
    "All rights reserved": "proprietary",
    "CC BY-NC": "CC-BY-NC",
    "MIT License": "MIT",
    "Apache License": "Apache",
}


@pytest.fixture(scope="module")
def model(spark, small_data):
    return train_license_model(read_corpus(spark, small_data))


def test_classifies_unseen_notices_and_rejects_hard_negatives(spark, model):
    assert {
        row.text: row.license
        for row in find_licenses(
            make_documents(spark, list(UNSEEN_NOTICES)), model
        ).collect()
    } == UNSEEN_NOTICES


def test_detects_exactly_the_corpus_notices_without_python_udfs(
    spark, model, medium_data
):
    scanned_df = find_licenses(read_corpus(spark, medium_data), model)
    rows = scanned_df.collect()
    assert sum(bool(row.licenses) for row in rows) > 10
    for row in rows:
        assert row.licenses == sorted(
            family for phrase, family in CORPUS_NOTICES.items() if phrase in row.text
        )
        assert all(notice.probability > 0.5 for notice in row.license_notices)
    assert not any(
        keyword in get_physical_plan(scanned_df)
        for keyword in ("Python", "Arrow", "Pandas", "RDD")
    )


def test_scans_all_paragraphs_and_requires_template_match(spark, model):
    texts = [
        f"Released under the MIT License.\n{make_text(20_000, 0)}\n\nAll rights reserved.",
        "Mozilla Public License",
    ]
    rows_by_id = by_id(
        find_licenses(make_documents(spark, texts), model, min_template_match=0.9)
    )
    assert [
        (notice.paragraph, notice.family) for notice in rows_by_id[0].license_notices
    ] == [(0, "MIT"), (3, "proprietary")]
    assert [
        (notice.family, notice.confirmed) for notice in rows_by_id[1].license_notices
    ] == [("MPL", False)]
    assert (rows_by_id[1].license, rows_by_id[1].licenses) == ("unknown", [])


def test_assigns_notices_per_row_with_null_and_duplicate_ids(spark, model):
    notices = [
        (None, "All rights reserved."),
        (21, "License: the BSD License"),
        (21, "License: the BSD License"),
    ]
    docs_df = table(
        spark,
        make_edge_case_rows() + [(*notice, None, None, None) for notice in notices],
        DOCUMENT,
    )
    actual = [
        (row.doc_id, row.licenses, len(row.license_notices))
        for row in find_licenses(docs_df, model).collect()
    ]
    assert len(actual) == len(make_edge_case_rows()) + 3
    assert sorted((row for row in actual if row[2]), key=str) == [
        (21, ["BSD"], 1)
    ] * 2 + [(None, ["proprietary"], 1)]
