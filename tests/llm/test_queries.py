"""Tests for the named corpus queries and the pipeline against SQL or Python reference implementations."""

import hashlib
import re
import zlib
from collections import Counter

import pytest

import corpus_pipeline
from adtally.llm import queries
from adtally.scratch import materialize
from tests.llm.corpus import (
    DOCUMENT,
    assert_matches_sql,
    by_id,
    make_edge_case_rows,
    make_text,
    table,
    write_corpus,
)
from tests.support import assert_rows, dataset_rows


def extract_digits(match):
    return re.sub(r"\D", "", match[0])


def passes_luhn(digits):
    return (
        sum(
            map(
                int,
                digits[::-2] + "".join(str(2 * int(digit)) for digit in digits[-2::-2]),
            )
        )
        % 10
        == 0
    )


SECRET_RULES = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        lambda match: len(match[2]) >= 12,
    ),
    "access": ("AKIA[A-Z0-9]+", lambda match: len(match[0]) >= 18),
    "hex": ("[0-9a-f]+", lambda match: len(match[0]) >= 16),
}
PII_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda match: max(map(int, match[0].split("."))) <= 255,
    ),
    "card": (
        "[0-9]([ -]?[0-9])+",
        lambda match: 13 <= len(extract_digits(match)) <= 19
        and passes_luhn(extract_digits(match)),
    ),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda match: 9 <= len(extract_digits(match)) <= 15,
    ),
}


def find_reference_spans(text, rules):
    return [
        (kind, *m.span())
        for kind, (pattern, is_valid) in rules.items()
        for m in filter(is_valid, re.finditer(pattern, text))
    ]


@pytest.fixture(scope="module")
def odd_corpus(spark, tmp_path_factory):
    rows_by_id = {
        row[0]: row
        for row in make_edge_case_rows()
        if row[0] is not None and len((row[1] or "").split()) < 1000
    }
    benchmark_items = [
        (1, make_text(80, "passage")),
        (10, make_text(4, 1)),
        (2, "X"),
        (3, None),
        (4, ""),
    ]
    return write_corpus(
        tmp_path_factory.mktemp("corpus"), rows_by_id.values(), benchmark_items
    )


@pytest.mark.parametrize("data", ["medium_data", "odd_corpus"])
@pytest.mark.parametrize("name", ["substring_dedup", "benchmark_contamination"])
def test_query_matches_reference_sql(request, spark, name, data):
    data_dir = request.getfixturevalue(data)
    assert_matches_sql(
        getattr(queries, name)(spark, data_dir),
        data_dir,
        getattr(queries, f"{name.upper()}_SQL"),
    )


@pytest.mark.parametrize(
    ("query", "rules", "order"),
    [
        (queries.secret_scan, SECRET_RULES, lambda span: span[1]),
        (queries.personal_data_scan, PII_RULES, lambda span: 0),
    ],
    ids=["secrets", "personal data"],
)
def test_span_reports_match_reference_regexes(spark, medium_data, query, rules, order):
    rows_by_id = by_id(query(spark, medium_data))
    for doc in dataset_rows(medium_data, "documents"):
        spans, row = sorted(
            find_reference_spans(doc["text"], rules), key=order
        ), rows_by_id.pop(doc["doc_id"])
        serialized_spans = [":".join(map(str, span)) for span in spans]
        assert [row[f"n_{kind}"] for kind in rules] == [
            sum(span[0] == kind for span in spans) for kind in rules
        ]
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(serialized_spans).encode()).hexdigest()
        )
        assert [
            span
            for span in row.spans.split(",")
            if span and not span.startswith("learned")
        ] == serialized_spans
        assert serialized_spans or not row.spans
    assert not rows_by_id


def test_quality_predictions_match_held_out_labels(spark, medium_data):
    predictions = by_id(queries.quality_scores(spark, medium_data))
    assert all(
        row.held_out == (zlib.crc32(str(doc_id).encode()) % 3 == 1)
        for doc_id, row in predictions.items()
    )
    held_out = [
        label
        for label in dataset_rows(medium_data, "labels")
        if predictions[label["doc_id"]].held_out
    ]
    for quality in (0, 1):
        is_correct = [
            predictions[label["doc_id"]].predicted == quality
            for label in held_out
            if label["quality"] == quality
        ]
        assert sum(is_correct) >= 0.9 * len(is_correct) > 0


def test_predicted_page_language_matches_url_language(spark, medium_data):
    predictions = by_id(
        queries.language_id(spark, medium_data).filter("dataset = 'pages'")
    )
    pages = dataset_rows(medium_data, "pages")
    is_correct = [
        predictions[page["page_id"]].language == page["url"].split("/")[3]
        for page in pages
    ]
    assert sum(is_correct) >= 0.99 * len(is_correct)


def test_language_filter_on_unlabeled_corpus_drops_only_texts_without_letters(
    spark, medium_data
):
    docs_df = table(
        spark, [(1, "Some words.", None, None, 11), (2, "42", None, None, 2)], DOCUMENT
    )
    filtered_df = corpus_pipeline.keep_identified_languages(spark, docs_df, medium_data)
    assert_rows(filtered_df, [(1, "Some words.", "und", None, 11)])


def test_pipeline_applies_every_stage(spark, medium_data, monkeypatch):
    stage_outputs = []

    def materialize_and_capture(df):
        stage_outputs.append(materialize(df))
        return stage_outputs[-1]

    monkeypatch.setattr(corpus_pipeline, "materialize", materialize_and_capture)
    mixed_df = corpus_pipeline.run(spark, medium_data)
    input_docs = {doc["doc_id"]: doc for doc in dataset_rows(medium_data, "documents")}
    identified, deduplicated, decontaminated, redacted = map(by_id, stage_outputs[:4])
    assert all(df.columns == list(input_docs[0]) for df in stage_outputs[:4])

    assert len(identified) >= 0.99 * len(input_docs)
    assert (
        0.7 * len(input_docs)
        < len(deduplicated)
        == len({row.text for row in deduplicated.values()})
    )
    assert len(deduplicated) < len({row.text for row in identified.values()})
    contaminated = by_id(
        queries.benchmark_contamination(spark, medium_data).filter("contaminated")
    )
    assert (
        decontaminated.keys()
        == deduplicated.keys() - contaminated.keys()
        != deduplicated.keys()
    )
    assert redacted.keys() == decontaminated.keys()
    for doc_id, row in redacted.items():
        assert not find_reference_spans(row.text, SECRET_RULES) and row.n_chars == len(
            row.text
        )
        assert (row.text != input_docs[doc_id]["text"]) == bool(
            find_reference_spans(input_docs[doc_id]["text"], SECRET_RULES)
        )
    copy_counts = Counter(row.doc_id for row in mixed_df.collect())
    assert max(copy_counts.values()) > 1 and copy_counts.total() == pytest.approx(
        len(redacted), rel=0.15
    )
    assert_rows(
        mixed_df.select(*input_docs[0]).distinct(),
        [redacted[doc_id] for doc_id in copy_counts],
    )
