"""Tests for every operator and pipeline stage with edge-case rows, empty input and column name collisions."""

from collections import Counter
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql import functions as F

from adtally.llm.credentials import find_secrets, train_secret_model
from adtally.llm.decontamination import find_contamination
from adtally.llm.fingerprints import Fingerprinter
from adtally.llm.language import identify_language, train_trigram_model
from adtally.llm.licenses import find_licenses, train_license_model
from adtally.llm.mixing import mix_sources
from adtally.llm.near_duplicates import with_duplicate_classes
from adtally.llm.personal_data import find_personal_data
from adtally.llm.quality import score_quality, train_quality_model
from adtally.llm.queries import read_corpus
from adtally.llm.substrings import remove_repeated_passages
from corpus_pipeline import STAGES
from tests.llm.corpus import make_edge_case_rows, make_text, write_corpus

# Maps each operator name to its transform and the columns it adds.
OPERATORS = {
    "licenses": (
        lambda df: find_licenses(df, train_license_model(df)),
        "license licenses license_notices",
    ),
    "fingerprints": (Fingerprinter().add_to, "fingerprint"),
    "substrings": (remove_repeated_passages, "n_words n_removed removed_spans"),
    "language": (
        lambda df: identify_language(df, train_trigram_model(df), "source", "lang"),
        "language language_confidence",
    ),
    "mixing": (
        lambda df: mix_sources(df, temperature=1, epochs=12).filter("copy = 1"),
        "repeat_rate copy shuffle_key",
    ),
    "near_duplicates": (with_duplicate_classes, "class_id"),
    "credentials": (
        lambda df: find_secrets(df, train_secret_model(df)),
        "secret_spans",
    ),
    "personal_data": (find_personal_data, "personal_spans"),
    "quality": (
        lambda df: score_quality(
            df,
            train_quality_model(df, df.selectExpr("doc_id", "1 AS quality"), steps=3),
        ),
        "quality_score passage_attention",
    ),
    "contamination": (
        lambda df: find_contamination(
            df, df.filter("doc_id < 6").selectExpr("doc_id AS item_id", "text")
        ),
        "n_words n_hit item_ids hit_spans contaminated",
    ),
}
WORKING_NAMES = "count document salt shares size row copies source_name host_key language_mixes _joined_doc_id _0 _1"
EXTRA = sorted(
    {
        name
        for _, added_columns in OPERATORS.values()
        for name in f"{added_columns} {WORKING_NAMES} a.b".split()
    }
)


@pytest.fixture(scope="module")
def outcomes(spark, tmp_path_factory):
    """Return futures of each result's columns and rows. Jobs run concurrently because each leaves most cores idle."""
    data_dir = write_corpus(
        tmp_path_factory.mktemp("corpus"),
        make_edge_case_rows(),
        [(1, make_text(70, 2)), (None, None)],
    )
    docs_df = read_corpus(spark, data_dir).withColumns(
        dict.fromkeys(EXTRA, F.lit("mine"))
    )
    transforms = {name: operator for name, (operator, _) in OPERATORS.items()}
    transforms |= {
        name: lambda df, stage=stage: stage(spark, df, data_dir)
        for name, stage in STAGES
    }

    def run_transform(transform, df):
        result_df = transform(df)
        return result_df.columns, result_df.collect()

    inputs = {"odd": docs_df, "empty": docs_df.filter("source = 'none'")}
    with ThreadPoolExecutor(max_workers=6) as pool:
        return {
            (name, kind): pool.submit(run_transform, transforms[name], inputs[kind])
            for name in transforms
            for kind in inputs
        }


@pytest.mark.parametrize("name", OPERATORS)
def test_operator_preserves_rows_and_overwrites_only_its_output_columns(outcomes, name):
    columns, rows = outcomes[name, "odd"].result()
    assert sorted(columns) == sorted(
        ["doc_id", "text", "lang", "source", "n_chars", *EXTRA]
    )
    assert Counter((row.doc_id, row.n_chars) for row in rows) == Counter(
        (row[0], row[-1]) for row in make_edge_case_rows()
    )
    assert {column for row in rows for column in EXTRA if row[column] != "mine"} == set(
        OPERATORS[name][1].split()
    )


@pytest.mark.parametrize("name", [*OPERATORS, *dict(STAGES)])
def test_empty_input_returns_same_columns_and_no_rows(outcomes, name):
    assert outcomes[name, "empty"].result() == (outcomes[name, "odd"].result()[0], [])


@pytest.mark.parametrize(
    ("name", "dropped"),
    [
        ("language_id", [0, 1, 2, 9, 10, None]),
        ("near_dedup", [1, 2, 6, 20, 21, 21]),
        ("decontamination", [20, 20]),
        ("secret_scan", []),
    ],
)
def test_stage_drops_expected_rows_and_preserves_extra_columns(outcomes, name, dropped):
    columns, rows = outcomes[name, "odd"].result()
    assert columns == ["doc_id", "text", "lang", "source", "n_chars", *EXTRA]
    assert Counter(row[0] for row in make_edge_case_rows()) - Counter(
        row.doc_id for row in rows
    ) == Counter(dropped)
    assert all(row[column] == "mine" for row in rows for column in EXTRA)
