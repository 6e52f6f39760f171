"""Tests for personal data (PII) detection. All addresses and numbers are synthetic."""

from adtally.llm.personal_data import find_personal_data
from adtally.llm.spans import redact
from tests.llm.corpus import make_documents, make_text, table


def collect_personal_spans(scanned_df):
    return {
        row.text: [
            (span.kind, row.text[span.start : span.end], span.learned)
            for span in row.personal_spans
        ]
        for row in scanned_df.collect()
    }


def test_pii_rules_handle_boundary_cases(spark):
    cases = {
        "é😀 a.b+c@mail.example.org.": [("email", "a.b+c@mail.example.org")],
        "a@b.c_d@e.f x@y": [("email", "a@b.c"), ("email", "_d@e.f")],
        "255.0.0.0001.7 and 256.1.1.1.1": [("ip", "255.0.0.0001")],
        "4111 1111-1111 1111, 4111 1111 1111 1112, 4111 1111 1111 1111 0000": [
            ("card", "4111 1111-1111 1111")
        ],
        "+1 (202) 555-01. or +1 202 5550": [("phone", "+1 (202) 555-01")],
        "": [],
        None: [],
    }
    spans_by_text = collect_personal_spans(
        find_personal_data(make_documents(spark, list(cases)))
    )
    assert spans_by_text == {
        text: [(*span, False) for span in spans] for text, spans in cases.items()
    }


def test_bootstraps_contexts_from_seeds_over_two_generations(spark):
    def make_local_phone(number):
        return f"555-{number:04d}"

    seed_texts = [
        f"Ring me on +1 202 {make_local_phone(n)} {make_text(2, n)}" for n in range(400)
    ]
    first_gen_texts = [
        f"Ring me on {make_local_phone(n)} {make_text(2, n)}" for n in range(1000, 1080)
    ]
    new_context_texts = [
        f"{make_text(2, n)} landline {make_local_phone(n)}" for n in range(1000, 1080)
    ]
    second_gen_text = f"Her landline {make_local_phone(2000)}"
    known_value_text = f"Seen again: {make_local_phone(1000)}"
    negative_texts = [
        f"Invoice number {make_local_phone(n)}" for n in range(3000, 3100)
    ] + ["Ring me on ab12cd34"]
    docs_df = make_documents(
        spark,
        [
            *seed_texts,
            *first_gen_texts,
            *new_context_texts,
            second_gen_text,
            known_value_text,
            *negative_texts,
            "Invoice number +1 202 555-0001",
        ],
    )

    spans_by_text = collect_personal_spans(find_personal_data(docs_df))
    assert all(
        spans_by_text[text] == [("phone", text.split()[3], True)]
        for text in first_gen_texts
    )
    assert spans_by_text[second_gen_text] == [("phone", make_local_phone(2000), True)]
    assert spans_by_text[known_value_text] == [("phone", make_local_phone(1000), True)]
    assert not any(spans_by_text[text] for text in negative_texts)
    assert (
        collect_personal_spans(find_personal_data(docs_df, generations=1))[
            second_gen_text
        ]
        == []
    )


def test_learns_new_pii_type_from_custom_seeds_but_not_from_one_repeated_seed(
    spark, either_join
):
    texts = (
        [f"Member id MX{n:06d}." for n in range(31)]
        + ["Badge MX000001"] * 200
        + ["Badge ZZ999999"]
    )
    seeds_df = table(
        spark,
        [("member", f"MX{n:06d}") for n in range(30)] + [(None, None)],
        "kind string, value string",
    )
    redacted_df = redact(
        find_personal_data(make_documents(spark, texts), seeds_df),
        "personal_spans",
        "[ID]",
    )
    assert {row.text for row in redacted_df.collect()} == {
        "Member id [ID].",
        "Badge [ID]",
        "Badge ZZ999999",
    }
