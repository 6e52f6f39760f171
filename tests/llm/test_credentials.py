"""Tests for secret detection and redaction. All credentials here are synthetic."""

import random
import re
from string import ascii_letters, ascii_uppercase, digits

import numpy as np
import pytest

from adtally.llm.automata import infer_automaton
from adtally.llm.credentials import find_secrets, redact_secrets, train_secret_model
from adtally.llm.queries import read_corpus
from tests.llm.corpus import by_id, make_documents, table


def make_tokens(prefix, alphabet, length, count, seed):
    rng = random.Random(seed)
    return [prefix + "".join(rng.choices(alphabet, k=length)) for _ in range(count)]


@pytest.fixture(scope="module")
def model(spark, small_data):
    labelled_rows = [
        ("house_key", token)
        for token in make_tokens("hk.v1.", ascii_uppercase + digits, 18, 400, "seen")
    ]
    invalid_rows = [
        (None, "x" * 20),
        ("house_key", None),
        ("house_key", "ü" * 20),
        ("house_key", "A" * 10_000),
    ]
    credentials = table(
        spark, labelled_rows + invalid_rows, "kind string, value string"
    )
    return train_secret_model(read_corpus(spark, small_data), credentials)


def spans(spark, model, texts):
    return [
        row.secret_spans
        for _, row in sorted(
            by_id(find_secrets(make_documents(spark, texts), model)).items()
        )
    ]


def test_automaton_keeps_prefix_states_and_merges_random_suffix_into_one_state():
    automaton = infer_automaton(
        token.encode() for token in make_tokens("key_", digits, 20, 300, 0)
    )
    assert len(automaton.next_states) == len("key_") + 1
    assert np.exp(automaton.log_probabilities).sum(axis=1) == pytest.approx(1)
    valid_score, *invalid_scores = automaton.log_likelihoods(
        [b"key_" + b"42" * 10, b"yek_" + b"42" * 10, b"key_" + b"4x" * 10]
    )
    assert valid_score > max(invalid_scores) + 15


def test_detects_unseen_tokens_in_learned_formats(spark, model):
    held_out = {
        "house_key": make_tokens("hk.v1.", ascii_uppercase + digits, 18, 50, "unseen"),
        "github_token": make_tokens("ghp_", ascii_letters + digits, 36, 50, "unseen"),
        "stripe_key": make_tokens("sk_live_", ascii_letters + digits, 24, 50, "unseen"),
    }
    expected = [(name, token) for name in held_out for token in held_out[name]]
    detected = spans(spark, model, [f"é😀 {token}. Next" for _, token in expected])
    assert [
        [(span.format, span.start, span.end) for span in row] for row in detected
    ] == [[(name, 3, 3 + len(token))] for name, token in expected]


def test_does_not_flag_long_non_secret_tokens(spark, model):
    texts = [
        "internationalization antidisestablishmentarianism Donaudampfschifffahrtsgesellschaft",
        "AbstractSingletonProxyFactoryBean get_user_account_settings_page /usr/local/share/applications",
        "https://www.example.org/2024/08/31/a-long-title 2024-08-31T12-00-00Z ====================",
        None,
        "",
    ]
    assert spans(spark, model, texts) == [[]] * len(texts)


def test_rules_enforce_minimum_lengths(spark, model):
    cases = {
        "é API_Key' : 'abcdefghijkl'": [("assign", 2, 26)],
        "password=abcdefghijk": [],
        "toKen=abcdefghijkl": [],
        "AKIA" + "Z" * 14: [("access", 0, 18)],
        "AKIA" + "Z" * 13: [],
        "token=" + "0f" * 8: [("assign", 0, 22), ("hex", 6, 22)],
        "0" * 15 + "F": [],
    }
    detected = spans(spark, model, list(cases))
    assert [
        [span[:3] for span in row if span.kind != "learned"] for row in detected
    ] == list(cases.values())


def test_skips_short_assignment_without_rescanning_its_value(spark, model):
    detected = spans(
        spark, model, ["token=secret: abcdefghijkl", "token=short secret: abcdefghijkl"]
    )
    assert [
        [span[:3] for span in row if span.kind == "assign"] for row in detected
    ] == [[], [("assign", 12, 32)]]


def test_rules_match_reference_regexes_on_random_texts(spark, model):
    reference_rules = [
        (
            "assign",
            r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
            2,
            12,
        ),
        ("access", "AKIA[A-Z0-9]+", 0, 18),
        ("hex", "[0-9a-f]+", 0, 16),
    ]

    def find_expected_spans(text):
        matches = [
            (kind, *match.span())
            for kind, pattern, group, min_length in reference_rules
            for match in re.finditer(pattern, text)
            if len(match[group]) >= min_length
        ]
        return sorted(matches, key=lambda span: span[1])

    fragments = [
        "token=",
        "Secret: ",
        "api_key",
        "passwd'",
        "=",
        " ",
        '"',
        "AKIA",
        "0123456",
        "abcdef",
        "XYZW",
        "é",
        "\n",
    ]
    rng = random.Random(0)
    texts = ["".join(rng.choices(fragments, k=40)) for _ in range(500)]
    detected = [
        [span[:3] for span in row if span.kind != "learned"]
        for row in spans(spark, model, texts)
    ]
    assert detected == [find_expected_spans(text) for text in texts]
    assert {span[0] for row in detected for span in row} == {"assign", "access", "hex"}


def test_redaction_replaces_value_and_preserves_key_name(spark, model):
    token = make_tokens("npm_", ascii_letters + digits, 36, 1, 0)[0]
    texts = [f'é secret = "{"ab12" * 8}" at host/path/{token}/x', "Nothing here.", None]
    redacted = by_id(redact_secrets(make_documents(spark, texts), model))
    assert [redacted[n].text for n in range(3)] == [
        'é secret = "[SECRET]" at host/path/[SECRET]/x',
        *texts[1:],
    ]
