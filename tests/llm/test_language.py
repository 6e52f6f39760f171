"""Tests for language identification: held-out accuracy and each signal in isolation."""

import pytest

from adtally.llm.language import identify_language, train_trigram_model
from adtally.llm.markup import parse_html
from adtally.llm.queries import read_corpus
from tests.llm.corpus import by_id, table
from tests.support import assert_rows

# The two synthetic languages are symmetric, so their shared word is equally likely in both.
FRENCH = "aba cab bac " * 5
GERMAN = "xyx zxy yxz " * 5
EITHER = "mnm"
PAGE = "doc_id bigint, text string, host string, declared string"


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        ("fr", FRENCH + EITHER),
        ("de", GERMAN + EITHER),
        (None, FRENCH),
        ("de", None),
    ]
    return train_trigram_model(table(spark, rows * 20, "lang string, text string"))


def predict_languages(spark, model, pages, background_pages):
    rows = [(doc_id, *page) for doc_id, page in enumerate([*pages, *background_pages])]
    predictions = by_id(
        identify_language(
            table(spark, rows, PAGE), model, "host", "declared", min_confidence=0.65
        )
    )
    return [predictions[doc_id] for doc_id in range(len(pages))]


def test_accuracy_on_held_out_documents(spark, medium_data):
    docs_df = read_corpus(spark, medium_data)
    predictions_df = identify_language(
        docs_df.filter("doc_id % 2 = 1"),
        train_trigram_model(docs_df.filter("doc_id % 2 = 0")),
        "source",
    )
    assert predictions_df.selectExpr("avg(int(language = lang))").first()[0] > 0.99


def test_each_signal_resolves_ambiguous_text(spark, model, either_join):
    background_pages = [
        (FRENCH, "news.paris.com", "fr"),
        (GERMAN, "news.berlin.com", "de"),
    ] * 30
    cases = [
        ((EITHER, None, None), "und"),
        ((EITHER, "other.org", "DE-at"), "de"),
        ((EITHER, "news.paris.com", None), "fr"),
        ((EITHER, "unseen.berlin.com", None), "de"),
        ((EITHER, "unseen.fr", None), "fr"),
        ((GERMAN, "news.paris.com", "fr"), "de"),
        (("совсем другой язык", "news.paris.com", "fr"), "und"),
    ]
    predictions = predict_languages(
        spark, model, [page for page, _ in cases], background_pages
    )
    assert [row.language for row in predictions] == [language for _, language in cases]


def test_unreliable_language_declarations_are_downweighted(spark, model):
    def predict_confidence(german_declared_lang):
        background_pages = [
            (FRENCH, None, "fr"),
            (GERMAN, None, german_declared_lang),
        ] * 50
        return predict_languages(
            spark, model, [(EITHER, None, "fr")], background_pages
        )[0].language_confidence

    assert predict_confidence("de") > 0.95 and predict_confidence("fr") < 0.75


def test_texts_without_letters_are_undetermined(spark, model):
    predictions = predict_languages(
        spark, model, [(text, "a.fr", "fr") for text in (None, "", "12 + 3")], []
    )
    assert [(row.language, row.language_confidence) for row in predictions] == [
        ("und", 0.0)
    ] * 3


def test_parse_html_extracts_text_declared_language_and_host(spark):
    body = '<script>t="</p>"</script><nav><a>Home</a></nav><!-- x --><p>Caf&eacute; <b>noir</p><footer>c</footer>'
    pages = [
        (
            1,
            "HTTPS://user@Blog.Example.FR:8080/a?b=c@d",
            f"<HTML class=x LANG='fr-CA'>{body}",
        ),
        (
            2,
            "example.org./path",
            '<meta http-equiv="Content-Language" content="de">1 < 2',
        ),
        (3, "", '<html lang="default">' + "<script" * 50_000 + ">"),
        (4, None, None),
    ]
    parsed_rows = parse_html(
        table(spark, pages, "page_id int, url string, html string")
    ).collect()
    assert_rows(
        [
            (
                row.page_id,
                row.text.replace("<script", "").split(),
                row.declared_lang,
                row.host,
            )
            for row in parsed_rows
        ],
        [
            (1, ["Café", "noir"], "fr", "blog.example.fr"),
            (2, ["1", "<", "2"], "de", "example.org"),
            (3, [], None, None),
            (4, [], None, None),
        ],
    )
