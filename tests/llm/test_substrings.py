"""Tests for substring deduplication against a brute-force sliding-window reference."""

import random

import pytest

from adtally.llm.substrings import (
    ReferenceIndex,
    _find_shared_anchors,
    remove_repeated_passages,
)
from tests.llm.corpus import by_id, make_documents, make_text, table
from tests.support import assert_rows, get_physical_plan


def reference_deduplicate_substrings(texts, width):
    seen_windows, deduplicated = set(), {}
    for doc_id in sorted(texts):
        words = texts[doc_id].split()
        windows = [tuple(words[i : i + width]) for i in range(len(words) - width + 1)]
        removed_positions = {
            i + offset
            for i, window in enumerate(windows)
            if window in seen_windows
            for offset in range(width)
        }
        deduplicated[doc_id] = [
            word for i, word in enumerate(words) if i not in removed_positions
        ]
        seen_windows.update(windows)
    return deduplicated


def make_overlapping_documents(width, vocabulary):
    """Generate documents that reuse passages from earlier ones, with IDs assigned in random order."""
    rng, word_lists = random.Random(width), [[]]
    for _ in range(150):
        words = []
        for _ in range(rng.randrange(6)):
            source_words = rng.choice(word_lists)
            start = rng.randrange(len(source_words) + 1)
            words += source_words[
                start : start + rng.randrange(3 * width)
            ] + rng.choices(vocabulary, k=rng.randrange(width + 2))
        word_lists.append(words)
    texts = [
        "".join(word + rng.choice([" ", " ", "\n", " \t"]) for word in words)
        for words in word_lists
    ]
    return dict(zip(rng.sample(range(-500, 500), len(texts)), texts, strict=True))


@pytest.mark.parametrize(
    ("width", "vocabulary", "group"),
    [(50, "abcdé", 512), (50, "ab", 3), (7, "abc", 2), (1, "xyz", 9)],
)
def test_substring_deduplication_matches_reference(spark, width, vocabulary, group):
    texts = make_overlapping_documents(width, vocabulary)
    rows_by_id = by_id(
        remove_repeated_passages(make_documents(spark, texts), width, group)
    )
    assert sum(row.n_removed for row in rows_by_id.values()) > 100
    for doc_id, expected_words in reference_deduplicate_substrings(
        texts, width
    ).items():
        row, text = rows_by_id[doc_id], texts[doc_id]
        assert (row.text.split(), row.n_words, row.n_removed) == (
            expected_words,
            len(text.split()),
            row.n_words - len(expected_words),
        )
        for span in row.removed_spans:
            first_window = " ".join(text[span.start : span.end].split()[:width])
            assert span.source_id < doc_id and first_window in " ".join(
                texts[span.source_id].split()
            )


def test_long_templated_documents_are_split_across_groups(spark):
    rng = random.Random(0)
    lines = [make_text(20, seed) for seed in range(8)]
    texts = {
        doc_id: "\n".join(
            f"{line} {rng.randrange(30)}" for line in lines for _ in range(50)
        )
        for doc_id in range(6)
    }
    docs_df = make_documents(spark, texts).select("doc_id", "text")
    anchors_df = _find_shared_anchors(
        docs_df, min_words=50, group_documents=512, group_words=500
    ).selectExpr("inline(anchors)")
    assert max(row.shares for row in anchors_df.collect()) > 5
    rows_by_id = by_id(remove_repeated_passages(docs_df, group_words=500))
    assert sum(row.n_removed for row in rows_by_id.values()) > 100
    assert {
        doc_id: row.text.split() for doc_id, row in rows_by_id.items()
    } == reference_deduplicate_substrings(texts, 50)


def test_finds_match_spanning_greedy_factor_boundary():
    reference_index = ReferenceIndex(min_words=3)
    for doc_id, text in enumerate(["abcd", "cde"]):
        list(reference_index.factorize(doc_id, tuple(text)))
    assert list(reference_index.factorize(2, tuple("abcde"))) == [(0, 4, 0), (2, 3, 1)]


def test_handles_min_length_intra_document_repeats_duplicate_ids_and_nulls(spark):
    shared_passage = make_text(50, 0)
    self_repeated_passage = make_text(60, 1)
    short_passage = shared_passage.rpartition(" ")[0]
    rows = [
        (1, shared_passage),
        (1, shared_passage),
        (2, f"é {shared_passage}\nend"),
        (2, short_passage),
        (3, f"{self_repeated_passage} {self_repeated_passage}"),
        (None, self_repeated_passage),
    ]
    deduplicated_df = remove_repeated_passages(
        table(spark, [*rows, (4, None), (5, "")], "doc_id bigint, text string")
    )
    unchanged_rows = [(*row, 0) for row in rows if not row[1].endswith("end")]
    expected = [*unchanged_rows, (2, "é \nend", 50), (4, None, 0), (5, "", 0)]
    assert_rows(deduplicated_df.select("doc_id", "text", "n_removed"), expected)


@pytest.mark.parametrize("either_join", ["shuffle"], indirect=True)
def test_text_column_is_shuffled_once(spark, small_data, either_join):
    deduplicated_df = remove_repeated_passages(
        spark.read.parquet(f"{small_data}/documents.parquet").select("doc_id", "text")
    )
    deduplicated_df.collect()
    assert any(
        "ReusedExchange" in line and "text" in line
        for line in get_physical_plan(deduplicated_df).splitlines()
    )
