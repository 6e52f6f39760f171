"""Tests for detecting and removing benchmark contamination."""

from dataclasses import replace

import pyarrow as pa
import pytest

from adtally.llm.decontamination import (
    WindowIndex,
    remove_benchmark_passages,
    drop_contaminated,
    find_contamination,
)
from adtally.llm.words import LOWER_ALPHANUMERIC, Words
from tests.llm.corpus import ITEM, make_documents, make_text, table
from tests.support import assert_rows, get_physical_plan

# Synthetic benchmark data.
QUESTION = "How many apples does Ada have left if she starts with 12 and eats five?"
ITEMS = [
    (10, QUESTION),
    (9, QUESTION),
    (9, QUESTION),
    (2, "Café Noir"),
    (None, "eats five pears"),
    (3, None),
    (4, "?"),
]


@pytest.mark.parametrize("shard_bytes", [1 << 20, 60])
def test_counts_matched_words_with_single_or_multiple_shards(spark, shard_bytes):
    cases = [
        (QUESTION.upper().replace(" ", " -\n"), 15, 15, [9, 10], True),
        (" ".join(QUESTION.split()[:13]), 13, 13, [9, 10], True),
        (" ".join(QUESTION.split()[:12]), 12, 0, [], False),
        (f"{QUESTION} Pears!", 16, 16, [9, 10], True),
        (f"{make_text(38, 0)} café_noir", 40, 2, [2], True),
        (f"{make_text(39, 0)} café noir", 41, 2, [2], False),
        ("CAFÉ NOIR", 2, 0, [], False),
        ("", 0, 0, [], False),
        (None, 0, 0, [], False),
    ]
    docs = make_documents(spark, [case[0] for case in cases])
    result = find_contamination(
        docs, table(spark, ITEMS, ITEM), shard_bytes=shard_bytes
    )
    assert_rows(
        result.select("text", "n_words", "n_hit", "item_ids", "contaminated"), cases
    )


def test_removes_contaminated_documents_or_only_matched_passages(spark):
    rows = [
        (1, f"😀 é. {QUESTION} The end.", "mine"),
        (2, "Clean.", "mine"),
        (3, None, None),
    ]
    docs = table(spark, rows, "doc_id bigint, text string, contaminated string")
    benchmark = table(spark, ITEMS, ITEM)
    assert_rows(drop_contaminated(docs, benchmark), rows[1:])
    assert_rows(
        remove_benchmark_passages(docs, benchmark),
        [(1, "😀 é. ? The end.", "mine"), *rows[1:]],
    )
    assert_rows(drop_contaminated(docs, benchmark.limit(0)), rows)
    assert "Exchange" not in get_physical_plan(drop_contaminated(docs, benchmark))


def test_hash_collision_is_not_a_match():
    index = WindowIndex.of([(1, "red fox")], 13)
    words = Words(pa.array(["a red fox"]), LOWER_ALPHANUMERIC)
    assert list(index.hits(words)) == [(1, 2, {1})]
    assert (
        list(replace(index, data=index.data.replace(b"fox", b"hen")).hits(words)) == []
    )
