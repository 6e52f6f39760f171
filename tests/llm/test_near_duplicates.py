"""Tests for near-duplicate clustering against a brute-force, all-pairs reference."""

import math
import random
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from adtally.llm import near_duplicates
from adtally.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    with_duplicate_classes,
)
from adtally.llm.probminhash import (
    MAX_TEXTS,
    BitmapSummaries,
    ShingleBags,
    probability_jaccard,
    similarity_upper_bound,
)
from adtally.llm.words import GOLDEN, mix64
from tests.llm.corpus import make_documents, make_text, table, make_words
from tests.support import assert_rows


def bag(text, shingle_size=5):
    words = text.lower().split()
    counts = Counter(
        tuple(words[i : i + shingle_size])
        for i in range(max(1, len(words) - shingle_size + 1))
    )
    return Counter({shingle: 1 + math.log(count) for shingle, count in counts.items()})


def reference_probability_jaccard(x, y):
    left, right = np.array([(x[shingle], y[shingle]) for shingle in x | y]).T
    is_shared = (left > 0) & (right > 0)
    return (
        1
        / np.maximum(left / left[is_shared, None], right / right[is_shared, None]).sum(
            axis=1
        )
    ).sum()


def cluster_by_brute_force(texts):
    class_ids, bags = {doc_id: doc_id for doc_id in texts}, {
        doc_id: bag(text) for doc_id, text in texts.items()
    }
    for a, b in combinations(texts, 2):
        min_id, max_id = sorted((class_ids[a], class_ids[b]))
        if (
            min_id != max_id
            and reference_probability_jaccard(bags[a], bags[b]) >= 0.8 - 1e-9
        ):
            class_ids = {
                doc_id: min_id if class_id == max_id else class_id
                for doc_id, class_id in class_ids.items()
            }
    return class_ids


def make_near_duplicate_chains():
    """Generate chains of copies with up to two word edits each, plus texts that only share a long passage."""
    rng = random.Random(0)
    word_lists = [make_words(70, seed) for seed in range(3)]
    for _ in range(110):
        variant = list(rng.choice(word_lists))
        for _ in range(rng.choice([0, 1, 1, 2])):
            variant[rng.randrange(len(variant))] = make_text(1, rng.random())
        word_lists.append(variant)
    word_lists += [
        make_words(60, "passage") + make_words(rng.randrange(3, 30), seed)
        for seed in range(100, 140)
    ]
    return dict(
        zip(
            rng.sample(range(1000), len(word_lists)),
            map(" ".join, word_lists),
            strict=True,
        )
    )


WEIGHTS = st.dictionaries(st.integers(0, 8), st.floats(1, 9), min_size=1).map(Counter)
TEXTS = st.lists(st.sampled_from("abcdefghij"), max_size=200).map(" ".join)


@given(WEIGHTS, WEIGHTS)
@settings(deadline=None)
def test_probability_jaccard_matches_reference_and_respects_upper_bound(x, y):
    left, right = (
        np.array([weights[shingle] for shingle in x & y]) for weights in (x, y)
    )
    similarity = probability_jaccard(left, right, x.total(), y.total())
    assert similarity == pytest.approx(reference_probability_jaccard(x, y))
    assert (
        similarity
        <= similarity_upper_bound(left.sum() / x.total(), right.sum() / y.total())
        + 1e-12
    )


@given(TEXTS, TEXTS, TEXTS, st.integers(1, 3))
@settings(deadline=None)
def test_bitmap_bounds_never_underestimate_similarity(
    prefix, left, right, bitmap_length
):
    texts = [f"{prefix} {left}", f"{prefix} {right}"]
    bags = ShingleBags(pa.array(texts), 2)
    summaries = BitmapSummaries(
        bags.sizes, bags.totals, bags.bitmaps(np.full(2, bitmap_length)).reshape(2, -1)
    )
    self_bound, pair_bound = summaries.ceilings(0, slice(None))
    assert (
        self_bound == 1
        and pair_bound
        >= reference_probability_jaccard(*(bag(text, 2) for text in texts)) - 1e-12
    )


def test_signature_collision_rate_matches_probability_jaccard():
    texts = ["a " * 400 + "b c d", "a b c " + "d " * 400]
    left, right = ShingleBags(pa.array(texts), 1).signatures(8192)
    assert (left == right).mean() == pytest.approx(
        reference_probability_jaccard(*(bag(text, 1) for text in texts)), abs=0.02
    )


def test_early_stopping_does_not_change_signatures():
    bags = ShingleBags(pa.array([make_text(30, 0) + " a b" * 9]), 2)
    hashes = mix64(bags.shingles + np.arange(1, 500, dtype=np.uint64)[:, None] * GOLDEN)
    arrival_times = (
        np.cumsum(-np.log(((hashes >> 24) + 0.5) / 2**40), axis=0) / bags.weights
    )
    positions = (hashes & 0xFFFFFF) * 64 >> 24
    min_indices = [
        np.where(positions == position, arrival_times, np.inf).min(axis=0).argmin()
        for position in range(64)
    ]
    assert bags.signatures(64)[0].tolist() == bags.shingles[min_indices].tolist()


@pytest.mark.parametrize(
    ("either_join", "share_texts"),
    [("broadcast", 256), ("shuffle", 3)],
    indirect=["either_join"],
)
def test_clusters_match_brute_force_across_join_strategies_and_shard_sizes(
    spark, either_join, share_texts
):
    texts = make_near_duplicate_chains()
    expected = cluster_by_brute_force(texts)
    assert 10 < len(set(expected.values())) < 100
    clustered_df = with_duplicate_classes(
        make_documents(spark, texts), SimilarityConfig(share_texts=share_texts)
    )
    assert_rows(clustered_df.select("doc_id", "class_id"), expected.items())


def test_low_similarity_variants_are_only_sent_to_tiles_with_candidate_matches(
    spark, monkeypatch
):
    rng = random.Random(0)
    base_texts = [make_text(100, 0)]
    for _ in range(100):
        variant = make_words(100, 0)
        for position in rng.sample(range(5, 95, 5), 3):
            variant[position] = make_text(1, rng.random())
        base_texts.append(" ".join(variant))
    texts = dict(
        enumerate(
            base_texts + [f"{text} {make_text(9, text)}" for text in base_texts[1:9]]
        )
    )
    original_verify = near_duplicates._verify
    row_counts = []

    def count_and_verify(tiles_df, config):
        row_counts.append(tiles_df.count())
        return original_verify(tiles_df, config)

    monkeypatch.setattr(near_duplicates, "_verify", count_and_verify)
    clustered_df = with_duplicate_classes(
        make_documents(spark, texts), SimilarityConfig(share_texts=3)
    )
    assert_rows(
        clustered_df.select("doc_id", "class_id"), cluster_by_brute_force(texts).items()
    )
    assert row_counts[1] < len(texts)


def test_unmatched_documents_are_paired_across_blocks_of_large_grid(spark):
    rows = [
        (0, doc_id, 1.0, f"{make_text(60, doc_id // 2)} {doc_id}")
        for doc_id in range(80)
    ]
    members_df = table(
        spark, rows, "leader bigint, doc_id bigint, load double, text string"
    )
    tiles_df = near_duplicates._assign_tiles(
        members_df,
        table(spark, [], "doc_id bigint, class_id bigint"),
        SimilarityConfig(),
    )
    assert_rows(
        near_duplicates._verify(tiles_df, SimilarityConfig()).distinct(),
        [(doc_id, doc_id - 1) for doc_id in range(1, 80, 2)],
    )


def test_threshold_is_inclusive_and_blank_texts_are_duplicates(spark):
    first = make_words(104, 0)
    second = make_words(104, 1)
    texts = [
        *map(" ".join, (first, first[:84], second, second[:83])),
        None,
        "",
        " ",
        "Two words",
        "two\nWORDS",
        "two",
    ]
    clustered_df = with_duplicate_classes(make_documents(spark, texts))
    assert_rows(
        clustered_df.select("doc_id", "class_id"),
        enumerate([0, 0, 2, 3, 4, 4, 4, 7, 7, 9]),
    )


def test_deduplication_keeps_one_row_per_cluster_and_all_null_id_rows(spark):
    text = make_text(200, 0)
    expected = [
        (1, text, "a"),
        (3, "lone", "b"),
        (4, "tie b", "c"),
        (None, text, "d"),
        (None, text, "d"),
    ]
    duplicates = [
        (1, text, "a"),
        (2, f"{text} more", "e"),
        (2, f"{text} more", "e"),
        (4, "tie a", "f"),
    ]
    assert_rows(
        drop_near_duplicates(
            table(
                spark, expected + duplicates, "doc_id bigint, text string, row string"
            )
        ),
        expected,
    )


def test_row_duplicated_beyond_task_limit_is_compared_once(spark):
    text = make_text(60, 0)
    docs_df = make_documents(spark, {1: text, 2: f"{text} more"})
    duplicates_df = (
        docs_df.filter("doc_id = 1")
        .selectExpr("*", f"explode(sequence(0, {MAX_TEXTS})) AS copy")
        .drop("copy")
    )
    counts_df = (
        with_duplicate_classes(docs_df.union(duplicates_df))
        .groupBy("doc_id", "class_id")
        .count()
    )
    assert sorted(counts_df.collect()) == [(1, 1, MAX_TEXTS + 2), (2, 1, 1)]
