"""Tests for one-permutation MinHash fingerprints."""

import numpy as np
import pyarrow as pa
import pytest

from adtally.llm.fingerprints import Fingerprinter
from adtally.llm.words import GOLDEN, Words, mix64
from tests.llm.corpus import by_id, make_documents, make_text, table, make_words
from tests.support import get_physical_plan


def jaccard(left, right):
    left_shingles, right_shingles = (
        {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))}
        for words in (left, right)
    )
    return len(left_shingles & right_shingles) / len(left_shingles | right_shingles)


def estimate_similarities(spark, fingerprinter, pairs):
    pairs_df = table(
        spark,
        [(n, *map(" ".join, pair)) for n, pair in enumerate(pairs)],
        "n int, text string, other string",
    )
    fingerprints_df = fingerprinter.add_to(
        fingerprinter.add_to(pairs_df), "other", "other_print"
    )
    rows = fingerprints_df.select(
        "n", fingerprinter.similarity("fingerprint", "other_print")
    ).collect()
    return np.array([similarity for _, similarity in sorted(rows)])


@pytest.mark.parametrize("bits", [1, 4, 8])
def test_similarity_estimates_are_unbiased_for_sparse_and_full_bins(spark, bits):
    sizes = [size for size in (12, 60, 900) for _ in range(60)]
    originals = [make_words(size, seed) for seed, size in enumerate(sizes)]
    pairs = [
        (words, words[: len(words) * 3 // 4] + make_words(len(words) // 4, words[0]))
        for words in originals
    ]
    errors = estimate_similarities(spark, Fingerprinter(bits=bits), pairs) - [
        jaccard(*pair) for pair in pairs
    ]
    assert np.abs(errors.reshape(3, -1).mean(axis=1)).max() < 0.02
    assert errors.std() < 0.07


def test_unrelated_single_shingle_texts_have_low_similarity(spark):
    assert (
        estimate_similarities(
            spark, Fingerprinter(), [([f"a{n}"], [f"b{n}"]) for n in range(200)]
        ).max()
        < 0.1
    )


def test_fingerprint_matches_reference_implementation(spark):
    def hash64(value):
        return int(mix64(np.array([value % 2**64], np.uint64))[0])

    text = make_text(12, 0)
    min_hash_by_bin = {}
    packed = 0
    for shingle_hash in sorted(
        map(hash64, Words(pa.array([text])).shingles(5)[1].tolist())
    ):
        min_hash_by_bin.setdefault(shingle_hash >> 59, shingle_hash)
    for bin_index in range(32):
        source_bin, attempt = bin_index, 0
        while source_bin not in min_hash_by_bin:
            attempt += 1
            source_bin = hash64((attempt * 32 + bin_index) * int(GOLDEN)) % 32
        packed |= (
            hash64(min_hash_by_bin[source_bin] + bin_index * int(GOLDEN)) % 4
            << 2 * bin_index
        )
    fingerprint = (
        Fingerprinter(bins=32, bits=2)
        .add_to(make_documents(spark, [text]))
        .first()
        .fingerprint
    )
    assert [word % 2**64 for word in fingerprint] == [packed]


def test_fingerprint_covers_full_text_and_ignores_whitespace(spark):
    long_text = make_text(20_000, 0)
    fingerprints_df = Fingerprinter().add_to(
        make_documents(
            spark,
            [
                None,
                "",
                " \n",
                "a b",
                " a\tb ",
                long_text,
                long_text + make_text(5000, 1),
            ],
        )
    )
    fingerprints = [
        row.fingerprint for _, row in sorted(by_id(fingerprints_df).items())
    ]
    assert (
        fingerprints[0]
        == fingerprints[1]
        == fingerprints[2]
        != fingerprints[3]
        == fingerprints[4]
    )
    assert fingerprints[5] != fingerprints[6]
    assert "Exchange" not in get_physical_plan(fingerprints_df)


def test_total_bits_must_be_multiple_of_64():
    with pytest.raises(ValueError, match="64-bit"):
        Fingerprinter(bins=10, bits=4)
