"""Tests for source mixing by Poisson resampling."""

import math
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from adtally.llm.mixing import mix_sources, poisson_quantile, compute_repeat_rates
from tests.llm.corpus import table
from tests.support import assert_rows, get_physical_plan


def make_skewed_corpus(spark, num_partitions=4):
    source_expr = (
        "CASE WHEN id < 6000 THEN 'web' WHEN id < 7990 THEN 'books' END AS source"
    )
    return spark.range(0, 8000, 1, num_partitions).selectExpr(
        "id AS doc_id", "repeat('x', 1 + id % 9) AS text", source_expr
    )


def test_poisson_quantile_matches_reference_inverse_cdf(spark):
    def reference_quantile(mean, probability):
        count, cdf = 0, math.exp(-mean)
        while cdf < probability:
            count += 1
            cdf += math.exp(count * math.log(mean) - mean - math.lgamma(count + 1))
        return count

    cases = [
        (mean, p)
        for mean in (0.0, 1e-6, 0.3, 1.0, 7.5, 170.0, 900.0, 1e5)
        for p in (1e-9, 0.2, 0.6, 0.999999)
    ]
    quantiles_df = table(spark, cases, "mean double, p double").select(
        "*", poisson_quantile(F.col("mean"), F.col("p"))
    )
    assert_rows(quantiles_df, [(*case, reference_quantile(*case)) for case in cases])


def test_mix_matches_source_weights_with_poisson_counts_in_random_order(spark):
    mixed_df = mix_sources(
        make_skewed_corpus(spark), {"web": 2, "books": 5, None: 3}, epochs=2
    )
    rows = mixed_df.collect()
    chars_by_source = Counter()
    for row in rows:
        chars_by_source[row.source] += len(row.text)
    assert chars_by_source == pytest.approx(
        {"web": 16_000, "books": 40_000, None: 24_000}, rel=0.06
    )

    copy_counts = Counter(row.doc_id for row in rows)
    book_copy_counts = [copy_counts[doc_id] for doc_id in range(6000, 7990)]
    assert np.var(book_copy_counts) == pytest.approx(
        np.mean(book_copy_counts), rel=0.12
    )
    assert {(row.doc_id, row.copy) for row in rows} == {
        (doc_id, i + 1) for doc_id in copy_counts for i in range(copy_counts[doc_id])
    }
    assert (
        abs(
            np.corrcoef(
                [row.doc_id for row in rows[1:]], [row.doc_id for row in rows[:-1]]
            )[0, 1]
        )
        < 0.05
    )
    assert not any(
        keyword in get_physical_plan(mixed_df)
        for keyword in ("Python", "Arrow", "Pandas", "RDD")
    )


def test_mix_depends_on_seed_but_not_partitioning(spark):
    baseline, repartitioned, reseeded = (
        mix_sources(make_skewed_corpus(spark, n), seed=seed).collect()
        for n, seed in ((1, 0), (7, 0), (7, 1))
    )
    assert baseline == repartitioned != reseeded


def test_repeat_rates_handle_temperature_and_unlisted_missing_or_empty_sources(spark):
    docs_df = table(
        spark,
        [("x" * 16, "a"), ("x" * 4, None), (None, "b"), ("", "b")],
        "text string, source string",
    )
    assert_rows(
        compute_repeat_rates(docs_df),
        [("a", 4 / 6 * 20 / 16), (None, 2 / 6 * 20 / 4), ("b", 0.0)],
    )
    assert_rows(
        compute_repeat_rates(docs_df, {"a": 1, "b": 1, "absent": 1}),
        [("a", 1.25), (None, 0.0), ("b", 0.0)],
    )
    with pytest.raises(ValueError, match="not negative"):
        compute_repeat_rates(docs_df, {"a": -1})
