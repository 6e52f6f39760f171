"""Tests for frequent pattern mining over anomalous segments."""

import random
from collections import Counter
from itertools import product

import pytest

from adtally.analytics import explanations
from adtally.analytics.explanations import explain_anomalies
from adtally.schemas import ANALYSIS_ROW, DIMENSIONS
from adtally.scratch import materialize
from tests.support import assert_rows, make_dataframe, count_shuffled_rows


def make_segment(is_anomaly, **dimensions):
    ratios = {"ctr": 1.0, "cpc": 1.0, "conversion_rate": 200.0 if is_anomaly else 1.0}
    return {"id": 1, **dict.fromkeys(DIMENSIONS), **dimensions, **ratios}


def compute_expected_patterns(rows, min_anomalies=5, min_percent=1, min_lift=2):
    segment_counts = Counter()
    anomaly_counts = Counter()
    for row in rows:
        patterns = list(product(*({row[name], None} for name in DIMENSIONS)))
        segment_counts.update(patterns)
        if row["conversion_rate"] > 100:
            anomaly_counts.update(patterns)
    total_anomalies = anomaly_counts[(None,) * len(DIMENSIONS)]
    return [
        (
            *pattern,
            segment_counts[pattern],
            count,
            count / segment_counts[pattern] * len(rows) / total_anomalies,
        )
        for pattern, count in anomaly_counts.items()
        if count >= min_anomalies
        and 100 * count >= min_percent * total_anomalies
        and count * len(rows) >= min_lift * segment_counts[pattern] * total_anomalies
    ]


@pytest.mark.parametrize("thresholds", [(5, 1, 2), (1, 20, 1), (0, 0, 0)])
def test_patterns_match_brute_force_with_null_blank_and_duplicate_segments(
    spark, either_join, thresholds
):
    rng = random.Random(0)
    values = [None, "", "a", "a", "a", "A "]
    rows = [
        make_segment(n % 4 == 0, **{name: rng.choice(values) for name in DIMENSIONS})
        for n in range(60)
    ]
    rows += [*rows[:16], make_segment(True), make_segment(False)]
    expected = compute_expected_patterns(rows, *thresholds)
    assert expected
    assert_rows(
        explain_anomalies(make_dataframe(spark, rows, ANALYSIS_ROW), *thresholds),
        expected,
    )


@pytest.mark.parametrize(
    "rows",
    [[], [make_segment(False, country="a")] * 9],
    ids=["no segments", "no anomalies"],
)
def test_returns_no_patterns_without_anomalies(spark, rows):
    assert explain_anomalies(make_dataframe(spark, rows, ANALYSIS_ROW)).collect() == []


@pytest.mark.parametrize(
    "varied", [DIMENSIONS[:3], DIMENSIONS[-3:]], ids=["first", "last"]
)
def test_infrequent_values_do_not_inflate_shuffle_size(spark, monkeypatch, varied):
    shared_dimensions = dict.fromkeys(DIMENSIONS, "shared")
    rows = [
        make_segment(True, **shared_dimensions | dict.fromkeys(varied, str(n)))
        for n in range(500)
    ] + [make_segment(False)] * 500
    shuffled_row_counts = []

    def measure_shuffle_and_materialize(df):
        shuffled_row_counts.append(count_shuffled_rows(df))
        return materialize(df)

    monkeypatch.setattr(explanations, "materialize", measure_shuffle_and_materialize)
    patterns_df = measure_shuffle_and_materialize(
        explain_anomalies(make_dataframe(spark, rows, ANALYSIS_ROW))
    )
    assert_rows(patterns_df, compute_expected_patterns(rows))
    assert 0 < sum(shuffled_row_counts) < 10 * len(rows)
