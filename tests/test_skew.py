"""Tests for the operators that mitigate data skew and the physical plans of the queries that use them."""

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from adtally.operators import joins
from adtally.operators.joins import (
    BROADCAST_LIMIT_SETTING,
    fits_broadcast,
    join_dimension,
)
from adtally.operators.messages import (
    get_valid_messages,
    decode_messages,
    rejected_messages,
)
from adtally.operators.sequences import Sequences, max_before, min_before, sum_before
from adtally.plans import attribution, dashboard, spend, traffic
from adtally.schemas import CAMPAIGN_RECORD
from adtally.sources.datasets import read_dataset
from tests.support import assert_rows, get_physical_plan


def make_skewed_df(spark, count):
    rng = random.Random(count)
    values = [None, *range(-9, 9)]
    rows = [
        (
            0 if rng.random() < 0.5 else rng.randrange(200),
            rng.randrange(5),
            str(n),
            rng.choice(values),
        )
        for n in range(count)
    ]
    return spark.createDataFrame(rows, "key int, moment int, tie string, value int")


@pytest.mark.parametrize("count", [0, 1, 40, 5000])
def test_sliced_windows_match_native_windows(spark, count):
    df = make_skewed_df(spark, count)
    value = F.col("value")
    sequences = (
        Sequences.of(df, "key", ["moment", "tie"])
        .with_next("tie", "value")
        .with_running(
            total=sum_before(value),
            most=max_before(F.col("next_value")),
            least=min_before(value),
        )
    )
    window = Window.partitionBy("key").orderBy("moment", "tie")
    preceding = window.rowsBetween(Window.unboundedPreceding, -1)
    expected_df = df.withColumns(
        {f"next_{name}": F.lead(name).over(window) for name in ("tie", "value")}
    ).select(
        "*",
        F.zeroifnull(F.sum(value).over(preceding)),
        F.max("next_value").over(preceding),
        F.min(value).over(preceding),
    )
    assert_rows(sequences.rows(), expected_df)


def test_hot_key_is_split_into_small_slices(spark):
    sliced_df = Sequences.of(
        make_skewed_df(spark, 20_000), "key", ["moment", "tie"]
    ).sliced
    assert (
        sliced_df.groupBy("key", "_slice").count().agg(F.max("count")).first()[0]
        < 20_000 / 8
    )


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
@pytest.mark.parametrize("nulls_match", [False, True])
def test_join_dimension_matches_native_join(
    spark, monkeypatch, either_join, how, nulls_match
):
    monkeypatch.setattr(joins, "HOT_KEYS", 3)
    fact_df = make_skewed_df(spark, 500).select(
        F.nullif("key", F.lit(0)).alias("key"), "tie"
    )
    labels = [(key, f"label {key}") for key in [None, *range(1, 100)]]
    dimension_df = spark.createDataFrame(labels, "key int, label string")
    join_condition = (
        fact_df.key.eqNullSafe(dimension_df.key)
        if nulls_match
        else fact_df.key == dimension_df.key
    )
    expected_df = fact_df.join(dimension_df, join_condition, how).drop(dimension_df.key)
    assert_rows(
        join_dimension(fact_df, dimension_df, ["key"], how, nulls_match), expected_df
    )


def test_broadcast_check_counts_bytes_of_variable_length_columns(spark):
    spark.conf.set(BROADCAST_LIMIT_SETTING, "10000")
    try:
        assert fits_broadcast(spark.range(10).select(F.lit("short").alias("text")))
        assert not fits_broadcast(
            spark.range(10).select(F.lit("long" * 1000).alias("text"))
        )
        assert not fits_broadcast(
            spark.range(10).selectExpr(
                "struct(array_repeat(binary('ab'), 100)) AS nested"
            )
        )
    finally:
        spark.conf.unset(BROADCAST_LIMIT_SETTING)


def test_lookback_filter_is_pushed_down_to_scan(spark, small_data):
    assert "GreaterThanOrEqual(date,2024-08-01)" in get_physical_plan(
        dashboard.avg_ctr_by_country(spark, small_data)
    )


def test_scan_prunes_unused_columns(spark, small_data):
    plan = get_physical_plan(spend.campaign_delivery_gaps(spark, small_data))
    assert "ReadSchema: struct<id:bigint,impressions:int,date:date>" in plan


def test_top_keywords_limit_is_applied_before_shuffle(spark, small_data):
    assert "row_number(), 10, Partial" in get_physical_plan(
        dashboard.top_keywords_by_country(spark, small_data)
    )


def test_verdict_filter_does_not_reparse_messages(spark, small_data):
    decoded_df = decode_messages(
        read_dataset(spark, small_data, "campaign_messages"), CAMPAIGN_RECORD
    )
    for df in (
        decoded_df,
        get_valid_messages(decoded_df, CAMPAIGN_RECORD),
        rejected_messages(decoded_df),
    ):
        parse_nodes = [
            node for node in get_physical_plan(df).splitlines() if "from_json" in node
        ]
        assert [
            ("_in_doubt" in node, node.count("from_json")) for node in parse_nodes
        ] == [(True, 2), (False, 1)]


@pytest.mark.parametrize(
    "query",
    [
        spend.campaign_spend_concentration,
        attribution.last_click_attribution,
        traffic.interactions_from_events,
    ],
)
def test_ordered_queries_avoid_cross_joins_and_python_udfs(spark, small_data, query):
    plan = get_physical_plan(query(spark, small_data))
    assert not any(
        operator in plan
        for operator in ("CartesianProduct", "NestedLoopJoin", "Python", "Pandas")
    )
