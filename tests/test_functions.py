"""Tests for column expressions against Python's exact arithmetic and datetime handling."""

import math
from datetime import date, datetime, timedelta
from decimal import Decimal
from fractions import Fraction

import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from adtally import Lookback
from adtally.functions.events import clicked_campaign_id, page_url
from adtally.functions.numbers import (
    EXACT_DECIMAL_TYPE,
    finite_or_null,
    finite_or_zero,
    floor_divide,
    rounded_ratio,
    rounded_sum,
)
from adtally.functions.text import (
    format_iso_timestamp,
    parse_strictly,
    format_plain_decimal,
)
from adtally.functions.times import micros_between, slot_start, week_start
from adtally.schemas import DATE, DOUBLE, INT, TIMESTAMP

few_examples = settings(max_examples=8, deadline=None, database=None, derandomize=True)


def evaluate_expression(spark, rows, schema, expression):
    rows = [row if isinstance(row, tuple) else (row,) for row in rows]
    return [
        row[0]
        for row in spark.createDataFrame(rows, schema).select(expression).collect()
    ]


def round_half_away_from_zero(value):
    return (
        Decimal(
            int(math.copysign(math.floor(abs(value) * 100 + Fraction(1, 2)), value))
        )
        / 100
    )


@few_examples
@given(
    pairs=st.lists(
        st.tuples(
            st.decimals(-(10**9), 10**9, places=3), st.integers(-(10**12), 10**12)
        ),
        min_size=30,
    ),
    scale=st.sampled_from([1, 100]),
)
@example(
    pairs=[
        (Decimal(n), d)
        for n, d in [(1, 8), (-1, 8), (1, -8), (0, 0), (5, 0), (10**9, 2 * 10**11 + 1)]
    ],
    scale=1,
)
def test_rounded_ratio_is_exact_without_double_rounding(spark, pairs, scale):
    expected = [
        round_half_away_from_zero(scale * Fraction(n) / d) if d else 0 for n, d in pairs
    ]
    assert (
        evaluate_expression(
            spark,
            pairs,
            f"n {EXACT_DECIMAL_TYPE}, d long",
            rounded_ratio(F.col("n"), F.col("d"), scale),
        )
        == expected
    )


def test_rounded_sum_uses_decimal_arithmetic_for_doubles(spark):
    df = spark.createDataFrame([(1e15,), (1.005,), (-1e15,)], "cost double")
    assert df.agg(rounded_sum("cost")).first().cost == Decimal("1.01")


def test_floor_divide_rounds_toward_negative_infinity(spark):
    assert evaluate_expression(
        spark, [7, -7, -6, 0], "n long", floor_divide(F.col("n"), F.lit(3))
    ) == [2, -3, -2, 0]


def test_non_finite_values_are_replaced_with_null_or_zero(spark):
    values = [None, math.nan, math.inf, -math.inf, -1.5]
    assert evaluate_expression(
        spark, values, "x double", finite_or_null(F.col("x"))
    ) == [None, None, None, None, -1.5]
    assert evaluate_expression(
        spark, values, "x double", finite_or_zero(F.col("x"))
    ) == [0, 0, 0, 0, -1.5]


@few_examples
@given(values=st.lists(st.floats(allow_nan=False, allow_infinity=False), min_size=30))
@example(values=[0.0, 0.0001, 1e7, 5e-324, -1.7976931348623157e308])
def test_doubles_round_trip_through_plain_decimal_format(spark, values):
    assert (
        evaluate_expression(
            spark,
            values,
            "x double",
            parse_strictly(format_plain_decimal(F.col("x")), DOUBLE),
        )
        == values
    )


@few_examples
@given(moments=st.lists(st.datetimes(datetime(1000, 1, 1)), min_size=30))
@example(moments=[datetime(2024, 3, 10, 2, 30), datetime(2024, 8, 1, 0, 0, 0, 500_000)])
def test_timestamps_round_trip_through_iso_format(spark, moments):
    iso_col = format_iso_timestamp(F.col("t"))
    actual = evaluate_expression(
        spark,
        moments,
        "t timestamp_ntz",
        F.struct(iso_col, parse_strictly(iso_col, TIMESTAMP)),
    )
    assert actual == [(timestamp.isoformat(), timestamp) for timestamp in moments]


@pytest.mark.parametrize(
    ("kind", "texts"),
    [
        (INT, ["", "+1", "1.0", "1e3", " 1", "1\n", "2147483648"]),
        (DOUBLE, [".5", "5.", "NaN", "Infinity", "1e3", "9" * 400]),
        (DATE, ["2023-02-29", "2024-8-01", "2024", "0000-01-01", "2024-08-01T00"]),
        (
            TIMESTAMP,
            [
                "2024-08-01",
                "2024-08-01T10:00:60",
                "2024-08-01T10:00:00Z",
                "2024-08-01T10:00:00.",
            ],
        ),
    ],
)
def test_strict_parsing_returns_null_for_invalid_input(spark, kind, texts):
    assert evaluate_expression(
        spark, texts, "text string", parse_strictly(F.col("text"), kind)
    ) == [None] * len(texts)


def test_wall_clock_arithmetic_ignores_daylight_saving(spark):
    rows = [
        (datetime(2024, 3, 10, 1, 30), datetime(2024, 3, 10, 2, 45, 0, 1)),
        (datetime(1969, 12, 31, 23, 59),) * 2,
    ]
    schema = "start timestamp_ntz, end timestamp_ntz"
    start = F.col("start")
    end = F.col("end")
    assert evaluate_expression(spark, rows, schema, micros_between(start, end)) == [
        4_500_000_001,
        0,
    ]
    hour_starts = evaluate_expression(
        spark, rows, schema, slot_start(end, timedelta(hours=1))
    )
    assert hour_starts == [datetime(2024, 3, 10, 2), datetime(1969, 12, 31, 23)]


def test_weeks_start_on_monday(spark):
    days = [date(2024, 8, 18), date(2024, 8, 19)]
    assert evaluate_expression(spark, days, "day date", week_start(F.col("day"))) == [
        date(2024, 8, 12),
        date(2024, 8, 19),
    ]


def test_page_url_strips_query_string_and_fragment(spark):
    urls = ["/a?b#c", "/a#b?c", "?b", "/A", None]
    assert evaluate_expression(spark, urls, "url string", page_url()) == [
        "/a",
        "/a",
        "",
        "/A",
        None,
    ]


def test_campaign_id_is_extracted_only_from_clicks_with_integer_parameter(spark):
    rows = [
        ("click", "/?campaign_id=007&campaign_id=8"),
        ("click", "/?campaign_id=7x&campaign_id=8#top"),
        ("click", "/?old_campaign_id=7"),
        ("click", "/?campaign_id=7\n"),
        ("page_view", "/?campaign_id=7"),
    ]
    assert evaluate_expression(
        spark, rows, "event_type string, url string", clicked_campaign_id()
    ) == [7, 8, None, None, None]


def test_previous_period_immediately_precedes_lookback_window():
    previous = Lookback(date(2024, 8, 31)).previous()
    assert (previous.start, previous.as_of) == (date(2024, 7, 1), date(2024, 7, 31))
    with pytest.raises(ValueError, match="negative"):
        Lookback(days=-1)
