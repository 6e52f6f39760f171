"""Aggregate campaign records into totals and derive performance ratios."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adtally.functions.metrics import (
    FRACTION,
    conversion_rate,
    cost_per_click,
    rounded_ratios,
)
from adtally.functions.numbers import exact_sum, round_to_two_places
from adtally.operators.cleaning import (
    nullify_non_finite,
    get_recent_records,
    filter_to_lookback,
)
from adtally.periods import Lookback
from adtally.schemas import (
    AMOUNTS,
    CAMPAIGN,
    CAMPAIGN_KEY,
    COUNTS,
    DIMENSIONS,
    MEASURES,
    SEGMENT_KEY,
)


def sum_columns(columns: Sequence[str] = MEASURES) -> list[Column]:
    """Return a sum expression for each column, aliased to the column's name."""
    return [F.sum(name).alias(name) for name in columns]


def compute_raw_totals(
    campaigns: DataFrame, lookback: Lookback, keys: Sequence[str]
) -> DataFrame:
    """Count and sum the records in the lookback window by ``keys``, without deduplicating.

    Sums ignore null and non-finite values and are null if no values remain.
    """
    records = nullify_non_finite(filter_to_lookback(campaigns, lookback))
    return records.groupBy(*keys).agg(F.count("*").alias("records"), *sum_columns())


def compute_raw_campaign_totals(campaigns: DataFrame, lookback: Lookback) -> DataFrame:
    """Compute raw totals by campaign id and name."""
    return compute_raw_totals(campaigns, lookback, CAMPAIGN_KEY).drop("records")


def compute_raw_segment_totals(campaigns: DataFrame, lookback: Lookback) -> DataFrame:
    """Compute raw totals by campaign and audience segment."""
    return compute_raw_totals(campaigns, lookback, SEGMENT_KEY).select(
        *CAMPAIGN_KEY, *MEASURES, *DIMENSIONS
    )


def compute_exact_totals(records: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Sum zero-filled records by ``keys``, with conversions and cost as exact decimals."""
    return records.groupBy(*keys).agg(
        *sum_columns(COUNTS), *(exact_sum(name).alias(name) for name in AMOUNTS)
    )


def rounded_metric_columns() -> dict[str, Column]:
    """Return expressions for conversions, cost and the three ratios of exact totals, as decimals rounded to two places."""
    return {
        **{name: round_to_two_places(F.col(name)) for name in AMOUNTS},
        **rounded_ratios(),
    }


def analyze_segments(campaigns: DataFrame, lookback: Lookback) -> DataFrame:
    """Build the analysis table: cleaned totals, CTR, conversion rate and CPC per segment over the lookback window."""
    totals = compute_exact_totals(
        get_recent_records(campaigns.select(*CAMPAIGN.names), lookback), SEGMENT_KEY
    )
    return totals.withColumns(
        {
            name: metric.cast("double")
            for name, metric in rounded_metric_columns().items()
        }
    )


def with_record_ratios(records: DataFrame, inactive_as_null: bool = False) -> DataFrame:
    """Add unrounded CPC and conversion rate (as a fraction) to zero-filled records. Both are 0 if there are no clicks.

    With ``inactive_as_null``, 0/0 is null instead, so records without activity are excluded from means.
    """

    def nullify_if_inactive(ratio: Column, numerator: str) -> Column:
        return (
            F.when((F.col("clicks") != 0) | (F.col(numerator) != 0), ratio)
            if inactive_as_null
            else ratio
        )

    return records.withColumns(
        {
            "cpc": nullify_if_inactive(cost_per_click(), "cost"),
            "conversion_rate": nullify_if_inactive(
                conversion_rate(FRACTION), "conversions"
            ),
        }
    )
