"""Approximate queries based on data sketches."""

from pyspark.sql import DataFrame, SparkSession

from adtally.analytics.estimates import (
    estimate_campaign_reach,
    find_frequent_urls,
    estimate_metric_quantiles,
    estimate_rolling_active_users,
)
from adtally.periods import Lookback
from adtally.plans.shared import DEFAULT_PERIOD
from adtally.sources.datasets import read_dataset


def approx_rolling_active_users(
    spark: SparkSession, data_dir: str, lookback: Lookback = DEFAULT_PERIOD
) -> DataFrame:
    """Estimate distinct site users for each day and for the rolling lookback window ending on that day."""
    return estimate_rolling_active_users(
        read_dataset(spark, data_dir, "stored_events"), lookback.days
    )


def approx_campaign_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct users who reached the site through ads: per campaign, per account and overall."""
    events, budgets = (
        read_dataset(spark, data_dir, name)
        for name in ("stored_events", "campaign_budgets")
    )
    return estimate_campaign_reach(events, budgets)


def approx_metric_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate median and tail quantiles of CPC and CTR per country and campaign type, for use as benchmarks."""
    return estimate_metric_quantiles(read_dataset(spark, data_dir, "campaigns"))


def approx_frequent_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find URLs that account for at least 0.1% of all traffic."""
    return find_frequent_urls(read_dataset(spark, data_dir, "stored_events"))


APPROX_FREQUENT_URLS_SQL = """
SELECT url, count(*) AS estimated_count, (sum(count(*)) OVER ())::BIGINT AS total_events
FROM stored_events WHERE url IS NOT NULL GROUP BY url QUALIFY 1000 * estimated_count >= total_events
"""
