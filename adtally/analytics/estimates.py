"""Audience sizes, metric quantiles and frequent URLs, computed with bounded-memory sketches."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adtally.functions.events import (
    CLICK,
    clicked_campaign_id,
    event_date,
    has_user_and_timestamp,
    is_event_type,
)
from adtally.functions.metrics import click_through_rate, cost_per_click
from adtally.operators.cleaning import clean_records
from adtally.scratch import materialize

# A HyperLogLog sketch with 2**14 registers has a standard error of about 0.8%.
HLL_LG_CONFIG_K = 14

QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
# A KLL sketch is exact up to this many values. Above that, the rank standard error is about 0.014%.
QUANTILE_SKETCH_SIZE = 8192

# Hash buckets per potentially frequent URL. With this many, few rare URLs collide with a frequent one.
COUNTERS_PER_FREQUENT_URL = 32


def estimate_rolling_active_users(events: DataFrame, lookback_days: int) -> DataFrame:
    """Estimate distinct users for each date with events, and for that date plus the preceding ``lookback_days``."""
    daily = events.filter(has_user_and_timestamp()).groupBy(event_date().alias("date"))
    daily = daily.agg(F.count("*").alias("event_count"), _user_sketch())
    is_event_date = F.col("days_later") == 0
    return (
        daily.withColumn(
            "days_later", F.explode(F.sequence(F.lit(0), F.lit(lookback_days)))
        )
        .groupBy(F.date_add("date", "days_later").alias("date"))
        .agg(
            F.sum(F.when(is_event_date, F.col("event_count"))).alias("event_count"),
            F.sum(F.when(is_event_date, F.hll_sketch_estimate("users"))).alias(
                "daily_users"
            ),
            _estimate_distinct_users().alias("lookback_users"),
        )
        .filter(F.isnotnull("event_count"))
    )


def estimate_campaign_reach(events: DataFrame, budgets: DataFrame) -> DataFrame:
    """Count ad clicks and estimate the distinct users who clicked, per campaign, per account and overall."""
    clicks = events.filter(F.isnotnull("user_id") & is_event_type(CLICK)).groupBy(
        clicked_campaign_id().alias("campaign_id")
    )
    per_campaign = clicks.agg(F.count("*").alias("ad_clicks"), _user_sketch())
    scope = (
        F.when(F.grouping("customer_id") == 1, "all")
        .when(F.grouping("campaign_id") == 1, "account")
        .otherwise("campaign")
    )
    return (
        per_campaign.join(budgets, "campaign_id")
        .rollup("customer_id", "campaign_id")
        .agg(
            scope.alias("scope"),
            F.sum("ad_clicks").alias("ad_clicks"),
            _estimate_distinct_users().alias("reach"),
        )
        .select("scope", "customer_id", "campaign_id", "ad_clicks", "reach")
    )


def estimate_metric_quantiles(campaigns: DataFrame) -> DataFrame:
    """Estimate the median and upper quantiles of record-level CPC and CTR per country and campaign type."""
    group_keys = ("country", "campaign_type")
    metrics = {
        "cpc": F.when(F.col("clicks") > 0, cost_per_click()),
        "ctr": F.when(F.col("impressions") > 0, click_through_rate()),
    }
    sketches = (
        clean_records(campaigns)
        .groupBy(*group_keys)
        .agg(
            *(
                F.kll_sketch_agg_double(value, QUANTILE_SKETCH_SIZE).alias(name)
                for name, value in metrics.items()
            )
        )
        .unpivot(list(group_keys), list(metrics), "metric", "sketch")
        .withColumn("value_count", F.kll_sketch_get_n_double("sketch"))
    )
    estimates = {
        name: F.kll_sketch_get_quantile_double("sketch", F.lit(rank))
        for name, rank in QUANTILES.items()
    }
    return (
        sketches.filter(F.col("value_count") > 0).withColumns(estimates).drop("sketch")
    )


def find_frequent_urls(events: DataFrame, min_share: float = 0.001) -> DataFrame:
    """Return the URLs that account for at least ``min_share`` of the events with a URL (heavy hitters).

    Counting every URL would shuffle the whole long tail, so the first pass counts into a fixed number of hash
    buckets. A frequent URL always falls in a frequent bucket, so the second pass counts only the URLs in those
    buckets, of which there are at most ``1 / min_share``. There are no false negatives and the counts are exact.
    """
    bucket = F.pmod(
        F.xxhash64("url"), F.lit(round(COUNTERS_PER_FREQUENT_URL / min_share))
    ).alias("counter")
    urls = events.filter(F.isnotnull("url")).select("url", bucket)
    bucket_counts = materialize(urls.groupBy("counter").count())
    total = bucket_counts.agg(F.sum("count")).first()[0] or 0
    is_frequent = F.try_divide("count", F.lit(total)) >= min_share
    candidates = urls.join(
        F.broadcast(bucket_counts.filter(is_frequent)), "counter", "semi"
    )
    frequent_urls = candidates.groupBy("url").count().filter(is_frequent)
    return frequent_urls.toDF("url", "estimated_count").withColumn(
        "total_events", F.lit(total).cast("long")
    )


def _user_sketch() -> Column:
    return F.hll_sketch_agg("user_id", HLL_LG_CONFIG_K).alias("users")


def _estimate_distinct_users() -> Column:
    return F.hll_sketch_estimate(F.hll_union_agg("users"))
