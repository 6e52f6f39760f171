"""Last-click attribution of purchases to ad campaigns."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adtally.functions.events import (
    CLICK,
    EVENT_ORDER,
    PURCHASE,
    clicked_campaign_id,
    has_user_and_timestamp,
    is_event_type,
)
from adtally.operators.cleaning import clean_records
from adtally.operators.joins import join_dimension
from adtally.operators.sequences import Sequences, max_before
from adtally.periods import Lookback
from adtally.scratch import materialize

ATTRIBUTION_WINDOW = timedelta(days=30)


def filter_ad_clicks_and_purchases(events: DataFrame) -> DataFrame:
    """Return purchases and ad clicks that have a user and a timestamp. Clicks include their ``campaign_id``."""
    filtered = events.filter(has_user_and_timestamp() & is_event_type(CLICK, PURCHASE))
    filtered = filtered.select(
        "user_id",
        *EVENT_ORDER,
        "event_type",
        clicked_campaign_id().alias("campaign_id")
    )
    return filtered.filter(is_event_type(PURCHASE) | F.isnotnull("campaign_id"))


def with_last_click(
    events: DataFrame, max_lag: timedelta, *click_columns: str
) -> DataFrame:
    """Return each purchase with the user's latest ``click`` at most ``max_lag`` before it, or null if there is none.

    ``events`` must be deduplicated clicks and purchases with a user and a timestamp. ``click`` is a struct of the
    click's timestamp, event_id and ``click_columns``. A click at the purchase timestamp counts, and ties go to the
    highest event id. The latest click is forward-filled in event-time order, which avoids a range join.
    """
    events = events.select(
        "user_id",
        *EVENT_ORDER,
        *click_columns,
        is_event_type(PURCHASE).alias("is_purchase")
    )
    click = F.when(~F.col("is_purchase"), F.struct(*EVENT_ORDER, *click_columns))
    sequences = Sequences.of(
        events, "user_id", ["timestamp", "is_purchase", "event_id"]
    )
    purchases = (
        sequences.with_running(click=max_before(click)).rows().filter("is_purchase")
    )
    is_in_window = F.col("timestamp") <= F.col("click.timestamp") + F.lit(max_lag)
    return purchases.select(
        "user_id", *EVENT_ORDER, F.when(is_in_window, F.col("click")).alias("click")
    )


def attribute_last_click(
    events: DataFrame, campaigns: DataFrame, max_lag: timedelta = ATTRIBUTION_WINDOW
) -> DataFrame:
    """Return last-click purchases and spend per campaign. Unattributed purchases have a null ``campaign_id``."""
    attributed = (
        _attribute_purchases(events, max_lag)
        .groupBy("campaign_id")
        .agg(F.count("*").alias("purchases"))
    )
    attributed = materialize(attributed)
    campaign_ids = attributed.select("campaign_id")
    records = clean_records(
        join_dimension(
            campaigns.withColumnRenamed("id", "campaign_id"),
            campaign_ids,
            ["campaign_id"],
            "semi",
        )
    )
    spend = records.groupBy("campaign_id").agg(F.sum("cost").alias("cost"))
    cost_per_purchase = F.col("cost") / F.col("purchases")
    return attributed.join(spend, "campaign_id", "left").withColumn(
        "cost_per_purchase", cost_per_purchase
    )


def compute_purchase_lags(
    events: DataFrame, budgets: DataFrame, max_lag: timedelta = ATTRIBUTION_WINDOW
) -> DataFrame:
    """Count purchases per channel by whole days since the last ad click, with their cumulative share.

    The share shows how many of a channel's attributed purchases a shorter attribution window would retain.
    """
    lag_days = F.date_part(
        F.lit("DAY"), F.col("purchased_at") - F.col("clicked_at")
    ).alias("lag_days")
    per_campaign = (
        _attribute_purchases(events, max_lag).groupBy("campaign_id", lag_days).count()
    )
    lags = per_campaign.join(budgets, "campaign_id").groupBy("channel_type", "lag_days")
    channel_window = Window.partitionBy("channel_type")
    share = F.sum("purchases").over(channel_window.orderBy("lag_days")) / F.sum(
        "purchases"
    ).over(channel_window)
    return lags.agg(F.sum("count").alias("purchases")).withColumn(
        "cumulative_share", share
    )


def reconcile_clicks(
    campaigns: DataFrame, events: DataFrame, lookback: Lookback
) -> DataFrame:
    """Compare each campaign's billed clicks with the ad clicks tracked on the site, through the as-of date.

    A campaign with a low ``arrival_rate`` has broken tracking or pays for clicks that never reach the site.
    """
    billed = (
        clean_records(campaigns.filter(lookback.contains(F.col("date"))))
        .groupBy(F.col("id").alias("campaign_id"))
        .agg(F.sum("cost").alias("cost"), F.sum("clicks").alias("billed_clicks"))
    )
    site_clicks = (
        events.filter(
            is_event_type(CLICK) & lookback.contains_moment(F.col("timestamp"))
        )
        .groupBy(clicked_campaign_id().alias("campaign_id"))
        .agg(F.count("*").alias("site_clicks"))
        .filter(F.isnotnull("campaign_id"))
    )
    joined = billed.join(site_clicks, "campaign_id", "full").fillna(0)
    return joined.withColumn(
        "arrival_rate", F.try_divide("site_clicks", "billed_clicks")
    )


def _attribute_purchases(events: DataFrame, max_lag: timedelta) -> DataFrame:
    return with_last_click(
        materialize(filter_ad_clicks_and_purchases(events)), max_lag, "campaign_id"
    ).select(
        "click.campaign_id",
        F.col("click.timestamp").alias("clicked_at"),
        F.col("timestamp").alias("purchased_at"),
    )
