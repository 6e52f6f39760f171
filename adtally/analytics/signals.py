"""Per-user event pattern detection over short time windows. Exact duplicate events are counted once."""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adtally.analytics.attribution import with_last_click
from adtally.functions.events import (
    CLICK,
    PAGE_VIEW,
    PURCHASE,
    has_user_and_timestamp,
    is_event_type,
    page_url,
)
from adtally.functions.times import slot_start, timestamp_ntz_literal
from adtally.schemas import EVENT
from adtally.scratch import materialize

CLICK_TO_PURCHASE_WINDOW = timedelta(minutes=30)
CART_ABANDONMENT_TIMEOUT = timedelta(minutes=60)
CART_PAGE = "/cart"

BURST_WINDOW = timedelta(minutes=5)
BURST_SLIDE = timedelta(minutes=1)
BURST_MIN_CLICKS = 20


def match_purchases_to_clicks(
    events: DataFrame, max_lag: timedelta = CLICK_TO_PURCHASE_WINDOW
) -> DataFrame:
    """Return each purchase with the user's latest click at most ``max_lag`` before it, if there is one."""
    clicks_and_purchases = events.filter(
        has_user_and_timestamp() & is_event_type(CLICK, PURCHASE)
    ).select(*EVENT.names)
    return with_last_click(
        materialize(clicks_and_purchases.distinct()), max_lag
    ).select(
        F.col("event_id").alias("purchase_id"),
        "user_id",
        F.col("timestamp").alias("purchased_at"),
        F.col("click.event_id").alias("click_id"),
        F.col("click.timestamp").alias("clicked_at"),
    )


def is_cart_view_or_purchase() -> Column:
    """Return whether the event is a cart view or a purchase."""
    return is_event_type(PURCHASE) | (
        is_event_type(PAGE_VIEW) & (page_url() == CART_PAGE)
    )


def get_last_cart_event_per_window(
    events: DataFrame, timeout: timedelta = CART_ABANDONMENT_TIMEOUT
) -> DataFrame:
    """Return the time (``cart_at``) of each user's last cart view or purchase per tumbling window (``slot``).

    Windows are ``timeout`` long, so only the last cart event in each can be an abandoned cart. ``is_open`` is true
    if it is a cart view with no further cart view or purchase by ``abandoned_at``. To check this, each cart event is
    also assigned to the previous window, whose ``cart_at`` is null if it has no cart events of its own. All other
    events are grouped into one row with a null user and slot, so the maximum ``cart_at`` is the latest event time
    seen. This is a single aggregation, so it works on both batch and streaming DataFrames.
    """
    is_cart_event = F.col("is_step")
    is_current_window = F.col("slots_back") == 0
    exploded = (
        events.filter(has_user_and_timestamp())
        .select(
            "user_id",
            "timestamp",
            is_cart_view_or_purchase().alias("is_step"),
            is_event_type(PAGE_VIEW).alias("is_view"),
        )
        .withColumn(
            "slots_back",
            F.explode(F.when(is_cart_event, F.lit([0, 1])).otherwise(F.lit([0]))),
        )
    )
    window_start = slot_start(F.col("timestamp"), timeout) - F.lit(timeout) * F.col(
        "slots_back"
    )
    group_keys = F.when(is_cart_event, F.col("user_id")).alias("user_id"), F.when(
        is_cart_event, window_start
    ).alias("slot")
    per_window = exploded.groupBy(*group_keys).agg(
        F.max(F.when(is_current_window, F.col("timestamp"))).alias("cart_at"),
        F.max(
            F.when(
                is_current_window & is_cart_event & F.col("is_view"), F.col("timestamp")
            )
        ).alias("last_view"),
        F.min(F.when(~is_current_window, F.col("timestamp"))).alias("next_step"),
    )
    deadline = F.col("cart_at") + F.lit(timeout)
    is_open = (F.col("last_view") == F.col("cart_at")) & (
        F.isnull("next_step") | (F.col("next_step") > deadline)
    )
    return per_window.select(
        "user_id",
        "slot",
        "cart_at",
        deadline.alias("abandoned_at"),
        F.coalesce(is_open, F.lit(False)).alias("is_open"),
    )


def abandoned_carts(
    events: DataFrame, now: datetime, timeout: timedelta = CART_ABANDONMENT_TIMEOUT
) -> DataFrame:
    """Find cart views whose ``timeout`` expired by ``now`` with no further cart view or purchase."""
    abandoned = get_last_cart_event_per_window(events, timeout).filter(
        F.col("is_open") & (F.col("abandoned_at") <= timestamp_ntz_literal(now))
    )
    return abandoned.select("user_id", "cart_at", "abandoned_at")


def click_bursts(
    events: DataFrame,
    min_clicks: int = BURST_MIN_CLICKS,
    window_duration: timedelta = BURST_WINDOW,
) -> DataFrame:
    """Find the minute-aligned sliding windows of ``window_duration`` in which a user has at least ``min_clicks`` clicks."""
    clicks = (
        events.filter(has_user_and_timestamp() & is_event_type(CLICK))
        .select(*EVENT.names)
        .distinct()
    )
    window = F.window(
        "timestamp",
        f"{window_duration.total_seconds()} seconds",
        f"{BURST_SLIDE.total_seconds()} seconds",
    )
    counts = clicks.groupBy("user_id", window).agg(F.count("*").alias("click_count"))
    return counts.filter(F.col("click_count") >= min_clicks).select(
        "user_id",
        F.col("window.start").alias("window_start"),
        F.col("window.end").alias("window_end"),
        "click_count",
    )
