"""Job that builds one profile per user from the user table, tracked visits and site events."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adtally.functions.events import (
    EVENT_ORDER,
    PURCHASE,
    clicked_campaign_id,
    event_date,
    is_event_type,
)
from adtally.schemas import VISIT
from adtally.sources.targets import Target

TOTAL_COLUMNS = (
    "visits",
    "page_views",
    "session_duration",
    "event_count",
    "ad_clicks",
    "purchases",
)


def store_user_profiles(
    users: DataFrame, visits: DataFrame, events: DataFrame, target: Target
) -> DataFrame:
    """Overwrite ``target`` with each user's activity, purchases and first-touch campaign.

    Visits are deduplicated within and across ``users`` and ``visits``. Rows are pre-aggregated by user and day
    before the shuffle to limit skew, so the cost of the most active user is bounded by the number of days.
    """
    distinct_visits = (
        users.select(*VISIT.names).union(visits.select(*VISIT.names)).distinct()
    )
    visit_activity = distinct_visits.withColumns(
        {"day": F.col("visit_date"), "visits": F.lit(1)}
    )
    is_timestamped_ad_click = F.isnotnull("campaign_id") & F.isnotnull("timestamp")
    event_activity = events.withColumn("campaign_id", clicked_campaign_id()).select(
        "user_id",
        event_date().alias("day"),
        F.lit(1).alias("event_count"),
        F.isnotnull("campaign_id").cast("int").alias("ad_clicks"),
        is_event_type(PURCHASE).cast("int").alias("purchases"),
        F.when(is_timestamped_ad_click, F.struct(*EVENT_ORDER, "campaign_id")).alias(
            "first_click"
        ),
        F.when(is_event_type(PURCHASE), F.col("timestamp")).alias("last_purchase_at"),
    )
    activity = visit_activity.unionByName(
        event_activity, allowMissingColumns=True
    ).filter(F.isnotnull("user_id"))

    totals = [F.zeroifnull(F.sum(name)).alias(name) for name in TOTAL_COLUMNS]
    first_click = F.min("first_click")
    last_purchase = F.max("last_purchase_at").alias("last_purchase_at")
    daily_activity = activity.groupBy("user_id", "day").agg(
        *totals, first_click.alias("first_click"), last_purchase
    )
    profiles = daily_activity.groupBy("user_id").agg(
        F.min("day").alias("first_seen"),
        F.max("day").alias("last_seen"),
        F.count("day").cast("int").alias("active_days"),
        *totals,
        first_click["campaign_id"].alias("first_campaign_id"),
        last_purchase,
    )
    return target.overwrite(profiles)
