"""Site engagement, retention and purchase rate reports."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adtally.functions.events import (
    PAGE_VIEW,
    PURCHASE,
    clicked_campaign_id,
    event_date,
    has_user_and_timestamp,
    is_event_type,
)
from adtally.functions.numbers import finite_or_null, floor_divide
from adtally.functions.times import MICROS_PER_SECOND, micros_between, week_start
from adtally.operators.cleaning import get_dated_records
from adtally.operators.sessions import sessionize
from adtally.schemas import VISIT


def compute_daily_interactions(events: DataFrame) -> DataFrame:
    """Compute sessions, page views, bounce rate and seconds on site per user and session start date."""
    start = F.col("session_start")
    end = F.col("session_end")
    daily_sessions = sessionize(events).groupBy(
        "user_id", start.cast("date").alias("visit_date")
    )
    return daily_sessions.agg(
        F.count("*").alias("sessions"),
        F.sum("page_views").alias("page_views"),
        (F.count_if(F.col("event_count") == 1) / F.count("*")).alias("bounce_rate"),
        floor_divide(F.sum(micros_between(start, end)), F.lit(MICROS_PER_SECOND)).alias(
            "session_duration"
        ),
    )


def build_retention_cohorts(events: DataFrame) -> DataFrame:
    """Group users into cohorts by first active week and compute each cohort's weekly active users and retention."""
    active_weeks = (
        events.filter(has_user_and_timestamp())
        .select("user_id", week_start(event_date()).alias("week"))
        .distinct()
    )
    with_cohort = active_weeks.withColumn(
        "cohort_week", F.min("week").over(Window.partitionBy("user_id"))
    )
    week_offset = (
        (F.datediff("week", "cohort_week") / 7).cast("int").alias("week_offset")
    )
    activity = with_cohort.groupBy("cohort_week", week_offset).agg(
        F.count("*").alias("active_users")
    )
    # Every user in a cohort is active in week 0, so the maximum weekly count is the cohort size.
    cohort_size = F.max("active_users").over(Window.partitionBy("cohort_week"))
    return activity.select(
        "cohort_week",
        "week_offset",
        cohort_size.alias("cohort_size"),
        "active_users",
        (F.col("active_users") / cohort_size).alias("retention"),
    )


def purchase_rates_by_depth(
    users: DataFrame, events: DataFrame, window_days: int = 30
) -> DataFrame:
    """Compute the share of users who purchased within ``window_days`` of their stored visit, by its page view count."""
    purchases = (
        events.filter(has_user_and_timestamp() & is_event_type(PURCHASE))
        .groupBy(
            F.col("user_id").alias("buyer_id"), event_date().alias("purchase_date")
        )
        .agg(F.count("*").alias("purchases"))
    )
    join_condition = (F.col("user_id") == F.col("buyer_id")) & F.datediff(
        "purchase_date", "visit_date"
    ).between(0, window_days)
    per_user = (
        users.filter(F.isnotnull("visit_date"))
        .join(purchases, join_condition, "left")
        .groupBy(*VISIT.names)
        .agg(F.zeroifnull(F.sum("purchases")).alias("purchases"))
    )
    buyer_count = F.count_if(F.col("purchases") > 0)
    return per_user.groupBy("page_views").agg(
        F.count("*").alias("user_count"),
        buyer_count.alias("buyers"),
        F.sum("purchases").alias("purchases"),
        (buyer_count / F.count("*")).alias("purchase_rate"),
        F.avg(finite_or_null(F.col("bounce_rate"))).alias("mean_bounce_rate"),
        F.avg("session_duration").alias("mean_session_duration"),
    )


def traffic_by_hour_of_week(events: DataFrame) -> DataFrame:
    """Count page views, ad clicks and purchases by weekday (Monday is 1) and hour in the visitor's local time."""
    hourly_events = events.filter(F.isnotnull("timestamp")).groupBy(
        (F.weekday(event_date()) + 1).alias("weekday"),
        F.hour("timestamp").alias("hour"),
    )
    return hourly_events.agg(
        F.count_if(is_event_type(PAGE_VIEW)).alias("page_views"),
        F.count(clicked_campaign_id()).alias("ad_clicks"),
        F.count_if(is_event_type(PURCHASE)).alias("purchases"),
    ).withColumn("purchases_per_ad_click", F.try_divide("purchases", "ad_clicks"))


def build_daily_overview(
    campaigns: DataFrame, visits: DataFrame, events: DataFrame
) -> DataFrame:
    """Return ad spend, tracked visits, site users and purchases for every date present in any input."""
    spend = get_dated_records(campaigns).groupBy("date")
    spend = spend.agg(F.sum("cost").alias("cost"), F.sum("clicks").alias("ad_clicks"))

    tracked_visits = (
        visits.filter(F.isnotnull("visit_date")).select(*VISIT.names).distinct()
    )
    tracked_visits = tracked_visits.groupBy(F.col("visit_date").alias("date")).agg(
        F.count("*").alias("visits")
    )

    traffic = events.filter(F.isnotnull("timestamp")).groupBy(
        event_date().alias("date")
    )
    traffic = traffic.agg(
        F.count_distinct("user_id").alias("site_users"),
        F.count_if(is_event_type(PURCHASE)).alias("purchases"),
    )

    daily_totals = (
        spend.join(tracked_visits, "date", "full")
        .join(traffic, "date", "full")
        .fillna(0)
    )
    return daily_totals.withColumn(
        "cost_per_purchase", F.try_divide("cost", "purchases")
    )
