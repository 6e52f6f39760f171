"""Group each user's events into sessions."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adtally.functions.events import (
    PAGE_VIEW,
    PURCHASE,
    has_user_and_timestamp,
    is_event_type,
)
from adtally.functions.times import slot_start
from adtally.operators.performance import sum_columns
from adtally.schemas import LONG, TIMESTAMP, schema_of

# Inactivity longer than this ends a session.
SESSION_GAP = timedelta(minutes=30)

SESSION = schema_of(
    user_id=LONG,
    session_start=TIMESTAMP,
    session_end=TIMESTAMP,
    event_count=LONG,
    page_views=LONG,
    purchases=LONG,
)


def sessionize(
    events: DataFrame, gap: timedelta = SESSION_GAP, **least: Column
) -> DataFrame:
    """Aggregate events with a user and timestamp into sessions, adding the minimum of each ``least`` column."""
    return merge_sessions(session_fragments(events, gap, **least), gap)


def session_fragments(
    events: DataFrame, gap: timedelta = SESSION_GAP, **least: Column
) -> DataFrame:
    """Pre-aggregate each user's events into partial sessions, one per time bucket of length ``gap``.

    Events in the same bucket always belong to the same session. Aggregating them first limits skew: even the
    most active user has at most one row per bucket.
    """
    buckets = events.filter(has_user_and_timestamp()).groupBy(
        "user_id", slot_start(F.col("timestamp"), gap)
    )
    return buckets.agg(
        F.min("timestamp").alias("session_start"),
        F.max("timestamp").alias("session_end"),
        F.count("*").alias("event_count"),
        F.count_if(is_event_type(PAGE_VIEW)).alias("page_views"),
        F.count_if(is_event_type(PURCHASE)).alias("purchases"),
        *(F.min(value).alias(name) for name, value in least.items()),
    ).select(*SESSION.names, *least)


def merge_sessions(fragments: DataFrame, gap: timedelta = SESSION_GAP) -> DataFrame:
    """Merge each user's sessions or fragments that overlap or are at most ``gap`` apart."""
    user_window = Window.partitionBy("user_id").orderBy("session_start")
    max_previous_end = F.max("session_end").over(
        user_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_new_session = F.col("session_start") > max_previous_end + F.lit(gap)
    numbered = fragments.withColumn("opens", is_new_session).withColumn(
        "session", F.count_if("opens").over(user_window)
    )
    return (
        numbered.groupBy("user_id", "session")
        .agg(
            F.min("session_start").alias("session_start"),
            F.max("session_end").alias("session_end"),
            *sum_columns(["event_count", "page_views", "purchases"]),
            *(
                F.min(name).alias(name)
                for name in fragments.columns
                if name not in SESSION.names
            ),
        )
        .drop("session")
    )
