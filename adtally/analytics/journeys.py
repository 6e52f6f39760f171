"""User journey reports: funnels, landing pages and page transitions."""

from collections.abc import Sequence
from datetime import timedelta
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adtally.functions.events import (
    EVENT_ORDER,
    PAGE_VIEW,
    PURCHASE,
    has_user_and_timestamp,
    is_event_type,
    page_url,
)
from adtally.functions.times import MICROS_PER_SECOND, micros_between
from adtally.operators.joins import join_dimension
from adtally.operators.markov import compute_success_probabilities
from adtally.operators.sequences import Sequences
from adtally.operators.sessions import SESSION_GAP, sessionize
from adtally.scratch import materialize

FUNNEL_PAGES = ("/home", "/product", "/cart", "/checkout")


def compute_funnel(events: DataFrame, pages: Sequence[str] = FUNNEL_PAGES) -> DataFrame:
    """Count the users who reached each of ``pages`` and then purchased, each step strictly after the previous one.

    Matching each step at its earliest time maximizes a user's progress, so a step needs only one timestamp per user
    from the previous step. This avoids sorting or collecting each user's events.
    """
    valid_events = events.filter(has_user_and_timestamp()).select(
        "user_id",
        "timestamp",
        page_url().alias("page"),
        is_event_type(PURCHASE).alias("is_purchase"),
    )
    funnel_events = materialize(
        valid_events.filter(F.col("page").isin(*pages) | F.col("is_purchase"))
    )

    users_by_step: list[DataFrame] = []
    for step_condition in [
        *(F.col("page") == name for name in pages),
        F.col("is_purchase"),
    ]:
        candidates = funnel_events.filter(step_condition)
        if users_by_step:
            candidates = join_dimension(
                candidates, users_by_step[-1], ["user_id"]
            ).filter(F.col("timestamp") > F.col("arrived_at"))
        users_by_step.append(
            materialize(
                candidates.groupBy("user_id").agg(
                    F.min("timestamp").alias("arrived_at")
                )
            )
        )
    return _count_users_per_step([*pages, PURCHASE], users_by_step)


def summarize_landing_pages(
    events: DataFrame, gap: timedelta = SESSION_GAP
) -> DataFrame:
    """Compute session count, mean page views, bounce rate and purchase rate per landing page."""
    sessions = sessionize(
        events, gap, first_event=F.struct(*EVENT_ORDER, page_url().alias("page"))
    )
    session_count = F.count("*")
    return sessions.groupBy(F.col("first_event.page").alias("landing_page")).agg(
        session_count.alias("sessions"),
        F.avg("page_views").alias("mean_page_views"),
        (F.count_if(F.col("event_count") == 1) / session_count).alias("bounce_rate"),
        (F.count_if(F.col("purchases") > 0) / session_count).alias("purchase_rate"),
    )


def compute_page_transitions(
    events: DataFrame, gap: timedelta = SESSION_GAP
) -> DataFrame:
    """Compute the count, share and mean duration of transitions between consecutive page views within ``gap``."""
    views = _select_page_events(events.filter(is_event_type(PAGE_VIEW))).filter(
        F.col("page") != ""
    )
    event_pairs = (
        Sequences.of(views, "user_id", EVENT_ORDER)
        .with_next("page", "timestamp")
        .rows()
    )
    seconds = (
        micros_between(F.col("timestamp"), F.col("next_timestamp")) / MICROS_PER_SECOND
    )
    transitions = materialize(
        event_pairs.filter(_has_next_event_within(gap))
        .groupBy(F.col("page").alias("from_page"), F.col("next_page").alias("to_page"))
        .agg(F.count("*").alias("moves"), F.avg(seconds).alias("mean_seconds"))
    )
    outgoing_totals = materialize(
        transitions.groupBy("from_page").agg(F.sum("moves").alias("departures"))
    )
    share = (F.col("moves") / F.col("departures")).alias("share")
    return join_dimension(transitions, outgoing_totals, ["from_page"]).select(
        "from_page", "to_page", "moves", share, "mean_seconds"
    )


def compute_page_purchase_probabilities(
    events: DataFrame, gap: timedelta = SESSION_GAP
) -> DataFrame:
    """Compute the probability of purchasing before exit from each page, using a Markov chain of observed transitions."""
    views_and_purchases = events.filter(
        is_event_type(PURCHASE) | (is_event_type(PAGE_VIEW) & (page_url() != ""))
    )
    # From here on, a null page marks a purchase.
    page_events = _select_page_events(
        views_and_purchases.withColumn(
            "url", F.when(is_event_type(PAGE_VIEW), F.col("url"))
        )
    )
    event_pairs = (
        Sequences.of(page_events, "user_id", EVENT_ORDER)
        .with_next("page", "timestamp")
        .rows()
    )
    has_next_event = F.coalesce(_has_next_event_within(gap), F.lit(False))
    transitions = (
        event_pairs.filter(F.isnotnull("page"))
        .groupBy(
            F.col("page").alias("state"),
            F.when(has_next_event, F.col("next_page")).alias("next_state"),
            (has_next_event & F.isnull("next_page")).alias("succeeds"),
        )
        .agg(F.count("*").alias("weight"))
    )
    return compute_success_probabilities(transitions).toDF(
        "page", "views", "purchase_probability"
    )


def _count_users_per_step(
    step_names: Sequence[str], users_by_step: Sequence[DataFrame]
) -> DataFrame:
    """Return the user count and conversion rate of each funnel step, including steps with no users."""
    tagged = (
        users.select(F.lit(index).alias("index"))
        for index, users in enumerate(users_by_step)
    )
    count_exprs = [
        F.count_if(F.col("index") == index) for index in range(len(step_names))
    ]
    step_counts = reduce(DataFrame.union, tagged).agg(
        F.array(*count_exprs).alias("counts")
    )
    index = F.col("index")
    return step_counts.select(
        "counts", F.posexplode("counts").alias("index", "user_count")
    ).select(
        (index + 1).alias("step"),
        F.get(F.lit(list(step_names)), index).alias("step_name"),
        "user_count",
        F.try_divide("user_count", F.get("counts", index - 1)).alias("step_rate"),
    )


def _select_page_events(events: DataFrame) -> DataFrame:
    return events.filter(has_user_and_timestamp()).select(
        "user_id", *EVENT_ORDER, page_url().alias("page")
    )


def _has_next_event_within(gap: timedelta) -> Column:
    return F.col("next_timestamp") <= F.col("timestamp") + F.lit(gap)
