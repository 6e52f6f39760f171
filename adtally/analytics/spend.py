"""Campaign spend and delivery trends.

Window functions here operate on one row per campaign and day, so partition size is bounded by the date range.
"""

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from adtally.functions.metrics import click_through_rate, cost_per_click, ratios
from adtally.functions.numbers import exact_sum, rounded_sum, round_to_two_places
from adtally.operators.anomalies import DEFAULT_THRESHOLD_FACTOR
from adtally.operators.cleaning import (
    clean_records,
    get_dated_records,
    get_recent_records,
)
from adtally.operators.performance import sum_columns
from adtally.operators.sequences import Sequences, sum_before
from adtally.periods import Lookback
from adtally.schemas import COUNTS, MEASURES
from adtally.scratch import materialize


def compute_daily_spend(campaigns: DataFrame) -> DataFrame:
    """Sum cleaned cost and conversions per campaign and date, as decimals rounded to two places."""
    return (
        get_dated_records(campaigns)
        .groupBy("id", "date")
        .agg(rounded_sum("cost"), rounded_sum("conversions"))
    )


def compare_periods(campaigns: DataFrame, lookback: Lookback) -> DataFrame:
    """Compare each campaign's cost, CTR and CPC through the as-of date with the previous period."""
    both_periods = campaigns.filter(
        F.col("date").between(lookback.previous().start, lookback.as_of)
    )
    is_current = lookback.contains(F.col("date")).alias("is_current")
    records = clean_records(both_periods)
    period_totals = records.groupBy("id", is_current).agg(
        *sum_columns(COUNTS), exact_sum("cost").alias("exact")
    )
    period_totals = period_totals.withColumn("cost", F.col("exact").cast("double"))

    metrics = {
        "cost": F.col("cost"),
        "ctr": click_through_rate(),
        "cpc": cost_per_click(),
    }
    in_current = F.col("is_current")
    in_previous = ~F.col("is_current")
    comparison = period_totals.groupBy("id").agg(
        F.when(F.count("*") == 2, "both")
        .when(F.bool_or(in_current), "new")
        .otherwise("stopped")
        .alias("presence"),
        *(
            F.max(F.when(in_current, metric)).alias(name)
            for name, metric in metrics.items()
        ),
        *(
            F.max(F.when(in_previous, metric)).alias(f"previous_{name}")
            for name, metric in metrics.items()
        ),
        F.bool_or(in_previous & (round_to_two_places(F.col("exact")) != 0)).alias(
            "spent_before"
        ),
    )
    cost_ratio = F.when(F.col("spent_before"), F.col("cost") / F.col("previous_cost"))
    return comparison.withColumn("cost_ratio", cost_ratio).drop("spent_before")


def compute_spend_concentration(campaigns: DataFrame, lookback: Lookback) -> DataFrame:
    """Rank campaigns with positive spend by cost and compute their cumulative share of the total."""
    records = get_recent_records(campaigns, lookback)
    spend = records.groupBy("id").agg(rounded_sum("cost")).filter(F.col("cost") > 0)
    spend = materialize(
        spend.withColumns({"ranking": F.lit("all"), "descending_cost": -F.col("cost")})
    )
    total_cost = spend.agg(F.sum("cost").cast("double")).scalar()
    ranked = (
        Sequences.of(spend, "ranking", ["descending_cost", "id"])
        .with_running(
            campaigns_above=sum_before(F.lit(1)), cost_above=sum_before(F.col("cost"))
        )
        .rows()
    )
    return ranked.select(
        "id",
        (F.col("campaigns_above") + 1).alias("spend_rank"),
        F.col("cost").cast("double"),
        (F.col("cost") / total_cost).alias("cost_share"),
        ((F.col("cost_above") + F.col("cost")) / total_cost).alias("cumulative_share"),
    )


def compute_rolling_totals(campaigns: DataFrame, days: int) -> DataFrame:
    """Compute rolling totals and ratios per campaign and active date, with a lookback of ``days`` days."""
    daily = get_dated_records(campaigns).groupBy("id", "date").agg(*sum_columns())
    rolling_window = _campaign_date_window().rangeBetween(-days, 0)
    return daily.select(
        "id",
        F.col("date").alias("as_of"),
        F.count("*").over(rolling_window).cast("int").alias("active_days"),
        *(F.sum(name).over(rolling_window).alias(name) for name in MEASURES),
    ).withColumns(ratios())


def detect_spend_spikes(
    campaigns: DataFrame,
    days: int,
    min_history_days: int = 7,
    factor: int = DEFAULT_THRESHOLD_FACTOR,
) -> DataFrame:
    """Find dates where a campaign's spend exceeds ``factor`` times its active-day mean over the prior ``days`` days."""
    history_window = _campaign_date_window().rangeBetween(-days, -1)
    # A sliding window sums each row many times, which is much cheaper with integer cents than with decimals.
    daily = compute_daily_spend(campaigns).select(
        "id", "date", (F.col("cost") * 100).cast("long").alias("cents")
    )
    daily = daily.withColumns(
        {
            "history_days": F.count("*").over(history_window).cast("int"),
            "history_cents": F.sum("cents").over(history_window),
        }
    )
    cents = F.col("cents")
    history_days = F.col("history_days")
    history_cents = F.col("history_cents")
    spikes = daily.filter(
        (history_days >= min_history_days)
        & (history_cents > 0)
        & (cents * history_days > history_cents * factor)
    )
    baseline_cost = (history_cents / history_days / 100).alias("baseline_cost")
    return spikes.select(
        "id", "date", (cents / 100).alias("cost"), baseline_cost, "history_days"
    )


def find_delivery_gaps(campaigns: DataFrame) -> DataFrame:
    """Find the date ranges with no impressions between each campaign's delivery dates."""
    delivery_dates = (
        campaigns.filter((F.col("impressions") > 0) & F.isnotnull("date"))
        .select("id", "date")
        .distinct()
    )
    next_delivery_date = F.lead("date").over(Window.partitionBy("id").orderBy("date"))
    return delivery_dates.select(
        "id",
        F.date_add("date", 1).alias("gap_start"),
        F.date_sub(next_delivery_date, 1).alias("gap_end"),
        (F.datediff(next_delivery_date, "date") - 1).alias("gap_days"),
    ).filter(F.col("gap_days") > 0)


def _campaign_date_window() -> WindowSpec:
    return Window.partitionBy("id").orderBy(F.unix_date("date"))
