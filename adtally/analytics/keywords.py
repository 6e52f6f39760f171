"""Keyword performance reports: top keywords, wasted spend and overlap between campaigns."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adtally.functions.numbers import rounded_sum, round_to_two_places
from adtally.operators.cleaning import get_recent_records
from adtally.operators.joins import join_dimension
from adtally.operators.performance import compute_exact_totals
from adtally.periods import Lookback
from adtally.schemas import AMOUNTS
from adtally.scratch import materialize


def get_top_keywords(
    campaigns: DataFrame, lookback: Lookback, top_n: int = 10
) -> DataFrame:
    """Return the ``top_n`` keywords by conversions in each country, breaking ties by lowest cost.

    Spark applies the rank limit within each task before shuffling by country.
    """
    records = get_recent_records(campaigns.filter(F.col("keyword") != ""), lookback)
    totals = records.groupBy("country", "keyword").agg(
        F.sum("clicks").alias("clicks"), rounded_sum("conversions"), rounded_sum("cost")
    )
    rank_window = Window.partitionBy("country").orderBy(
        F.desc("conversions"), "cost", "keyword"
    )
    ranked = totals.withColumn("keyword_rank", F.row_number().over(rank_window)).filter(
        F.col("keyword_rank") <= top_n
    )
    conversions = F.col("conversions").cast("double")
    cost = F.col("cost").cast("double")
    cost_per_conversion = F.try_divide(cost, conversions).alias("cost_per_conversion")
    return ranked.select(
        "country",
        "keyword_rank",
        "keyword",
        "clicks",
        conversions,
        cost,
        cost_per_conversion,
    )


def find_wasted_spend(campaigns: DataFrame, lookback: Lookback) -> DataFrame:
    """Find keywords with spend but no conversions in converting campaigns, with their share of the campaign's cost."""
    group_keys = ("id", "ad_group", "keyword")
    keyword_totals = materialize(
        compute_exact_totals(get_recent_records(campaigns, lookback), group_keys)
    )
    converting_campaigns = materialize(
        keyword_totals.groupBy("id")
        .agg(
            round_to_two_places(F.sum("conversions")).alias("campaign_conversions"),
            round_to_two_places(F.sum("cost")).cast("double").alias("campaign_cost"),
        )
        .filter((F.col("campaign_conversions") > 0) & (F.col("campaign_cost") > 0))
        .select("id", "campaign_cost")
    )
    cost = round_to_two_places(F.col("cost")).cast("double")
    wasted_spend = keyword_totals.filter(
        (cost > 0) & (round_to_two_places(F.col("conversions")) == 0)
    )
    return join_dimension(wasted_spend, converting_campaigns, ["id"]).select(
        *group_keys,
        "clicks",
        cost.alias("cost"),
        (cost / F.col("campaign_cost")).alias("cost_share"),
    )


def find_overlapping_keywords(
    campaigns: DataFrame, budgets: DataFrame, lookback: Lookback
) -> DataFrame:
    """Find keywords that multiple campaigns of one account bid on in the same country.

    The best campaign has the most conversions, with ties broken by lowest cost, then lowest id. ``contested_cost``
    is the total spend of the other campaigns.
    """
    group_keys = ("country", "keyword")
    keyword_totals = (
        get_recent_records(campaigns.filter(F.col("keyword") != ""), lookback)
        .groupBy(F.col("id").alias("campaign_id"), *group_keys)
        .agg(rounded_sum("conversions"), rounded_sum("cost"))
    )
    with_account = join_dimension(
        materialize(keyword_totals),
        budgets.select("campaign_id", "customer_id"),
        ["campaign_id"],
    )
    best_campaign = F.min(F.struct(-F.col("conversions"), "cost", "campaign_id"))
    account_keywords = with_account.groupBy("customer_id", *group_keys).agg(
        F.count("*").alias("campaign_count"),
        *(F.sum(name).cast("double").alias(name) for name in AMOUNTS),
        best_campaign["campaign_id"].alias("best_campaign_id"),
        (F.sum("cost") - best_campaign["cost"]).cast("double").alias("contested_cost"),
    )
    return account_keywords.filter(F.col("campaign_count") > 1)
