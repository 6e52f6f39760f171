"""Multi-touch attribution that models user paths through ad channels as a Markov chain."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adtally.analytics.attribution import filter_ad_clicks_and_purchases
from adtally.functions.events import EVENT_ORDER, PURCHASE, is_event_type
from adtally.operators.joins import join_dimension
from adtally.operators.markov import compute_success_probabilities
from adtally.operators.sequences import Sequences
from adtally.scratch import materialize


def attribute_channels(events: DataFrame, budgets: DataFrame) -> DataFrame:
    """Attribute credit to each ad channel by its removal effect: the relative drop in purchase probability without it.

    User paths are aggregated into transition counts between channels. The baseline chain and one chain per removed
    channel are then solved together as a single larger chain.
    """
    transitions = materialize(_count_transitions(events, budgets))
    channels = materialize(_count_touches_and_starts(transitions))
    state = F.from_json("state", "removed string, channel_type string")
    probabilities = compute_success_probabilities(
        _build_removal_chains(transitions, channels)
    ).select(F.inline(F.array(state)), "probability")
    expected_purchases = F.sum(F.col("starts") * F.col("probability")).alias("won")
    purchases = materialize(
        probabilities.join(channels, "channel_type")
        .groupBy("removed")
        .agg(expected_purchases)
    )

    baseline = purchases.filter(F.isnull("removed")).agg(F.sum("won")).scalar()
    removal_effect = F.when(
        baseline > 0, F.greatest(1 - F.try_divide("won", baseline), F.lit(0.0))
    ).alias("removal_effect")
    effects = channels.join(
        purchases.withColumnRenamed("removed", "channel_type"), "channel_type"
    )
    effects = materialize(effects.select("channel_type", "touches", removal_effect))
    total_effect = effects.agg(F.sum("removal_effect")).scalar()
    return effects.withColumn(
        "credit_share", F.try_divide("removal_effect", total_effect)
    )


def _count_transitions(events: DataFrame, budgets: DataFrame) -> DataFrame:
    channels = budgets.select("campaign_id", "channel_type")
    touches = materialize(
        join_dimension(
            filter_ad_clicks_and_purchases(events), channels, ["campaign_id"], "left"
        )
        .filter(is_event_type(PURCHASE) | F.isnotnull("channel_type"))
        .select(
            "user_id",
            *EVENT_ORDER,
            "channel_type",
            is_event_type(PURCHASE).alias("is_purchase")
        )
    )
    transitions = (
        Sequences.of(touches, "user_id", EVENT_ORDER)
        .with_next("channel_type", "is_purchase")
        .rows()
    )
    return (
        transitions.filter(~F.col("is_purchase"))
        .groupBy("channel_type", "next_channel_type", "next_is_purchase")
        .count()
    )


def _count_touches_and_starts(transitions: DataFrame) -> DataFrame:
    """Count each channel's clicks and path starts (clicks with no incoming transition)."""
    flow_counts = transitions.selectExpr(
        "stack(2, channel_type, count, 0L, next_channel_type, 0L, count)"
    )
    totals = F.sum("leaving").alias("touches"), (
        F.sum("leaving") - F.sum("entering")
    ).alias("starts")
    return (
        flow_counts.toDF("channel_type", "leaving", "entering")
        .dropna()
        .groupBy("channel_type")
        .agg(*totals)
    )


def _build_removal_chains(transitions: DataFrame, channels: DataFrame) -> DataFrame:
    """Build the baseline chain and one chain per ``removed`` channel, where paths that enter it never convert."""

    def encode_state(channel_col: str) -> Column:
        return F.to_json(F.struct("removed", F.col(channel_col).alias("channel_type")))

    removals = channels.agg(
        F.array_append(F.collect_list("channel_type"), F.lit(None).cast("string"))
    ).scalar()
    replicated = transitions.withColumn("removals", removals).withColumn(
        "removed", F.explode("removals")
    )
    is_active = ~F.equal_null("channel_type", "removed")
    return replicated.select(
        encode_state("channel_type").alias("state"),
        F.when(
            is_active & F.isnotnull("next_channel_type"),
            encode_state("next_channel_type"),
        ).alias("next_state"),
        (is_active & F.equal_null("next_is_purchase", F.lit(True))).alias("succeeds"),
        F.col("count").alias("weight"),
    )
