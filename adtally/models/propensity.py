"""Purchase propensity: each existing user's probability of buying in the next month."""

from datetime import date, timedelta

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adtally.functions.events import (
    PURCHASE,
    event_date,
    has_user_and_timestamp,
    is_event_type,
    page_url,
)
from adtally.functions.times import start_of_day
from adtally.models.convergence import ConvergenceCriteria
from adtally.scratch import materialize

PURCHASE_INTENT_PAGES = ("/cart", "/checkout")
REG_PARAM = 0.05


def score_users(
    events: DataFrame,
    cutoff: date,
    horizon_days: int = 31,
    convergence: ConvergenceCriteria = ConvergenceCriteria(),
) -> DataFrame:
    """Predict the probability that each user seen before ``cutoff`` purchases in the following ``horizon_days``.

    Events on or after the cutoff are excluded. Training shifts the problem back by one horizon: features come from
    activity before that earlier date, and the label is whether the user purchased between then and the cutoff.
    """
    history = events.filter(
        has_user_and_timestamp() & (F.col("timestamp") < start_of_day(cutoff))
    )
    daily_activity = history.groupBy("user_id", event_date().alias("day")).agg(
        F.count("*").alias("events"),
        F.count_if(is_event_type(PURCHASE)).alias("purchases"),
        F.count_if(page_url().isin(*PURCHASE_INTENT_PAGES)).alias("buying_steps"),
    )
    training_cutoff = cutoff - timedelta(days=horizon_days)
    users = materialize(
        daily_activity.groupBy("user_id").agg(
            F.sum("events").alias("past_events"),
            F.sum("purchases").alias("past_purchases"),
            _user_features_before(cutoff).alias("behaviour"),
            _user_features_before(training_cutoff).alias("earlier_behaviour"),
            F.bool_or((F.col("day") >= training_cutoff) & (F.col("purchases") > 0))
            .cast("int")
            .alias("label"),
        )
    )
    output_columns = ["user_id", "past_events", "past_purchases"]

    training_data = users.filter(F.isnotnull("earlier_behaviour"))
    num_examples, num_positives = training_data.agg(
        F.count("*"), F.count_if(F.col("label") == 1)
    ).first()
    if num_positives in (0, num_examples):
        # A classifier needs both classes to train, so fall back to the Laplace-smoothed base rate for all users.
        return users.select(
            *output_columns,
            F.lit((num_positives + 1) / (num_examples + 2)).alias("score")
        )

    estimator = LogisticRegression(regParam=REG_PARAM, **convergence.settings())
    model = estimator.fit(
        training_data.select(
            "label", array_to_vector("earlier_behaviour").alias("features")
        )
    )
    convergence.verify(model.summary.totalIterations)
    scored = model.transform(users.withColumn("features", array_to_vector("behaviour")))
    return scored.select(
        *output_columns, vector_to_array("probability")[1].alias("score")
    )


def _user_features_before(cutoff: date) -> Column:
    """Build a user's volume, intent, frequency and recency features before ``cutoff``; null with no prior activity."""
    is_before_cutoff = F.col("day") < cutoff
    totals = [
        F.sum(F.when(is_before_cutoff, F.col(name)))
        for name in ("events", "purchases", "buying_steps")
    ]
    active_days = F.count_if(is_before_cutoff)
    recency_days = F.datediff(
        F.lit(cutoff), F.max(F.when(is_before_cutoff, F.col("day")))
    )
    return F.when(
        active_days > 0,
        F.array(*(F.log1p(value) for value in (*totals, active_days, recency_days))),
    )
