"""Click-through rate (CTR) prediction for audience segments."""

from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adtally.functions.metrics import PERCENT
from adtally.models.convergence import ConvergenceCriteria
from adtally.operators.cleaning import get_dated_records
from adtally.schemas import COUNTS, DIMENSIONS
from adtally.scratch import materialize

# Feature hashing keeps the model size fixed regardless of keyword and city cardinality.
NUM_HASHED_FEATURES = 2**15
REG_PARAM = 1e-3
# Prior strength: at this many expected clicks, a segment's own history has the same weight as the regression.
PRIOR_CLICKS = 30


def predict_segment_ctr(
    campaigns: DataFrame,
    cutoff: date,
    convergence: ConvergenceCriteria = ConvergenceCriteria(),
) -> DataFrame:
    """Train on records before ``cutoff`` and predict the CTR, in percent, of each segment seen on or after it.

    A logistic regression on the nine dimensions estimates a prior rate from similar segments. New segments use that
    rate as is. The more history a segment has, the closer its prediction is to its own observed rate.
    """
    segments = materialize(_split_counts_at_cutoff(campaigns, cutoff))
    history = segments.filter(F.col("past_impressions") > 0)
    current = segments.filter(F.col("impressions") > 0)

    pooled_rate = history.agg(F.sum("past_clicks") / F.sum("past_impressions")).first()[
        0
    ]
    if pooled_rate in (None, 0, 1):
        rate = F.lit(pooled_rate).cast("double")
    else:
        current = _with_peer_rate(current, history, convergence)
        peer_rate = F.col("peer_rate")
        expected_clicks = peer_rate * F.col("past_impressions")
        rate = F.least(
            peer_rate
            * (F.col("past_clicks") + PRIOR_CLICKS)
            / (expected_clicks + PRIOR_CLICKS),
            F.lit(1.0),
        )
    return current.select(*DIMENSIONS, *COUNTS, (PERCENT * rate).alias("predicted_ctr"))


def _split_counts_at_cutoff(campaigns: DataFrame, cutoff: date) -> DataFrame:
    """Sum each segment's impressions and clicks on or after ``cutoff``, with earlier totals in ``past_`` columns."""
    has_valid_counts = (F.col("impressions") > 0) & F.col("clicks").between(
        0, F.col("impressions")
    )
    periods = {"past_": F.col("date") < cutoff, "": F.col("date") >= cutoff}
    counts = [
        F.sum(F.when(in_period, F.col(name)).otherwise(0)).alias(prefix + name)
        for prefix, in_period in periods.items()
        for name in COUNTS
    ]
    return (
        get_dated_records(campaigns)
        .filter(has_valid_counts)
        .groupBy(*DIMENSIONS)
        .agg(*counts)
    )


def _with_peer_rate(
    segments: DataFrame, history: DataFrame, convergence: ConvergenceCriteria
) -> DataFrame:
    """Add the predicted click probability. Trains on one count-weighted example per past segment and class."""
    hasher = FeatureHasher(
        inputCols=list(DIMENSIONS),
        outputCol="features",
        numFeatures=NUM_HASHED_FEATURES,
    )
    outcomes = F.stack(
        F.lit(2),
        F.lit(1),
        "past_clicks",
        F.lit(0),
        F.col("past_impressions") - F.col("past_clicks"),
    )
    training_data = (
        hasher.transform(history)
        .select("features", outcomes.alias("label", "weight"))
        .filter(F.col("weight") > 0)
    )
    model = LogisticRegression(
        weightCol="weight", regParam=REG_PARAM, **convergence.settings()
    ).fit(training_data)
    convergence.verify(model.summary.totalIterations)
    return model.transform(hasher.transform(segments)).withColumn(
        "peer_rate", vector_to_array("probability")[1]
    )
