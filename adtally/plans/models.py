"""Prediction, scoring and segmentation queries."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from adtally.models.clusters import cluster_users
from adtally.models.ctr import predict_segment_ctr
from adtally.models.outliers import score_segments
from adtally.models.propensity import score_users
from adtally.models.spend import DAYS_PER_WEEK, fit_response_curves, forecast_spend
from adtally.periods import Lookback
from adtally.plans.shared import CLEANED_CTE, DEFAULT_PERIOD, rounded_sum_sql
from adtally.sources.datasets import read_dataset


def ctr_prediction_model(
    spark: SparkSession, data_dir: str, lookback: Lookback = DEFAULT_PERIOD
) -> DataFrame:
    """Predict CTR for each audience segment in the lookback period, training on earlier records."""
    return predict_segment_ctr(
        read_dataset(spark, data_dir, "campaigns"), lookback.start
    )


def purchase_propensity_model(
    spark: SparkSession, data_dir: str, lookback: Lookback = DEFAULT_PERIOD
) -> DataFrame:
    """Predict each user's purchase probability for the lookback period, training on earlier events."""
    return score_users(
        read_dataset(spark, data_dir, "stored_events"),
        lookback.start,
        lookback.days + 1,
    )


def visitor_engagement_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster users into four engagement groups by page views, bounce rate and session duration."""
    return cluster_users(read_dataset(spark, data_dir, "user_interactions"))


def campaign_spend_forecast(
    spark: SparkSession, data_dir: str, lookback: Lookback = DEFAULT_PERIOD
) -> DataFrame:
    """Return each campaign's forecast and actual daily spend for the week ending on the as-of date."""
    return forecast_spend(
        read_dataset(spark, data_dir, "campaigns"),
        lookback.as_of - timedelta(days=DAYS_PER_WEEK - 1),
    )


def spend_response_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit each campaign's response curve of conversions against daily spend to identify diminishing returns."""
    return fit_response_curves(read_dataset(spark, data_dir, "campaigns"))


SPEND_RESPONSE_CURVES_SQL = f"""
WITH {CLEANED_CTE},
daily AS (
    SELECT id, {rounded_sum_sql("cost")} AS spent, {rounded_sum_sql("conversions")} AS converted
    FROM cleaned WHERE date IS NOT NULL GROUP BY id, date HAVING spent > 0 AND converted > 0)
SELECT id, count(*)::INT AS day_count, regr_intercept(ln(converted), ln(spent)) AS intercept,
    regr_slope(ln(converted), ln(spent)) AS elasticity,
    if(count(DISTINCT converted) > 1, regr_r2(ln(converted), ln(spent)), NULL) AS r_squared
FROM daily GROUP BY id HAVING count(*) >= 10 AND count(DISTINCT spent) > 1
"""


def multivariate_anomaly_scores(
    spark: SparkSession, data_dir: str, lookback: Lookback = DEFAULT_PERIOD
) -> DataFrame:
    """Score how anomalous each segment's impressions, clicks, conversions and cost are for its campaign type."""
    return score_segments(read_dataset(spark, data_dir, "campaigns"), lookback)
