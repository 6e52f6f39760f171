"""Per-campaign spend models, fitted in parallel with grouped aggregations."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adtally.analytics.spend import compute_daily_spend
from adtally.operators.cleaning import clean_records
from adtally.scratch import materialize

DAYS_PER_WEEK = 7
HALF_LIFE_DAYS = 5


def forecast_spend(
    campaigns: DataFrame,
    start_date: date,
    days: int = DAYS_PER_WEEK,
    history_weeks: int = 4,
) -> DataFrame:
    """Return forecast and actual spend for ``days`` days from ``start_date``, for each campaign seen before that date.

    The forecast is the campaign's level times a weekday seasonality factor shared by all campaigns. The level is a
    recency-weighted median over the last ``history_weeks``, so it adapts when a campaign starts or stops but is
    robust to a single spike.
    """
    history_start = start_date - timedelta(weeks=history_weeks)
    end_date = start_date + timedelta(days=days - 1)
    records = clean_records(
        campaigns.filter(F.col("date").between(history_start, end_date))
    )
    daily_spend = materialize(
        records.groupBy("id", "date").agg(F.sum("cost").alias("cost"))
    )
    is_historical = F.col("date") < start_date
    weekday_factor = _weekday_factors(daily_spend.filter(is_historical))[
        F.weekday("date")
    ]

    campaign_ids = campaigns.filter(is_historical).select("id").distinct()
    date_spine = campaign_ids.withColumn(
        "date", F.explode(F.sequence(F.lit(history_start), F.lit(end_date)))
    )
    series = date_spine.join(daily_spend, ["id", "date"], "left").fillna(0, ["cost"])

    # Scale and round up because percentile requires integer weights.
    recency_weight = F.ceil(
        1000 * F.pow(0.5, F.datediff(F.lit(start_date), "date") / HALF_LIFE_DAYS)
    )
    level = F.percentile(F.try_divide("cost", weekday_factor), 0.5, recency_weight)
    levels = (
        series.filter(is_historical)
        .groupBy("id")
        .agg(F.greatest(level, F.lit(0.0)).alias("level"))
    )
    horizon_df = series.filter(~is_historical).join(levels, "id")
    forecast = F.col("level") * weekday_factor
    return horizon_df.select(
        "id",
        "date",
        F.col("cost").alias("actual_cost"),
        forecast.alias("forecast_cost"),
    )


def fit_response_curves(campaigns: DataFrame, min_days: int = 10) -> DataFrame:
    """Fit ``ln(conversions) = intercept + elasticity * ln(cost)`` per campaign, using days where both are positive.

    An elasticity below 1 means diminishing returns. Campaigns with constant daily cost are excluded.
    """
    daily_spend = compute_daily_spend(campaigns).filter(
        (F.col("cost") > 0) & (F.col("conversions") > 0)
    )
    log_conversions = F.ln("conversions")
    log_cost = F.ln("cost")
    curves = daily_spend.groupBy("id").agg(
        F.count("*").cast("int").alias("day_count"),
        F.regr_intercept(log_conversions, log_cost).alias("intercept"),
        F.regr_slope(log_conversions, log_cost).alias("elasticity"),
        F.when(
            _is_non_constant("conversions"), F.regr_r2(log_conversions, log_cost)
        ).alias("r_squared"),
        _is_non_constant("cost").alias("cost_varies"),
    )
    return curves.filter((F.col("day_count") >= min_days) & F.col("cost_varies")).drop(
        "cost_varies"
    )


def _weekday_factors(history: DataFrame) -> Column:
    """Return an array of each weekday's spend relative to the mean across weekdays, starting with Monday."""
    spend = F.greatest("cost", F.lit(0.0))
    totals = history.agg(
        *(
            F.zeroifnull(F.sum(F.when(F.weekday("date") == day, spend)))
            for day in range(DAYS_PER_WEEK)
        )
    ).first()
    return F.lit(
        [
            DAYS_PER_WEEK * total / sum(totals) if any(totals) else 1.0
            for total in totals
        ]
    )


def _is_non_constant(column: str) -> Column:
    return F.min(column) < F.max(column)
