"""Queries that attribute site visits and purchases to ads."""

from pyspark.sql import DataFrame, SparkSession

from adtally.analytics.attribution import (
    attribute_last_click,
    compute_purchase_lags,
    reconcile_clicks,
)
from adtally.models.channels import attribute_channels
from adtally.periods import Lookback
from adtally.plans.shared import (
    AS_OF_SQL,
    CLEANED_CTE,
    CLICKED_CAMPAIGN_SQL,
    DEFAULT_PERIOD,
    START_SQL,
    TRACKED_CTE,
)
from adtally.sources.datasets import read_dataset

CREDITED_PURCHASES = f"""{TRACKED_CTE},
ad_clicks AS (SELECT *, {CLICKED_CAMPAIGN_SQL} AS campaign_id FROM tracked WHERE campaign_id IS NOT NULL),
credited AS (
    SELECT campaign_id, c.timestamp AS clicked_at, p.timestamp AS purchased_at
    FROM (FROM tracked WHERE event_type = 'purchase') p
    LEFT JOIN ad_clicks c
        ON c.user_id = p.user_id AND c.timestamp BETWEEN p.timestamp - INTERVAL 720 HOUR AND p.timestamp
    QUALIFY row_number() OVER (PARTITION BY p.event_id ORDER BY c.timestamp DESC, c.event_id DESC) = 1)"""


def last_click_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return purchases and spend per campaign, using last-click attribution with a 30-day window."""
    return attribute_last_click(
        read_dataset(spark, data_dir, "stored_events"),
        read_dataset(spark, data_dir, "campaigns"),
    )


LAST_CLICK_ATTRIBUTION_SQL = f"""
WITH {CLEANED_CTE}, {CREDITED_PURCHASES},
spend AS (SELECT id AS campaign_id, sum(cost) AS cost FROM cleaned GROUP BY id)
SELECT campaign_id, count(*) AS purchases, cost, cost / count(*) AS cost_per_purchase
FROM credited LEFT JOIN spend USING (campaign_id) GROUP BY campaign_id, cost
"""


def purchase_lag_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each channel's distribution of days from last ad click to purchase, to help choose an attribution window."""
    events, budgets = (
        read_dataset(spark, data_dir, name)
        for name in ("stored_events", "campaign_budgets")
    )
    return compute_purchase_lags(events, budgets)


PURCHASE_LAG_PROFILE_SQL = f"""
WITH {CREDITED_PURCHASES},
lags AS (
    SELECT channel_type, ((epoch_us(purchased_at) - epoch_us(clicked_at)) // 86400000000)::INT AS lag_days
    FROM credited JOIN campaign_budgets USING (campaign_id))
SELECT DISTINCT channel_type, lag_days, count(*) OVER (PARTITION BY channel_type, lag_days) AS purchases,
    cume_dist() OVER (PARTITION BY channel_type ORDER BY lag_days) AS cumulative_share
FROM lags
"""


def channel_removal_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute purchases to ad channels by removal effect: the drop in purchase probability without each channel."""
    events, budgets = (
        read_dataset(spark, data_dir, name)
        for name in ("stored_events", "campaign_budgets")
    )
    return attribute_channels(events, budgets)


def ad_click_reconciliation(
    spark: SparkSession, data_dir: str, lookback: Lookback = DEFAULT_PERIOD
) -> DataFrame:
    """Reconcile each campaign's billed clicks with the clicks recorded on the site."""
    campaigns, events = (
        read_dataset(spark, data_dir, name) for name in ("campaigns", "stored_events")
    )
    return reconcile_clicks(campaigns, events, lookback)


AD_CLICK_RECONCILIATION_SQL = f"""
WITH {CLEANED_CTE},
facts AS (
    SELECT id AS campaign_id, date, cost AS spent, clicks FROM cleaned
    UNION ALL BY NAME
    SELECT {CLICKED_CAMPAIGN_SQL} AS campaign_id, timestamp::DATE AS date, event_id FROM stored_events)
SELECT campaign_id, coalesce(sum(spent), 0) AS cost, coalesce(sum(clicks), 0)::BIGINT AS billed_clicks,
    count(event_id) AS site_clicks, site_clicks / nullif(billed_clicks, 0) AS arrival_rate
FROM facts WHERE campaign_id IS NOT NULL AND date BETWEEN {START_SQL} AND {AS_OF_SQL} GROUP BY campaign_id
"""
