"""Streaming queries, each returning its output table after all available input is processed."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from adtally.periods import Lookback
from adtally.plans.shared import (
    CLEANED_CTE,
    DECODED_CAMPAIGNS_CTE,
    DEFAULT_PERIOD,
    MEASURE_SUMS,
    PAGE_SQL,
    RATIO_COLUMNS,
    sessions_sql,
)
from adtally.scratch import scratch_folder
from adtally.sources.datasets import read_dataset, stream_dataset
from adtally.sources.table import Table
from adtally.streaming.campaigns import keep_campaign_metrics, raise_campaign_alerts
from adtally.streaming.deduplication import keep_unrepeated_events
from adtally.streaming.runner import StreamRun
from adtally.streaming.signals import (
    keep_abandoned_carts,
    keep_click_bursts,
    keep_purchase_matches,
)
from adtally.streaming.traffic import keep_hourly_counts, keep_sessions

DISTINCT_EVENTS = """timed AS (
    SELECT DISTINCT event_id, timestamp, user_id, event_type, url FROM user_events WHERE timestamp IS NOT NULL),
tracked AS (FROM timed WHERE user_id IS NOT NULL)"""


def stream_dedup_within_horizon(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate site events by event ID within a one-day horizon."""
    return _run_stream_to_completion(
        keep_unrepeated_events, stream_dataset(spark, data_dir, "user_events")
    )


def stream_campaign_running_metrics(
    spark: SparkSession, data_dir: str, lookback: Lookback = DEFAULT_PERIOD
) -> DataFrame:
    """Maintain running totals and ratios for each campaign as its records arrive."""
    return _run_stream_to_completion(
        keep_campaign_metrics, stream_dataset(spark, data_dir, "campaigns"), lookback
    )


STREAM_CAMPAIGN_RUNNING_METRICS_SQL = f"""
WITH {CLEANED_CTE}
SELECT *, {RATIO_COLUMNS} FROM (SELECT id, count(*) AS records, {MEASURE_SUMS} FROM recent GROUP BY id)
"""


def stream_campaign_anomaly_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit an alert for each campaign message that exceeds a 100% conversion rate or the historical CPC threshold."""
    history_df = read_dataset(spark, data_dir, "campaigns")
    return _run_stream_to_completion(
        raise_campaign_alerts,
        stream_dataset(spark, data_dir, "campaign_messages"),
        history_df,
    )


STREAM_CAMPAIGN_ANOMALY_ALERTS_SQL = f"""
WITH {CLEANED_CTE}, {DECODED_CAMPAIGNS_CTE},
rated AS (
    SELECT seq, name, date, coalesce(cost / nullif(clicks, 0), 0) AS cpc,
        coalesce(conversions / nullif(clicks, 0), 0) AS conversion_rate,
        (SELECT 3 * avg(if(clicks = 0, 0, cost / clicks)) FROM cleaned) AS cpc_limit
    FROM accepted)
SELECT *,
    CASE WHEN conversion_rate <= 1 THEN 'cpc' WHEN cpc > cpc_limit THEN 'both' ELSE 'conversion_rate' END AS reason
FROM rated WHERE cpc > cpc_limit OR conversion_rate > 1
"""


def stream_hourly_event_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain running counts of distinct events by hour, event type and page."""
    return _run_stream_to_completion(
        keep_hourly_counts, stream_dataset(spark, data_dir, "user_events")
    )


STREAM_HOURLY_EVENT_COUNTS_SQL = f"""
WITH {DISTINCT_EVENTS}
SELECT date_trunc('hour', timestamp) AS hour_start, event_type, {PAGE_SQL} AS page, count(*) AS event_count
FROM timed GROUP BY ALL
"""


def stream_user_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize the event stream by user, merging sessions when a late event closes the gap between them."""
    return _run_stream_to_completion(
        keep_sessions, stream_dataset(spark, data_dir, "user_events")
    )


STREAM_USER_SESSIONS_SQL = (
    f"WITH {DISTINCT_EVENTS}, {sessions_sql('tracked')} SELECT * FROM sessions"
)


def stream_click_to_purchase(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each streamed purchase to the user's latest click in the preceding 30 minutes."""
    return _run_stream_to_completion(
        keep_purchase_matches, stream_dataset(spark, data_dir, "user_events")
    )


STREAM_CLICK_TO_PURCHASE_SQL = f"""
WITH {DISTINCT_EVENTS}
SELECT p.event_id AS purchase_id, p.user_id, p.timestamp AS purchased_at,
    c.event_id AS click_id, c.timestamp AS clicked_at
FROM (FROM tracked WHERE event_type = 'purchase') p
LEFT JOIN (FROM tracked WHERE event_type = 'click') c
    ON c.user_id = p.user_id AND c.timestamp BETWEEN p.timestamp - INTERVAL 30 MINUTE AND p.timestamp
QUALIFY row_number() OVER (
    PARTITION BY p.event_id, p.user_id, p.timestamp, p.url ORDER BY c.timestamp DESC, c.event_id DESC) = 1
"""


def stream_abandoned_carts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect users who viewed their cart and made no purchase in the following hour."""
    return _run_stream_to_completion(
        keep_abandoned_carts, stream_dataset(spark, data_dir, "user_events")
    )


STREAM_ABANDONED_CARTS_SQL = f"""
WITH {DISTINCT_EVENTS},
steps AS (FROM tracked WHERE event_type = 'purchase' OR (event_type = 'page_view' AND {PAGE_SQL} = '/cart')),
carts AS (
    SELECT DISTINCT user_id, timestamp AS cart_at, timestamp + INTERVAL 60 MINUTE AS abandoned_at
    FROM steps WHERE event_type = 'page_view')
SELECT c.* FROM carts c
ANTI JOIN steps s ON s.user_id = c.user_id AND s.timestamp > cart_at AND s.timestamp <= abandoned_at
WHERE abandoned_at <= (SELECT max(timestamp) FROM tracked)
"""


def stream_click_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect likely click fraud: users with 20 or more clicks in a five-minute sliding window."""
    return _run_stream_to_completion(
        keep_click_bursts, stream_dataset(spark, data_dir, "user_events")
    )


STREAM_CLICK_BURSTS_SQL = f"""
WITH {DISTINCT_EVENTS},
placed AS (
    SELECT user_id, date_trunc('minute', timestamp) - to_minutes(unnest(range(5))) AS window_start
    FROM tracked WHERE event_type = 'click')
SELECT user_id, window_start, window_start + INTERVAL 5 MINUTE AS window_end, count(*) AS click_count
FROM placed GROUP BY user_id, window_start HAVING click_count >= 20
"""


def _run_stream_to_completion(
    start: Callable[..., StreamingQuery], stream_df: DataFrame, *args: object
) -> DataFrame:
    """Stream all available input into a new table and return its rows without the partition column."""
    spark = stream_df.sparkSession
    folder = scratch_folder(spark, "live-table")
    start(
        stream_df, f"{folder}/table", StreamRun(f"{folder}/checkpoint"), *args
    ).awaitTermination()
    return Table(spark, f"{folder}/table").read().drop("day")
