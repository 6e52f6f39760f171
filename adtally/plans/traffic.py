"""Site traffic queries: engagement and user journeys."""

from pyspark.sql import DataFrame, SparkSession

from adtally.analytics.engagement import (
    compute_daily_interactions,
    build_daily_overview,
    purchase_rates_by_depth,
    build_retention_cohorts,
    traffic_by_hour_of_week,
)
from adtally.analytics.journeys import (
    compute_funnel,
    summarize_landing_pages,
    compute_page_transitions,
    compute_page_purchase_probabilities,
)
from adtally.jobs.user_profiles import store_user_profiles
from adtally.plans.shared import (
    CLEANED_CTE,
    CLICKED_CAMPAIGN_SQL,
    PAGE_SQL,
    TRACKED_CTE,
    VISIT_LIST,
    sessions_sql,
)
from adtally.scratch import scratch_folder
from adtally.sources.datasets import read_dataset
from adtally.sources.table import Table


def user_profile_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and store each user's profile: activity, purchases and first-touch campaign."""
    input_dfs = (
        read_dataset(spark, data_dir, name)
        for name in ("user_interactions", "web_sessions", "stored_events")
    )
    return store_user_profiles(
        *input_dfs, Table(spark, scratch_folder(spark, "user-profiles"))
    )


USER_PROFILE_JOB_SQL = f"""
WITH activity AS (
    SELECT *, visit_date AS day FROM (FROM user_interactions UNION SELECT {VISIT_LIST} FROM web_sessions)
    UNION ALL BY NAME SELECT *, timestamp::DATE AS day, {CLICKED_CAMPAIGN_SQL} AS campaign FROM stored_events)
SELECT user_id, min(day) AS first_seen, max(day) AS last_seen, count(DISTINCT day)::INT AS active_days,
    count(*) - count(event_id) AS visits, coalesce(sum(page_views), 0)::BIGINT AS page_views,
    coalesce(sum(session_duration), 0)::BIGINT AS session_duration, count(event_id) AS event_count,
    count(campaign) AS ad_clicks, count(*) FILTER (event_type = 'purchase') AS purchases,
    first(campaign ORDER BY timestamp, event_id) FILTER (campaign IS NOT NULL AND timestamp IS NOT NULL)
        AS first_campaign_id,
    max(timestamp) FILTER (event_type = 'purchase') AS last_purchase_at
FROM activity WHERE user_id IS NOT NULL GROUP BY user_id
"""


def interactions_from_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute sessions, page views, bounce rate and duration per user and day from stored events."""
    return compute_daily_interactions(read_dataset(spark, data_dir, "stored_events"))


INTERACTIONS_FROM_EVENTS_SQL = f"""
WITH {TRACKED_CTE}, {sessions_sql("tracked")}
SELECT user_id, session_start::DATE AS visit_date, count(*) AS sessions, sum(page_views)::BIGINT AS page_views,
    avg((event_count = 1)::INT) AS bounce_rate,
    (sum(epoch_us(session_end) - epoch_us(session_start)) // 1000000)::BIGINT AS session_duration
FROM sessions GROUP BY ALL
"""


def purchase_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count users who reach each funnel step in order: home, product, cart, checkout and purchase."""
    return compute_funnel(read_dataset(spark, data_dir, "stored_events"))


PURCHASE_FUNNEL_SQL = f"""
WITH RECURSIVE {TRACKED_CTE},
steps (step, step_name) AS (VALUES (1, '/home'), (2, '/product'), (3, '/cart'), (4, '/checkout'), (5, 'purchase')),
matches AS (
    SELECT user_id, timestamp, step FROM tracked JOIN steps ON step < 5 AND step_name = {PAGE_SQL}
    UNION ALL SELECT user_id, timestamp, 5 FROM tracked WHERE event_type = 'purchase'),
reached AS (
    SELECT user_id, step, min(timestamp) AS arrived_at FROM matches WHERE step = 1 GROUP BY ALL
    UNION ALL
    SELECT m.user_id, m.step, min(m.timestamp)
    FROM reached r JOIN matches m ON m.user_id = r.user_id AND m.step = r.step + 1 AND m.timestamp > r.arrived_at
    GROUP BY ALL),
counted AS (SELECT step, step_name, count(user_id) AS user_count FROM steps LEFT JOIN reached USING (step) GROUP BY ALL)
SELECT *, user_count / nullif(lag(user_count) OVER (ORDER BY step), 0) AS step_rate FROM counted
"""


def landing_page_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize session depth, bounce rate and purchase rate by landing page."""
    return summarize_landing_pages(read_dataset(spark, data_dir, "stored_events"))


LANDING_PAGE_PERFORMANCE_SQL = f"""
WITH {TRACKED_CTE}, {sessions_sql("tracked")},
landed AS (
    SELECT s.*, {PAGE_SQL} AS landing_page
    FROM sessions s JOIN tracked e ON e.user_id = s.user_id AND e.timestamp = s.session_start
    QUALIFY row_number() OVER (PARTITION BY s.user_id, session_start ORDER BY event_id) = 1)
SELECT landing_page, count(*) AS sessions, avg(page_views) AS mean_page_views,
    avg((event_count = 1)::INT) AS bounce_rate, avg((purchases > 0)::INT) AS purchase_rate
FROM landed GROUP BY landing_page
"""


def page_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count, probability and mean duration of each page-to-page transition."""
    return compute_page_transitions(read_dataset(spark, data_dir, "stored_events"))


PAGE_TRANSITIONS_SQL = f"""
WITH {TRACKED_CTE},
steps AS (
    SELECT {PAGE_SQL} AS from_page, lead({PAGE_SQL}) OVER in_order AS to_page,
        (epoch_us(lead(timestamp) OVER in_order) - epoch_us(timestamp)) / 1e6 AS pause
    FROM tracked WHERE event_type = 'page_view' AND {PAGE_SQL} <> ''
    WINDOW in_order AS (PARTITION BY user_id ORDER BY timestamp, event_id))
SELECT from_page, to_page, count(*) AS moves, count(*) / sum(count(*)) OVER (PARTITION BY from_page) AS share,
    avg(pause) AS mean_seconds
FROM steps WHERE pause <= 1800 GROUP BY from_page, to_page
"""


def page_purchase_probability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the probability of an eventual purchase from each page, using observed page transitions."""
    return compute_page_purchase_probabilities(
        read_dataset(spark, data_dir, "stored_events")
    )


def weekly_retention_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group users into cohorts by first active week and compute weekly retention."""
    return build_retention_cohorts(read_dataset(spark, data_dir, "stored_events"))


WEEKLY_RETENTION_COHORTS_SQL = f"""
WITH {TRACKED_CTE},
members AS (SELECT user_id, date_trunc('week', min(timestamp))::DATE AS cohort_week FROM tracked GROUP BY user_id),
sizes AS (SELECT cohort_week, count(*) AS cohort_size FROM members GROUP BY cohort_week),
activity AS (
    SELECT cohort_week, ((timestamp::DATE - cohort_week) // 7)::INT AS week_offset,
        count(DISTINCT user_id) AS active_users
    FROM tracked JOIN members USING (user_id) GROUP BY ALL)
SELECT cohort_week, week_offset, cohort_size, active_users, active_users / cohort_size AS retention
FROM activity JOIN sizes USING (cohort_week)
"""


def engagement_purchase_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute purchase rates in the 30 days after each user's stored visit, grouped by its page views."""
    users_df, events_df = (
        read_dataset(spark, data_dir, name)
        for name in ("user_interactions", "stored_events")
    )
    return purchase_rates_by_depth(users_df, events_df)


ENGAGEMENT_PURCHASE_RATES_SQL = """
WITH users AS (
    SELECT *, (
        SELECT count(*) FROM stored_events e
        WHERE e.user_id = u.user_id AND event_type = 'purchase'
            AND timestamp::DATE BETWEEN visit_date AND visit_date + 30
    ) AS bought
    FROM user_interactions u WHERE visit_date IS NOT NULL)
SELECT page_views, count(*) AS user_count, count(*) FILTER (bought > 0) AS buyers, sum(bought)::BIGINT AS purchases,
    buyers / user_count AS purchase_rate, avg(bounce_rate) FILTER (isfinite(bounce_rate)) AS mean_bounce_rate,
    avg(session_duration) AS mean_session_duration
FROM users GROUP BY page_views
"""


def hour_of_week_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count page views, ad clicks and purchases by weekday and hour to inform ad scheduling."""
    return traffic_by_hour_of_week(read_dataset(spark, data_dir, "stored_events"))


HOUR_OF_WEEK_TRAFFIC_SQL = f"""
SELECT isodow(timestamp)::INT AS weekday, hour(timestamp)::INT AS hour,
    count(*) FILTER (event_type = 'page_view') AS page_views, count({CLICKED_CAMPAIGN_SQL}) AS ad_clicks,
    count(*) FILTER (event_type = 'purchase') AS purchases, purchases / nullif(ad_clicks, 0) AS purchases_per_ad_click
FROM stored_events WHERE timestamp IS NOT NULL GROUP BY 1, 2
"""


def daily_spend_and_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a daily overview of ad spend, tracked visits, site users and purchases."""
    input_dfs = (
        read_dataset(spark, data_dir, name)
        for name in ("campaigns", "web_sessions", "stored_events")
    )
    return build_daily_overview(*input_dfs)


DAILY_SPEND_AND_TRAFFIC_SQL = f"""
WITH {CLEANED_CTE},
facts AS (
    SELECT date, cost AS spent, clicks FROM cleaned
    UNION ALL BY NAME SELECT visit_date AS date, 1 AS visit FROM (SELECT DISTINCT {VISIT_LIST} FROM web_sessions)
    UNION ALL BY NAME SELECT timestamp::DATE AS date, user_id, event_type FROM stored_events)
SELECT date, coalesce(sum(spent), 0) AS cost, coalesce(sum(clicks), 0)::BIGINT AS ad_clicks, count(visit) AS visits,
    count(DISTINCT user_id) AS site_users, count(*) FILTER (event_type = 'purchase') AS purchases,
    cost / nullif(purchases, 0) AS cost_per_purchase
FROM facts WHERE date IS NOT NULL GROUP BY date
"""
