"""Queries for the campaign analysis jobs, campaign totals and anomaly detection."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adtally.analytics.explanations import explain_anomalies
from adtally.jobs.campaign_analysis import run_campaign_analysis
from adtally.jobs.row_analytics import run_row_analytics
from adtally.operators.anomalies import (
    flag_anomalies_iteratively,
    detect_peer_anomalies,
    summarize_anomalies,
)
from adtally.operators.cleaning import get_recent_records
from adtally.operators.performance import (
    analyze_segments,
    compute_raw_campaign_totals,
    compute_raw_segment_totals,
)
from adtally.operators.reports import REPORT_TEMPLATES, build_campaign_reports
from adtally.periods import Lookback
from adtally.plans.shared import (
    ANALYSIS_CTE,
    CLEANED_CTE,
    DEFAULT_PERIOD,
    DIMENSION_LIST,
    FILLED_MEASURES,
    FINITE_CTE,
    MEASURE_SUMS,
    SEGMENT_LIST,
    START_SQL,
    exceeds_three_times_mean_sql,
    analysis_sql,
    exact_sum_sql,
    hundredths_sql,
)
from adtally.schemas import ANALYSIS_ROW, DIMENSIONS
from adtally.scratch import scratch_folder
from adtally.sources.datasets import read_dataset
from adtally.sources.table import Table


def campaign_analysis_job(
    spark: SparkSession, data_dir: str, lookback: Lookback = DEFAULT_PERIOD
) -> DataFrame:
    """Run the main job and return each segment's totals, CTR, conversion rate, CPC and anomaly flag."""
    folder = scratch_folder(spark, "campaign-analysis")
    analytics = Table(spark, f"{folder}/campaign_analytics")
    anomalies = Table(spark, f"{folder}/anomalous_campaigns")
    result = run_campaign_analysis(
        read_dataset(spark, data_dir, "campaigns"), analytics, anomalies, lookback
    )
    result.show()
    return result.flagged()


CAMPAIGN_ANALYSIS_JOB_SQL = f"""
WITH {ANALYSIS_CTE}
SELECT * EXCLUDE (cpc_hit, ctr_hit, conversion_hit), cpc_hit OR ctr_hit OR conversion_hit AS is_anomaly
FROM analysis_flagged
"""


def anomaly_table_refresh(
    spark: SparkSession,
    data_dir: str,
    as_of_dates: Sequence[date] = (
        date(2024, 7, 31),
        date(2024, 8, 31),
        date(2024, 10, 31),
    ),
) -> DataFrame:
    """Run the analysis for each date and return the anomaly table, which holds the last non-empty result."""
    folder = scratch_folder(spark, "anomaly-refresh")
    analytics = Table(spark, f"{folder}/campaign_analytics")
    anomalies = Table.create(spark, f"{folder}/anomalous_campaigns", ANALYSIS_ROW)
    for as_of in as_of_dates:
        run_campaign_analysis(
            read_dataset(spark, data_dir, "campaigns"),
            analytics,
            anomalies,
            Lookback(as_of),
        )
    return anomalies.read()


ANOMALY_TABLE_REFRESH_SQL = f"""
WITH {CLEANED_CTE},
{analysis_sql("july", "DATE '2024-07-01'")},
{analysis_sql("august", "DATE '2024-08-01'")},
{analysis_sql("october", "DATE '2024-10-01'")},
runs AS (
    SELECT 1 AS run, * FROM july_flagged
    UNION ALL SELECT 2, * FROM august_flagged
    UNION ALL SELECT 3, * FROM october_flagged)
SELECT * EXCLUDE (run, cpc_hit, ctr_hit, conversion_hit) FROM runs
WHERE cpc_hit OR ctr_hit OR conversion_hit QUALIFY run = max(run) OVER ()
"""


def row_analytics_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the record-level job and return each cleaned record with its CPC, conversion rate and anomaly flag."""
    analytics = Table(spark, scratch_folder(spark, "analytics"))
    result = run_row_analytics(read_dataset(spark, data_dir, "campaigns"), analytics)
    result.show()
    return result.flagged()


ROW_ANALYTICS_JOB_SQL = f"""
WITH {CLEANED_CTE},
rated AS (
    SELECT *, if(clicks = 0, 0, cost / clicks) AS cpc, if(clicks = 0, 0, conversions / clicks) AS conversion_rate
    FROM cleaned)
SELECT *, cpc > 3 * avg(cpc) OVER () OR conversion_rate > 1 AS is_anomaly FROM rated
"""


def row_anomaly_screen_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the record-level job and return the anomalies. Mean CPC excludes records with no clicks and no cost."""
    analytics = Table(spark, scratch_folder(spark, "analytics"))
    result = run_row_analytics(
        read_dataset(spark, data_dir, "campaigns"), analytics, idle_as_null=True
    )
    return result.anomalies.withColumn(
        "cpc_limit", F.lit(result.cpc_limit).cast("double")
    )


ROW_ANOMALY_SCREEN_JOB_SQL = f"""
WITH {CLEANED_CTE},
rated AS (
    SELECT *, CASE WHEN clicks <> 0 THEN cost / clicks WHEN cost <> 0 THEN 0 END AS cpc,
        CASE WHEN clicks <> 0 THEN conversions / clicks WHEN conversions <> 0 THEN 0 END AS conversion_rate
    FROM cleaned)
SELECT *, 3 * avg(cpc) OVER () AS cpc_limit FROM rated QUALIFY cpc > cpc_limit OR conversion_rate > 1
"""


def clean_campaign_records(
    spark: SparkSession, data_dir: str, lookback: Lookback = DEFAULT_PERIOD
) -> DataFrame:
    """Return the analysis input: deduplicated records within the lookback, with missing measures filled."""
    return get_recent_records(read_dataset(spark, data_dir, "campaigns"), lookback)


CLEAN_CAMPAIGN_RECORDS_SQL = f"WITH {CLEANED_CTE} SELECT * FROM recent"


def campaign_totals(
    spark: SparkSession, data_dir: str, lookback: Lookback = DEFAULT_PERIOD
) -> DataFrame:
    """Return raw totals per campaign over the lookback, without cleaning."""
    return compute_raw_campaign_totals(
        read_dataset(spark, data_dir, "campaigns"), lookback
    )


CAMPAIGN_TOTALS_SQL = f"WITH {FINITE_CTE} SELECT id, name, {MEASURE_SUMS} FROM finite WHERE date >= {START_SQL} GROUP BY ALL"


def segment_totals(
    spark: SparkSession, data_dir: str, lookback: Lookback = DEFAULT_PERIOD
) -> DataFrame:
    """Return raw totals per campaign and audience segment over the lookback, without cleaning."""
    return compute_raw_segment_totals(
        read_dataset(spark, data_dir, "campaigns"), lookback
    )


SEGMENT_TOTALS_SQL = f"""
WITH {FINITE_CTE}
SELECT id, name, {MEASURE_SUMS}, {DIMENSION_LIST} FROM finite WHERE date >= {START_SQL} GROUP BY ALL
"""


def campaign_report_text(
    spark: SparkSession, data_dir: str, lookback: Lookback = DEFAULT_PERIOD
) -> DataFrame:
    """Build the seven-line English text report for each campaign."""
    return build_campaign_reports(
        read_dataset(spark, data_dir, "campaigns"), lookback, REPORT_TEMPLATES["en"]
    )


REPORT_FIGURES = f"""filled AS (SELECT id, name, {FILLED_MEASURES} FROM campaigns WHERE date >= {START_SQL}),
totals AS (
    SELECT id, name, sum(impressions)::BIGINT AS impressions, sum(clicks)::BIGINT AS clicks,
        {exact_sum_sql("conversions")} AS conversions, {exact_sum_sql("cost")} AS cost
    FROM filled GROUP BY ALL),
figures AS (
    SELECT id, name, impressions, clicks, round(t.conversions, 2) AS conversions, round(t.cost, 2) AS cost,
        {hundredths_sql("clicks", "impressions", 100)} * 0.01 AS ctr,
        {hundredths_sql("t.conversions", "clicks", 100)} * 0.01 AS rate
    FROM totals t)"""

CAMPAIGN_REPORT_TEXT_SQL = f"""
WITH {REPORT_FIGURES}
SELECT id, name, concat_ws(chr(10), 'Campaign: ' || coalesce(name, 'Unknown'), '  Impressions: ' || impressions,
    '  Ad clicks: ' || clicks, '  Ad conversions: ' || conversions, '  Cost: $' || cost,
    '  Click-through rate: ' || ctr || '%', '  Conversion rate: ' || rate || '%') AS report
FROM figures
"""


def anomaly_summary(
    spark: SparkSession, data_dir: str, lookback: Lookback = DEFAULT_PERIOD
) -> DataFrame:
    """Return the means used for the anomaly thresholds and the number of segments each rule flags."""
    return summarize_anomalies(
        analyze_segments(read_dataset(spark, data_dir, "campaigns"), lookback)
    )


ANOMALY_SUMMARY_SQL = f"""
WITH {ANALYSIS_CTE}
SELECT count(*) AS row_count, avg(cpc) AS mean_cpc, avg(ctr) AS mean_ctr, count(*) FILTER (cpc_hit) AS cpc_hits,
    count(*) FILTER (ctr_hit) AS ctr_hits, count(*) FILTER (conversion_hit) AS conversion_hits,
    count(*) FILTER (cpc_hit OR ctr_hit OR conversion_hit) AS anomaly_count
FROM analysis_flagged
"""


def peer_group_anomalies(
    spark: SparkSession, data_dir: str, lookback: Lookback = DEFAULT_PERIOD
) -> DataFrame:
    """Find segments whose CPC or CTR exceeds three times the mean for their country and campaign type."""
    return detect_peer_anomalies(
        analyze_segments(read_dataset(spark, data_dir, "campaigns"), lookback)
    )


PEER_GROUP_ANOMALIES_SQL = f"""
WITH {ANALYSIS_CTE}
SELECT {SEGMENT_LIST}, cpc, ctr, avg(cpc) OVER peers AS peer_mean_cpc, avg(ctr) OVER peers AS peer_mean_ctr
FROM analysis WINDOW peers AS (PARTITION BY country, campaign_type)
QUALIFY {exceeds_three_times_mean_sql("cpc", "peers")} OR {exceeds_three_times_mean_sql("ctr", "peers")}
"""


def anomaly_explanations(
    spark: SparkSession, data_dir: str, lookback: Lookback = DEFAULT_PERIOD
) -> DataFrame:
    """Find combinations of dimension values with at least twice the overall anomaly rate."""
    return explain_anomalies(
        analyze_segments(read_dataset(spark, data_dir, "campaigns"), lookback)
    )


ANOMALY_EXPLANATIONS_SQL = f"""
WITH {ANALYSIS_CTE},
judged AS (SELECT *, cpc_hit OR ctr_hit OR conversion_hit AS flagged FROM analysis_flagged),
overall AS (SELECT count(*) AS all_segments, count(*) FILTER (flagged) AS all_anomalies FROM judged),
patterns AS (
    SELECT {", ".join(f"if(mask & {1 << bit} > 0, {name}, NULL) AS {name}" for bit, name in enumerate(DIMENSIONS))},
        count(*) AS segments, count(*) FILTER (flagged) AS anomalies
    FROM (SELECT *, unnest(range(1, {1 << len(DIMENSIONS)})) AS mask FROM judged) j
    WHERE {" AND ".join(f"(mask & {1 << bit} = 0 OR j.{name} IS NOT NULL)" for bit, name in enumerate(DIMENSIONS))}
    GROUP BY ALL)
SELECT patterns.*, anomalies / segments * all_segments / all_anomalies AS lift FROM patterns, overall
WHERE anomalies >= 5 AND 100 * anomalies >= all_anomalies AND anomalies * all_segments >= 2 * segments * all_anomalies
"""


def iterative_anomaly_peeling(
    spark: SparkSession, data_dir: str, lookback: Lookback = DEFAULT_PERIOD
) -> DataFrame:
    """Return the anomalies found by reapplying the rules to unflagged segments until no more are flagged."""
    return flag_anomalies_iteratively(
        analyze_segments(read_dataset(spark, data_dir, "campaigns"), lookback)
    )


ITERATIVE_ANOMALY_PEELING_SQL = f"""
WITH RECURSIVE {ANALYSIS_CTE},
passes AS (
    SELECT {SEGMENT_LIST}, ctr, conversion_rate, cpc, 0 AS found_in_round, false AS flagged, true AS goes_on
    FROM analysis
    UNION ALL
    SELECT *, bool_or(flagged) OVER () FROM (
        SELECT {SEGMENT_LIST}, ctr, conversion_rate, cpc, found_in_round + 1,
            {exceeds_three_times_mean_sql("cpc")} OR {exceeds_three_times_mean_sql("ctr")} OR conversion_rate > 100 AS flagged
        FROM passes p WHERE goes_on AND NOT p.flagged))
SELECT * EXCLUDE (flagged, goes_on) FROM passes WHERE flagged
"""
