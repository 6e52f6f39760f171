"""Dashboard extracts and keyword reports."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from adtally.analytics.dashboard import (
    build_audience_cube,
    mean_ctr_by_country,
    mean_ctr_by_geography,
    totals_by_dimension,
)
from adtally.analytics.keywords import (
    find_overlapping_keywords,
    get_top_keywords,
    find_wasted_spend,
)
from adtally.jobs.campaign_analysis import publish_analysis
from adtally.operators.performance import analyze_segments
from adtally.periods import Lookback
from adtally.plans.shared import (
    ANALYSIS_CTE,
    CLEANED_CTE,
    DEFAULT_PERIOD,
    MEASURE_SUMS,
    RATIO_COLUMNS,
    rounded_sum_sql,
)
from adtally.schemas import DIMENSIONS
from adtally.scratch import scratch_folder
from adtally.sources.datasets import read_dataset


def dashboard_publish_job(
    spark: SparkSession, data_dir: str, lookback: Lookback = DEFAULT_PERIOD
) -> DataFrame:
    """Publish the previous and then the current period's analysis to the dashboard folder, and return its contents."""
    campaigns = read_dataset(spark, data_dir, "campaigns")
    location = f"{scratch_folder(spark, 'dashboard')}/analysis"
    publish_analysis(
        campaigns, location, Lookback(lookback.start - timedelta(days=1), lookback.days)
    )
    return publish_analysis(campaigns, location, lookback)


DASHBOARD_PUBLISH_JOB_SQL = f"WITH {ANALYSIS_CTE} SELECT * FROM analysis"


def avg_ctr_by_country(
    spark: SparkSession, data_dir: str, lookback: Lookback = DEFAULT_PERIOD
) -> DataFrame:
    """Return the mean segment CTR per country for the dashboard map."""
    campaigns = read_dataset(spark, data_dir, "campaigns")
    return mean_ctr_by_country(analyze_segments(campaigns, lookback))


AVG_CTR_BY_COUNTRY_SQL = f"WITH {ANALYSIS_CTE} SELECT country, avg(ctr) AS avg_ctr FROM analysis GROUP BY country"


def geo_drilldown(
    spark: SparkSession, data_dir: str, lookback: Lookback = DEFAULT_PERIOD
) -> DataFrame:
    """Return the mean CTR at each drill-down level of the map: overall, country and city."""
    campaigns = read_dataset(spark, data_dir, "campaigns")
    return mean_ctr_by_geography(analyze_segments(campaigns, lookback))


GEO_DRILLDOWN_SQL = f"""
WITH {ANALYSIS_CTE}
SELECT CASE grouping(country, city) WHEN 0 THEN 'city' WHEN 1 THEN 'country' ELSE 'all' END AS geo_level,
    country, city, count(*) AS segments, avg(ctr) AS avg_ctr
FROM analysis GROUP BY ROLLUP (country, city) HAVING count(*) > 0
"""


def measures_by_dimension(
    spark: SparkSession, data_dir: str, lookback: Lookback = DEFAULT_PERIOD
) -> DataFrame:
    """Sum the analysis table's seven metrics for each value of each dimension."""
    return totals_by_dimension(
        analyze_segments(read_dataset(spark, data_dir, "campaigns"), lookback)
    )


MEASURES_BY_DIMENSION_SQL = f"WITH {ANALYSIS_CTE}" + " UNION ALL ".join(f"""
SELECT '{dimension}' AS dimension, {dimension} AS dimension_value, count(*) AS segments, count(name) AS name_count,
    {MEASURE_SUMS}, sum(ctr) AS ctr, sum(conversion_rate) AS conversion_rate, sum(cpc) AS cpc
FROM analysis GROUP BY {dimension}
""" for dimension in DIMENSIONS)


def audience_performance_cube(
    spark: SparkSession, data_dir: str, lookback: Lookback = DEFAULT_PERIOD
) -> DataFrame:
    """Aggregate performance for every combination of age group, gender, device and campaign type, with subtotals."""
    return build_audience_cube(read_dataset(spark, data_dir, "campaigns"), lookback)


AUDIENCE_PERFORMANCE_CUBE_SQL = f"""
WITH {CLEANED_CTE},
cells AS (
    SELECT concat_ws(',', if(grouping(age_group) = 0, 'age_group', NULL), if(grouping(gender) = 0, 'gender', NULL),
            if(grouping(device_type) = 0, 'device_type', NULL), if(grouping(campaign_type) = 0, 'campaign_type', NULL))
            AS grouped_by,
        age_group, gender, device_type, campaign_type, {MEASURE_SUMS}
    FROM recent GROUP BY CUBE (age_group, gender, device_type, campaign_type) HAVING count(*) > 0)
SELECT *, {RATIO_COLUMNS} FROM cells
"""


def top_keywords_by_country(
    spark: SparkSession, data_dir: str, lookback: Lookback = DEFAULT_PERIOD
) -> DataFrame:
    """Return the top ten keywords by conversions in each country, with their cost."""
    return get_top_keywords(read_dataset(spark, data_dir, "campaigns"), lookback)


TOP_KEYWORDS_BY_COUNTRY_SQL = f"""
WITH {CLEANED_CTE},
totals AS (
    SELECT country, keyword, sum(clicks)::BIGINT AS clicks,
        {rounded_sum_sql("conversions")}::DOUBLE AS conversions, {rounded_sum_sql("cost")}::DOUBLE AS cost
    FROM recent WHERE keyword <> '' GROUP BY ALL)
SELECT country, row_number() OVER (PARTITION BY country ORDER BY conversions DESC, cost, keyword)::INT AS keyword_rank,
    keyword, clicks, conversions, cost, cost / nullif(conversions, 0) AS cost_per_conversion
FROM totals QUALIFY keyword_rank <= 10
"""


def wasted_keyword_spend(
    spark: SparkSession, data_dir: str, lookback: Lookback = DEFAULT_PERIOD
) -> DataFrame:
    """Find keywords with spend but no conversions in campaigns that have conversions."""
    return find_wasted_spend(read_dataset(spark, data_dir, "campaigns"), lookback)


WASTED_KEYWORD_SPEND_SQL = f"""
WITH {CLEANED_CTE},
keywords AS (
    SELECT id, ad_group, keyword, sum(clicks)::BIGINT AS clicks, {rounded_sum_sql("cost")}::DOUBLE AS spent
    FROM recent GROUP BY ALL HAVING spent > 0 AND {rounded_sum_sql("conversions")} = 0),
converting AS (
    SELECT id, {rounded_sum_sql("cost")}::DOUBLE AS total
    FROM recent GROUP BY id HAVING total > 0 AND {rounded_sum_sql("conversions")} > 0)
SELECT id, ad_group, keyword, clicks, spent AS cost, spent / total AS cost_share
FROM keywords JOIN converting USING (id)
"""


def keyword_overlap(
    spark: SparkSession, data_dir: str, lookback: Lookback = DEFAULT_PERIOD
) -> DataFrame:
    """Find keywords on which an account's campaigns compete, and the best-performing campaign for each."""
    campaigns, budgets = (
        read_dataset(spark, data_dir, name)
        for name in ("campaigns", "campaign_budgets")
    )
    return find_overlapping_keywords(campaigns, budgets, lookback)


KEYWORD_OVERLAP_SQL = f"""
WITH {CLEANED_CTE},
bids AS (
    SELECT customer_id, country, keyword, id,
        {rounded_sum_sql("conversions")} AS converted, {rounded_sum_sql("cost")} AS spent
    FROM recent JOIN campaign_budgets ON campaign_id = id WHERE keyword <> '' GROUP BY ALL),
ranked AS (
    SELECT *, rank() OVER (PARTITION BY customer_id, country, keyword ORDER BY converted DESC, spent, id) AS place
    FROM bids)
SELECT customer_id, country, keyword, count(*) AS campaign_count, sum(converted)::DOUBLE AS conversions,
    sum(spent)::DOUBLE AS cost, min(id) FILTER (place = 1) AS best_campaign_id,
    (sum(spent) FILTER (place > 1))::DOUBLE AS contested_cost
FROM ranked GROUP BY ALL HAVING campaign_count > 1
"""
