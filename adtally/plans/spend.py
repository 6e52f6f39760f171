"""Campaign spend trend and budget queries."""

from pyspark.sql import DataFrame, SparkSession

from adtally.analytics.budgets import (
    compute_budget_pacing,
    reallocate_budgets,
    summarize_accounts,
)
from adtally.analytics.spend import (
    compare_periods,
    find_delivery_gaps,
    compute_spend_concentration,
    detect_spend_spikes,
)
from adtally.jobs.history import backfill_lookbacks
from adtally.periods import Lookback
from adtally.plans.shared import (
    AS_OF_SQL,
    CLEANED_CTE,
    DEFAULT_PERIOD,
    MEASURE_SUMS,
    RATIO_COLUMNS,
    START_SQL,
    rounded_sum_sql,
)
from adtally.scratch import scratch_folder
from adtally.sources.datasets import read_dataset


def campaign_period_comparison(
    spark: SparkSession, data_dir: str, lookback: Lookback = DEFAULT_PERIOD
) -> DataFrame:
    """Compare each campaign's cost, CTR and CPC between the current and previous periods."""
    return compare_periods(read_dataset(spark, data_dir, "campaigns"), lookback)


CAMPAIGN_PERIOD_COMPARISON_SQL = f"""
WITH {CLEANED_CTE},
periods AS (
    SELECT *, {RATIO_COLUMNS} FROM (
        SELECT id, date >= {START_SQL} AS is_current, {MEASURE_SUMS}
        FROM cleaned WHERE date BETWEEN {START_SQL} - 31 AND {AS_OF_SQL} GROUP BY ALL))
SELECT id, CASE WHEN p.cost IS NULL THEN 'new' WHEN c.cost IS NULL THEN 'stopped' ELSE 'both' END AS presence,
    c.cost, c.ctr, c.cpc, p.cost AS previous_cost, p.ctr AS previous_ctr, p.cpc AS previous_cpc,
    if(round(p.cost, 2) <> 0, c.cost / p.cost, NULL) AS cost_ratio
FROM (FROM periods WHERE is_current) c FULL JOIN (FROM periods WHERE NOT is_current) p USING (id)
"""


def campaign_spend_concentration(
    spark: SparkSession, data_dir: str, lookback: Lookback = DEFAULT_PERIOD
) -> DataFrame:
    """Rank campaigns by spend and compute their cumulative share of the total."""
    return compute_spend_concentration(
        read_dataset(spark, data_dir, "campaigns"), lookback
    )


CAMPAIGN_SPEND_CONCENTRATION_SQL = f"""
WITH {CLEANED_CTE},
totals AS (SELECT id, {rounded_sum_sql("cost")} AS spent FROM recent GROUP BY id HAVING spent > 0)
SELECT id, row_number() OVER ranking AS spend_rank, spent::DOUBLE AS cost, spent / sum(spent) OVER () AS cost_share,
    sum(spent) OVER ranking / sum(spent) OVER () AS cumulative_share
FROM totals WINDOW ranking AS (ORDER BY spent DESC, id)
"""


def campaign_lookback_backfill(
    spark: SparkSession, data_dir: str, lookback: Lookback = DEFAULT_PERIOD
) -> DataFrame:
    """Backfill each campaign's lookback totals and ratios as of every date on which it has records."""
    campaigns_df = read_dataset(spark, data_dir, "campaigns")
    return backfill_lookbacks(
        campaigns_df, scratch_folder(spark, "lookback-history"), lookback.days
    ).read()


CAMPAIGN_LOOKBACK_BACKFILL_SQL = f"""
WITH {CLEANED_CTE},
daily AS (SELECT id, date, {MEASURE_SUMS} FROM cleaned WHERE date IS NOT NULL GROUP BY ALL),
totals AS (
    SELECT d.id, a.as_of, count(*)::INT AS active_days, {MEASURE_SUMS}
    FROM (SELECT id, date AS as_of FROM daily) a JOIN daily d ON d.id = a.id AND d.date BETWEEN a.as_of - 30 AND a.as_of
    GROUP BY ALL)
SELECT *, {RATIO_COLUMNS} FROM totals
"""


def campaign_delivery_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find date ranges in which a campaign had no impressions before resuming delivery."""
    return find_delivery_gaps(read_dataset(spark, data_dir, "campaigns"))


CAMPAIGN_DELIVERY_GAPS_SQL = """
SELECT id, date + 1 AS gap_start, lead(date) OVER in_order - 1 AS gap_end,
    (lead(date) OVER in_order - date - 1)::INT AS gap_days
FROM (SELECT DISTINCT id, date FROM campaigns WHERE impressions > 0 AND date IS NOT NULL)
WINDOW in_order AS (PARTITION BY id ORDER BY date) QUALIFY gap_days > 0
"""


def campaign_spend_spikes(
    spark: SparkSession, data_dir: str, lookback: Lookback = DEFAULT_PERIOD
) -> DataFrame:
    """Detect days on which a campaign's spend exceeded three times its trailing daily mean."""
    return detect_spend_spikes(
        read_dataset(spark, data_dir, "campaigns"), lookback.days
    )


CAMPAIGN_SPEND_SPIKES_SQL = f"""
WITH {CLEANED_CTE},
daily AS (SELECT id, date, {rounded_sum_sql("cost")} AS spent FROM cleaned WHERE date IS NOT NULL GROUP BY ALL)
SELECT d.id, d.date, d.spent::DOUBLE AS cost, avg(h.spent) AS baseline_cost, count(*)::INT AS history_days
FROM daily d JOIN daily h ON h.id = d.id AND h.date BETWEEN d.date - 30 AND d.date - 1
GROUP BY d.id, d.date, d.spent HAVING count(*) >= 7 AND sum(h.spent) > 0 AND d.spent * count(*) > 3 * sum(h.spent)
"""


def budget_pacing(
    spark: SparkSession, data_dir: str, lookback: Lookback = DEFAULT_PERIOD
) -> DataFrame:
    """Compare each campaign's daily spend with its daily budget over the lookback period."""
    campaigns_df, budgets_df = (
        read_dataset(spark, data_dir, name)
        for name in ("campaigns", "campaign_budgets")
    )
    return compute_budget_pacing(campaigns_df, budgets_df, lookback)


BUDGET_PACING_SQL = f"""
WITH {CLEANED_CTE},
daily AS (SELECT id, date, {rounded_sum_sql("cost")} AS spent FROM recent WHERE date <= {AS_OF_SQL} GROUP BY ALL)
SELECT campaign_id, status, amount_micros / 1000000 AS daily_budget, count(date)::INT AS active_days,
    coalesce(sum(spent), 0)::DOUBLE AS cost,
    if(amount_micros IS NULL, NULL, count(*) FILTER (spent * 1000000 > amount_micros))::INT AS days_over_budget,
    cost / nullif(daily_budget * active_days, 0) AS utilisation
FROM campaign_budgets LEFT JOIN daily ON id = campaign_id GROUP BY campaign_id, status, amount_micros
"""


def account_spend_summary(
    spark: SparkSession, data_dir: str, lookback: Lookback = DEFAULT_PERIOD
) -> DataFrame:
    """Aggregate performance by ad account, using each account's latest reported name and currency."""
    input_dfs = (
        read_dataset(spark, data_dir, name)
        for name in ("campaigns", "campaign_budgets", "account_reports")
    )
    return summarize_accounts(*input_dfs, lookback)


ACCOUNT_SPEND_SUMMARY_SQL = f"""
WITH {CLEANED_CTE},
accounts AS (
    SELECT customer_id, count(DISTINCT id) AS campaign_count, {MEASURE_SUMS}
    FROM recent LEFT JOIN campaign_budgets ON campaign_id = id GROUP BY customer_id),
listed AS (
    SELECT batch_id, generate_subscripts(results, 1) AS place, unnest(results).customer AS c FROM account_reports),
names AS (
    SELECT c.id AS customer_id, c.descriptive_name, c.currency_code FROM listed
    QUALIFY row_number() OVER (PARTITION BY c.id ORDER BY batch_id DESC, place DESC) = 1)
SELECT customer_id, descriptive_name, currency_code, campaign_count, impressions, clicks, conversions, cost,
    {RATIO_COLUMNS}
FROM accounts LEFT JOIN names USING (customer_id)
"""


def budget_reallocation(
    spark: SparkSession, data_dir: str, lookback: Lookback = DEFAULT_PERIOD
) -> DataFrame:
    """Reallocate each account's daily budget towards converting campaigns, at most halving or doubling each budget."""
    campaigns_df, budgets_df = (
        read_dataset(spark, data_dir, name)
        for name in ("campaigns", "campaign_budgets")
    )
    return reallocate_budgets(campaigns_df, budgets_df, lookback)
