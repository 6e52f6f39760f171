"""Budget pacing, budget reallocation and ad account summaries."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adtally.analytics.spend import compute_daily_spend
from adtally.functions.metrics import ratios
from adtally.functions.numbers import rounded_sum
from adtally.operators.cleaning import get_recent_records
from adtally.operators.joins import join_dimension
from adtally.operators.maintenance import get_last_per_key
from adtally.operators.performance import sum_columns
from adtally.operators.sequences import Sequences, sum_before
from adtally.periods import Lookback
from adtally.schemas import MEASURES
from adtally.scratch import materialize
from adtally.sources.account_reports import list_accounts

MICROS_PER_UNIT = 1_000_000

# Maximum factor by which a reallocation can increase or decrease a budget.
MAX_BUDGET_CHANGE_FACTOR = 2


def compute_budget_pacing(
    campaigns: DataFrame, budgets: DataFrame, lookback: Lookback
) -> DataFrame:
    """Compare each budget with its campaign's daily spend from the start of the lookback through the as-of date."""
    daily_spend = compute_daily_spend(
        campaigns.filter(lookback.contains(F.col("date")))
    ).withColumnRenamed("id", "campaign_id")
    is_over_budget = F.col("cost") * MICROS_PER_UNIT > F.col("amount_micros")
    pacing = (
        budgets.join(daily_spend, "campaign_id", "left")
        .groupBy("campaign_id", "status", "amount_micros")
        .agg(
            F.count("date").cast("int").alias("active_days"),
            F.zeroifnull(F.sum("cost")).cast("double").alias("cost"),
            F.count_if(is_over_budget).cast("int").alias("days_over"),
        )
    )
    return pacing.select(
        "campaign_id",
        "status",
        _daily_budget().alias("daily_budget"),
        "active_days",
        "cost",
        F.when(F.isnotnull("amount_micros"), F.col("days_over")).alias(
            "days_over_budget"
        ),
        F.try_divide("cost", _daily_budget() * F.col("active_days")).alias(
            "utilisation"
        ),
    )


def summarize_accounts(
    campaigns: DataFrame, budgets: DataFrame, reports: DataFrame, lookback: Lookback
) -> DataFrame:
    """Aggregate performance per ad account, with its latest name. Campaigns without a budget have a null account."""
    per_campaign = (
        get_recent_records(campaigns, lookback)
        .groupBy(F.col("id").alias("campaign_id"))
        .agg(*sum_columns())
    )
    accounts = (
        per_campaign.join(budgets, "campaign_id", "left")
        .groupBy("customer_id")
        .agg(F.count("*").alias("campaign_count"), *sum_columns())
    )
    account_metadata = get_last_per_key(
        list_accounts(reports), "customer_id", ["batch_id", "result_index"]
    )
    enriched = accounts.join(account_metadata, "customer_id", "left")
    columns = [
        "customer_id",
        "descriptive_name",
        "currency_code",
        "campaign_count",
        *MEASURES,
    ]
    return enriched.select(*columns).withColumns(ratios())


def reallocate_budgets(
    campaigns: DataFrame, budgets: DataFrame, lookback: Lookback
) -> DataFrame:
    """Reallocate each account's enabled daily budget in proportion to conversions, clamped to 0.5x-2x of each budget.

    If the bounds prevent allocating the full amount, campaigns with conversions get twice their budget and
    the others get half.
    """
    campaign_conversions = (
        get_recent_records(campaigns, lookback)
        .groupBy(F.col("id").alias("campaign_id"))
        .agg(rounded_sum("conversions"))
    )
    enabled_budgets = budgets.filter(
        (F.col("status") == "ENABLED") & (F.col("amount_micros") > 0)
    )
    enabled_budgets = materialize(
        enabled_budgets.join(campaign_conversions, "campaign_id", "left").select(
            "campaign_id",
            "customer_id",
            F.col("amount_micros").cast("decimal(20,0)"),
            F.greatest("conversions", F.lit(0)).alias("conversions"),
        )
    )
    conversions = F.col("conversions").cast("double")
    target_micros = F.col("micros_per_conversion") * conversions
    proposed_micros = F.least(
        F.greatest(target_micros, _min_budget_micros().cast("double")),
        _max_budget_micros().cast("double"),
    )
    return join_dimension(
        enabled_budgets,
        materialize(_solve_budget_per_conversion(enabled_budgets)),
        ["customer_id"],
        "left",
    ).select(
        "campaign_id",
        "customer_id",
        _daily_budget().alias("daily_budget"),
        conversions,
        (proposed_micros / MICROS_PER_UNIT).alias("proposed_budget"),
    )


def _solve_budget_per_conversion(enabled_budgets: DataFrame) -> DataFrame:
    """For each account with conversions, find the budget per conversion at which its proposals sum to its budget.

    The sum of the proposals is a non-decreasing, piecewise linear function of that price, with breakpoints at each
    campaign's lower and upper bound. Running sums over the breakpoints give each linear segment, and the last
    segment that starts within the account's budget is solved in closed form.
    """
    conversions = F.col("conversions")

    def build_breakpoint(bound: Column, sign: int) -> Column:
        return F.struct(
            (bound.cast("double") / conversions.cast("double")).alias("price"),
            (conversions * sign).alias("slope_change"),
            (bound * -sign).cast("decimal(28,1)").alias("fixed_change"),
        )

    breakpoints = enabled_budgets.filter(conversions > 0).select(
        "customer_id",
        "campaign_id",
        F.inline(
            F.array(
                build_breakpoint(_min_budget_micros(), 1),
                build_breakpoint(_max_budget_micros(), -1),
            )
        ),
    )
    linear_segments = (
        Sequences.of(breakpoints, "customer_id", ["price", "campaign_id"])
        .with_running(
            slope=sum_before(F.col("slope_change")),
            fixed=sum_before(F.col("fixed_change")),
        )
        .rows()
    )
    # Budget remaining per account after every campaign receives its minimum.
    surplus = materialize(
        enabled_budgets.groupBy("customer_id").agg(
            F.sum(F.col("amount_micros") - _min_budget_micros()).alias("spare")
        )
    )
    slope = (F.col("slope") + F.col("slope_change")).cast("double")
    available_micros = (F.col("spare") - F.col("fixed") - F.col("fixed_change")).cast(
        "double"
    )
    feasible_segments = join_dimension(
        linear_segments, surplus, ["customer_id"]
    ).filter(slope * F.col("price") <= available_micros)
    solution = F.coalesce(F.try_divide(available_micros, slope), F.col("price"))
    last_segment_solution = F.max_by(solution, F.struct("price", "campaign_id"))
    return feasible_segments.groupBy("customer_id").agg(
        last_segment_solution.alias("micros_per_conversion")
    )


def _daily_budget() -> Column:
    return F.col("amount_micros").cast("double") / MICROS_PER_UNIT


def _min_budget_micros() -> Column:
    return F.col("amount_micros") / MAX_BUDGET_CHANGE_FACTOR


def _max_budget_micros() -> Column:
    return F.col("amount_micros") * MAX_BUDGET_CHANGE_FACTOR
