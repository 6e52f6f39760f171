"""CTR, conversion rate and CPC, computed from the impressions, clicks, conversions and cost columns."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from adtally.functions.numbers import ratio_or_zero, rounded_ratio

PERCENT = 100
FRACTION = 1


def click_through_rate() -> Column:
    """Return clicks as a percentage of impressions, or 0 if there are no impressions."""
    return ratio_or_zero(float(PERCENT) * F.col("clicks"), F.col("impressions"))


def conversion_rate(scale: int = PERCENT) -> Column:
    """Return conversions per ``scale`` clicks, or 0 if there are no clicks."""
    return ratio_or_zero(float(scale) * F.col("conversions"), F.col("clicks"))


def cost_per_click() -> Column:
    """Return the cost per click, or 0 if there are no clicks."""
    return ratio_or_zero(F.col("cost"), F.col("clicks"))


def ratios() -> dict[str, Column]:
    """Return unrounded CTR, conversion rate and CPC, keyed by column name. Both rates are percentages."""
    return {
        "ctr": click_through_rate(),
        "conversion_rate": conversion_rate(),
        "cpc": cost_per_click(),
    }


def rounded_ratios() -> dict[str, Column]:
    """Return CTR, conversion rate and CPC from exact totals as two-place decimals, keyed by column name."""
    return {
        "ctr": rounded_ratio(F.col("clicks"), F.col("impressions"), PERCENT),
        "conversion_rate": rounded_ratio(
            F.col("conversions"), F.col("clicks"), PERCENT
        ),
        "cpc": rounded_ratio(F.col("cost"), F.col("clicks")),
    }
