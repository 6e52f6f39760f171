"""Arithmetic helpers for null and non-finite values, and exact decimal rounding.

Monetary amounts arrive as doubles. Floating-point sums depend on how the rows are partitioned, so results
that are rounded or compared with a threshold use decimals to stay deterministic.
"""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

EXACT_DECIMAL_TYPE = "decimal(38,18)"
ROUNDED_DECIMAL_TYPE = "decimal(22,2)"


def finite_or_null(value: Column) -> Column:
    """Replace NaN and infinite values with null."""
    return F.when(F.abs(value) < float("inf"), value)


def finite_or_zero(value: Column) -> Column:
    """Replace null, NaN and infinite values with 0."""
    return F.when(F.abs(value) < float("inf"), value).otherwise(0)


def ratio_or_zero(numerator: Column, denominator: Column) -> Column:
    """Return the unrounded quotient, or 0 where it is undefined."""
    return F.coalesce(F.try_divide(numerator, denominator), F.lit(0.0))


def exact_sum(column: str) -> Column:
    """Cast finite doubles to decimals and sum them, so that the result is independent of row order."""
    return F.sum(F.col(column).cast(EXACT_DECIMAL_TYPE))


def round_to_two_places(value: Column) -> Column:
    """Round a decimal to two places using HALF_UP (ties away from zero)."""
    return value.cast(ROUNDED_DECIMAL_TYPE)


def rounded_sum(column: str) -> Column:
    """Return the exact sum of ``column`` rounded to a two-place decimal, aliased to the same name."""
    return round_to_two_places(exact_sum(column)).alias(column)


def floor_divide(numerator: Column, denominator: Column) -> Column:
    """Return the floor of the exact quotient. ``denominator`` must be positive."""
    return F.call_function(
        "div", numerator - F.pmod(numerator, denominator), denominator
    )


def rounded_ratio(numerator: Column, denominator: Column, scale: int = 1) -> Column:
    """Return ``scale * numerator / denominator`` rounded HALF_UP to a two-place decimal, or 0 if undefined.

    Spark's decimal division already rounds its result, and double rounding can be off by one in the last place.
    Integer division in units of 0.005 avoids this. Raises an error if the quotient is too large for that division.
    """
    half_hundredth = F.lit(Decimal("0.005") / scale)
    half_units = F.call_function("div", numerator, denominator * half_hundredth)
    overflows = (
        F.abs(numerator.cast("double")) * (200 * scale)
        >= F.abs(denominator.cast("double")) * 9e18
    )
    half_units = F.when(
        overflows, F.raise_error("a ratio is too large to round exactly")
    ).otherwise(half_units)
    return round_to_two_places(
        F.when(denominator != 0, half_units).otherwise(0) * F.lit(Decimal("0.005"))
    )


def to_hundredths(value: Column) -> Column:
    """Convert a double with two decimal places to an exact integer number of hundredths."""
    return F.rint(value * 100).cast("long")
