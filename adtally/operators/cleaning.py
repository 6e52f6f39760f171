"""Filter and clean campaign records. All functions also support streaming DataFrames."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adtally.functions.numbers import finite_or_null, finite_or_zero
from adtally.periods import Lookback
from adtally.schemas import AMOUNTS, COUNTS, DOUBLE


def filter_to_lookback(campaigns: DataFrame, lookback: Lookback) -> DataFrame:
    """Keep records dated on or after the lookback start, including future dates. Null dates are dropped."""
    return campaigns.filter(F.col("date") >= lookback.start)


def fill_measures(campaigns: DataFrame) -> DataFrame:
    """Replace null and non-finite measures with 0. String and date columns are unchanged."""
    counts = {name: F.coalesce(name, F.lit(0)) for name in COUNTS}
    amounts = {name: finite_or_zero(F.col(name)) for name in AMOUNTS}
    return campaigns.withColumns({**counts, **amounts})


def nullify_non_finite(df: DataFrame) -> DataFrame:
    """Replace NaN and infinite values with null, since JSON and most databases do not support them."""
    double_cols = [column.name for column in df.schema if column.dataType == DOUBLE]
    return df.withColumns({name: finite_or_null(F.col(name)) for name in double_cols})


def clean_records(campaigns: DataFrame) -> DataFrame:
    """Drop exact duplicates, then fill the measures. Records that differ only by null versus 0 are both kept."""
    return fill_measures(campaigns.dropDuplicates())


def get_recent_records(campaigns: DataFrame, lookback: Lookback) -> DataFrame:
    """Return the cleaned records in the lookback window."""
    return clean_records(filter_to_lookback(campaigns, lookback))


def get_dated_records(campaigns: DataFrame) -> DataFrame:
    """Return the cleaned records with a non-null date."""
    return clean_records(campaigns.filter(F.col("date").isNotNull()))
