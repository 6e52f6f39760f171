"""Validate string columns against their maximum lengths. Values are never truncated."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def first_overlong_column(max_lengths: Mapping[str, int]) -> Column:
    """Return the name of the first column that exceeds its maximum length, or null if none does."""
    # Counting code points scans the whole string, so check the byte length first to rule out nearly every value.
    overlong_checks = {
        name: (F.octet_length(name) > limit) & (F.length(name) > limit)
        for name, limit in max_lengths.items()
    }
    return F.coalesce(
        *(F.when(is_overlong, name) for name, is_overlong in overlong_checks.items())
    )


def find_length_violations(
    df: DataFrame, max_lengths: Mapping[str, int], id_columns: Sequence[str]
) -> DataFrame:
    """Return one row for each value that exceeds its column's maximum length."""
    unpivoted = df.unpivot(
        list(id_columns), list(max_lengths), "column_name", "bad_value"
    )
    limit = F.create_map(
        *(F.lit(part) for entry in max_lengths.items() for part in entry)
    )[F.col("column_name")]
    with_lengths = unpivoted.withColumns(
        {"actual_length": F.length("bad_value"), "max_length": limit}
    )
    return with_lengths.filter(F.col("actual_length") > F.col("max_length"))
