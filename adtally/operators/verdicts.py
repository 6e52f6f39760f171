"""Validation helpers shared by the decoders that assign a verdict to each incoming line or message."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

OK = "ok"


def is_ok() -> Column:
    """Return whether the row passed validation."""
    return F.col("verdict") == OK


def if_rejected(column: str) -> Column:
    """Return the column's value if the row failed validation, and null otherwise."""
    return F.when(~is_ok(), F.col(column))


def fail_unless_ok(verdict: Column, record_label: Column) -> Column:
    """Return ``verdict`` if it is 'ok'; otherwise fail the job with an error that includes ``record_label``."""
    error_message = F.concat_ws(" ", record_label, F.lit("rejected:"), verdict)
    return F.when(verdict == OK, verdict).otherwise(F.raise_error(error_message))


def with_validation_results(
    df: DataFrame,
    passthrough_columns: Sequence[str],
    validation_columns: Sequence[str],
    value_columns: Sequence[str],
) -> DataFrame:
    """Select the passthrough, validation and value columns. Value columns are null unless the verdict is 'ok'.

    The computed columns pass through a one-element generator to block predicate pushdown. Otherwise Spark
    would push a filter on the verdict down to the raw text and reparse every row for each validation check.
    """
    result = F.struct(
        *validation_columns, F.when(is_ok(), F.struct(*value_columns)).alias("_values")
    )
    return df.select(*passthrough_columns, F.inline(F.array(result))).select(
        *passthrough_columns, *validation_columns, "_values.*"
    )
