"""Strict conversions between strings and typed values."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from adtally.functions.numbers import finite_or_null
from adtally.schemas import DATE, DOUBLE, INT, LONG, TIMESTAMP

_INTEGER_PATTERN = r"-?[0-9]+"
_DATE_PATTERN = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"

# The only accepted format for each type. A plain cast would also accept "2024-8", "1e3" or "NaN".
PATTERNS_BY_TYPE = {
    INT: _INTEGER_PATTERN,
    LONG: _INTEGER_PATTERN,
    DOUBLE: _INTEGER_PATTERN + r"(\.[0-9]+)?",
    DATE: _DATE_PATTERN,
    TIMESTAMP: _DATE_PATTERN + r"T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?",
}


def parse_strictly(text: Column, data_type: DataType) -> Column:
    """Parse ``text`` as ``data_type``, returning null if it is malformed, out of range or an invalid date."""
    value = F.when(
        text.rlike(rf"\A{PATTERNS_BY_TYPE[data_type]}\z"), text.try_cast(data_type)
    )
    return finite_or_null(value) if data_type == DOUBLE else value


def format_iso_timestamp(timestamp: Column) -> Column:
    """Format a timestamp as ``YYYY-MM-DDTHH:MM:SS``, adding six fractional digits unless they are all zero."""
    text = F.replace(timestamp.cast("string"), F.lit(" "), F.lit("T"))
    return F.when(
        text.contains("."), F.rpad(text, len("YYYY-MM-DDTHH:MM:SS.ffffff"), "0")
    ).otherwise(text)


def format_plain_decimal(value: Column) -> Column:
    """Format a double without scientific notation. The string round-trips to the same double."""
    text = value.cast("string")
    # 340 decimal places are enough for even the smallest double.
    padded = F.format_string("%.340f", value)
    return F.when(
        text.contains("E"), F.regexp_replace(padded, r"(\.[0-9]+?)0*\z", "$1")
    ).otherwise(text)
