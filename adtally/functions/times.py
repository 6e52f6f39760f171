"""Arithmetic on timestamps without a time zone (TIMESTAMP_NTZ).

Event timestamps have no time zone. Several built-in functions first convert them using the session time zone,
which shifts values around a daylight saving transition. These helpers are independent of the session time zone.
"""

from datetime import date, datetime, time, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
EPOCH = datetime(1970, 1, 1)


def timestamp_ntz_literal(timestamp: datetime) -> Column:
    """Return ``timestamp`` as a TIMESTAMP_NTZ literal."""
    return F.lit(timestamp.isoformat()).cast("timestamp_ntz")


def start_of_day(day: date) -> Column:
    """Return midnight at the start of ``day`` as a TIMESTAMP_NTZ literal."""
    return timestamp_ntz_literal(datetime.combine(day, time.min))


def micros_between(start: Column, end: Column) -> Column:
    """Return the exact number of microseconds from ``start`` to ``end``."""
    return ((end - start).cast("decimal(18,6)") * MICROS_PER_SECOND).cast("long")


def epoch_micros(timestamp: Column) -> Column:
    """Return microseconds since 1970-01-01, without time zone conversion."""
    return micros_between(timestamp_ntz_literal(EPOCH), timestamp)


def slot_start(timestamp: Column, duration: timedelta) -> Column:
    """Truncate ``timestamp`` to the start of its tumbling window of length ``duration``, such as one hour."""
    microsecond = timedelta(microseconds=1)
    return timestamp - F.lit(microsecond) * F.pmod(
        epoch_micros(timestamp), F.lit(duration // microsecond)
    )


def window_start_sql(timestamp_col: str, duration: timedelta) -> str:
    """Return the SQL equivalent of ``slot_start`` for ``timestamp_col``, for use in a view."""
    micros_sql = f"bigint(CAST({timestamp_col} - TIMESTAMP_NTZ '{EPOCH}' AS DECIMAL(18,6)) * {MICROS_PER_SECOND})"
    return f"{timestamp_col} - INTERVAL 1 MICROSECOND * pmod({micros_sql}, {duration // timedelta(microseconds=1)})"


def week_start(day: Column) -> Column:
    """Return the Monday of the week containing ``day``."""
    return F.date_sub(day, F.weekday(day))
