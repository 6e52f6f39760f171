"""The reporting period used by jobs and reports."""

from dataclasses import dataclass, field
from datetime import date, timedelta

from pyspark.sql import Column

from adtally.functions.times import start_of_day


@dataclass(frozen=True)
class Lookback:
    """A date range covering the as-of date and the ``days`` before it. The default spans 31 calendar days."""

    as_of: date = field(default_factory=date.today)
    days: int = 30

    def __post_init__(self) -> None:
        if self.days < 0:
            raise ValueError(f"a lookback cannot be negative: {self.days}")

    @property
    def start(self) -> date:
        """The first day of the period."""
        return self.as_of - timedelta(days=self.days)

    def previous(self) -> "Lookback":
        """Return the period of the same length that ends the day before this one starts."""
        return Lookback(self.start - timedelta(days=1), self.days)

    def contains(self, day: Column) -> Column:
        """Return whether ``day`` is between the start and as-of dates, inclusive."""
        return day.between(self.start, self.as_of)

    def contains_moment(self, timestamp: Column) -> Column:
        """Return whether ``timestamp`` is in the period, using plain bounds to allow predicate pushdown."""
        return (timestamp >= start_of_day(self.start)) & (
            timestamp < start_of_day(self.as_of + timedelta(days=1))
        )
