"""History tables for point-in-time campaign totals and user record versions."""

from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adtally.analytics.spend import compute_rolling_totals
from adtally.operators.sequences import Sequences, max_before, min_before, sum_before
from adtally.periods import Lookback
from adtally.schemas import VISIT
from adtally.sources.table import Table


def backfill_lookbacks(
    campaigns: DataFrame, location: str, days: int, only: Collection[date] | None = None
) -> Table:
    """Write each campaign's rolling totals over ``days`` for every date, partitioned by ``as_of``.

    If ``only`` is given, recompute and overwrite just those partitions from the records in their lookback windows.
    """
    if only:
        campaigns = campaigns.filter(
            F.col("date").between(Lookback(min(only), days).start, max(only))
        )
    history = compute_rolling_totals(campaigns, days)
    if only:
        history = history.filter(F.col("as_of").isin(sorted(only)))
    table = Table.create(
        campaigns.sparkSession, location, history.schema, day_column="as_of"
    )
    table.replace(history, only or None)
    return table


def build_user_history(users: DataFrame, visits: DataFrame) -> DataFrame:
    """Return every user row version produced by a last-write-wins upsert of ``visits``, with its ``seq`` range.

    The existing row has no ``seq`` and sorts first. Consecutive identical rows collapse into one version, which is
    emitted at its last row, where both bounds of the range are known.
    """
    rows = visits.unionByName(
        users.select(*VISIT.names), allowMissingColumns=True
    ).filter(F.isnotnull("user_id"))
    rows = rows.select("user_id", "seq", F.struct(*VISIT.names[1:]).alias("visit"))
    is_version_end = ~F.equal_null("visit", "next_visit")
    # Wrap seq in a struct so that null is treated as the minimum instead of being ignored.
    position = F.struct("seq")
    versions = (
        Sequences.of(rows, "user_id", ["seq"])
        .with_next("visit", "seq")
        .with_running(
            versions_before=sum_before(is_version_end.cast("int")),
            last_change=max_before(F.when(is_version_end, F.col("next_seq"))),
            first_position=min_before(position),
        )
        .rows()
        .filter(is_version_end)
    )
    return versions.select(
        "user_id",
        (F.col("versions_before") + 1).alias("version"),
        "visit.*",
        F.coalesce("last_change", F.coalesce("first_position", position)["seq"]).alias(
            "from_seq"
        ),
        F.col("next_seq").alias("to_seq"),
        F.isnull("next_seq").alias("is_current"),
    )
