"""Incremental maintenance of the daily totals table."""

import math
from datetime import date
from itertools import batched

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adtally.functions.times import start_of_day
from adtally.operators.cleaning import fill_measures
from adtally.operators.loading import decode_for_loading, quarantine_messages
from adtally.operators.maintenance import add_totals
from adtally.operators.messages import get_valid_messages
from adtally.operators.performance import sum_columns
from adtally.schemas import (
    AMOUNTS,
    CAMPAIGN_RECORD,
    COUNTS,
    DATE,
    DEAD_LETTER,
    DOUBLE,
    LONG,
    TEXT,
    schema_of,
)
from adtally.scratch import materialize
from adtally.sources.table import LoadId, Table

DAILY_KEY_SCHEMA = schema_of(date=DATE, country=TEXT, campaign_type=TEXT)
DAILY_TOTAL_SCHEMA = schema_of(
    DAILY_KEY_SCHEMA,
    **dict.fromkeys(("records", *COUNTS), LONG),
    **dict.fromkeys(AMOUNTS, DOUBLE),
)

# Writer id prefix. Each topic partition is a separate writer, and a load's number is the last offset it covers.
_TOPIC = "topic-lane"


class DailyTotals:
    """Totals per date, country and campaign type, stored at ``location``. Records are not deduplicated.

    Loads are idempotent and rewrite only the affected dates, even for late-arriving records.
    """

    def __init__(self, spark: SparkSession, location: str):
        self.table = Table.create(
            spark, location, DAILY_TOTAL_SCHEMA, day_column="date"
        )
        self.rejected_messages = Table.create(
            spark, f"{location}/quarantine", DEAD_LETTER
        )

    def add_records(self, records: DataFrame, load_id: LoadId) -> None:
        """Aggregate the campaign records with a non-null date and merge them into the totals."""
        dated_records = fill_measures(records.filter(F.isnotnull("date")))
        totals = dated_records.groupBy(*DAILY_KEY_SCHEMA.names).agg(
            F.count("*").alias("records"), *sum_columns()
        )
        add_totals(self.table, materialize(totals), DAILY_KEY_SCHEMA.names, load_id)

    def add_messages(self, messages: DataFrame, load_id: LoadId) -> None:
        """Merge valid campaign messages into the totals and quarantine invalid ones."""
        decoded = materialize(decode_for_loading(messages, CAMPAIGN_RECORD))
        quarantine_messages(decoded, self.rejected_messages, load_id)
        self.add_records(get_valid_messages(decoded, CAMPAIGN_RECORD), load_id)

    def catch_up(
        self,
        messages: DataFrame,
        before: date = date.max,
        max_loads: int = 1,
        lanes: int = 1,
    ) -> None:
        """Merge unprocessed topic messages, up to the last offset received earlier than the date ``before``.

        Each of the topic's ``lanes`` partitions resumes after its last merged offset. Its backlog is split by
        arrival date into at most ``max_loads`` loads, and a failed run resumes after the last committed load.
        """
        received_at = F.col("received_at")
        partition_expr = F.pmod("seq", F.lit(lanes))
        daily_groups = messages.filter(received_at < start_of_day(before)).groupBy(
            partition_expr.alias("lane"), received_at.cast("date")
        )
        daily_end_offsets = daily_groups.agg(F.max("seq").alias("end")).collect()
        if any(row.end is None for row in daily_end_offsets):
            raise ValueError(
                "messages without a position cannot be merged exactly once"
            )
        for partition in {row.lane for row in daily_end_offsets}:
            writer_id = f"{_TOPIC}-{partition}"
            last_offset = self.table.last_load(writer_id)
            pending_offsets = sorted(
                row.end
                for row in daily_end_offsets
                if row.lane == partition
                and (last_offset is None or row.end > last_offset)
            )
            for *_, end_offset in batched(
                pending_offsets, max(1, math.ceil(len(pending_offsets) / max_loads))
            ):
                new_messages = (
                    messages
                    if last_offset is None
                    else messages.filter(F.col("seq") > last_offset)
                )
                self.add_messages(
                    new_messages.filter(
                        (partition_expr == partition) & (F.col("seq") <= end_offset)
                    ),
                    LoadId(writer_id, end_offset),
                )
                last_offset = end_offset
