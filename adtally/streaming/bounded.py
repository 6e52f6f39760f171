"""Consume a topic in bounded runs, each resuming where the previous one stopped."""

import math
import time
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adtally.operators.joins import broadcast_if_small
from adtally.operators.loading import decode_for_loading, quarantine_messages
from adtally.operators.maintenance import get_first_per_key, insert_absent
from adtally.operators.messages import get_valid_messages
from adtally.schemas import EVENT, INT, LONG, POSITION, TEXT, schema_of
from adtally.scratch import materialize, scratch_folder, scratch_scope
from adtally.sources.table import Table
from adtally.sources.topics import Topic
from adtally.sources.warehouse import Warehouse
from adtally.streaming.runner import StreamRun, running

LANDED_MESSAGE = schema_of(POSITION, run_no=INT, value=TEXT)
# The inclusive range from ``first_seq`` to ``seq`` that a run consumed from one partition.
CONSUMED_RANGE = schema_of(POSITION, run_no=INT, first_seq=LONG)

POLL_SECONDS = 0.05
SEARCH_BITS = 12


class _Progress(NamedTuple):
    """The last consumed position in each partition, and the number of the run that is starting."""

    positions: dict[int, int]
    run_no: int

    @classmethod
    def of(cls, table: Table, max_partitions: int) -> "_Progress":
        latest = (
            table.read()
            .groupBy(F.pmod("seq", F.lit(max_partitions)))
            .agg(F.max("seq"), F.max("run_no"))
            .collect()
        )
        return cls(
            {partition: seq for partition, seq, _ in latest},
            max((run_no for *_, run_no in latest), default=0) + 1,
        )


def consume_bounded(
    topic: Topic,
    location: str,
    max_events: int,
    time_limit_seconds: float | None = None,
) -> int:
    """Append the next ``max_events`` messages, valid or not, to the table at ``location`` and return the count.

    The run ends at ``max_events``, when the topic is drained, or at the time limit. The position is the highest
    stored ``seq``, so it is committed atomically with the messages. A streaming checkpoint cannot track it, because
    a checkpoint advances past a whole micro-batch even if only part of it was consumed.
    """
    landing_table = Table.create(topic.spark, location, LANDED_MESSAGE)
    positions, run_no = _Progress.of(landing_table, topic.lanes)

    def write_batch(messages: DataFrame) -> None:
        landing_table.append(messages.withColumn("run_no", F.lit(run_no)))

    _consume_until_limit(topic, positions, write_batch, max_events, time_limit_seconds)
    return landing_table.read().filter(F.col("run_no") == run_no).count()


class BoundedEventIngest:
    """Ingests an event topic in scheduled, bounded runs, keeping the first valid message per event ID."""

    def __init__(self, topic: Topic, warehouse: Warehouse):
        self.topic = topic
        self.warehouse = warehouse
        self.taken = Table.create(
            topic.spark, f"{warehouse.location}/event_runs", CONSUMED_RANGE
        )

    def run(self, max_events: int, time_limit_seconds: float | None = None) -> int:
        """Consume up to ``max_events`` available messages within the time limit and return the count.

        Invalid messages are counted and quarantined. The position is committed last. If a run stops before that,
        the next run reprocesses the same messages and skips those already stored.
        """
        positions, run_no = _Progress.of(self.taken, self.topic.lanes)

        def write_batch(messages: DataFrame) -> None:
            decoded = materialize(decode_for_loading(messages, EVENT))
            quarantine_messages(decoded, self.warehouse.quarantine.event_messages)
            deduplicated = get_first_per_key(
                get_valid_messages(decoded, EVENT), "event_id", ["seq"]
            )
            insert_absent(self.warehouse.events, deduplicated, ["event_id"])
            range_aggs = (
                F.min("seq").alias("first_seq"),
                F.max("seq").alias("seq"),
                F.lit(run_no).alias("run_no"),
            )
            self.taken.append(
                decoded.groupBy(
                    F.pmod("seq", F.lit(self.topic.lanes)).alias("lane")
                ).agg(*range_aggs)
            )

        return _consume_until_limit(
            self.topic, positions, write_batch, max_events, time_limit_seconds
        )

    def events_by_run(self) -> DataFrame:
        """Return the stored events with the ``run_no`` that ingested each, or null if it was loaded another way."""
        max_partitions = F.lit(self.topic.lanes)
        ranges = broadcast_if_small(
            self.taken.read().withColumnRenamed("seq", "last_seq")
        )
        same_partition = F.pmod("seq", max_partitions) == F.pmod(
            "last_seq", max_partitions
        )
        in_range = F.col("seq").between(F.col("first_seq"), F.col("last_seq"))
        return (
            self.warehouse.events.read()
            .join(ranges, same_partition & in_range, "left")
            .drop("first_seq", "last_seq")
        )


def _consume_until_limit(
    topic: Topic,
    positions: dict[int, int],
    write_batch: Callable[[DataFrame], None],
    max_events: int,
    time_limit_seconds: float | None,
) -> int:
    """Pass messages to ``write_batch`` in micro-batches, stopping the stream at ``max_events`` or the time limit."""
    if max_events < 1:
        raise ValueError(f"max_events must be positive: {max_events}")
    deadline = time.monotonic() + (
        math.inf if time_limit_seconds is None else time_limit_seconds
    )
    consumed = 0

    def process_batch(batch: DataFrame, _batch_id: int) -> None:
        nonlocal consumed
        count, cutoff_seq = (
            _find_position_cutoff(batch, max_events - consumed)
            if consumed < max_events
            else (0, None)
        )
        if count:
            with scratch_scope(batch.sparkSession):
                write_batch(batch.filter(F.col("seq") <= cutoff_seq))
            consumed += count

    run = StreamRun(scratch_folder(topic.spark, "bounded-run"))
    with running(
        run.start(
            topic.subscribe_after(positions, max_events).writeStream.foreachBatch(
                process_batch
            )
        )
    ) as query:
        while (
            consumed < max_events
            and time.monotonic() < deadline
            and not query.awaitTermination(POLL_SECONDS)
        ):
            pass
    return consumed


def _find_position_cutoff(messages: DataFrame, limit: int) -> tuple[int, int | None]:
    """Return the count and highest ``seq`` of the first ``limit`` messages in ``seq`` order.

    Histograms of a few thousand buckets narrow down the cutoff, which avoids sorting or collecting every ``seq``.
    """
    count, low, high = messages.agg(F.count("seq"), F.min("seq"), F.max("seq")).first()
    remaining = limit
    while count > limit and low < high:
        bucket = F.shiftright("seq", max(0, (high - low).bit_length() - SEARCH_BITS))
        buckets = messages.filter(F.col("seq").between(low, high)).groupBy(bucket)
        for _, size, low, high in sorted(
            buckets.agg(F.count("*"), F.min("seq"), F.max("seq")).collect()
        ):
            if size >= remaining:
                break
            remaining -= size
    return min(count, limit), high
