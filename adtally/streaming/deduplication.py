"""Streaming deduplication that tolerates heavy skew on a single row or id."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from adtally.functions.times import epoch_micros
from adtally.schemas import SENT_EVENT
from adtally.sources.table import Table
from adtally.streaming.runner import StreamRun, append_batches

DEFAULT_HORIZON = timedelta(hours=24)

# Number of buckets used to spread the rows of one event id across tasks in the first pass.
SALT_BUCKETS = 64


def deduplicate_stream(stream: DataFrame) -> DataFrame:
    """Emit each distinct row once, in the batch where it first appears. Requires the 'update' output mode.

    A streaming ``dropDuplicates`` shuffles every duplicate of a row to one task. This uses an aggregation instead,
    which combines duplicates before the shuffle. The aggregation emits the rows present in the current batch, and a
    row is new if its first and last batch times are equal.
    """
    grouped = stream.withColumn("batch_time", F.current_timestamp()).groupBy(
        *stream.columns
    )
    return (
        grouped.agg((F.min("batch_time") == F.max("batch_time")).alias("is_new"))
        .filter("is_new")
        .drop("is_new")
    )


def pre_deduplicate_with_salt(stream: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Select ``columns`` and reduce each row to at most ``SALT_BUCKETS`` copies ahead of a final ``distinct``.

    Unlike ``deduplicate_stream``, this can be followed by an aggregation. The salt relies on the stream's other
    columns, such as a sequence number, to spread duplicates across tasks.
    """
    salted = stream.select(
        *columns, F.pmod(F.hash("*"), F.lit(SALT_BUCKETS)).alias("salt")
    )
    return salted.distinct().drop("salt")


def deduplicate_within_horizon(
    sent_events: DataFrame, horizon: timedelta = DEFAULT_HORIZON
) -> DataFrame:
    """Drop events whose id was emitted less than ``horizon`` earlier. State for an id expires after twice that time.

    The watermark is based on ``sent_at``, which is the stream's arrival order, so an old or null event time never
    drops a row. Spark drops rows that are more than ``horizon`` out of order and reports them in the query progress as
    ``numRowsDroppedByWatermark``. A salted first pass leaves at most ``SALT_BUCKETS`` rows per id for the second.
    """
    salted = sent_events.withColumns(
        {
            "clock": F.timestamp_micros(epoch_micros(F.col("sent_at"))),
            "salt": F.pmod(F.hash("seq"), F.lit(SALT_BUCKETS)),
        }
    )
    return (
        salted.withWatermark(
            "clock", f"{horizon // timedelta(milliseconds=1)} milliseconds"
        )
        .dropDuplicatesWithinWatermark(["event_id", "salt"])
        .dropDuplicatesWithinWatermark(["event_id"])
        .drop("clock", "salt")
    )


def keep_unrepeated_events(
    sent_events: DataFrame,
    location: str,
    run: StreamRun,
    horizon: timedelta = DEFAULT_HORIZON,
) -> StreamingQuery:
    """Deduplicate events with ``deduplicate_within_horizon`` and append them to the table at ``location``."""
    table = Table.create(sent_events.sparkSession, location, SENT_EVENT)
    return append_batches(deduplicate_within_horizon(sent_events, horizon), table, run)
