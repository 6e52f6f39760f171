"""Start and stop streaming queries with exactly-once table writes for each micro-batch.

After a crash, Spark replays the last batch. The replay has the same ``LoadId``, so tables that are passed
that id skip the writes they have already applied.
"""

from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import Future
from contextlib import contextmanager
from dataclasses import dataclass, replace
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from adtally.scratch import materialize, scratch_scope
from adtally.sources.table import LoadId, Table

STATE_SETTINGS = {
    # The state needed to detect arbitrarily late duplicates outgrows the heap, so store it on disk.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    # No stream here emits rows when its watermark advances, so state eviction can wait for the next input.
    "spark.sql.streaming.noDataMicroBatches.enabled": "false",
}

_settings_lock = Lock()

BatchHandler = Callable[[DataFrame, LoadId], None]


@dataclass(frozen=True)
class StreamRun:
    """Checkpoint and trigger settings for a streaming query.

    Reuse ``checkpoint`` to resume where the last run stopped, or use a new one to replay from the start.
    Without ``interval``, the query processes all available input and terminates. With one, such as "10 seconds",
    it polls for new input at that interval until it is stopped.
    """

    checkpoint: str
    interval: str | None = None

    def part(self, name: str) -> "StreamRun":
        """Return a copy that checkpoints to the subdirectory ``name``, for jobs with multiple streams."""
        return replace(self, checkpoint=f"{self.checkpoint.rstrip('/')}/{name}")

    def start(self, writer: DataStreamWriter) -> StreamingQuery:
        """Start ``writer`` with these settings."""
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        return (
            writer.option("checkpointLocation", self.checkpoint)
            .trigger(**trigger)
            .start()
        )


def apply_batches(
    stream: DataFrame,
    handler: BatchHandler,
    run: StreamRun,
    summarize: Callable[[DataFrame], DataFrame] | None = None,
    staged: bool = True,
) -> StreamingQuery:
    """Start a query that calls ``handler(df, load_id)`` for each non-empty micro-batch, materialized for cheap reuse.

    If ``summarize`` is given, ``df`` is its result for the batch, so the raw batch is never materialized.
    Disable ``staged`` for a stateless stream whose batches are read only once. ``handler`` then receives every batch,
    including empty ones, and each action recomputes the batch.
    """

    def process_batch(batch: DataFrame, load_id: LoadId) -> None:
        df = summarize(batch) if summarize else batch
        if staged:
            df = materialize(df)
            if df.isEmpty():
                return
        handler(df, load_id)

    return _start_query(stream, process_batch, run)


def append_batches(stream: DataFrame, table: Table, run: StreamRun) -> StreamingQuery:
    """Start a query that appends each micro-batch to ``table``."""

    def write_batch(batch: DataFrame, load_id: LoadId) -> None:
        if table.includes(load_id):
            batch.write.format("noop").mode("append").save()
        else:
            table.append(batch, load_id)

    return _start_query(stream, write_batch, run)


@contextmanager
def running(query: StreamingQuery) -> Iterator[StreamingQuery]:
    """Stop ``query`` on exit, and raise its exception if it has failed."""
    try:
        yield query
        if error := query.exception():
            raise error
    finally:
        query.stop()


@contextmanager
def stream_settings(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily apply any ``settings`` not already set on the session. A query copies them when it starts."""
    with _settings_lock:
        unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
        for key in unset_keys:
            spark.conf.set(key, settings[key])
        try:
            yield
        finally:
            for key in unset_keys:
                spark.conf.unset(key)


def _start_query(
    stream: DataFrame, handler: BatchHandler, run: StreamRun
) -> StreamingQuery:
    """Start a ``foreachBatch`` query. ``handler`` must fully evaluate every batch, even a replay, to commit state."""
    query_id: Future[str] = Future()

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        with scratch_scope(batch.sparkSession):
            handler(batch, LoadId(query_id.result(), batch_id))

    with stream_settings(stream.sparkSession, STATE_SETTINGS):
        query = run.start(
            stream.writeStream.outputMode("update").foreachBatch(on_batch)
        )
    query_id.set_result(query.id)
    return query
