"""Jobs that stream rows through a topic into the warehouse, running the publisher and consumer concurrently."""

from collections.abc import Callable, Iterator
from contextlib import AbstractContextManager, contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from adtally.jobs.database_load import get_campaign_consumer, get_event_consumer
from adtally.operators.messages import encode_messages
from adtally.operators.performance import compute_raw_totals
from adtally.operators.reports import show
from adtally.periods import Lookback
from adtally.schemas import CAMPAIGN_RECORD, DIMENSIONS, EVENT, MEASURES
from adtally.scratch import materialize
from adtally.sources.topics import MESSAGE_FILE_OPTIONS, Topic
from adtally.sources.warehouse import AnyWarehouse
from adtally.streaming.runner import StreamRun, running, stream_settings

POLL_INTERVAL = "100 milliseconds"
PREVIEW_ROWS = 5


@dataclass(frozen=True)
class Relay:
    """Running publisher and consumer queries. Each has its own checkpoint and can be restarted independently."""

    publisher: StreamingQuery
    consumer: StreamingQuery

    def drain(self) -> None:
        """Block until all available source data has been published and stored."""
        self.publisher.processAllAvailable()
        self.consumer.processAllAvailable()

    def run_until_stopped(self) -> None:
        """Block until either query terminates, raising its exception if it failed."""
        while not (
            self.publisher.awaitTermination(1) or self.consumer.awaitTermination(1)
        ):
            pass


def running_event_relay(
    events: DataFrame, topic: Topic, warehouse: AnyWarehouse, checkpoint: str
) -> AbstractContextManager[Relay]:
    """Return a context manager that relays an event stream to the event table, keeping the first event per id."""
    return _running_relay(
        encode_messages(events, EVENT),
        topic,
        get_event_consumer(warehouse),
        warehouse,
        checkpoint,
    )


def running_campaign_relay(
    campaigns: DataFrame, topic: Topic, warehouse: AnyWarehouse, checkpoint: str
) -> AbstractContextManager[Relay]:
    """Return a context manager that publishes streamed campaign records without ids and stores them with new ids."""
    messages = encode_messages(campaigns, CAMPAIGN_RECORD)
    # Messages are encoded from typed rows, so only an extreme value, such as a five-digit year, can make one invalid.
    return _running_relay(
        messages,
        topic,
        get_campaign_consumer(warehouse, expect_invalid=False),
        warehouse,
        checkpoint,
    )


def aggregate_streamed_campaigns(
    campaigns: DataFrame,
    topic: Topic,
    warehouse: AnyWarehouse,
    checkpoint: str,
    lookback: Lookback,
) -> DataFrame:
    """Relay all available campaign records, then aggregate the stored records by name and segment."""
    with running_campaign_relay(campaigns, topic, warehouse, checkpoint) as relay:
        relay.drain()
    totals = compute_raw_totals(
        warehouse.campaigns.read(), lookback, ["name", *DIMENSIONS]
    )
    totals = totals.select("name", "records", *MEASURES, *DIMENSIONS)
    observation = Observation()
    totals = materialize(totals.observe(observation, F.count("*").alias("count")))
    show(f"{observation.get['count']} segment totals:", totals, PREVIEW_ROWS)
    return totals


@contextmanager
def _running_relay(
    messages: DataFrame,
    topic: Topic,
    consume: Callable[[DataFrame, AnyWarehouse, StreamRun], StreamingQuery],
    warehouse: AnyWarehouse,
    checkpoint: str,
) -> Iterator[Relay]:
    run = StreamRun(checkpoint, POLL_INTERVAL)
    # A streaming file sink only reads Parquet options from the session config.
    with stream_settings(topic.spark, MESSAGE_FILE_OPTIONS):
        publisher = run.part("publisher").start(topic.publisher(messages))
    with running(publisher):
        with running(
            consume(topic.subscribe_as_published(), warehouse, run.part("consumer"))
        ) as consumer:
            yield Relay(publisher, consumer)
