"""Ingest jobs and topic consumers, each run until its input is drained."""

import math

from pyspark.sql import DataFrame, SparkSession

from adtally.jobs.ingest import IngestInputs, ingest_and_report, ingesting
from adtally.jobs.relay import (
    POLL_INTERVAL,
    running_event_relay,
    aggregate_streamed_campaigns,
)
from adtally.periods import Lookback
from adtally.plans.analysis import CAMPAIGN_TOTALS_SQL, REPORT_FIGURES
from adtally.plans.shared import (
    DECODED_EVENTS_CTE,
    DEFAULT_PERIOD,
    DIMENSION_LIST,
    FINITE_CTE,
    LAST_VISITS_CTE,
    MEASURE_SUMS,
    START_SQL,
)
from adtally.schemas import CAMPAIGN, EVENT, VISIT
from adtally.scratch import materialize, scratch_folder
from adtally.sources.datasets import dataset_path, read_dataset, stream_dataset
from adtally.sources.table import Table
from adtally.sources.topics import FolderTopic
from adtally.sources.warehouse import Warehouse
from adtally.streaming.bounded import BoundedEventIngest, consume_bounded
from adtally.streaming.consumers import (
    consume_campaigns,
    consume_events,
    consume_visits,
)
from adtally.streaming.runner import StreamRun


def ingest_and_report_job(
    spark: SparkSession, data_dir: str, lookback: Lookback = DEFAULT_PERIOD
) -> DataFrame:
    """Load campaigns, session files and the event topic in one run, then report on each campaign."""
    warehouse = _create_warehouse_with_users(spark, data_dir)
    return ingest_and_report(
        _build_ingest_inputs(spark, data_dir),
        warehouse,
        _checkpoint_path(warehouse),
        lookback,
    )


INGEST_AND_REPORT_JOB_SQL = f"""
WITH {REPORT_FIGURES}
SELECT id, name, concat_ws(chr(10), 'Campaña: ' || coalesce(name, 'Desconocido'), '  Impresiones: ' || impressions,
    '  Clics (del anuncio): ' || clicks, '  Conversiones (del anuncio): ' || conversions, '  Costo: $' || cost,
    '  CTR (Click-Through Rate): ' || ctr || '%',
    '  Tasa de conversión (basada en conversiones): ' || rate || '%') AS report
FROM figures
"""


def continuous_ingest_totals_job(
    spark: SparkSession, data_dir: str, lookback: Lookback = DEFAULT_PERIOD
) -> DataFrame:
    """Compute each campaign's raw totals while the event consumer keeps running."""
    warehouse = _create_warehouse_with_users(spark, data_dir)
    with ingesting(
        _build_ingest_inputs(spark, data_dir),
        warehouse,
        StreamRun(_checkpoint_path(warehouse), POLL_INTERVAL),
    ) as ingest:
        totals = materialize(ingest.campaign_totals(lookback))
        ingest.consumer.processAllAvailable()
    return totals


CONTINUOUS_INGEST_TOTALS_JOB_SQL = CAMPAIGN_TOTALS_SQL


def streamed_campaign_totals_job(
    spark: SparkSession, data_dir: str, lookback: Lookback = DEFAULT_PERIOD
) -> DataFrame:
    """Stream campaign records through a JSON topic into the campaign table, then aggregate them by segment."""
    warehouse = _create_warehouse(spark)
    topic = FolderTopic(spark, scratch_folder(spark, "campaign-topic"))
    records = stream_dataset(spark, data_dir, "campaigns")
    return aggregate_streamed_campaigns(
        records, topic, warehouse, _checkpoint_path(warehouse), lookback
    )


STREAMED_CAMPAIGN_TOTALS_JOB_SQL = f"""
WITH {FINITE_CTE}
SELECT name, count(*) AS records, {MEASURE_SUMS}, {DIMENSION_LIST} FROM finite WHERE date >= {START_SQL} GROUP BY ALL
"""


def event_relay_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish site events as JSON messages and ingest them concurrently, deduplicating by event id."""
    warehouse = _create_warehouse(spark)
    topic = FolderTopic(spark, scratch_folder(spark, "event-topic"))
    events = stream_dataset(spark, data_dir, "user_events")
    with running_event_relay(
        events, topic, warehouse, _checkpoint_path(warehouse)
    ) as relay:
        relay.drain()
    return warehouse.events.read().select(*EVENT.names)


EVENT_RELAY_JOB_SQL = """
SELECT event_id, timestamp, user_id, event_type, url FROM user_events
QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY seq) = 1
"""


def stream_campaigns_to_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consume the campaign topic and return the campaign table, with each valid message stored under a new id."""
    warehouse = _create_warehouse(spark)
    messages = _open_topic(spark, data_dir, "campaign_messages").subscribe()
    consume_campaigns(
        messages, warehouse, StreamRun(_checkpoint_path(warehouse))
    ).awaitTermination()
    return warehouse.campaigns.read().select("seq", *CAMPAIGN.names)


def stream_events_to_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consume the event topic into the existing event table, deduplicating by event id, and return the table."""
    warehouse = _create_warehouse(spark)
    warehouse.events.append(read_dataset(spark, data_dir, "stored_events"))
    messages = _open_topic(spark, data_dir, "event_messages").subscribe()
    consume_events(
        messages, warehouse, StreamRun(_checkpoint_path(warehouse))
    ).awaitTermination()
    return warehouse.events.read()


STREAM_EVENTS_TO_TABLE_SQL = f"""
WITH {DECODED_EVENTS_CTE}
SELECT * FROM (FROM stored_events UNION ALL BY NAME FROM accepted)
QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY seq NULLS FIRST) = 1
"""


def stream_session_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert streamed visits into the user table, keeping each user's last reported visit, and return the table."""
    warehouse = _create_warehouse_with_users(spark, data_dir)
    visits = stream_dataset(spark, data_dir, "web_sessions")
    consume_visits(
        visits, warehouse, StreamRun(_checkpoint_path(warehouse))
    ).awaitTermination()
    return warehouse.users.read().select(*VISIT.names)


STREAM_SESSION_UPSERT_SQL = f"""
WITH {LAST_VISITS_CTE}
SELECT * FROM last_visits UNION ALL SELECT * FROM user_interactions ANTI JOIN last_visits USING (user_id)
"""


def stream_bounded_consume(
    spark: SparkSession, data_dir: str, max_events: int = 10, runs: int = 2
) -> DataFrame:
    """Consume the event topic in bounded runs, each resuming where the last stopped, and return the stored messages."""
    topic = _open_topic(spark, data_dir, "event_messages")
    location = scratch_folder(spark, "landed-messages")
    for _ in range(runs):
        consume_bounded(topic, location, max_events)
    return Table(spark, location).read()


STREAM_BOUNDED_CONSUME_SQL = """
SELECT seq, ((row_number() OVER (ORDER BY seq) + 9) // 10)::INT AS run_no, value FROM event_messages QUALIFY run_no <= 2
"""


def bounded_event_ingest_job(
    spark: SparkSession, data_dir: str, trial_events: int = 10, runs: int = 3
) -> DataFrame:
    """Drain the event topic with a short trial run and ``runs`` larger runs, then return the event table."""
    warehouse = _create_warehouse(spark)
    topic = _open_topic(spark, data_dir, "event_messages")
    warehouse.events.append(read_dataset(spark, data_dir, "stored_events"))
    ingest = BoundedEventIngest(topic, warehouse)
    events_per_run = math.ceil(topic.read().count() / runs)
    max_events = trial_events
    while ingest.run(max_events) == max_events:
        max_events = events_per_run
    return ingest.events_by_run()


BOUNDED_EVENT_INGEST_JOB_SQL = f"""
WITH ranked AS (
    SELECT seq, row_number() OVER (ORDER BY seq) AS place, (count(*) OVER () + 2) // 3 AS per_run FROM event_messages)
SELECT events.*, (CASE WHEN place <= 10 THEN 1 ELSE (place - 11) // per_run + 2 END)::INT AS run_no
FROM ({STREAM_EVENTS_TO_TABLE_SQL}) events LEFT JOIN ranked ON events.seq = ranked.seq
"""


def _create_warehouse(spark: SparkSession) -> Warehouse:
    return Warehouse(spark, scratch_folder(spark, "warehouse"))


def _create_warehouse_with_users(spark: SparkSession, data_dir: str) -> Warehouse:
    warehouse = _create_warehouse(spark)
    warehouse.users.append(read_dataset(spark, data_dir, "user_interactions"))
    return warehouse


def _checkpoint_path(warehouse: Warehouse) -> str:
    return f"{warehouse.location}/checkpoint"


def _open_topic(spark: SparkSession, data_dir: str, name: str) -> FolderTopic:
    return FolderTopic(spark, dataset_path(data_dir, name))


def _build_ingest_inputs(spark: SparkSession, data_dir: str) -> IngestInputs:
    campaigns, lines = (
        read_dataset(spark, data_dir, name) for name in ("campaigns", "session_lines")
    )
    return IngestInputs(
        campaigns, lines, _open_topic(spark, data_dir, "event_messages")
    )
