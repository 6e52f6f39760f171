"""Streaming consumers that ingest topics and feeds into the warehouse. Invalid messages are quarantined, not fatal."""

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from adtally.operators.loading import (
    decode_for_loading,
    quarantine_messages,
    rejection_aggregates,
    quarantine_overlong_campaigns,
)
from adtally.operators.maintenance import IdentityAppender, get_last_per_key
from adtally.operators.messages import get_valid_messages
from adtally.operators.verdicts import is_ok
from adtally.schemas import CAMPAIGN_RECORD, EVENT, TEXT, get_length_limits, schema_of
from adtally.sources.datasets import stream_parquet
from adtally.sources.files import Folder
from adtally.sources.table import LoadId, Table
from adtally.sources.warehouse import Warehouse
from adtally.streaming.runner import StreamRun, apply_batches

# Prefix of the marker files that record the event table version up to which ids have been exported for a consumer.
_VERSION_MARKER_PREFIX = "_covers-version-"


def consume_campaigns(
    messages: DataFrame,
    warehouse: Warehouse,
    run: StreamRun,
    strict: bool = False,
    expect_invalid: bool = True,
) -> StreamingQuery:
    """Append each valid campaign message to the campaign table with a newly generated id.

    If ``expect_invalid`` is false, each batch is decoded directly into the table without staging. A batch that does
    contain invalid messages is then decoded a second time to quarantine them.
    """
    appender = IdentityAppender(warehouse.campaigns)
    length_limits = get_length_limits(warehouse.campaigns.schema)

    def write_batch(decoded: DataFrame, load_id: LoadId) -> None:
        previous_version = warehouse.campaigns.version
        observation = Observation()
        records = get_valid_messages(
            decoded.observe(observation, *rejection_aggregates()), CAMPAIGN_RECORD
        )
        appender.append(
            quarantine_overlong_campaigns(
                records, length_limits, warehouse.quarantine, load_id
            ),
            load_id,
        )
        # Spark reports no observed metrics if the append was skipped as already applied or wrote no rows.
        rejection_metrics = (
            observation.get
            if warehouse.campaigns.has_files_after(previous_version)
            else None
        )
        quarantine_messages(
            decoded, warehouse.quarantine.campaign_messages, load_id, rejection_metrics
        )

    needs_staging = expect_invalid or bool(length_limits)
    return apply_batches(
        decode_for_loading(messages, CAMPAIGN_RECORD, strict),
        write_batch,
        run,
        staged=needs_staging,
    )


def consume_events(
    messages: DataFrame, warehouse: Warehouse, run: StreamRun, strict: bool = False
) -> StreamingQuery:
    """Append the first valid message for each event id that is not already in the event table.

    Known ids are tracked in keyed state, so no batch reads the table. On every start, the state is first seeded with
    the ids stored since the previous start, which makes a replay from the earliest message idempotent.
    """
    decoded = decode_for_loading(messages, EVENT, strict)
    incoming = decoded.select(
        "event_id",
        F.when(~is_ok(), F.struct("seq", "value")).alias("reject"),
        F.struct("*").alias("message"),
    )
    combined = incoming.unionByName(
        _stream_stored_ids(warehouse.events, run), allowMissingColumns=True
    )
    is_new = (F.min("batch_time") == F.max("batch_time")) & F.every(
        F.isnotnull("message")
    )
    first_messages = (
        combined.withColumn("batch_time", F.current_timestamp())
        .groupBy("event_id", "reject")
        .agg(
            is_new.alias("is_new"),
            F.min_by("message", F.struct("message.seq")).alias("message"),
        )
    )

    def write_batch(new_messages: DataFrame, load_id: LoadId) -> None:
        quarantine_messages(new_messages, warehouse.quarantine.event_messages, load_id)
        warehouse.events.append(get_valid_messages(new_messages, EVENT), load_id)

    return apply_batches(
        first_messages.filter("is_new").select("message.*"), write_batch, run
    )


def consume_visits(
    visits: DataFrame, warehouse: Warehouse, run: StreamRun
) -> StreamingQuery:
    """Upsert each user's latest visit by ``seq`` into the user table, regardless of arrival order."""
    return apply_batches(
        visits,
        warehouse.users.append,
        run,
        lambda batch: get_last_per_key(batch, "user_id", ["seq"]),
    )


def _stream_stored_ids(event_table: Table, run: StreamRun) -> DataFrame:
    """Return a stream of the ids currently in the table, exported incrementally to the checkpoint directory."""
    folder = Folder(event_table.spark, run.part("stored-ids").checkpoint)
    folder.create()
    exported_version = max(
        (
            int(name.removeprefix(_VERSION_MARKER_PREFIX))
            for name in folder.names()
            if name.startswith(_VERSION_MARKER_PREFIX)
        ),
        default=0,
    )
    if (version := event_table.version) > exported_version and not event_table.is_new():
        event_table.written_after(exported_version).select("event_id").write.mode(
            "append"
        ).parquet(folder.location)
        folder.add_text(f"{_VERSION_MARKER_PREFIX}{version}", "")
    return stream_parquet(event_table.spark, folder.location, schema_of(event_id=TEXT))
