"""Jobs that load a relational database warehouse. Spark validates and deduplicates; merges run in the database."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from adtally.operators.cleaning import nullify_non_finite
from adtally.operators.loading import (
    decode_for_loading,
    quarantine_messages,
    quarantine_overlong_campaigns,
    quarantine_invalid_session_lines,
)
from adtally.operators.maintenance import get_first_per_key, get_last_per_key
from adtally.operators.messages import get_valid_messages
from adtally.operators.session_lines import LINE_ORDER, get_valid_lines
from adtally.schemas import (
    CAMPAIGN_RECORD,
    CAMPAIGN_TEXT_LIMITS,
    EVENT,
    EVENT_TEXT_LIMITS,
    VISIT,
    with_length_limits,
)
from adtally.sources.session_files import read_lines
from adtally.sources.table import LoadId, conform_to_schema
from adtally.sources.warehouse import AnyWarehouse, DatabaseWarehouse
from adtally.streaming.consumers import consume_campaigns, consume_events
from adtally.streaming.runner import StreamRun, apply_batches


def load_database(
    campaigns: DataFrame,
    csv_folder: str,
    warehouse: DatabaseWarehouse,
    load_id: LoadId | None = None,
    strict: bool = False,
) -> None:
    """Append the campaign records with new ids, then upsert each user's last valid line from the session files.

    Pass ``load_id`` to make a rerun skip records that it has already appended.
    """
    load_lines_into_database(
        campaigns,
        read_lines(campaigns.sparkSession, csv_folder),
        warehouse,
        load_id,
        strict,
    )


def load_lines_into_database(
    campaigns: DataFrame,
    lines: DataFrame,
    warehouse: DatabaseWarehouse,
    load_id: LoadId | None = None,
    strict: bool = False,
) -> None:
    """Append campaigns and upsert session lines. The user table is written last, so a failure leaves it unchanged."""
    visits = get_valid_lines(
        quarantine_invalid_session_lines(lines, warehouse.quarantine, strict)
    )
    _append_campaigns(campaigns, warehouse, load_id)
    warehouse.users.upsert(
        get_last_per_key(visits, "user_id", LINE_ORDER).select(*VISIT.names), "user_id"
    )


def get_event_consumer(warehouse: AnyWarehouse) -> Callable[..., StreamingQuery]:
    """Return the event topic consumer for the warehouse type."""
    return (
        consume_events_into_database
        if isinstance(warehouse, DatabaseWarehouse)
        else consume_events
    )


def get_campaign_consumer(
    warehouse: AnyWarehouse, expect_invalid: bool = True
) -> Callable[..., StreamingQuery]:
    """Return the campaign consumer for the warehouse type. ``expect_invalid`` is passed to ``consume_campaigns``."""
    if isinstance(warehouse, DatabaseWarehouse):
        return consume_campaigns_into_database
    return partial(consume_campaigns, expect_invalid=expect_invalid)


def consume_campaigns_into_database(
    messages: DataFrame,
    warehouse: DatabaseWarehouse,
    run: StreamRun,
    strict: bool = False,
) -> StreamingQuery:
    """Append each valid campaign message exactly once, with a database-generated id."""

    def write_batch(decoded: DataFrame, load_id: LoadId) -> None:
        quarantine_messages(decoded, warehouse.quarantine.campaign_messages, load_id)
        _append_campaigns(
            get_valid_messages(decoded, CAMPAIGN_RECORD), warehouse, load_id
        )

    return apply_batches(
        decode_for_loading(messages, CAMPAIGN_RECORD, strict), write_batch, run
    )


def consume_events_into_database(
    messages: DataFrame,
    warehouse: DatabaseWarehouse,
    run: StreamRun,
    strict: bool = False,
) -> StreamingQuery:
    """Insert the first valid message for each event id that is not already in the database.

    Replaying a batch inserts nothing because its ids already exist. An event with text exceeding a column's
    length limit would fail every attempt to insert its batch, so it is quarantined as an invalid value.
    """

    def write_batch(decoded: DataFrame, load_id: LoadId) -> None:
        quarantine_messages(decoded, warehouse.quarantine.event_messages, load_id)
        deduplicated = get_first_per_key(
            get_valid_messages(decoded, EVENT), "event_id", ["seq"]
        )
        warehouse.events.insert_absent(deduplicated.select(*EVENT.names), "event_id")

    return apply_batches(
        decode_for_loading(
            messages, with_length_limits(EVENT, EVENT_TEXT_LIMITS), strict
        ),
        write_batch,
        run,
    )


def _append_campaigns(
    records: DataFrame, warehouse: DatabaseWarehouse, load_id: LoadId | None
) -> None:
    valid_records = quarantine_overlong_campaigns(
        records, CAMPAIGN_TEXT_LIMITS, warehouse.quarantine, load_id
    )
    warehouse.campaigns.append(
        conform_to_schema(nullify_non_finite(valid_records), CAMPAIGN_RECORD), load_id
    )
