"""Jobs that ingest campaign records, session files and the event topic into the warehouse."""

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from adtally.jobs.database_load import get_event_consumer, load_lines_into_database
from adtally.operators.loading import (
    load_campaigns,
    load_session_lines,
    quarantine_invalid_session_lines,
)
from adtally.operators.maintenance import upsert_last_wins
from adtally.operators.performance import compute_raw_campaign_totals
from adtally.operators.reports import (
    DEFAULT_TEMPLATE,
    ReportTemplate,
    build_campaign_reports,
)
from adtally.operators.session_lines import LINE_ORDER, get_valid_lines
from adtally.periods import Lookback
from adtally.schemas import CAMPAIGN_KEY, CAMPAIGN_TEXT_LIMITS, MEASURES
from adtally.sources.session_files import read_lines
from adtally.sources.table import LoadId
from adtally.sources.topics import Topic
from adtally.sources.warehouse import AnyWarehouse, DatabaseWarehouse, Warehouse
from adtally.streaming.runner import StreamRun, running


def load_warehouse(
    campaigns: DataFrame,
    csv_dir: str,
    location: str,
    load_id: LoadId | None = None,
    strict: bool = False,
) -> Warehouse:
    """Create the warehouse at ``location`` if missing, append the campaign records and upsert the session files.

    Each record is assigned a new id. Pass ``load_id`` so that a rerun skips records that were already appended.
    """
    spark = campaigns.sparkSession
    warehouse = Warehouse(spark, location, CAMPAIGN_TEXT_LIMITS)
    visits = get_valid_lines(
        quarantine_invalid_session_lines(
            read_lines(spark, csv_dir), warehouse.quarantine, strict
        )
    )
    load_campaigns(campaigns, warehouse, load=load_id)
    # Upsert the user table last so that a failure at any step leaves it unchanged.
    upsert_last_wins(warehouse.users, visits, "user_id", LINE_ORDER)
    return warehouse


@dataclass(frozen=True)
class IngestInputs:
    """The three ingestion sources. Set ``load`` so that a rerun skips campaign records that were already written."""

    campaigns: DataFrame
    session_lines: DataFrame
    event_topic: Topic
    load: LoadId | None = None


@dataclass(frozen=True)
class RunningIngest:
    """A loaded warehouse whose event consumer is still running."""

    warehouse: AnyWarehouse
    consumer: StreamingQuery

    def campaign_totals(self, lookback: Lookback) -> DataFrame:
        """Return the raw totals for each stored campaign without waiting for the consumer."""
        return compute_raw_campaign_totals(self.warehouse.campaigns.read(), lookback)


@contextmanager
def ingesting(
    inputs: IngestInputs, warehouse: AnyWarehouse, run: StreamRun
) -> Iterator[RunningIngest]:
    """Start the event consumer, load sessions and campaigns while it runs, and stop it on context exit.

    Campaign records are written without their dimensions. Their ids are preserved, except in a database warehouse,
    which generates its own.
    """
    with running(
        get_event_consumer(warehouse)(inputs.event_topic.subscribe(), warehouse, run)
    ) as consumer:
        records = inputs.campaigns.select(*CAMPAIGN_KEY, *MEASURES, "date")
        if isinstance(warehouse, DatabaseWarehouse):
            load_lines_into_database(
                records, inputs.session_lines, warehouse, inputs.load
            )
        else:
            load_campaigns(records, warehouse, keep_ids=True, load=inputs.load)
            load_session_lines(inputs.session_lines, warehouse)
        yield RunningIngest(warehouse, consumer)


def ingest_and_report(
    inputs: IngestInputs,
    warehouse: AnyWarehouse,
    checkpoint: str,
    lookback: Lookback,
    template: ReportTemplate = DEFAULT_TEMPLATE,
) -> DataFrame:
    """Ingest all three inputs to completion, then return a text report for each stored campaign."""
    with ingesting(inputs, warehouse, StreamRun(checkpoint)) as ingest:
        ingest.consumer.awaitTermination()
    return build_campaign_reports(warehouse.campaigns.read(), lookback, template)
