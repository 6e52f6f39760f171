"""CLI command handlers. Each handler's docstring is used as its help text."""

import inspect
from argparse import Namespace

from pyspark.sql import functions as F

from adtally.cli.locations import LocationResolver
from adtally.jobs.campaign_analysis import run_campaign_analysis
from adtally.jobs.daily_totals import DailyTotals
from adtally.jobs.database_load import (
    consume_campaigns_into_database,
    consume_events_into_database,
    load_database,
)
from adtally.jobs.history import backfill_lookbacks
from adtally.jobs.ingest import (
    IngestInputs,
    ingest_and_report,
    ingesting,
    load_warehouse,
)
from adtally.jobs.relay import running_event_relay, aggregate_streamed_campaigns
from adtally.jobs.row_analytics import run_row_analytics
from adtally.jobs.star_schema import StarSchema
from adtally.jobs.user_profiles import store_user_profiles
from adtally.operators.messages import encode_messages
from adtally.operators.reports import REPORT_TEMPLATES
from adtally.periods import Lookback
from adtally.plans.catalog import get_named_queries
from adtally.schemas import CAMPAIGN, EVENT, REPORTED_VISIT, SENT_EVENT, VISIT
from adtally.sources.account_reports import list_accounts, read_account_reports
from adtally.sources.datasets import stream_parquet
from adtally.sources.session_files import export_visits, read_lines
from adtally.sources.table import LoadId, Table
from adtally.sources.warehouse import AnyWarehouse, DatabaseWarehouse, Warehouse
from adtally.streaming.bounded import BoundedEventIngest, consume_bounded
from adtally.streaming.campaigns import keep_campaign_metrics, raise_campaign_alerts
from adtally.streaming.consumers import (
    consume_campaigns,
    consume_events,
    consume_visits,
)
from adtally.streaming.deduplication import keep_unrepeated_events
from adtally.streaming.runner import StreamRun
from adtally.streaming.signals import (
    keep_abandoned_carts,
    keep_click_bursts,
    keep_purchase_matches,
)
from adtally.streaming.traffic import keep_hourly_counts, keep_sessions

TOPIC_CONSUMERS = {"campaigns": consume_campaigns, "events": consume_events}
DATABASE_CONSUMERS = {
    "campaigns": consume_campaigns_into_database,
    "events": consume_events_into_database,
}
LIVE_EVENT_TABLES = {
    "unrepeated-events": keep_unrepeated_events,
    "hourly-counts": keep_hourly_counts,
    "sessions": keep_sessions,
    "purchase-matches": keep_purchase_matches,
    "abandoned-carts": keep_abandoned_carts,
    "click-bursts": keep_click_bursts,
}


def analyze(at: LocationResolver, args: Namespace) -> None:
    """Compute totals and ratios per segment over the lookback period, and write the analysis and anomaly tables."""
    campaigns = at.read(args.campaigns, CAMPAIGN)
    analytics = at.target(args.analytics)
    anomalies = at.target(args.anomalies)
    run_campaign_analysis(
        campaigns,
        analytics,
        anomalies,
        _lookback_from_args(args),
        args.factor,
        args.clear_stale,
    ).show()


def analyze_rows(at: LocationResolver, args: Namespace) -> None:
    """Write every cleaned record with its CPC and conversion rate, and show the outliers."""
    campaigns = at.read(args.campaigns, CAMPAIGN)
    run_row_analytics(
        campaigns, at.target(args.analytics), args.idle_as_null, args.factor
    ).show()


def load(at: LocationResolver, args: Namespace) -> None:
    """Create the warehouse, append the campaign records with new ids and upsert the session files."""
    load_warehouse(
        at.read(args.campaigns, CAMPAIGN),
        args.sessions,
        args.warehouse,
        _load_from_args(args),
        args.strict,
    )


def load_into_database(at: LocationResolver, args: Namespace) -> None:
    """Load campaign records and session files into a relational database, creating any missing tables."""
    warehouse = DatabaseWarehouse(at.database(), args.quarantine, args.event_table)
    load_database(
        at.read(args.campaigns, CAMPAIGN),
        args.sessions,
        warehouse,
        _load_from_args(args),
        args.strict,
    )


def ingest(at: LocationResolver, args: Namespace) -> None:
    """Load campaigns, session files and the event topic, then write a text report for each campaign."""
    warehouse = _resolve_warehouse(at, args)
    template = REPORT_TEMPLATES[args.language]
    reports = ingest_and_report(
        _resolve_ingest_inputs(at, args),
        warehouse,
        args.checkpoint,
        _lookback_from_args(args),
        template,
    )
    at.target(args.output).overwrite(reports)


def ingest_continuously(at: LocationResolver, args: Namespace) -> None:
    """Load campaigns and session files and write the campaign totals, while consuming events continuously."""
    with ingesting(
        _resolve_ingest_inputs(at, args),
        _resolve_warehouse(at, args),
        _stream_run_from_args(args),
    ) as ingestion:
        at.target(args.output).overwrite(
            ingestion.campaign_totals(_lookback_from_args(args))
        )
        ingestion.consumer.awaitTermination()


def relay_events(at: LocationResolver, args: Namespace) -> None:
    """Publish site events as JSON messages and concurrently consume them into the event table."""
    events = stream_parquet(at.spark, args.events, SENT_EVENT)
    warehouse = _resolve_warehouse(at, args)
    with running_event_relay(
        events, at.topic(args.topic), warehouse, args.checkpoint
    ) as relay:
        if args.follow:
            relay.run_until_stopped()
        else:
            relay.drain()


def relay_campaigns(at: LocationResolver, args: Namespace) -> None:
    """Stream campaign records through a topic into the campaign table, then write their totals by segment."""
    records = stream_parquet(at.spark, args.campaigns, CAMPAIGN)
    warehouse = _resolve_warehouse(at, args)
    totals = aggregate_streamed_campaigns(
        records,
        at.topic(args.topic),
        warehouse,
        args.checkpoint,
        _lookback_from_args(args),
    )
    at.target(args.output).overwrite(totals)


def consume(at: LocationResolver, args: Namespace) -> None:
    """Consume the campaign or the event topic into the warehouse."""
    messages = at.topic(args.topic).subscribe()
    warehouse = Warehouse(at.spark, args.warehouse)
    TOPIC_CONSUMERS[args.kind](
        messages, warehouse, _stream_run_from_args(args), args.strict
    ).awaitTermination()


def consume_into_database(at: LocationResolver, args: Namespace) -> None:
    """Consume the campaign or the event topic into a relational database."""
    warehouse = DatabaseWarehouse(at.database(), args.quarantine, args.event_table)
    messages = at.topic(args.topic).subscribe()
    DATABASE_CONSUMERS[args.kind](
        messages, warehouse, _stream_run_from_args(args), args.strict
    ).awaitTermination()


def take(at: LocationResolver, args: Namespace) -> None:
    """Consume a topic's next messages into a table, up to a maximum count and an optional time limit."""
    message_count = consume_bounded(
        at.topic(args.topic), args.table, args.max_events, args.time_limit
    )
    print(f"Landed {message_count} messages.")


def take_events(at: LocationResolver, args: Namespace) -> None:
    """Ingest the event topic's next messages as events, up to a maximum count and an optional time limit."""
    ingestion = BoundedEventIngest(
        at.topic(args.topic), Warehouse(at.spark, args.warehouse)
    )
    print(f"Took {ingestion.run(args.max_events, args.time_limit)} messages.")


def upsert_visits(at: LocationResolver, args: Namespace) -> None:
    """Upsert a stream of visits into the warehouse's user table."""
    visits = stream_parquet(at.spark, args.visits, REPORTED_VISIT)
    consume_visits(
        visits, Warehouse(at.spark, args.warehouse), _stream_run_from_args(args)
    ).awaitTermination()


def live_events(at: LocationResolver, args: Namespace) -> None:
    """Maintain a live table from the stream of site events."""
    events = stream_parquet(at.spark, args.events, SENT_EVENT)
    LIVE_EVENT_TABLES[args.kind](
        events, args.table, _stream_run_from_args(args)
    ).awaitTermination()


def live_metrics(at: LocationResolver, args: Namespace) -> None:
    """Maintain each campaign's totals and ratios from a stream of campaign records."""
    records = stream_parquet(at.spark, args.campaigns, CAMPAIGN)
    keep_campaign_metrics(
        records, args.table, _stream_run_from_args(args), _lookback_from_args(args)
    ).awaitTermination()


def live_alerts(at: LocationResolver, args: Namespace) -> None:
    """Raise an alert for each message on the campaign topic that violates a rule."""
    history = at.read(args.campaigns, CAMPAIGN)
    raise_campaign_alerts(
        at.topic(args.topic).subscribe(),
        args.table,
        _stream_run_from_args(args),
        history,
    ).awaitTermination()


def add_daily_totals(at: LocationResolver, args: Namespace) -> None:
    """Add one named load of campaign records to the daily totals table."""
    DailyTotals(at.spark, args.table).add_records(
        at.read(args.campaigns, CAMPAIGN), LoadId(args.load_name)
    )


def merge_daily_totals(at: LocationResolver, args: Namespace) -> None:
    """Merge unprocessed campaign messages received before the as-of date into the daily totals."""
    topic = at.topic(args.topic)
    DailyTotals(at.spark, args.table).catch_up(
        topic.read(), before=args.as_of, lanes=topic.lanes
    )


def backfill(at: LocationResolver, args: Namespace) -> None:
    """Backfill each campaign's rolling totals for every date, or overwrite only the selected dates."""
    backfill_lookbacks(
        at.read(args.campaigns, CAMPAIGN), args.table, args.days, args.only
    )


def load_star_schema(at: LocationResolver, args: Namespace) -> None:
    """Add one named load of campaign records, optionally filtered by date, to the fact and dimension tables."""
    date_filter = F.col("date").isin(args.only) if args.only else F.lit(True)
    StarSchema(at.spark, args.warehouse).load(
        at.read(args.campaigns, CAMPAIGN), date_filter, LoadId(args.load_name)
    )


def profile_users(at: LocationResolver, args: Namespace) -> None:
    """Write one profile per user, built from the user table, the reported visits and the site events."""
    sources = (
        at.read(args.users, VISIT),
        at.read(args.visits, VISIT),
        at.read(args.events, EVENT),
    )
    store_user_profiles(*sources, at.target(args.output))


def publish_events(at: LocationResolver, args: Namespace) -> None:
    """Publish a table of events to a topic as JSON messages."""
    at.topic(args.topic).publish(encode_messages(at.read(args.events, EVENT), EVENT))


def export_sessions(at: LocationResolver, args: Namespace) -> None:
    """Export visits as session CSV files in the format the load commands expect."""
    print(export_visits(at.read(args.visits, VISIT), args.sessions))


def import_accounts(at: LocationResolver, args: Namespace) -> None:
    """Import the accounts listed in saved ad service responses."""
    at.target(args.output).overwrite(
        list_accounts(read_account_reports(at.spark, args.responses))
    )


def query(at: LocationResolver, args: Namespace) -> None:
    """Run a named query over a folder of datasets, and write or show its result."""
    query_fn = get_named_queries()[args.name]
    query_kwargs = (
        {"lookback": _lookback_from_args(args)}
        if "lookback" in inspect.signature(query_fn).parameters
        else {}
    )
    result = query_fn(at.spark, args.data, **query_kwargs)
    if args.output:
        at.target(args.output).overwrite(result)
    else:
        result.show(truncate=False)


def compact(at: LocationResolver, args: Namespace) -> None:
    """Compact a stored table's files and list its obsolete folders."""
    table = Table(at.spark, args.table)
    table.compact()
    print(*table.obsolete_folders(), sep="\n")


def _lookback_from_args(args: Namespace) -> Lookback:
    return Lookback(args.as_of, args.days)


def _stream_run_from_args(args: Namespace) -> StreamRun:
    return StreamRun(args.checkpoint, args.every)


def _load_from_args(args: Namespace) -> LoadId | None:
    return LoadId(args.load_name) if args.load_name else None


def _resolve_warehouse(at: LocationResolver, args: Namespace) -> AnyWarehouse:
    return at.warehouse(args.warehouse, args.quarantine, args.event_table)


def _resolve_ingest_inputs(at: LocationResolver, args: Namespace) -> IngestInputs:
    lines = read_lines(at.spark, args.sessions)
    return IngestInputs(
        at.read(args.campaigns, CAMPAIGN),
        lines,
        at.topic(args.topic),
        _load_from_args(args),
    )
