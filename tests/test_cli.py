"""End-to-end tests for each CLI command, from argument parsing to output tables."""

import json

import pytest

from adtally.cli import main
from adtally.cli.locations import LocationResolver
from adtally.plans import analysis, dashboard
from adtally.sources.datasets import DATASET_SCHEMAS, dataset_path
from adtally.sources.table import Table
from tests.support import assert_matches_sql, dataset_rows


@pytest.fixture
def run(spark, small_data, tmp_path):
    """Return a CLI runner that expands the {tmp}, {data} and {<dataset>} placeholders to paths."""
    paths = {
        "tmp": tmp_path,
        "data": small_data,
        **{name: dataset_path(small_data, name) for name in DATASET_SCHEMAS},
    }
    return lambda command: main([arg.format(**paths) for arg in command.split()])


@pytest.fixture
def stored(spark, tmp_path):
    return lambda name: Table(spark, f"{tmp_path}/{name}").read()


def test_export_load_compact_and_analyze_end_to_end(run, stored, small_data):
    run("export-sessions --visits {web_sessions} --sessions {tmp}/csv")
    run("load --campaigns {campaigns} --sessions {tmp}/csv --warehouse {tmp}/w")
    run("compact --table {tmp}/w/campaigns")
    run("analyze-rows --campaigns {tmp}/w/campaigns --analytics {tmp}/rows")
    distinct_users_sql = (
        "SELECT DISTINCT user_id FROM web_sessions WHERE user_id IS NOT NULL"
    )
    assert_matches_sql(
        stored("w/user_interactions").select("user_id"), small_data, distinct_users_sql
    )
    processed_count = stored("rows").count() + stored("w/quarantine/campaigns").count()
    assert processed_count == len(dataset_rows(small_data, "campaigns"))


@pytest.mark.parametrize(
    ("command", "sql"),
    [
        ("ingest --language en", analysis.CAMPAIGN_REPORT_TEXT_SQL),
        ("ingest-continuously --every=", analysis.CAMPAIGN_TOTALS_SQL),
    ],
    ids=["once", "continuously"],
)
def test_ingest_commands(run, stored, small_data, command, sql):
    run("export-sessions --visits {web_sessions} --sessions {tmp}/csv")
    run("publish-events --events {stored_events} --topic {tmp}/topic")
    run(
        command
        + " --campaigns {campaigns} --sessions {tmp}/csv --topic {tmp}/topic --warehouse {tmp}/w"
        " --checkpoint {tmp}/checkpoint --output {tmp}/out --as-of 2024-08-31"
    )
    assert_matches_sql(stored("out"), small_data, sql)
    assert_matches_sql(stored("w/events").drop("seq"), small_data, "FROM stored_events")


STREAM_ARGS = "--checkpoint {tmp}/checkpoint"
WAREHOUSE_STREAM_ARGS = STREAM_ARGS + " --warehouse {tmp}/w"


@pytest.mark.parametrize(
    ("line", "table"),
    [
        (
            "relay-events --events {user_events} --topic {tmp}/topic "
            + WAREHOUSE_STREAM_ARGS,
            "w/events",
        ),
        (
            "relay-campaigns --campaigns {campaigns} --topic {tmp}/topic --output {tmp}/t "
            + WAREHOUSE_STREAM_ARGS,
            "w/campaigns",
        ),
        (
            "consume campaigns --topic {campaign_messages} " + WAREHOUSE_STREAM_ARGS,
            "w/campaigns",
        ),
        (
            "consume events --topic {event_messages} " + WAREHOUSE_STREAM_ARGS,
            "w/events",
        ),
        (
            "upsert-visits --visits {web_sessions} " + WAREHOUSE_STREAM_ARGS,
            "w/user_interactions",
        ),
        ("take --topic {event_messages} --table {tmp}/t", "t"),
        ("take-events --topic {event_messages} --warehouse {tmp}/w", "w/events"),
        (
            "live-events sessions --events {user_events} --table {tmp}/t "
            + STREAM_ARGS,
            "t",
        ),
        (
            "live-metrics --campaigns {campaigns} --as-of 2024-08-31 --table {tmp}/t "
            + STREAM_ARGS,
            "t",
        ),
        (
            "live-alerts --campaigns {campaigns} --topic {campaign_messages} --table {tmp}/t "
            + STREAM_ARGS,
            "t",
        ),
        (
            "add-daily-totals --campaigns {campaigns} --load-name one --table {tmp}/t",
            "t",
        ),
        ("merge-daily-totals --topic {campaign_messages} --table {tmp}/t", "t"),
        (
            "load-star-schema --campaigns {campaigns} --only 2024-08-20 --load-name one --warehouse {tmp}/w",
            "w/facts",
        ),
        (
            "profile-users --users {user_interactions} --visits {web_sessions} --events {user_events} --output {tmp}",
            "",
        ),
        ("backfill --campaigns {campaigns} --only 2024-08-20 --table {tmp}/t", "t"),
    ],
    ids=lambda value: value.split(" --")[0],
)
def test_command_populates_output_table(run, stored, line, table):
    run(line)
    assert not stored(table).isEmpty()


INGEST_ARGS = " --campaigns {campaigns} --sessions {tmp}/csv --topic {event_messages} --output {tmp}/out"


@pytest.mark.parametrize(
    ("location", "quarantine"),
    [("db:", None), ("db:events", "refused"), ("folder", "refused")],
)
def test_rejects_invalid_warehouse_and_quarantine_combinations(
    spark, location, quarantine
):
    with pytest.raises(ValueError, match="--quarantine"):
        LocationResolver(spark).warehouse(location, quarantine, "events")


def test_imports_saved_account_responses(run, stored, tmp_path):
    (tmp_path / "responses.json").write_text(
        '{"batch_id": 1, "results": [{"customer": {"id": 5}}]}'
    )
    run("import-accounts --responses {tmp}/responses.json --output {tmp}/accounts")
    assert stored("accounts").first().customer_id == 5


def test_named_query_uses_given_lookback_window(run, stored, small_data):
    run(
        "query avg_ctr_by_country --data {data} --as-of 2024-08-11 --days 10 --output {tmp}/out"
    )
    assert_matches_sql(stored("out"), small_data, dashboard.AVG_CTR_BY_COUNTRY_SQL)


def test_database_location_requires_connection_settings(spark):
    with pytest.raises(ValueError, match="--connections"):
        LocationResolver(spark).target("db:campaigns")
