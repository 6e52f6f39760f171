"""Tests for the load, relay and backfill jobs. The corrupted lines and messages are synthetic."""

from datetime import date, datetime
from unittest.mock import Mock

import pyarrow.parquet as pq
import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from adtally import Lookback
from adtally.jobs.daily_totals import DailyTotals
from adtally.jobs.history import backfill_lookbacks
from adtally.jobs.ingest import (
    IngestInputs,
    ingest_and_report,
    ingesting,
    load_warehouse,
)
from adtally.jobs.relay import (
    POLL_INTERVAL,
    running_campaign_relay,
    running_event_relay,
    aggregate_streamed_campaigns,
)
from adtally.operators.cleaning import filter_to_lookback
from adtally.schemas import CAMPAIGN, FILE_LINE, MESSAGE, SENT_EVENT
from adtally.sources.account_reports import list_accounts, read_account_reports
from adtally.sources.datasets import stream_parquet
from adtally.sources.session_files import HEADER
from adtally.sources.table import LoadId
from adtally.sources.topics import MESSAGE_FILE_OPTIONS, FolderTopic
from adtally.sources.warehouse import Warehouse
from adtally.streaming import runner
from adtally.streaming.runner import StreamRun
from tests.support import (
    add_file,
    assert_rows,
    make_campaign,
    make_event,
    make_dataframe,
    make_message,
    get_physical_plan,
)

AUGUST_LOOKBACK = Lookback(date(2024, 8, 31))
FIRST, SECOND = date(2024, 8, 1), date(2024, 8, 2)


@pytest.fixture
def csv_folder(tmp_path):
    folder = tmp_path / "csv"
    folder.mkdir()
    (folder / "1.csv").write_text(
        f"{HEADER}\n1,2024-08-09,1,,\n2,2024-08-09,2,,\n2,2024-08-01,3,,\n"
    )
    reordered_header = "page_views,user_id,visit_date,bounce_rate,session_duration"
    (folder / "2.csv").write_text(f"{reordered_header}\r\n4,1,,,\r\nmany,2,,,\r\n")
    return str(folder)


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, f"{tmp_path}/warehouse")


@pytest.fixture
def inputs(spark, tmp_path):
    topic = FolderTopic(spark, f"{tmp_path}/topic")
    add_file(
        topic.location,
        [
            make_message(1, make_event("a")),
            make_message(2, "{"),
            make_message(3, make_event("a", url="/again")),
        ],
        MESSAGE,
    )
    lines_df = spark.createDataFrame(
        [("f", 1, HEADER), ("f", 2, "1,,5,,"), ("f", 3, "x")], FILE_LINE
    )
    return IngestInputs(
        make_dataframe(spark, [make_campaign(7)] * 2, CAMPAIGN),
        lines_df,
        topic,
        LoadId("one"),
    )


def test_warehouse_load_quarantines_invalid_rows_and_is_idempotent_only_with_load_id(
    spark, tmp_path, csv_folder
):
    input_df = make_dataframe(
        spark,
        [make_campaign(1), make_campaign(1), make_campaign(2, city="x" * 51)],
        CAMPAIGN,
    )
    for load_id, expected_count in [
        (LoadId("monday"), 2),
        (LoadId("monday"), 2),
        (None, 4),
    ]:
        warehouse = load_warehouse(
            input_df, csv_folder, f"{tmp_path}/warehouse", load_id
        )
        campaigns_df = warehouse.campaigns.read()
        assert (
            campaigns_df.select("id").distinct().count()
            == campaigns_df.count()
            == expected_count
        )
        assert_rows(
            warehouse.users.read().select("user_id", "visit_date", "page_views"),
            [(1, None, 4), (2, FIRST, 3)],
        )
        assert_rows(
            warehouse.quarantine.session_lines.read().drop("file_name"),
            [(3, "many,2,,,", "bad_value")],
        )
    assert_rows(
        warehouse.quarantine.campaigns.read().select("city", "reason"),
        [("x" * 51, "city_too_long")] * 2,
    )
    assert warehouse.events.read().isEmpty()


def test_failed_strict_load_writes_nothing(spark, warehouse, csv_folder):
    with pytest.raises(
        (PySparkException, Py4JJavaError), match="2.csv line 3 rejected"
    ):
        load_warehouse(
            make_dataframe(spark, [make_campaign()], CAMPAIGN),
            csv_folder,
            warehouse.location,
            strict=True,
        )
    assert warehouse.users.is_new()
    assert warehouse.campaigns.is_new()


def test_failed_campaign_load_leaves_users_table_unchanged(
    spark, warehouse, csv_folder
):
    failing_df = make_dataframe(spark, [make_campaign()], CAMPAIGN).withColumn(
        "cost", F.raise_error("unreadable").cast("double")
    )
    with pytest.raises((PySparkException, Py4JJavaError), match="unreadable"):
        load_warehouse(failing_df, csv_folder, warehouse.location)
    assert warehouse.users.is_new()


def test_campaign_table_preserves_null_dates_and_lookback_prunes_partitions(
    spark, warehouse
):
    campaigns_df = make_dataframe(
        spark,
        [make_campaign(day=day) for day in (None, date(2024, 1, 1), FIRST)],
        CAMPAIGN,
    )
    warehouse.campaigns.append(campaigns_df)
    assert_rows(warehouse.campaigns.read().drop("seq"), campaigns_df)
    assert "PartitionFilters: [isnotnull(date" in get_physical_plan(
        filter_to_lookback(warehouse.campaigns.read(), AUGUST_LOOKBACK)
    )


def test_ingest_populates_all_three_tables_idempotently(tmp_path, warehouse, inputs):
    for _ in range(2):
        (row,) = ingest_and_report(
            inputs, warehouse, f"{tmp_path}/checkpoint", AUGUST_LOOKBACK
        ).collect()
        assert row.id == 7
        assert "Impresiones: 2000\n" in row.report
        assert_rows(warehouse.campaigns.read().select("id", "country"), [(7, None)] * 2)
        assert_rows(warehouse.users.read().select("user_id", "page_views"), [(1, 5)])
        assert_rows(
            warehouse.events.read().select("event_id", "url", "seq"),
            [("a", "/home", 1)],
        )
        assert warehouse.quarantine.session_lines.read().count() == 1
        assert warehouse.quarantine.event_messages.read().count() == 1


def test_continuous_ingest_serves_totals_while_consuming(tmp_path, warehouse, inputs):
    with ingesting(
        inputs, warehouse, StreamRun(f"{tmp_path}/checkpoint", POLL_INTERVAL)
    ) as ingest:
        assert_rows(
            ingest.campaign_totals(AUGUST_LOOKBACK),
            [(7, "Campaign 7", 2000, 20, 2.0, 20.0)],
        )
        inputs.event_topic.publish(
            make_dataframe(warehouse.spark, [make_message(4, make_event("b"))], MESSAGE)
        )
        ingest.consumer.processAllAvailable()
        assert ingest.consumer.isActive
    assert not ingest.consumer.isActive
    assert_rows(warehouse.events.read().select("event_id"), [("a",), ("b",)])


def test_event_relay_publishes_and_writes_exactly_once_across_restarts(
    spark, tmp_path, warehouse
):
    topic = FolderTopic(spark, f"{tmp_path}/topic")
    for batch in (
        [(2, "a", "/second"), (1, "a", "/first")],
        [(3, "a", "/third"), (4, "b", "")],
    ):
        add_file(
            tmp_path / "events",
            [
                {"seq": seq, **make_event(event_id, url=url)}
                for seq, event_id, url in batch
            ],
            SENT_EVENT,
        )
        event_stream = stream_parquet(spark, f"{tmp_path}/events", SENT_EVENT)
        with running_event_relay(
            event_stream, topic, warehouse, f"{tmp_path}/checkpoint"
        ) as relay:
            relay.drain()
        assert spark.streams.active == []
    assert topic.read().count() == 4
    assert_rows(
        warehouse.events.read().select("event_id", "url"), [("a", "/first"), ("b", "")]
    )


def test_relay_publishes_splittable_parquet_files(
    spark, tmp_path, warehouse, monkeypatch
):
    monkeypatch.setitem(MESSAGE_FILE_OPTIONS, "parquet.block.size", "20000")
    add_file(tmp_path / "events", [make_event(str(n)) for n in range(2000)], SENT_EVENT)
    event_stream = stream_parquet(spark, f"{tmp_path}/events", SENT_EVENT)
    topic = FolderTopic(spark, f"{tmp_path}/topic")
    with running_event_relay(
        event_stream, topic, warehouse, f"{tmp_path}/checkpoint"
    ) as relay:
        relay.drain()
    (published_file,) = (tmp_path / "topic").glob("*.parquet")
    assert pq.read_metadata(published_file).num_row_groups > 1


def test_streamed_totals_count_each_record_once_across_restarts(
    spark, tmp_path, warehouse, capsys
):
    topic = FolderTopic(spark, f"{tmp_path}/topic")
    for expected_count in (2, 4):
        add_file(tmp_path / "records", [make_campaign()] * 2, CAMPAIGN)
        campaign_stream = stream_parquet(spark, f"{tmp_path}/records", CAMPAIGN)
        totals_df = aggregate_streamed_campaigns(
            campaign_stream, topic, warehouse, f"{tmp_path}/checkpoint", AUGUST_LOOKBACK
        )
        assert_rows(
            totals_df.select("records", "cost"),
            [(expected_count, 10.0 * expected_count)],
        )
    assert "1 segment totals:" in capsys.readouterr().out


def test_campaign_relay_reads_once_and_writes_without_materializing(
    spark, tmp_path, warehouse, monkeypatch
):
    monkeypatch.setattr(runner, "materialize", Mock(wraps=runner.materialize))
    add_file(
        tmp_path / "records",
        [
            make_campaign(),
            make_campaign(),
            make_campaign(day=None, name=None, cost=float("nan")),
        ],
        CAMPAIGN,
    )
    campaign_stream = stream_parquet(spark, f"{tmp_path}/records", CAMPAIGN)
    topic = FolderTopic(spark, f"{tmp_path}/topic")
    with running_campaign_relay(
        campaign_stream, topic, warehouse, f"{tmp_path}/checkpoint"
    ) as relay:
        relay.drain()
    expected = [("Campaign 1", date(2024, 8, 10), 10.0)] * 2 + [(None, None, None)]
    assert_rows(warehouse.campaigns.read().select("name", "date", "cost"), expected)
    assert sum(progress.numInputRows for progress in relay.consumer.recentProgress) == 3
    assert runner.materialize.call_count == 0


@pytest.mark.parametrize(
    "years", [[], [12024], [2024, 12024, 2024]], ids=["empty", "all invalid", "mixed"]
)
def test_streamed_totals_exclude_and_quarantine_invalid_records(
    spark, tmp_path, warehouse, capsys, years
):
    input_df = make_dataframe(
        spark, [make_campaign(clicks=year) for year in years], CAMPAIGN
    )
    input_df.withColumn(
        "date", F.make_date("clicks", F.lit(8), F.lit(10))
    ).write.parquet(f"{tmp_path}/records")
    campaign_stream = stream_parquet(spark, f"{tmp_path}/records", CAMPAIGN)
    topic = FolderTopic(spark, f"{tmp_path}/topic")
    totals_df = aggregate_streamed_campaigns(
        campaign_stream, topic, warehouse, f"{tmp_path}/checkpoint", AUGUST_LOOKBACK
    )
    expected = [(2,)] if 2024 in years else []
    assert_rows(totals_df.select("records"), expected)
    assert f"{len(expected)} segment totals:" in capsys.readouterr().out
    rejected_df = warehouse.quarantine.campaign_messages.read()
    assert_rows(
        rejected_df.select("reason", "field"),
        [("bad_value", "date")] * years.count(12024),
    )


def test_daily_totals_load_is_idempotent_and_rewrites_only_affected_partitions(
    spark, tmp_path
):
    totals = DailyTotals(spark, str(tmp_path))
    initial_records = [
        make_campaign(day=FIRST, country=None),
        make_campaign(day=SECOND),
    ]
    totals.add_records(
        make_dataframe(spark, initial_records, CAMPAIGN), LoadId("stored")
    )
    unaffected_files = totals.table.read([SECOND]).inputFiles()
    late_messages = [
        make_message(1, make_campaign(day=FIRST, country=None, cost=None)),
        make_message(2, make_campaign(day=None)),
        make_message(3, "[]"),
    ]
    for _ in range(2):
        totals.add_messages(
            make_dataframe(spark, late_messages, MESSAGE), LoadId("late")
        )
        assert_rows(
            totals.table.read().select("date", "records", "cost"),
            [(FIRST, 2, 10.0), (SECOND, 1, 10.0)],
        )
        assert_rows(
            totals.rejected_messages.read().select("seq", "reason"), [(3, "bad_json")]
        )
    assert totals.table.read([SECOND]).inputFiles() == unaffected_files


def test_catch_up_on_growing_topic_merges_each_complete_day_once(spark, tmp_path):
    totals = DailyTotals(spark, str(tmp_path))
    arrival_times = [
        datetime(2024, 8, 1, 23, 59),
        datetime(2024, 8, 2),
        datetime(2024, 8, 2, 9),
        datetime(2024, 8, 5),
    ]
    messages = [
        {**make_message(n, make_campaign(clicks=10**n)), "received_at": received_at}
        for n, received_at in enumerate(arrival_times)
    ]
    for message_count, cutoff_date, expected_clicks in [
        (2, SECOND, 1),
        (4, date.max, 1111),
        (4, date.max, 1111),
    ]:
        totals.catch_up(
            make_dataframe(spark, messages[:message_count], MESSAGE),
            cutoff_date,
            max_loads=2,
        )
        assert_rows(totals.table.read().select("clicks"), [(expected_clicks,)])


@pytest.mark.parametrize(("lanes", "positions"), [(1, [-5, 0, 7]), (2, [4, 1, 3])])
def test_intraday_incremental_loads_match_full_rebuild(
    spark, tmp_path, lanes, positions
):
    totals = DailyTotals(spark, str(tmp_path))
    messages = [make_message(seq, make_campaign()) for seq in positions]
    for message_count in (1, 3, 3):
        totals.catch_up(
            make_dataframe(spark, messages[:message_count], MESSAGE), lanes=lanes
        )
        assert_rows(totals.table.read().select("records"), [(message_count,)])


def test_backfill_overwrites_only_selected_as_of_date(spark, tmp_path):
    records = [make_campaign(day=FIRST), make_campaign(day=SECOND)]
    backfill_lookbacks(make_dataframe(spark, records, CAMPAIGN), str(tmp_path), 30)
    late_records = [
        make_campaign(day=date(2024, 7, 3), cost=5.0),
        make_campaign(day=date(2024, 7, 2), cost=100.0),
    ]
    history = backfill_lookbacks(
        make_dataframe(spark, records + late_records, CAMPAIGN),
        str(tmp_path),
        30,
        only=[SECOND],
    )
    assert_rows(
        history.read().select("as_of", "active_days", "cost"),
        [(FIRST, 1, 10.0), (SECOND, 3, 25.0)],
    )


def test_saved_account_responses_are_exploded_with_array_positions(spark, tmp_path):
    (tmp_path / "responses.json").write_text(
        '{"batch_id": 1, "results": [null, {}, {"customer": {}}, {"customer": {"id": 5, "currency_code": "EUR"}}]}\n'
        '{"batch_id": 2, "fetched_at": "2024-08-01T10:00:00", "results": null}\n'
    )
    accounts_df = list_accounts(read_account_reports(spark, str(tmp_path)))
    assert_rows(accounts_df, [(1, 2, None, None, None), (1, 3, 5, None, "EUR")])
