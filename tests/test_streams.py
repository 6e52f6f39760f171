"""Streaming results are independent of batch boundaries, arrival order, crashes and restarts."""

import random
from collections import defaultdict
from datetime import timedelta
from functools import partial
from itertools import batched, pairwise
from unittest.mock import patch

import pytest
from pyspark.errors import StreamingQueryException

from adtally.analytics.signals import abandoned_carts
from adtally.plans import ingest, live
from adtally.plans.shared import (
    DECODED_CAMPAIGNS_CTE,
    DECODED_EVENTS_CTE,
    DEFAULT_PERIOD,
)
from adtally.schemas import (
    CAMPAIGN_RECORD,
    CAMPAIGN_TEXT_LIMITS,
    MESSAGE,
    SENT_EVENT,
    VISIT,
)
from adtally.sources.datasets import DATASET_SCHEMAS, read_dataset, stream_parquet
from adtally.sources.table import Table
from adtally.sources.topics import FolderTopic
from adtally.sources.warehouse import Warehouse
from adtally.streaming.bounded import BoundedEventIngest, consume_bounded
from adtally.streaming.campaigns import keep_campaign_metrics, raise_campaign_alerts
from adtally.streaming.consumers import (
    consume_campaigns,
    consume_events,
    consume_visits,
)
from adtally.streaming.deduplication import DEFAULT_HORIZON, keep_unrepeated_events
from adtally.streaming.runner import STATE_SETTINGS, StreamRun
from adtally.streaming.signals import (
    keep_abandoned_carts,
    keep_click_bursts,
    keep_purchase_matches,
)
from adtally.streaming.traffic import keep_hourly_counts, keep_sessions
from tests.support import (
    NOON,
    add_file,
    assert_matches_sql,
    assert_rows,
    make_campaign,
    dataset_rows,
    make_event,
    make_dataframe,
    make_message,
)


class MicroBatchFeed:
    """Feeds rows to a streaming query, restarting it for each micro-batch."""

    def __init__(self, spark, base_dir, schema, start):
        self.spark = spark
        self.folder = base_dir
        self.schema = schema
        self.start = start

    def deliver(self, rows):
        add_file(self.folder / "input", list(rows), self.schema)
        return self.run()

    def deliver_in_three(self, rows):
        for batch_index, batch in enumerate(batched(rows, len(rows) // 3 + 1)):
            self.deliver(batch)
            if batch_index == 1:
                self.repeat_last_batch()

    def run(self, checkpoint="checkpoint"):
        stream = stream_parquet(self.spark, str(self.folder / "input"), self.schema)
        query = self.start(stream, StreamRun(str(self.folder / checkpoint)))
        query.awaitTermination()
        return query

    def repeat_last_batch(self):
        """Replay the last batch, simulating a crash between the table writes and the checkpoint commit."""
        commits_dir = self.folder / "checkpoint" / "commits"
        last_batch_id = max(int(path.name) for path in commits_dir.glob("[0-9]*"))
        for name in (str(last_batch_id), f".{last_batch_id}.crc"):
            (commits_dir / name).unlink(missing_ok=True)
        assert self.run().recentProgress[0].batchId == last_batch_id


def make_live_table_feed(spark, tmp_path, start_query, *query_args, schema=SENT_EVENT):
    table = Table(spark, f"{tmp_path}/table")
    return table, MicroBatchFeed(
        spark,
        tmp_path,
        schema,
        lambda stream, run: start_query(stream, table.location, run, *query_args),
    )


def make_warehouse_feed(spark, tmp_path, consumer, schema=MESSAGE, text_limits=None):
    warehouse = Warehouse(spark, f"{tmp_path}/warehouse", text_limits)
    return warehouse, MicroBatchFeed(
        spark, tmp_path, schema, lambda stream, run: consumer(stream, warehouse, run)
    )


def shuffled(data_dir, name):
    rows = dataset_rows(data_dir, name)
    random.Random(1).shuffle(rows)
    return rows


def minutes_after_noon(minutes):
    return NOON + timedelta(minutes=minutes)


EVENT_TABLES = {
    "hourly_counts": (keep_hourly_counts, live.STREAM_HOURLY_EVENT_COUNTS_SQL),
    "sessions": (keep_sessions, live.STREAM_USER_SESSIONS_SQL),
    "purchase_matches": (keep_purchase_matches, live.STREAM_CLICK_TO_PURCHASE_SQL),
    "abandoned_carts": (keep_abandoned_carts, live.STREAM_ABANDONED_CARTS_SQL),
    "click_bursts": (keep_click_bursts, live.STREAM_CLICK_BURSTS_SQL),
}


@pytest.mark.parametrize("name", EVENT_TABLES)
@pytest.mark.parametrize(
    ("data", "arrival"), [("awkward_data", shuffled), ("medium_data", dataset_rows)]
)
def test_event_tables_match_batch_results(
    spark, tmp_path, request, name, data, arrival
):
    (start_query, expected_sql), data_dir = EVENT_TABLES[name], request.getfixturevalue(
        data
    )
    table, feed = make_live_table_feed(spark, tmp_path, start_query)
    feed.deliver_in_three(arrival(data_dir, "user_events"))
    assert not table.read().isEmpty()
    assert_matches_sql(table.read().drop("day"), data_dir, expected_sql)


def test_late_event_merges_sessions_across_midnight(spark, tmp_path, either_join):
    table, feed = make_live_table_feed(spark, tmp_path, keep_sessions)
    feed.deliver(
        [
            make_event("a", 685),
            make_event("b", 745),
            make_event("old", -5000),
            make_event("other", 685, user_id=2),
        ]
    )
    old_files = table.read([minutes_after_noon(-5000).date()]).inputFiles()
    feed.deliver(
        [make_event("bridge", 715, event_type="purchase"), make_event("a", 685)]
    )
    assert_rows(
        table.read().drop("day"),
        [
            (1, minutes_after_noon(685), minutes_after_noon(745), 3, 2, 1),
            (1, minutes_after_noon(-5000), minutes_after_noon(-5000), 1, 1, 0),
            (2, minutes_after_noon(685), minutes_after_noon(685), 1, 1, 0),
        ],
    )
    assert table.read([minutes_after_noon(-5000).date()]).inputFiles() == old_files


def test_cart_times_out_on_other_users_events_and_is_retracted_by_late_purchase(
    spark, tmp_path
):
    table, feed = make_live_table_feed(spark, tmp_path, keep_abandoned_carts)
    for rows, expected in [
        ([make_event("first", 0, user_id=2)], []),
        (
            [
                make_event("cart", 700, url="/cart?x"),
                make_event("early", 759, user_id=2),
            ],
            [],
        ),
        (
            [make_event("tick", 760, user_id=2)],
            [(1, minutes_after_noon(700), minutes_after_noon(760))],
        ),
        ([make_event("late", 760, event_type="purchase")], []),
    ]:
        feed.deliver(rows)
        assert_rows(table.read().drop("day"), expected)


@pytest.mark.parametrize(
    ("failing_table", "change"), [("table", "append"), ("clock", "replace")]
)
def test_restart_recovers_from_crash_between_table_writes(
    spark, tmp_path, monkeypatch, failing_table, change
):
    table, feed = make_live_table_feed(spark, tmp_path, keep_abandoned_carts)
    feed.deliver([make_event("cart", 0, url="/cart")])
    original_write = getattr(Table, change)

    def failing_write(self, *args, **kwargs):
        if self.location.endswith(failing_table):
            raise OSError("disk lost")
        return original_write(self, *args, **kwargs)

    with monkeypatch.context() as patcher, pytest.raises(
        StreamingQueryException, match="disk lost"
    ):
        patcher.setattr(Table, change, failing_write)
        feed.deliver(
            [
                make_event("other", 5000, user_id=2, url="/cart"),
                make_event("tick", 6000, user_id=3),
            ]
        )
    feed.run()
    assert_rows(
        table.read().select("user_id", "cart_at"),
        [(1, minutes_after_noon(0)), (2, minutes_after_noon(5000))],
    )


@pytest.mark.parametrize(
    "patience", [timedelta(minutes=60), timedelta(minutes=7, microseconds=1)]
)
def test_abandoned_carts_match_brute_force_after_each_batch_and_compaction(
    spark, tmp_path, patience
):
    table, feed = make_live_table_feed(spark, tmp_path, keep_abandoned_carts, patience)
    rng, sent_events = random.Random(2), []
    type_url_pairs = [
        ("page_view", "/cart"),
        ("page_view", "/cart"),
        ("purchase", None),
        ("page_view", None),
    ]

    def compute_expected_carts(now):
        funnel_events = [
            row for row in sent_events if row["url"] or row["event_type"] == "purchase"
        ]
        carts = {
            (row["user_id"], row["timestamp"], row["timestamp"] + patience)
            for row in funnel_events
            if row["url"]
        }
        return [
            (user_id, start, end)
            for user_id, start, end in carts
            if end <= now
            and not any(
                row["user_id"] == user_id and start < row["timestamp"] <= end
                for row in funnel_events
            )
        ]

    for end_minute in (760, 800, 850, 840):
        rows = [
            make_event(
                "e",
                rng.randrange(600, end_minute, 5),
                rng.randrange(40),
                *rng.choice(type_url_pairs),
            )
            for _ in range(90)
        ]
        sent_events += rows
        feed.deliver(rows)
        if end_minute == 800:
            table.compact()
        now = max(row["timestamp"] for row in sent_events)
        assert_rows(table.read().drop("day"), compute_expected_carts(now))
    assert_rows(
        abandoned_carts(make_dataframe(spark, sent_events, SENT_EVENT), now, patience),
        compute_expected_carts(now),
    )


@pytest.mark.parametrize(
    ("keep", "late_type", "remaining"),
    [(keep_click_bursts, "click", 250), (keep_abandoned_carts, "purchase", 49)],
)
def test_late_event_uses_state_instead_of_scanning_stored_partitions(
    spark, tmp_path, monkeypatch, keep, late_type, remaining
):
    table, feed = make_live_table_feed(spark, tmp_path, keep)
    clicks = [
        make_event(str(i), 0, user_id, "click")
        for user_id in range(50)
        for i in range(20)
    ]
    carts = [make_event("cart", 0, user_id, url="/cart") for user_id in range(50)]
    feed.deliver([*clicks, *carts, make_event("tick", 5000)])
    version = table.version
    original_read = Table.read
    row_counts = []

    def counting_read(self, *args):
        row_counts.append(original_read(self, *args).count())
        return original_read(self, *args)

    with monkeypatch.context() as patcher:
        patcher.setattr(Table, "read", counting_read)
        feed.deliver([make_event("late", 4, 7, late_type)])
    assert sum(row_counts) <= 1
    assert table.written_after(version).count() == 1
    assert table.read().count() == remaining


def test_click_counts_below_threshold_survive_compaction_and_exclude_duplicates(
    spark, tmp_path
):
    table, feed = make_live_table_feed(spark, tmp_path, keep_click_bursts, 3)
    for event_ids, expected_counts in [
        ("abababab", []),
        ("bc", [(3,)] * 5),
        ("acd", [(4,)] * 5),
    ]:
        feed.deliver(
            [
                make_event(event_id, event_type="click") | {"seq": seq}
                for seq, event_id in enumerate(event_ids)
            ]
        )
        assert_rows(table.read().select("click_count"), expected_counts)
        table.compact()


def test_late_click_reattributes_only_affected_purchases_across_midnight(
    spark, tmp_path, either_join
):
    table, feed = make_live_table_feed(spark, tmp_path, keep_purchase_matches)
    clicks = [
        make_event(f"click {minutes}", minutes, event_type="click")
        for minutes in (655, 700, 749)
    ]
    feed.deliver(
        [
            *clicks,
            *(
                make_event(str(minutes), minutes, event_type="purchase")
                for minutes in (665, 725, 745, 775)
            ),
        ]
    )
    feed.deliver([make_event("late", 715, event_type="click")])
    assert_rows(
        table.read().select("purchase_id", "click_id"),
        [("665", "click 655"), ("725", "late"), ("745", "late"), ("775", "click 749")],
    )


def test_running_metrics_deduplicate_records_across_batches(
    spark, tmp_path, awkward_data
):
    schema = DATASET_SCHEMAS["campaigns"]
    table, feed = make_live_table_feed(
        spark, tmp_path, keep_campaign_metrics, DEFAULT_PERIOD, schema=schema
    )
    feed.deliver_in_three(shuffled(awkward_data, "campaigns"))
    assert_matches_sql(
        table.read(), awkward_data, live.STREAM_CAMPAIGN_RUNNING_METRICS_SQL
    )
    assert all(spark.conf.get(key, None) is None for key in STATE_SETTINGS)


def test_alerts_are_raised_once(spark, tmp_path, awkward_data):
    history_df = read_dataset(spark, awkward_data, "campaigns")
    table, feed = make_live_table_feed(
        spark, tmp_path, raise_campaign_alerts, history_df, schema=MESSAGE
    )
    feed.deliver_in_three(dataset_rows(awkward_data, "campaign_messages"))
    assert_matches_sql(
        table.read(), awkward_data, live.STREAM_CAMPAIGN_ANOMALY_ALERTS_SQL
    )


def assert_deduplicated(deduplicated_df, sent_events):
    events_by_seq = {row["seq"]: row for row in sent_events}
    sent_times_by_id = defaultdict(list)
    for row in deduplicated_df.collect():
        assert row.asDict() == events_by_seq.pop(row.seq)
        sent_times_by_id[row.event_id].append(row.sent_at)
    assert set(sent_times_by_id) == {row["event_id"] for row in sent_events}
    assert all(
        b - a >= DEFAULT_HORIZON
        for timestamps in sent_times_by_id.values()
        for a, b in pairwise(sorted(timestamps))
    )


def test_duplicates_within_horizon_are_dropped(spark, data_dir):
    assert_deduplicated(
        live.stream_dedup_within_horizon(spark, data_dir),
        dataset_rows(data_dir, "user_events"),
    )


def test_duplicates_are_dropped_across_restarts(spark, tmp_path, awkward_data):
    table, feed = make_live_table_feed(spark, tmp_path, keep_unrepeated_events)
    feed.deliver_in_three(dataset_rows(awkward_data, "user_events"))
    assert_deduplicated(table.read(), dataset_rows(awkward_data, "user_events"))


def test_deduplication_state_expires_after_horizon(spark, tmp_path):
    table, feed = make_live_table_feed(spark, tmp_path, keep_unrepeated_events)
    for hours, event_id in [(0, "a"), (23, "a"), (100, "b"), (101, "c"), (102, "a")]:
        feed.deliver(
            [
                {
                    "seq": hours,
                    "sent_at": minutes_after_noon(60 * hours),
                    **make_event(event_id, None),
                }
            ]
        )
    assert_rows(table.read().select("seq"), [(0,), (100,), (101,), (102,)])


def test_campaign_ids_are_unique_and_stable(spark, tmp_path, awkward_data):
    warehouse, feed = make_warehouse_feed(spark, tmp_path, consume_campaigns)
    messages = dataset_rows(awkward_data, "campaign_messages")
    feed.deliver(messages[:50])
    first_batch_ids = set(warehouse.campaigns.read().select("seq", "id").collect())
    feed.deliver_in_three(messages[50:])

    stored_df = warehouse.campaigns.read()
    assert first_batch_ids < set(stored_df.select("seq", "id").collect())
    assert (
        stored_df.filter("id > 0").select("id").distinct().count() == stored_df.count()
    )
    valid_messages_sql = f"WITH {DECODED_CAMPAIGNS_CTE} FROM accepted"
    assert_matches_sql(
        stored_df.select("seq", *CAMPAIGN_RECORD.names),
        awkward_data,
        valid_messages_sql,
    )
    assert (
        warehouse.quarantine.campaign_messages.read().count()
        == len(messages) - stored_df.count()
    )


@pytest.mark.parametrize("expect_invalid", [True, False])
def test_crash_before_quarantine_write_causes_no_data_loss_or_duplicates(
    spark, tmp_path, expect_invalid
):
    warehouse, feed = make_warehouse_feed(
        spark, tmp_path, partial(consume_campaigns, expect_invalid=expect_invalid)
    )
    with patch.object(
        warehouse.quarantine.campaign_messages,
        "append",
        side_effect=OSError("disk lost"),
    ):
        with pytest.raises(StreamingQueryException, match="disk lost"):
            # The malformed message is synthetic test data.
            feed.deliver([make_message(1, make_campaign()), make_message(2, "{")])
    feed.run()
    feed.repeat_last_batch()
    assert_rows(warehouse.campaigns.read().select("seq"), [(1,)])
    assert_rows(
        warehouse.quarantine.campaign_messages.read().select("seq", "value"), [(2, "{")]
    )


def test_all_valid_campaign_messages_are_ingested(spark, data_dir):
    stored_df = ingest.stream_campaigns_to_table(spark, data_dir)
    assert_matches_sql(
        stored_df.drop("id"), data_dir, f"WITH {DECODED_CAMPAIGNS_CTE} FROM accepted"
    )
    assert (
        stored_df.filter("id > 0").select("id").distinct().count() == stored_df.count()
    )


def test_stream_enforces_text_length_limits(spark, tmp_path):
    warehouse, feed = make_warehouse_feed(
        spark, tmp_path, consume_campaigns, text_limits=CAMPAIGN_TEXT_LIMITS
    )
    feed.deliver(
        [
            make_message(1, make_campaign()),
            make_message(2, make_campaign(gender="x" * 11)),
        ]
    )
    assert_rows(warehouse.campaigns.read().select("seq"), [(1,)])
    assert_rows(
        warehouse.quarantine.campaigns.read().select("seq", "reason"),
        [(2, "gender_too_long")],
    )


def test_event_keys_stay_unique_across_restarts_and_full_replay(
    spark, tmp_path, awkward_data
):
    warehouse, feed = make_warehouse_feed(spark, tmp_path, consume_events)
    warehouse.events.append(read_dataset(spark, awkward_data, "stored_events"))
    feed.deliver_in_three(dataset_rows(awkward_data, "event_messages"))
    rejected_messages_sql = f"WITH {DECODED_EVENTS_CTE} SELECT seq, verdict AS reason, field, value FROM decoded WHERE verdict <> 'ok'"
    for checkpoint in ("checkpoint", "replay"):
        feed.run(checkpoint)
        assert_matches_sql(
            warehouse.events.read(), awkward_data, ingest.STREAM_EVENTS_TO_TABLE_SQL
        )
        assert_matches_sql(
            warehouse.quarantine.event_messages.read(),
            awkward_data,
            rejected_messages_sql,
        )


def test_event_batches_do_not_scan_target_table(spark, tmp_path, monkeypatch):
    warehouse = Warehouse(spark, f"{tmp_path}/warehouse")
    topic = FolderTopic(spark, f"{tmp_path}/topic", 1)
    warehouse.events.append(spark.range(5000).selectExpr("string(id) AS event_id"))
    for start_seq in (0, 4950):
        add_file(
            topic.location,
            [
                make_message(seq, make_event(str(seq)))
                for seq in range(start_seq, start_seq + 100)
            ],
            MESSAGE,
        )
    with monkeypatch.context() as patcher:
        patcher.setattr(warehouse.events, "read", None)
        query = consume_events(
            topic.subscribe(), warehouse, StreamRun(f"{tmp_path}/checkpoint")
        )
        query.awaitTermination()
    assert [progress.numInputRows for progress in query.recentProgress] == [5100, 100]
    assert warehouse.events.read().count() == 5050


@pytest.mark.parametrize(
    ("keep", "written"),
    [(keep_hourly_counts, 1), (keep_sessions, 2), (keep_purchase_matches, 1)],
)
def test_batch_writes_only_changed_rows(spark, tmp_path, keep, written):
    table, feed = make_live_table_feed(spark, tmp_path, keep)
    feed.deliver(
        [
            make_event(str(user_id), 0, user_id, "purchase", f"/{user_id}")
            for user_id in range(500)
        ]
    )
    version = table.version
    feed.deliver([make_event("new", 1, 7, "purchase", "/7")])
    assert table.written_after(version).count() == written


def test_bounded_ingest_writes_no_duplicates_after_failed_offset_commit(
    spark, tmp_path, monkeypatch
):
    topic = FolderTopic(spark, f"{tmp_path}/topic")
    event_ingest = BoundedEventIngest(topic, Warehouse(spark, f"{tmp_path}/warehouse"))
    payloads = {
        -(2**63): make_event("a"),
        5: "{",
        6: make_event("b"),
        2**63 - 1: make_event("a"),
    }
    add_file(
        topic.location,
        [make_message(0, payload) | {"seq": seq} for seq, payload in payloads.items()],
        MESSAGE,
    )
    with monkeypatch.context() as patcher, pytest.raises(StreamingQueryException):
        patcher.setattr(event_ingest.taken, "append", None)
        event_ingest.run(2)
    assert [event_ingest.run(2), event_ingest.run(3)] == [2, 2]
    assert_rows(
        event_ingest.events_by_run().select("event_id", "run_no"), [("a", 1), ("b", 2)]
    )
    assert event_ingest.warehouse.quarantine.event_messages.read().count() == 1


def test_upsert_keeps_highest_offset_regardless_of_batch_order(
    spark, tmp_path, awkward_data, either_join
):
    warehouse, feed = make_warehouse_feed(
        spark, tmp_path, consume_visits, DATASET_SCHEMAS["web_sessions"]
    )
    warehouse.users.append(read_dataset(spark, awkward_data, "user_interactions"))
    feed.deliver_in_three(shuffled(awkward_data, "web_sessions"))
    assert_matches_sql(
        warehouse.users.read().select(*VISIT.names),
        awkward_data,
        ingest.STREAM_SESSION_UPSERT_SQL,
    )


@pytest.mark.parametrize("max_files_per_batch", [None, 1])
def test_bounded_runs_consume_each_message_exactly_once(
    spark, tmp_path, max_files_per_batch
):
    topic = FolderTopic(spark, f"{tmp_path}/topic", max_files_per_batch)
    location = f"{tmp_path}/landed"
    for offsets in ([0, -3], [9, 5, 7]):
        add_file(topic.location, [make_message(seq, None) for seq in offsets], MESSAGE)
    counts = [
        consume_bounded(topic, location, 3, time_limit_seconds=600) for _ in range(3)
    ]
    add_file(topic.location, [make_message(10, "")], MESSAGE)
    assert [*counts, consume_bounded(topic, location, 3)] == [3, 2, 0, 1]
    assert_rows(
        Table(spark, location).read().drop("value"),
        [(-3, 1), (0, 1), (5, 1), (7, 2), (9, 2), (10, 3)],
    )


def test_bounded_run_timeout_loses_no_messages(spark, tmp_path):
    topic = FolderTopic(spark, f"{tmp_path}/topic")
    location = f"{tmp_path}/landed"
    add_file(topic.location, [make_message(seq, "x") for seq in range(5)], MESSAGE)
    assert (
        consume_bounded(topic, location, 5, time_limit_seconds=0.01)
        + consume_bounded(topic, location, 5)
        == 5
    )


def test_bounded_runs_track_offsets_per_partition(spark, tmp_path):
    class TwoPartitionTopic(FolderTopic):
        lanes = 2

    topic = TwoPartitionTopic(spark, f"{tmp_path}/topic")
    location = f"{tmp_path}/landed"
    for offsets in ([0, 2, 40], [1, 3], [5, 42]):
        add_file(topic.location, [make_message(seq, "x") for seq in offsets], MESSAGE)
        assert consume_bounded(topic, location, 10) == len(offsets)
