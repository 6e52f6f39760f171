"""Tests for encoding, decoding and publishing JSON messages. The corrupted messages are synthetic."""

import json
import math
from datetime import date, datetime

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PySparkException

from adtally.operators.messages import (
    get_valid_messages,
    decode_messages,
    encode_messages,
)
from adtally.schemas import CAMPAIGN, CAMPAIGN_RECORD, EVENT, MESSAGE
from adtally.sources.table import conform_to_schema
from adtally.sources.topics import FolderTopic, KafkaTopic
from adtally.streaming.runner import StreamRun
from tests.support import (
    add_file,
    assert_rows,
    make_campaign,
    make_event,
    make_dataframe,
    make_message,
)

VALID_PAYLOAD = make_message(0, make_event("e"))["value"]


def make_message_with_raw_field(field_name, raw_value, row=None):
    """Return an otherwise valid JSON payload with ``raw_value`` inserted verbatim as one field's value."""
    return make_message(0, {**(row or make_event("e")), field_name: "@"})[
        "value"
    ].replace('"@"', raw_value)


def decode(spark, payloads, schema, strict=False):
    messages_df = make_dataframe(
        spark,
        [make_message(seq, payload) for seq, payload in enumerate(payloads)],
        MESSAGE,
    )
    return decode_messages(messages_df, schema, strict).orderBy("seq").collect()


def test_event_validation_results(spark):
    cases = {
        VALID_PAYLOAD: ("ok", None),
        f" \n{VALID_PAYLOAD}\t": ("ok", None),
        make_message_with_raw_field("url", "null"): ("ok", None),
        make_message_with_raw_field("user_id", "-9223372036854775808"): ("ok", None),
        make_message_with_raw_field("user_id", '"old", "user_id": 4'): ("ok", None),
        make_message_with_raw_field(
            "extra", '{"url": 1, "url": [2, {"event_id": null}]}'
        ): ("ok", None),
        make_message_with_raw_field("url", r'"\", \"user_id\": \\"'): ("ok", None),
        VALID_PAYLOAD.replace('"url"', r'"url"'): ("ok", None),
        None: ("bad_json", None),
        "": ("bad_json", None),
        "null": ("bad_json", None),
        f"[{VALID_PAYLOAD}]": ("bad_json", None),
        json.dumps(VALID_PAYLOAD): ("bad_json", None),
        VALID_PAYLOAD[:-1]: ("bad_json", None),
        f"{VALID_PAYLOAD} x": ("bad_json", None),
        f"{VALID_PAYLOAD}]": ("bad_json", None),
        f"{VALID_PAYLOAD}{VALID_PAYLOAD}": ("bad_json", None),
        f"{VALID_PAYLOAD},{VALID_PAYLOAD}": ("bad_json", None),
        f"{VALID_PAYLOAD[:-1]},}}": ("bad_json", None),
        VALID_PAYLOAD.replace('"', "'"): ("bad_json", None),
        make_message_with_raw_field("user_id", "NaN"): ("bad_json", None),
        make_message_with_raw_field("user_id", "01"): ("bad_json", None),
        make_message_with_raw_field("url", '"raw\ttab"'): ("bad_json", None),
        make_message_with_raw_field("url", r'"bad \x escape"'): ("bad_json", None),
        "{}": ("missing_key", "event_id"),
        VALID_PAYLOAD.replace('"url"', '"URL"'): ("missing_key", "url"),
        f'{{"event_id": 5, "inner": {VALID_PAYLOAD}}}': ("missing_key", "timestamp"),
        make_message_with_raw_field("event_id", "null"): ("bad_value", "event_id"),
        make_message_with_raw_field("timestamp", '"2024-02-30T00:00:00"'): (
            "bad_value",
            "timestamp",
        ),
        make_message_with_raw_field("user_id", '"4"'): ("bad_value", "user_id"),
        make_message_with_raw_field("user_id", '""'): ("bad_value", "user_id"),
        make_message_with_raw_field("user_id", "4.0"): ("bad_value", "user_id"),
        make_message_with_raw_field("user_id", "4e0"): ("bad_value", "user_id"),
        make_message_with_raw_field("user_id", "9223372036854775808"): (
            "bad_value",
            "user_id",
        ),
        make_message_with_raw_field("event_type", "true"): ("bad_value", "event_type"),
        make_message_with_raw_field("url", "7"): ("bad_value", "url"),
        make_message_with_raw_field("url", '{"path": "/"}'): ("bad_value", "url"),
    }
    decoded_rows = decode(spark, cases, EVENT)
    assert {row.value: (row.verdict, row.field) for row in decoded_rows} == cases
    assert all(
        row[name] is None
        for row in decoded_rows
        if row.verdict != "ok"
        for name in EVENT.names
    )


@pytest.mark.parametrize("text", ["7", "-0.5", "1E400", "true", "false", "[1]", "{}"])
def test_string_field_accepts_json_literals_only_when_quoted(spark, text):
    unquoted, quoted = decode(
        spark,
        [
            make_message_with_raw_field("url", text),
            make_message_with_raw_field("url", f'"{text}"'),
        ],
        EVENT,
    )
    assert (unquoted.verdict, unquoted.field) == ("bad_value", "url")
    assert (quoted.verdict, quoted.url) == ("ok", text)


def test_double_field_accepts_any_json_number_format(spark):
    literals = [
        "3",
        "-0.10",
        "1E-2",
        "0.30000000000000004",
        "123456789012345678901234567890",
        "1" + "0" * 50,
    ]
    decoded_rows = decode(
        spark,
        [
            make_message_with_raw_field("cost", literal, make_campaign())
            for literal in literals
        ],
        CAMPAIGN_RECORD,
    )
    assert [row.cost for row in decoded_rows] == [
        float(literal) for literal in literals
    ]


def test_strict_mode_error_identifies_rejected_message(spark):
    assert len(decode(spark, [VALID_PAYLOAD], EVENT, strict=True)) == 1
    with pytest.raises(PySparkException, match="message 1 rejected: missing_key"):
        decode(spark, [VALID_PAYLOAD, "{}"], EVENT, strict=True)


@settings(max_examples=5, deadline=None, database=None, derandomize=True)
@given(
    rows=st.lists(
        st.tuples(
            st.text(),
            st.none() | st.datetimes(datetime(1000, 1, 1)),
            st.none() | st.integers(-(2**63), 2**63 - 1),
            st.none() | st.text(),
            st.none() | st.text(min_size=20),
        ),
        min_size=20,
    )
)
def test_encode_decode_round_trip(spark, rows):
    messages_df = conform_to_schema(
        encode_messages(spark.createDataFrame(rows, EVENT), EVENT), MESSAGE
    )
    assert_rows(
        get_valid_messages(decode_messages(messages_df, EVENT), EVENT).drop("seq"), rows
    )


def test_campaign_encoding_omits_id_and_serializes_non_finite_values_as_null(spark):
    record = make_campaign(
        conversions=math.nan, cost=math.inf, day=date(2024, 8, 5), city=None
    )
    payload = json.loads(
        encode_messages(make_dataframe(spark, [record], CAMPAIGN), CAMPAIGN_RECORD)
        .first()
        .value
    )
    assert {"id": 1, **payload} == {
        **record,
        "conversions": None,
        "cost": None,
        "date": "2024-08-05",
    }
    assert list(payload) == CAMPAIGN_RECORD.names


def test_folder_topic_rejects_mixed_batch_and_streaming_publishers(spark, tmp_path):
    add_file(tmp_path / "batches", [make_message(1, VALID_PAYLOAD)], MESSAGE)
    batch_topic, stream_topic = (
        FolderTopic(spark, f"{tmp_path}/{name}") for name in ("batches", "streamed")
    )
    StreamRun(f"{tmp_path}/checkpoint").start(
        stream_topic.publisher(batch_topic.subscribe())
    ).awaitTermination()
    with pytest.raises(ValueError, match="would not see"):
        stream_topic.publish(batch_topic.read())
    with pytest.raises(ValueError, match="would hide"):
        batch_topic.publisher(stream_topic.subscribe())


def test_kafka_sequence_numbers_are_unique_and_ordered_per_partition(spark):
    records = [
        (partition, offset, datetime(2024, 8, 1), "é".encode())
        for partition in (0, 1)
        for offset in (0, 1)
    ]
    topic = KafkaTopic(spark, "broker-1:9092,broker-2:9092", "events")
    schema = "partition int, offset long, timestamp timestamp, value binary"
    messages_df = topic.as_messages(spark.createDataFrame(records, schema))
    assert messages_df.schema.simpleString() == MESSAGE.simpleString()
    expected = [(offset, partition, "é") for partition, offset, _, _ in records]
    assert [
        (*divmod(row.seq, topic.lanes), row.value) for row in messages_df.collect()
    ] == expected
    assert topic.read_options["startingOffsets"] == "earliest"
