"""Tests for publishing results to external consumers as plain Parquet folders and Kafka records."""

import json
from datetime import date

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from adtally import Lookback
from adtally.jobs.campaign_analysis import publish_analysis
from adtally.schemas import CAMPAIGN, MESSAGE
from adtally.sources.files import Folder
from adtally.sources.targets import ParquetFolder
from adtally.sources.topics import KafkaTopic
from tests.support import assert_rows, make_campaign, make_dataframe, make_message

AUGUST_LOOKBACK = Lookback(date(2024, 8, 31))


def read_parquet_ids(folder):
    return [
        row["id"]
        for path in folder.rglob("*.parquet")
        for row in pq.read_table(path).to_pylist()
    ]


def test_external_reader_sees_only_last_successful_run(spark, tmp_path):
    folder = tmp_path / "dashboard"
    first_df, second_df = (
        make_dataframe(spark, [make_campaign(campaign_id)], CAMPAIGN)
        for campaign_id in (1, 2)
    )
    publish_analysis(first_df, str(folder), AUGUST_LOOKBACK)
    publish_analysis(
        second_df.toDF(*map(str.upper, second_df.columns)), str(folder), AUGUST_LOOKBACK
    )
    with pytest.raises(ValueError, match="lacks the columns cost"):
        publish_analysis(first_df.drop("cost"), str(folder), AUGUST_LOOKBACK)
    assert read_parquet_ids(folder) == [2]


def test_failed_overwrite_rolls_back_to_previous_result(spark, tmp_path, monkeypatch):
    target = ParquetFolder(spark, f"{tmp_path}/result")
    original_move_to = Folder.move_to
    target.overwrite(spark.range(1))

    def fail_on_staging_move(folder, destination):
        if "/draft-" in folder.location:
            raise OSError("disk lost")
        original_move_to(folder, destination)

    monkeypatch.setattr(Folder, "move_to", fail_on_staging_move)
    with pytest.raises(OSError, match="disk lost"):
        target.overwrite(spark.range(5))
    assert read_parquet_ids(tmp_path / "result") == [0]


def test_overwrite_rejects_folder_with_unrelated_files(spark, tmp_path):
    (tmp_path / "notes.txt").touch()
    with pytest.raises(ValueError, match="notes.txt"):
        ParquetFolder(spark, str(tmp_path)).overwrite(spark.range(1))


def test_kafka_records_preserve_producer_sequence_number(spark):
    sent_df = KafkaTopic.as_records(
        make_dataframe(spark, [make_message(42, "a"), {"value": "b"}], MESSAGE)
    )
    received_df = sent_df.withColumns(
        {"offset": F.lit(0), "partition": F.lit(3), "timestamp": F.current_timestamp()}
    )
    assert_rows(
        KafkaTopic.as_messages(received_df).select("seq", "value"),
        [(42, "a"), (3, "b")],
    )


def test_bounded_kafka_run_resumes_from_saved_offsets(spark):
    options = KafkaTopic(spark, "broker:9092", "events", partitions=2).resume_options(
        {1: 7 * KafkaTopic.lanes + 1}, 10
    )
    assert json.loads(options["startingOffsets"]) == {"events": {"0": -2, "1": 8}}
    assert options["maxOffsetsPerTrigger"] == "10"
