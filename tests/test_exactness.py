"""Correctness tests on synthetic adversarial input: hash collisions, duplicate keys and numeric overflow."""

import json

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from adtally.functions.numbers import EXACT_DECIMAL_TYPE, rounded_ratio
from adtally.operators.messages import decode_messages
from adtally.plans.dashboard import avg_ctr_by_country
from adtally.plans.live import stream_campaign_running_metrics
from adtally.schemas import EVENT, MESSAGE
from tests.support import (
    assert_rows,
    make_campaign,
    make_event,
    make_dataframe,
    make_message,
    write_datasets,
)

# Hex encodings of two strings whose xxhash64 values collide for every seed.
COLLIDING_IDS = ("773e4cd790632d535b794c6e2dc3b13f", "574b4d6fecafbf5f5b794c6e7e772429")


def test_keywords_with_colliding_hashes_remain_distinct(spark, tmp_path):
    keyword_a, keyword_b = (
        bytes.fromhex(hex_string).decode() for hex_string in COLLIDING_IDS
    )
    records = [
        make_campaign(1, 1000, 10, keyword=keyword_a),
        make_campaign(1, 100, 50, keyword=keyword_b),
    ]
    near_duplicates = [
        make_campaign(2, keyword=keyword, country="twin")
        for keyword in (keyword_a, keyword_b)
    ]
    data_dir = write_datasets(tmp_path, {"campaigns": records + near_duplicates})
    assert_rows(avg_ctr_by_country(spark, data_dir), [("cou", 25.5), ("twin", 1.0)])
    assert_rows(
        stream_campaign_running_metrics(spark, data_dir).select("id", "records"),
        [(1, 2), (2, 2)],
    )


def test_nested_object_with_duplicate_key_is_rejected_as_bad_value(spark):
    payloads = [
        json.dumps(make_event("a", None) | {name: "?"}).replace('"?"', '{"a":1,"a":2}')
        for name in EVENT.names
    ]
    decoded_df = decode_messages(
        make_dataframe(
            spark, [make_message(0, payload) for payload in payloads], MESSAGE
        ),
        EVENT,
    )
    assert_rows(
        decoded_df.select("verdict", "field"),
        [("bad_value", name) for name in EVENT.names],
    )


def test_rounded_ratio_raises_on_overflow(spark):
    with pytest.raises(PySparkException, match="too large"):
        spark.range(10, 11).select(
            rounded_ratio(F.lit(1e18).cast(EXACT_DECIMAL_TYPE), F.col("id"))
        ).collect()
