"""Fuzz tests comparing the decoders with Python's parsers on randomly corrupted messages and CSV lines.

All corrupted input is synthetic.
"""

import csv
import json
import random
import re
from datetime import date, datetime

import pytest

from adtally.operators.messages import decode_messages
from adtally.operators.session_lines import validate_lines
from adtally.schemas import (
    CAMPAIGN_RECORD,
    DATE,
    DOUBLE,
    EVENT,
    FILE_LINE,
    INT,
    LONG,
    MESSAGE,
    TEXT,
    TIMESTAMP,
    VISIT,
)
from adtally.sources.session_files import HEADER
from tests.support import (
    assert_rows,
    make_campaign,
    make_event,
    make_dataframe,
    make_message,
)

JSON_FUZZ_TOKENS = [
    *"{}[]\",:\\ \t\n0-9.eEé'/",
    "null",
    "true",
    "NaN",
    '""',
    '"x": 1,',
    "\\u00e9",
    "99999999999",
]
JSON_VALUES = [
    None,
    True,
    0,
    -7,
    2**31,
    2**63,
    1.5,
    "",
    "7",
    "null",
    "[",
    "2024-02-29",
    [],
    [{}],
    {"url": None},
]
CSV_FUZZ_TOKENS = [*", \t0-9.+e", "99999999999", "NaN"]
BIT_WIDTHS = {INT: 32, LONG: 64}
DATETIME_FORMATS = {
    DATE: (r"\d{4}-\d\d-\d\d", date),
    TIMESTAMP: (r"\d{4}-\d\d-\d\dT([01]\d|2[0-3]):\d\d:\d\d(\.\d{1,6})?", datetime),
}


def corrupt_text(rng, text, fuzz_tokens):
    for _ in range(rng.randrange(3)):
        start = rng.randrange(len(text) + 1)
        text = (
            text[:start]
            + rng.choice(["", *fuzz_tokens])
            + text[start + rng.randrange(3) :]
        )
    return text


def cast_json_value(value, data_type):
    """Cast a parsed JSON value to the column type, raising ValueError if it is incompatible."""
    if (
        data_type in BIT_WIDTHS
        and type(value) is int
        and -(2 ** (BIT_WIDTHS[data_type] - 1))
        <= value
        < 2 ** (BIT_WIDTHS[data_type] - 1)
    ):
        return value
    if data_type == DOUBLE and type(value) in (int, float):
        return float(value)
    if data_type == TEXT and isinstance(value, str):
        return value
    if (
        data_type in DATETIME_FORMATS
        and isinstance(value, str)
        and re.fullmatch(DATETIME_FORMATS[data_type][0], value)
    ):
        return DATETIME_FORMATS[data_type][1].fromisoformat(value)
    raise ValueError(value)


def reference_decode(payload, schema):
    null_values = [None] * len(schema)
    try:
        # int() rejects NaN and +/-Infinity, which are not standard JSON.
        parsed = json.loads(payload, parse_constant=int)
    except ValueError:
        parsed = None
    if not isinstance(parsed, dict):
        return "bad_json", None, *null_values
    if missing_keys := [name for name in schema.names if name not in parsed]:
        return "missing_key", missing_keys[0], *null_values
    values = []
    for field in schema:
        value = parsed[field.name]
        try:
            values.append(
                None
                if value is None and field.nullable
                else cast_json_value(value, field.dataType)
            )
        except ValueError:
            return "bad_value", field.name, *null_values
    return "ok", None, *values


def validate_with_reference(line):
    null_values = [None] * len(VISIT)
    raw_values = [raw_value.strip(" ") for raw_value in next(csv.reader([line]))]
    if len(raw_values) != len(VISIT):
        return "bad_shape", *null_values
    if not raw_values[0]:
        return "missing_user", *null_values
    values = []
    for raw_value, field in zip(raw_values, VISIT, strict=True):
        numeric_match = re.fullmatch(r"-?\d+(\.\d+)?", raw_value)
        value = (
            (float if numeric_match[1] else int)(raw_value)
            if numeric_match
            else raw_value
        )
        try:
            values.append(cast_json_value(value, field.dataType) if raw_value else None)
        except ValueError:
            return "bad_value", *null_values
    return "ok", *values


@pytest.mark.parametrize(
    ("schema", "row"),
    [(EVENT, make_event("e", 0.0001)), (CAMPAIGN_RECORD, make_campaign())],
    ids=["events", "campaigns"],
)
def test_decoding_matches_reference_on_corrupted_messages(spark, schema, row):
    rng = random.Random(1)
    variants = (
        {**row, rng.choice([*schema.names, "extra"]): rng.choice(JSON_VALUES)}
        for _ in range(20_000)
    )
    payloads = [
        corrupt_text(rng, make_message(0, variant)["value"], JSON_FUZZ_TOKENS)
        for variant in variants
    ]
    decoded_df = decode_messages(
        make_dataframe(
            spark, [make_message(0, payload) for payload in payloads], MESSAGE
        ),
        schema,
    )
    assert_rows(
        decoded_df.drop("seq", "received_at"),
        [(payload, *reference_decode(payload, schema)) for payload in payloads],
    )


def test_validation_matches_reference_on_corrupted_session_lines(spark):
    rng = random.Random(2)
    lines = [
        corrupt_text(rng, "17,2024-02-28,3,0.25,600", CSV_FUZZ_TOKENS)
        for _ in range(20_000)
    ]
    rows = [
        {"file_name": "f", "line_no": n, "line": line}
        for n, line in enumerate([HEADER, *lines], start=1)
    ]
    validated_df = validate_lines(make_dataframe(spark, rows, FILE_LINE))
    assert_rows(
        validated_df.drop("file_name", "line_no"),
        [(line, *validate_with_reference(line)) for line in lines],
    )
