"""Test helpers for building rows, writing datasets and comparing results."""

import json
import math
import os
from datetime import date, datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema

from adtally.schemas import DIMENSIONS
from adtally.sources.datasets import DATASET_SCHEMAS, dataset_path

NOON = datetime(2024, 8, 20, 12)


def make_campaign(
    campaign_id=1,
    impressions=1000,
    clicks=10,
    conversions=1.0,
    cost=10.0,
    day=date(2024, 8, 10),
    **overrides,
):
    measures = {
        "impressions": impressions,
        "clicks": clicks,
        "conversions": conversions,
        "cost": cost,
    }
    dimensions = {name: name[:3] for name in DIMENSIONS}
    return {
        "id": campaign_id,
        "name": f"Campaign {campaign_id}",
        **measures,
        "date": day,
        **dimensions,
        **overrides,
    }


def make_event(
    event_id, minutes=0, user_id=1, event_type="page_view", url="/home", start=NOON
):
    timestamp = None if minutes is None else start + timedelta(minutes=minutes)
    return {
        "event_id": event_id,
        "timestamp": timestamp,
        "user_id": user_id,
        "event_type": event_type,
        "url": url,
    }


def make_visit(
    user_id,
    page_views=1,
    seq=None,
    visit_date=date(2024, 8, 1),
    bounce_rate=0.5,
    session_duration=60,
):
    measures = {
        "page_views": page_views,
        "bounce_rate": bounce_rate,
        "session_duration": session_duration,
    }
    return {"seq": seq, "user_id": user_id, "visit_date": visit_date, **measures}


def make_message(seq, payload):
    """Build a topic message. Dict payloads are serialized to JSON without ``id``; strings pass through unchanged."""
    if isinstance(payload, dict):
        fields = {name: value for name, value in payload.items() if name != "id"}
        payload = json.dumps(fields, default=lambda dt: dt.isoformat())
    return {"seq": seq, "received_at": NOON + timedelta(seconds=seq), "value": payload}


def make_arrow_table(rows, schema):
    return pa.Table.from_pylist(rows, to_arrow_schema(schema))


def make_dataframe(spark, rows, schema):
    return spark.createDataFrame(make_arrow_table(rows, schema), schema)


def write_datasets(data_dir, datasets):
    """Write every dataset as Parquet and return the data directory. Datasets not provided are written empty."""
    for name, schema in DATASET_SCHEMAS.items():
        pq.write_table(
            make_arrow_table(datasets.get(name, []), schema),
            dataset_path(data_dir, name),
        )
    return str(data_dir)


def add_file(directory, rows, schema):
    """Add a Parquet file with a later modification time, so a file stream source sees it as the newest."""
    directory = Path(directory)
    directory.mkdir(exist_ok=True)
    file_index = len(list(directory.iterdir()))
    path = directory / f"{file_index:04d}.parquet"
    pq.write_table(make_arrow_table(rows, schema), path)
    mtime = NOON.timestamp() + file_index
    os.utime(path, (mtime, mtime))


def run_duckdb(data_dir, sql):
    """Run DuckDB SQL over the datasets and return the column names and the rows."""
    with duckdb.connect() as connection:
        for name in DATASET_SCHEMAS:
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{dataset_path(data_dir, name)}'"
            )
        relation = connection.sql(sql)
        return relation.columns, relation.fetchall()


def fetch_duckdb_rows(data_dir, sql):
    return run_duckdb(data_dir, sql)[1]


def dataset_rows(data_dir, name):
    return pq.read_table(dataset_path(data_dir, name)).to_pylist()


def assert_rows(actual, expected):
    """Assert that the rows match in any order, comparing floats with a tolerance of 1e-9."""
    actual, expected = (
        sorted(map(tuple, _collect_rows(rows)), key=_sort_key)
        for rows in (actual, expected)
    )
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}: {actual[:5]}"
    for actual_row, expected_row in zip(actual, expected, strict=True):
        assert all(
            _values_equal(a, b) for a, b in zip(actual_row, expected_row, strict=True)
        ), f"{actual_row} instead of {expected_row}"


def assert_matches_sql(result_df, data_dir, sql):
    columns, expected = run_duckdb(data_dir, sql)
    assert result_df.columns == columns
    assert_rows(result_df, expected)


def get_physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def count_shuffled_rows(df):
    """Execute ``df`` and return the total number of shuffle records written."""
    df.collect()
    return _count_subtree_shuffled_rows(df._jdf.queryExecution().executedPlan())


def _count_subtree_shuffled_rows(node):
    if node.nodeName() == "AdaptiveSparkPlan":
        return _count_subtree_shuffled_rows(node.executedPlan())
    if node.nodeName().endswith("QueryStage"):
        return _count_subtree_shuffled_rows(node.plan())
    records_written = (
        node.metrics().apply("shuffleRecordsWritten").value()
        if node.nodeName() == "Exchange"
        else 0
    )
    return records_written + sum(
        _count_subtree_shuffled_rows(node.children().apply(index))
        for index in range(node.children().size())
    )


def _collect_rows(rows):
    return rows.collect() if isinstance(rows, DataFrame) else rows


def _sort_key(row):
    non_float_values = [repr(value) for value in row if not isinstance(value, float)]
    return non_float_values, [
        repr(float(f"{value:.7g}") + 0.0) for value in row if isinstance(value, float)
    ]


def _values_equal(left, right):
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9) or (
            math.isnan(left) and math.isnan(right)
        )
    return left == right
