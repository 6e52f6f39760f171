"""Streaming campaign metrics and alerts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from adtally.functions.metrics import ratios
from adtally.operators.anomalies import (
    record_anomaly_reason,
    compute_record_cpc_threshold,
)
from adtally.operators.cleaning import clean_records, fill_measures, filter_to_lookback
from adtally.operators.messages import get_valid_messages, decode_messages
from adtally.operators.performance import sum_columns, with_record_ratios
from adtally.periods import Lookback
from adtally.schemas import (
    AMOUNTS,
    CAMPAIGN_RECORD,
    COUNTS,
    DOUBLE,
    LONG,
    MEASURES,
    RATIOS,
    schema_of,
)
from adtally.sources import views
from adtally.sources.table import Table
from adtally.streaming.deduplication import deduplicate_stream
from adtally.streaming.runner import StreamRun, append_batches, apply_batches

RUNNING_METRICS = schema_of(
    **dict.fromkeys(("id", "records", *COUNTS), LONG),
    **dict.fromkeys((*AMOUNTS, *RATIOS), DOUBLE),
)
_CURRENT_METRICS = f"""
SELECT *, zeroifnull(try_divide(clicks, impressions) * 100) AS ctr,
    zeroifnull(try_divide(conversions, clicks) * 100) AS conversion_rate, zeroifnull(try_divide(cost, clicks)) AS cpc
FROM ({views.sum_per_key_sql(["id"], ["records", *MEASURES])})"""


def keep_campaign_metrics(
    campaigns: DataFrame, location: str, run: StreamRun, lookback: Lookback
) -> StreamingQuery:
    """Maintain each campaign's cleaned totals and ratios since the start of ``lookback`` in the table at ``location``.

    Each micro-batch appends the totals of its new records. Changing the period requires a new table and checkpoint.
    """
    table = Table.create(
        campaigns.sparkSession, location, RUNNING_METRICS, view=_CURRENT_METRICS
    )

    def aggregate_batch(df: DataFrame) -> DataFrame:
        return (
            fill_measures(df)
            .groupBy("id")
            .agg(F.count("*").alias("records"), *sum_columns())
            .withColumns(ratios())
        )

    deduplicated = deduplicate_stream(filter_to_lookback(campaigns, lookback))
    return apply_batches(deduplicated, table.append, run, summarize=aggregate_batch)


def raise_campaign_alerts(
    messages: DataFrame, location: str, run: StreamRun, history: DataFrame
) -> StreamingQuery:
    """Append an alert to the table at ``location`` for each valid message that triggers a record-level anomaly rule.

    The CPC threshold is computed from the campaign records in ``history`` when the stream starts.
    """
    cpc_threshold = compute_record_cpc_threshold(
        with_record_ratios(clean_records(history))
    )
    records = get_valid_messages(
        decode_messages(messages, CAMPAIGN_RECORD), CAMPAIGN_RECORD
    )
    alerts = (
        with_record_ratios(fill_measures(records))
        .select("seq", "name", "date", "cpc", "conversion_rate")
        .withColumns(
            {
                "cpc_limit": F.lit(cpc_threshold).cast("double"),
                "reason": record_anomaly_reason(cpc_threshold),
            }
        )
        .filter(F.isnotnull("reason"))
    )
    return append_batches(
        alerts, Table.create(messages.sparkSession, location, alerts.schema), run
    )
