"""Data quality queries: file and message validation, and raw data profiling."""

from pyspark.sql import DataFrame, SparkSession

from adtally.analytics.quality import (
    find_conflicting_records,
    profile_event_lateness,
    profile_columns,
    reconcile_feed,
    find_spelling_variants,
)
from adtally.operators.loading import quarantine_invalid_session_lines
from adtally.operators.messages import (
    get_valid_messages,
    decode_messages,
    rejected_messages,
)
from adtally.plans.shared import (
    CLEANED_CTE,
    DECODED_CAMPAIGNS_CTE,
    DECODED_EVENTS_CTE,
    DIMENSION_LIST,
    FINITE_CTE,
    VALIDATED_LINES_CTE,
)
from adtally.schemas import CAMPAIGN, CAMPAIGN_RECORD, EVENT, MEASURES, TEXT, VISIT
from adtally.scratch import scratch_folder
from adtally.sources.datasets import read_dataset
from adtally.sources.warehouse import Quarantine


def session_csv_validation(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Return the validation status of each session CSV line, with typed values for valid lines."""
    quarantine = Quarantine(spark, scratch_folder(spark, "quarantine"))
    return quarantine_invalid_session_lines(
        read_dataset(spark, data_dir, "session_lines"), quarantine, strict
    )


SESSION_CSV_VALIDATION_SQL = f"""
WITH {VALIDATED_LINES_CTE}
SELECT file_name, line_no, verdict, {", ".join(f"if(verdict = 'ok', {name}, NULL) AS {name}" for name in VISIT.names)}
FROM validated
"""


def event_message_decode(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Return the validation status of each event topic message, with typed fields for valid messages."""
    decoded_df = decode_messages(
        read_dataset(spark, data_dir, "event_messages"), EVENT, strict
    )
    return decoded_df.select("seq", "verdict", *EVENT.names)


EVENT_MESSAGE_DECODE_SQL = f"""
WITH {DECODED_EVENTS_CTE}
SELECT seq, verdict, accepted.* EXCLUDE (seq) FROM decoded LEFT JOIN accepted USING (seq)
"""


def campaign_message_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode valid campaign topic messages into typed records."""
    decoded_df = decode_messages(
        read_dataset(spark, data_dir, "campaign_messages"), CAMPAIGN_RECORD
    )
    return get_valid_messages(decoded_df, CAMPAIGN_RECORD)


CAMPAIGN_MESSAGE_DECODE_SQL = f"WITH {DECODED_CAMPAIGNS_CTE} SELECT * FROM accepted"


def campaign_message_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the campaign topic's dead-letter table, with each message's rejection reason and failing field."""
    dead_letter_table = Quarantine(
        spark, scratch_folder(spark, "quarantine")
    ).campaign_messages
    decoded_df = decode_messages(
        read_dataset(spark, data_dir, "campaign_messages"), CAMPAIGN_RECORD
    )
    dead_letter_table.append(rejected_messages(decoded_df))
    return dead_letter_table.read()


CAMPAIGN_MESSAGE_REJECTS_SQL = f"""
WITH {DECODED_CAMPAIGNS_CTE}
SELECT seq, verdict AS reason, field, value FROM decoded WHERE verdict <> 'ok'
"""


def campaign_feed_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count redelivered, already stored and new campaign topic messages by date."""
    campaigns_df, messages_df = (
        read_dataset(spark, data_dir, name)
        for name in ("campaigns", "campaign_messages")
    )
    return reconcile_feed(campaigns_df, messages_df)


CAMPAIGN_FEED_RECONCILIATION_SQL = f"""
WITH {DECODED_CAMPAIGNS_CTE}, {FINITE_CTE},
records AS (SELECT * EXCLUDE (seq) FROM accepted),
classified AS (
    SELECT date, cost, 'message' AS kind FROM records
    UNION ALL SELECT date, cost, 'stored' FROM (FROM records INTERSECT SELECT * EXCLUDE (id) FROM finite)
    UNION ALL SELECT date, cost, 'new' FROM (FROM records EXCEPT SELECT * EXCLUDE (id) FROM finite))
SELECT date, count(*) FILTER (kind = 'message') AS messages, 2 * messages - count(*) AS redelivered,
    count(*) FILTER (kind = 'stored') AS already_stored, count(*) FILTER (kind = 'new') AS new_records,
    coalesce(sum(cost) FILTER (kind = 'new'), 0) AS new_cost
FROM classified GROUP BY date
"""


def campaign_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing, distinct, zero, negative and blank values in each column of the raw campaign table."""
    return profile_columns(read_dataset(spark, data_dir, "campaigns"))


CAMPAIGN_COLUMN_PROFILE_SQL = f"WITH {FINITE_CTE}" + " UNION ALL ".join(f"""
SELECT '{name}' AS column_name, count(*) AS row_count, count(*) - count({name}) AS missing_count,
    count(DISTINCT {name}) AS distinct_count,
    {f"count(*) FILTER ({name} = 0)" if name in MEASURES else "NULL::BIGINT"} AS zero_count,
    {f"count(*) FILTER ({name} < 0)" if name in MEASURES else "NULL::BIGINT"} AS negative_count,
    {f"count(*) FILTER (trim({name}, ' ') = '')" if CAMPAIGN[name].dataType == TEXT else "NULL::BIGINT"} AS blank_count,
    {f"max(length({name}))" if CAMPAIGN[name].dataType == TEXT else "NULL"}::INT AS max_length
FROM finite
""" for name in CAMPAIGN.names)


def dimension_spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map case and whitespace variants of dimension values to their most common spelling."""
    return find_spelling_variants(read_dataset(spark, data_dir, "campaigns"))


DIMENSION_SPELLING_VARIANTS_SQL = f"""
WITH cells AS (UNPIVOT (SELECT {DIMENSION_LIST} FROM campaigns) ON COLUMNS(*) INTO NAME dimension VALUE value),
spellings AS (SELECT dimension, value, count(*) AS records FROM cells GROUP BY ALL)
SELECT dimension, value, first_value(value) OVER alike AS usual_value, records FROM spellings
WINDOW alike AS (PARTITION BY dimension, lower(trim(value, ' ')) ORDER BY records DESC, value)
QUALIFY value <> usual_value
"""


def campaign_conflicting_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find segment-days with conflicting measures, which survive deduplication and are counted more than once."""
    return find_conflicting_records(read_dataset(spark, data_dir, "campaigns"))


CAMPAIGN_CONFLICTING_RECORDS_SQL = f"""
WITH {CLEANED_CTE}
SELECT id, name, date, {DIMENSION_LIST},
    count(*) AS versions, min(cost) AS min_cost, max(cost) AS max_cost, sum(cost) AS total_cost
FROM cleaned WHERE date IS NOT NULL GROUP BY ALL HAVING versions > 1
"""


def event_lateness_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile event lateness and duplicate IDs by day to help choose watermark delays."""
    return profile_event_lateness(read_dataset(spark, data_dir, "user_events"))


EVENT_LATENESS_PROFILE_SQL = """
WITH marked AS (
    SELECT sent_at::DATE AS sent_date, (epoch_us(sent_at) - epoch_us(timestamp)) / 1e6 AS delay,
        row_number() OVER by_id > 1 AS is_repeat,
        (timestamp, user_id, event_type, url) IS NOT DISTINCT FROM
            first_value((timestamp, user_id, event_type, url)) OVER by_id AS is_same
    FROM user_events WINDOW by_id AS (PARTITION BY event_id ORDER BY seq))
SELECT sent_date, count(*) AS sent, count(*) FILTER (delay IS NULL) AS no_timestamp,
    count(*) FILTER (delay < 0) AS early,
    count(*) FILTER (delay > 60) AS over_minute, count(*) FILTER (delay > 3600) AS over_hour,
    count(*) FILTER (delay > 86400) AS over_day, max(delay) AS max_delay_seconds,
    count(*) FILTER (is_repeat AND is_same) AS resent, count(*) FILTER (is_repeat AND NOT is_same) AS collisions
FROM marked GROUP BY sent_date
"""
