"""Load incoming rows into the warehouse and quarantine the invalid ones."""

import logging
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from adtally.operators.cleaning import nullify_non_finite
from adtally.operators.maintenance import (
    IdentityAppender,
    insert_absent,
    upsert_last_wins,
)
from adtally.operators.messages import decode_messages, rejected_messages
from adtally.operators.session_lines import (
    LINE_ORDER,
    get_valid_lines,
    get_rejected_lines,
    validate_lines,
)
from adtally.operators.text_limits import first_overlong_column
from adtally.operators.verdicts import if_rejected, is_ok
from adtally.schemas import FILE_LINE, get_length_limits
from adtally.sources.table import LoadId, Table
from adtally.sources.warehouse import Quarantine, Warehouse

logger = logging.getLogger(__name__)


def load_campaigns(
    records: DataFrame,
    warehouse: Warehouse,
    keep_ids: bool = False,
    load: LoadId | None = None,
) -> None:
    """Append campaign records, generating new ids unless ``keep_ids`` is set.

    Non-finite numbers are stored as null. Reruns are idempotent only when given the same ``load`` id.
    """
    valid_df = quarantine_overlong_campaigns(
        records,
        get_length_limits(warehouse.campaigns.schema),
        warehouse.quarantine,
        load,
    )
    target = warehouse.campaigns if keep_ids else IdentityAppender(warehouse.campaigns)
    target.append(nullify_non_finite(valid_df), load)


def load_session_lines(
    lines: DataFrame, warehouse: Warehouse, strict: bool = False
) -> None:
    """Upsert CSV lines into the user table, keeping each user's last valid line by file name and line number.

    With ``strict``, an invalid line fails the load before anything is written.
    """
    validated_df = quarantine_invalid_session_lines(lines, warehouse.quarantine, strict)
    upsert_last_wins(
        warehouse.users, get_valid_lines(validated_df), "user_id", LINE_ORDER
    )


def quarantine_invalid_session_lines(
    lines: DataFrame, quarantine: Quarantine, strict: bool = False
) -> DataFrame:
    """Validate CSV lines, quarantine invalid ones with their raw text, and return all results without the raw text."""
    validated_df = validate_lines(lines, strict)
    insert_absent(
        quarantine.session_lines, get_rejected_lines(validated_df), FILE_LINE.names
    )
    return validated_df.drop("line")


def quarantine_overlong_campaigns(
    records: DataFrame,
    length_limits: Mapping[str, int],
    quarantine: Quarantine,
    load: LoadId | None = None,
) -> DataFrame:
    """Quarantine records that exceed a column length limit and return the remaining records."""
    limits = {
        name: limit for name, limit in length_limits.items() if name in records.columns
    }
    if not limits:
        return records
    overlong_col = first_overlong_column(limits)
    rejected_df = records.filter(overlong_col.isNotNull()).withColumn(
        "reason", F.concat(overlong_col, F.lit("_too_long"))
    )
    quarantine.campaigns.append(rejected_df, load)
    return records.filter(overlong_col.isNull())


def decode_for_loading(
    messages: DataFrame, schema: StructType, strict: bool = False
) -> DataFrame:
    """Decode messages, keeping the raw payload only for those that will be quarantined."""
    return decode_messages(messages.select("seq", "value"), schema, strict).withColumn(
        "value", if_rejected("value")
    )


def rejection_aggregates() -> list[Column]:
    """Return aggregates for the ``count`` of invalid decoded messages and their ``first`` and ``last`` sequence numbers."""
    rejected_seq = if_rejected("seq")
    return [
        F.count_if(~is_ok()).alias("count"),
        F.min(rejected_seq).alias("first"),
        F.max(rejected_seq).alias("last"),
    ]


def quarantine_messages(
    decoded_df: DataFrame,
    dead_letter_table: Table,
    load: LoadId | None = None,
    rejection_stats: Mapping[str, int | None] | None = None,
) -> None:
    """Append invalid messages to a dead-letter table, skipping sequence numbers it already contains.

    Only stored rows within the incoming ``seq`` range are compared, so the scan skips older files.
    Pass ``rejection_stats`` if an earlier action observed ``rejection_aggregates``, to avoid an extra scan.
    """
    rejected_df = rejected_messages(decoded_df)
    rejection_stats = (
        rejection_stats
        or decoded_df.filter(~is_ok()).agg(*rejection_aggregates()).first().asDict()
    )
    if rejection_stats["count"]:
        logger.warning(
            "%d invalid messages go to %s",
            rejection_stats["count"],
            dead_letter_table.location,
        )
        existing_df = dead_letter_table.read().filter(
            F.col("seq").between(rejection_stats["first"], rejection_stats["last"])
        )
        dead_letter_table.append(rejected_df.join(existing_df, "seq", "anti"), load)
