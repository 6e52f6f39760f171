"""Data quality checks on raw inputs, showing what cleaning and loading will fill in, drop or double-count."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField

from adtally.functions.numbers import finite_or_null
from adtally.functions.times import MICROS_PER_SECOND, micros_between
from adtally.operators.cleaning import get_dated_records, nullify_non_finite
from adtally.operators.joins import fits_broadcast, join_dimension
from adtally.operators.messages import get_valid_messages, decode_messages
from adtally.schemas import (
    CAMPAIGN_KEY,
    CAMPAIGN_RECORD,
    DATE,
    DIMENSIONS,
    DOUBLE,
    EVENT,
    MEASURES,
    TEXT,
)
from adtally.scratch import materialize

LATENESS_THRESHOLDS = {
    "over_minute": timedelta(minutes=1),
    "over_hour": timedelta(hours=1),
    "over_day": timedelta(days=1),
}


def profile_columns(campaigns: DataFrame) -> DataFrame:
    """Return one row per column with exact counts of its missing, distinct, zero, negative and blank values.

    A single pass computes the value counts of every column. All statistics are derived from those counts.
    """
    unpivoted = campaigns.select(
        F.inline(F.array(*(_to_value_struct(field) for field in campaigns.schema)))
    )
    value_counts = unpivoted.groupBy(*unpivoted.columns).agg(F.count("*").alias("rows"))
    # Add a zero-count row per column so that an empty table still reports every column.
    placeholder_rows = campaigns.sparkSession.range(1, numPartitions=1).select(
        F.explode(F.lit(campaigns.columns)).alias("column_name"), F.lit(0).alias("rows")
    )

    def count_rows_where(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("rows")).otherwise(0))

    numeric_value = F.coalesce("real", F.col("whole").cast("double"))
    has_value = numeric_value.isNotNull() | F.isnotnull("text")
    is_measure = F.col("column_name").isin(*MEASURES)
    is_text = F.col("column_name").isin(
        [field.name for field in campaigns.schema if field.dataType == TEXT]
    )
    return (
        value_counts.unionByName(placeholder_rows, allowMissingColumns=True)
        .groupBy("column_name")
        .agg(
            F.sum("rows").alias("row_count"),
            count_rows_where(~has_value).alias("missing_count"),
            F.count_if(has_value).alias("distinct_count"),
            F.when(is_measure, count_rows_where(numeric_value == 0)).alias(
                "zero_count"
            ),
            F.when(is_measure, count_rows_where(numeric_value < 0)).alias(
                "negative_count"
            ),
            F.when(is_text, count_rows_where(F.trim("text") == "")).alias(
                "blank_count"
            ),
            F.max(F.length("text")).alias("max_length"),
        )
    )


def find_spelling_variants(
    campaigns: DataFrame, dimensions: Sequence[str] = DIMENSIONS
) -> DataFrame:
    """Map dimension values that differ only by case or surrounding spaces to their most common spelling.

    Reports compare strings exactly, so each variant appears as a separate location or keyword.
    """
    unpivoted = campaigns.unpivot([], list(dimensions), "dimension", "value").filter(
        F.isnotnull("value")
    )
    value_counts = materialize(
        unpivoted.groupBy("dimension", "value")
        .agg(F.count("*").alias("records"))
        .withColumn("folded", F.lower(F.trim("value")))
    )
    most_common = F.min(F.struct(-F.col("records"), "value"))["value"]
    canonical_values = materialize(
        value_counts.groupBy("dimension", "folded")
        .agg(most_common.alias("usual_value"), F.count("*").alias("ways"))
        .filter(F.col("ways") > 1)
    )
    joined = join_dimension(value_counts, canonical_values, ["dimension", "folded"])
    variants = joined.filter(F.col("value") != F.col("usual_value"))
    return variants.select("dimension", "value", "usual_value", "records")


def find_conflicting_records(campaigns: DataFrame) -> DataFrame:
    """Find records with the same segment and date but different measures, which deduplication does not remove."""
    grouped = get_dated_records(campaigns).groupBy(*CAMPAIGN_KEY, "date", *DIMENSIONS)
    return grouped.agg(
        F.count("*").alias("versions"),
        F.min("cost").alias("min_cost"),
        F.max("cost").alias("max_cost"),
        F.sum("cost").alias("total_cost"),
    ).filter(F.col("versions") > 1)


def reconcile_feed(campaigns: DataFrame, messages: DataFrame) -> DataFrame:
    """Count the valid campaign messages per date that are redelivered, already stored or new."""
    fields = CAMPAIGN_RECORD.names
    valid_messages = get_valid_messages(
        decode_messages(messages, CAMPAIGN_RECORD), CAMPAIGN_RECORD
    )
    feed_records = materialize(
        valid_messages.groupBy(*fields).agg(F.count("*").alias("messages"))
    )

    stored_records = nullify_non_finite(campaigns.select(*fields))
    feed_hashes = feed_records.select(F.xxhash64(*fields).alias("signature"))
    if fits_broadcast(feed_hashes):
        # Prefilter by hash so that stored rows with no matching message are not shuffled for the exact comparison.
        stored_records = stored_records.join(
            F.broadcast(feed_hashes), F.xxhash64(*fields) == F.col("signature"), "semi"
        )

    reconciled = (
        feed_records.unionByName(stored_records, allowMissingColumns=True)
        .groupBy(*fields)
        .agg(
            F.sum("messages").alias("messages"),
            F.bool_or(F.isnull("messages")).alias("is_stored"),
        )
        .filter(F.isnotnull("messages"))
    )
    is_new = ~F.col("is_stored")
    return reconciled.groupBy("date").agg(
        F.sum("messages").alias("messages"),
        F.sum(F.col("messages") - 1).alias("redelivered"),
        F.count_if("is_stored").alias("already_stored"),
        F.count_if(is_new).alias("new_records"),
        F.zeroifnull(F.sum(F.when(is_new, F.col("cost")))).alias("new_cost"),
    )


def profile_event_lateness(sent_events: DataFrame) -> DataFrame:
    """Summarize event lateness and duplicate event ids per send date."""
    events = sent_events.withColumn("sent_date", F.col("sent_at").cast("date"))
    delay = F.col("sent_at") - F.col("timestamp")
    delay_stats = events.groupBy("sent_date").agg(
        F.count("*").alias("sent"),
        F.count_if(F.isnull("timestamp")).alias("no_timestamp"),
        F.count_if(F.col("sent_at") < F.col("timestamp")).alias("early"),
        *(
            F.count_if(delay > F.lit(threshold)).alias(name)
            for name, threshold in LATENESS_THRESHOLDS.items()
        ),
        (
            F.max(micros_between(F.col("timestamp"), F.col("sent_at")))
            / MICROS_PER_SECOND
        ).alias("max_delay_seconds"),
    )
    return delay_stats.join(_count_duplicate_ids(events), "sent_date", "left").fillna(
        0, ["resent", "collisions"]
    )


def _count_duplicate_ids(events: DataFrame) -> DataFrame:
    """Count duplicates per day that match the first row with their id (resent) or differ from it (collisions)."""
    events = events.select(
        "event_id", "seq", "sent_date", F.struct(*EVENT.names[1:]).alias("event")
    )
    originals = materialize(
        events.groupBy("event_id")
        .agg(
            F.count("*").alias("copies"),
            F.min("seq").alias("first_seq"),
            F.min_by("event", "seq").alias("original"),
        )
        .filter(F.col("copies") > 1)
        .select("event_id", "first_seq", "original.*")
    )
    duplicates = join_dimension(events, originals, ["event_id"]).filter(
        F.col("seq") != F.col("first_seq")
    )
    is_exact_duplicate = F.col("event") == F.struct(*EVENT.names[1:])
    return duplicates.groupBy("sent_date").agg(
        F.count_if(is_exact_duplicate).alias("resent"),
        F.count_if(~is_exact_duplicate).alias("collisions"),
    )


def _to_value_struct(field: StructField) -> Column:
    """Wrap a column's value in a struct with a common schema, avoiding the cost and ambiguity of casting to string."""
    value = F.col(field.name)
    typed_values = {"text": F.lit(None), "whole": F.lit(None), "real": F.lit(None)}
    if field.dataType == TEXT:
        typed_values["text"] = value
    elif field.dataType == DOUBLE:
        typed_values["real"] = finite_or_null(value)
    else:
        typed_values["whole"] = F.unix_date(value) if field.dataType == DATE else value
    return F.struct(
        F.lit(field.name).alias("column_name"),
        typed_values["text"].cast("string").alias("text"),
        typed_values["whole"].cast("long").alias("whole"),
        typed_values["real"].cast("double").alias("real"),
    )
