"""Streaming traffic counts and sessionization.

Arbitrarily late events are included, so there is no watermark. Each batch appends only its changes: count
increments, and new sessions along with retractions of the sessions they replace.
"""

from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from adtally.functions.events import event_date, has_user_and_timestamp, page_url
from adtally.functions.times import slot_start
from adtally.operators.joins import broadcast_if_small
from adtally.operators.maintenance import collect_distinct_days, append_changes
from adtally.operators.sessions import (
    SESSION,
    SESSION_GAP,
    merge_sessions,
    session_fragments,
)
from adtally.schemas import BOOLEAN, DATE, EVENT, LONG, TEXT, TIMESTAMP, schema_of
from adtally.scratch import materialize
from adtally.sources import views
from adtally.sources.table import LoadId, Table
from adtally.streaming.deduplication import deduplicate_stream
from adtally.streaming.runner import StreamRun, apply_batches

HOURLY_COUNT = schema_of(
    hour_start=TIMESTAMP, event_type=TEXT, page=TEXT, event_count=LONG, day=DATE
)


def keep_hourly_counts(
    events: DataFrame, location: str, run: StreamRun
) -> StreamingQuery:
    """Maintain a table at ``location`` of distinct event counts per hour, event type and page."""
    group_keys = ["day", "hour_start", "event_type", "page"]
    table = Table.create(
        events.sparkSession,
        location,
        HOURLY_COUNT,
        "day",
        views.sum_per_key_sql(group_keys, ["event_count"]),
    )

    def count_events(new_events: DataFrame) -> DataFrame:
        hour_start = slot_start(F.col("timestamp"), timedelta(hours=1))
        keyed = new_events.withColumns(
            {"day": event_date(), "hour_start": hour_start, "page": page_url()}
        )
        return keyed.groupBy(*group_keys).agg(F.count("*").alias("event_count"))

    deduplicated = deduplicate_stream(
        events.select(*EVENT.names).filter(F.isnotnull("timestamp"))
    )
    return apply_batches(deduplicated, table.append, run, summarize=count_events)


def keep_sessions(
    events: DataFrame, location: str, run: StreamRun, gap: timedelta = SESSION_GAP
) -> StreamingQuery:
    """Maintain a table at ``location`` of all user sessions, including open ones, partitioned by end date.

    New events are merged with nearby stored sessions. If an event bridges two sessions, the result replaces both.
    """
    table_schema = schema_of(SESSION, day=DATE, withdrawn=BOOLEAN)
    table = Table.create(
        events.sparkSession,
        location,
        table_schema,
        "day",
        views.active_rows_sql([*SESSION.names, "day"]),
    )

    def build_sessions(fragments: DataFrame) -> DataFrame:
        return merge_sessions(fragments, gap).withColumn(
            "day", F.col("session_end").cast("date")
        )

    def update_sessions(fragments: DataFrame, load_id: LoadId) -> None:
        if table.is_new():
            table.append(build_sessions(fragments), load_id)
            return
        users = materialize(fragments.select("user_id").distinct())
        existing_sessions = materialize(
            _find_nearby_sessions(table, fragments, gap).join(
                broadcast_if_small(users), "user_id", "semi"
            )
        )
        append_changes(
            table,
            existing_sessions,
            build_sessions(existing_sessions.drop("day").unionByName(fragments)),
            load_id,
        )

    deduplicated = deduplicate_stream(
        events.select(*EVENT.names).filter(has_user_and_timestamp())
    )
    return apply_batches(
        deduplicated,
        update_sessions,
        run,
        summarize=partial(session_fragments, gap=gap),
    )


def _find_nearby_sessions(
    sessions: Table, fragments: DataFrame, gap: timedelta
) -> DataFrame:
    """Return the stored sessions within ``gap`` of any day spanned by the new fragments."""
    start = F.col("session_start")
    end = F.col("session_end")
    fragment_days = collect_distinct_days(
        fragments, F.explode(F.sequence(start.cast("date"), end.cast("date")))
    )
    padded_start = (start - F.lit(gap)).cast("date")
    padded_end = (end + F.lit(gap)).cast("date")
    candidates = sessions.read().filter(
        F.col("day") >= min(fragment_days) - timedelta(days=gap.days + 1)
    )
    return candidates.filter(
        F.exists(
            F.lit(sorted(fragment_days)),
            lambda day: day.between(padded_start, padded_end),
        )
    )
