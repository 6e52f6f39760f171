"""Streaming tables of click-to-purchase matches, abandoned carts and click bursts.

An arbitrarily late event can insert, update or retract a row, so there is no watermark. However, each event affects
only its own user, and only within a short time range. Bursts and carts hold a few values per user and time window in
keyed state, and never read their own output. Matching a purchase requires the individual clicks before it. A highly
active user has too many of those for one state key, so they are logged to a table.
"""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from adtally.analytics import signals
from adtally.functions.events import (
    CLICK,
    PURCHASE,
    event_date,
    has_user_and_timestamp,
    is_event_type,
)
from adtally.functions.times import slot_start, window_start_sql, timestamp_ntz_literal
from adtally.operators.joins import join_dimension
from adtally.operators.maintenance import collect_distinct_days, append_changes
from adtally.schemas import BOOLEAN, DATE, EVENT, LONG, TEXT, TIMESTAMP, schema_of
from adtally.scratch import materialize
from adtally.sources import views
from adtally.sources.table import LoadId, Table
from adtally.streaming.deduplication import pre_deduplicate_with_salt
from adtally.streaming.runner import StreamRun, apply_batches

CLICK_PURCHASE_MATCH = schema_of(
    purchase_id=TEXT,
    user_id=LONG,
    purchased_at=TIMESTAMP,
    click_id=TEXT,
    clicked_at=TIMESTAMP,
)
ABANDONED_CART = schema_of(user_id=LONG, cart_at=TIMESTAMP, abandoned_at=TIMESTAMP)
CLICK_BURST = schema_of(
    user_id=LONG, window_start=TIMESTAMP, window_end=TIMESTAMP, click_count=LONG
)


def keep_purchase_matches(
    events: DataFrame,
    location: str,
    run: StreamRun,
    within: timedelta = signals.CLICK_TO_PURCHASE_WINDOW,
) -> StreamingQuery:
    """Maintain a table at ``location`` that matches each purchase to its preceding click, correcting for late clicks.

    Time is bucketed into slots of length ``within``. An event can change its user's matches in its own slot and the
    next, and those also depend on the previous slot. Only these slots are recomputed, and only their days are scanned.
    """
    spark = events.sparkSession
    slot_duration = max(within, timedelta(minutes=1))
    table_schema = schema_of(CLICK_PURCHASE_MATCH, day=DATE, withdrawn=BOOLEAN)
    matches = Table.create(
        spark,
        location,
        table_schema,
        "day",
        views.active_rows_sql([*CLICK_PURCHASE_MATCH.names, "day"]),
    )
    event_log = Table.create(
        spark, f"{location}/event_log", schema_of(EVENT, day=DATE), day_column="day"
    )

    def compute_matches(df: DataFrame) -> DataFrame:
        return signals.match_purchases_to_clicks(df, within).withColumn(
            "day", F.col("purchased_at").cast("date")
        )

    def filter_to_slots(df: DataFrame, time_column: str, slots: DataFrame) -> DataFrame:
        with_slot = df.withColumn("slot", slot_start(F.col(time_column), slot_duration))
        return join_dimension(
            with_slot, slots.drop("can_change"), ["user_id", "slot"], "semi"
        ).drop("slot")

    def update_matches(batch: DataFrame, load_id: LoadId) -> None:
        is_first_batch = event_log.is_new()
        event_log.append(batch.distinct().withColumn("day", event_date()), load_id)
        if is_first_batch:
            matches.append(compute_matches(batch), load_id)
            return
        slots = materialize(_get_neighboring_slots(batch, slot_duration))
        start = F.col("slot")
        end = F.col("slot") + F.lit(slot_duration - timedelta.resolution)
        days = collect_distinct_days(
            slots, F.explode(F.sequence(start.cast("date"), end.cast("date")))
        )
        existing = matches.read(days)
        recomputed = compute_matches(
            filter_to_slots(event_log.read(days), "timestamp", slots)
        )
        affected_slots = slots.filter("can_change")
        append_changes(
            matches,
            filter_to_slots(existing, "purchased_at", affected_slots),
            filter_to_slots(recomputed, "purchased_at", affected_slots),
            load_id,
        )

    return apply_batches(
        events.select(*EVENT.names).filter(
            has_user_and_timestamp() & is_event_type(CLICK, PURCHASE)
        ),
        update_matches,
        run,
    )


def keep_click_bursts(
    events: DataFrame,
    location: str,
    run: StreamRun,
    min_clicks: int = signals.BURST_MIN_CLICKS,
) -> StreamingQuery:
    """Maintain a table at ``location`` of five-minute windows in which a user's click count is suspiciously high.

    Each batch appends the counts it increased. Counts never decrease, so a window's maximum is its current count.
    """
    view_sql = views.max_per_key_sql(
        ["day", "user_id", "window_start", "window_end"], "click_count"
    )
    table = Table.create(
        events.sparkSession, location, schema_of(CLICK_BURST, day=DATE), "day", view_sql
    )
    clicks = pre_deduplicate_with_salt(
        events.filter(has_user_and_timestamp() & is_event_type(CLICK)), EVENT.names
    )
    bursts = signals.click_bursts(clicks, min_clicks).withColumn(
        "day", F.col("window_start").cast("date")
    )
    return apply_batches(bursts, table.append, run)


def keep_abandoned_carts(
    events: DataFrame,
    location: str,
    run: StreamRun,
    patience: timedelta = signals.CART_ABANDONMENT_TIMEOUT,
) -> StreamingQuery:
    """Maintain a table of abandoned carts at ``location``. A late-arriving purchase retracts its cart.

    ``patience`` is the abandonment timeout. Event time advances with the latest event across all users, so a cart can
    time out in a batch with no events from its own user. Carts still within the timeout are therefore held in a
    separate table. Changing ``patience`` requires a new table and checkpoint.
    """
    spark = events.sparkSession
    table_schema = schema_of(ABANDONED_CART, day=DATE, seq=LONG, withdrawn=BOOLEAN)
    view_sql = views.latest_active_per_slot_sql(
        ["day", "user_id"],
        window_start_sql("cart_at", patience),
        ["cart_at", "abandoned_at"],
    )
    table = Table.create(spark, location, table_schema, "day", view_sql)
    pending_carts = Table.create(
        spark,
        f"{location}/waiting",
        schema_of(ABANDONED_CART, slot=TIMESTAMP, is_open=BOOLEAN),
    )
    event_clock = Table.create(
        spark, f"{location}/clock", schema_of(timestamp=TIMESTAMP)
    )

    def update_carts(changed_slots: DataFrame, load_id: LoadId) -> None:
        previous_time = (
            None if event_clock.is_new() else event_clock.read().first().timestamp
        )
        max_event_time = max(
            filter(
                None, [previous_time, changed_slots.agg(F.max("cart_at")).first()[0]]
            )
        )
        slots = (
            pending_carts.read()
            .join(changed_slots, ["user_id", "slot"], "anti")
            .unionByName(changed_slots.dropna())
        )
        is_abandoned = F.col("is_open") & (
            F.col("abandoned_at") <= timestamp_ntz_literal(max_event_time)
        )
        should_emit = is_abandoned
        if previous_time is not None and not table.is_new():
            # Only a slot that ended before this batch can have a stored cart to retract.
            should_emit |= F.col("slot") + F.lit(patience) <= timestamp_ntz_literal(
                previous_time
            )
        metadata_columns = {
            "day": F.col("slot").cast("date"),
            "seq": F.lit(table.version),
            views.WITHDRAWN: ~is_abandoned,
        }
        table.append(slots.filter(should_emit).withColumns(metadata_columns), load_id)
        # Update these two tables last, so a batch replayed after a crash produces the same abandoned carts.
        pending_carts.replace(
            slots.filter(F.col("is_open") & ~is_abandoned), load=load_id
        )
        event_clock.replace(
            spark.range(1, numPartitions=1).select(
                timestamp_ntz_literal(max_event_time).alias("timestamp")
            ),
            load=load_id,
        )

    return apply_batches(
        signals.get_last_cart_event_per_window(events, patience), update_carts, run
    )


def _get_neighboring_slots(events: DataFrame, slot_duration: timedelta) -> DataFrame:
    """Return each user's slots that contain an event, plus adjacent slots, flagging those whose matches can change."""
    shifted = events.withColumn("shift", F.explode(F.lit([-1, 0, 1])))
    slot = slot_start(F.col("timestamp"), slot_duration) + F.lit(slot_duration) * F.col(
        "shift"
    )
    return shifted.groupBy("user_id", slot.alias("slot")).agg(
        (F.max("shift") >= 0).alias("can_change")
    )
