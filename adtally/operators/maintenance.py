"""Set-based table operations: identity appends, keyed inserts, upserts, deletes and additive merges.

Each operation is a single atomic commit. Small sets of incoming keys are broadcast, so the
target table is scanned but not shuffled.
"""

from collections.abc import Collection, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adtally.operators.joins import broadcast_if_small
from adtally.operators.performance import sum_columns
from adtally.scratch import materialize
from adtally.sources.table import LoadId, Table, conform_to_schema
from adtally.sources.views import WITHDRAWN

# Maximum number of tasks that can generate ids in one append.
MAX_NUMBERING_TASKS = 2**20


class IdentityAppender:
    """Appends rows with a positive surrogate ``key`` greater than all existing ones. Ids are not consecutive.

    Each task generates ids for its own partition, which avoids a single-task bottleneck. Ids are interleaved
    across tasks: allocating a range per task would let a stream of small batches exhaust the
    64-bit id space within months. The maximum id is tracked incrementally, so each data file is scanned only once.
    """

    def __init__(self, table: Table, key: str = "id"):
        self.table = table
        self.key = key
        self._highest_id = 0
        self._searched_version = 0

    def append(self, df: DataFrame, load: LoadId | None = None) -> None:
        """Append ``df`` with newly generated ids."""
        if not self.table.is_new():
            unscanned_df = self.table.written_after(self._searched_version)
            self._highest_id = max(
                self._highest_id, unscanned_df.agg(F.max(self.key)).first()[0] or 0
            )
        self._searched_version = self.table.version
        # The lower 33 bits of monotonically_increasing_id hold the row number within the partition.
        id_offset = (
            F.monotonically_increasing_id() % 2**33 * MAX_NUMBERING_TASKS
            + F.spark_partition_id()
        )
        self.table.append(
            df.coalesce(MAX_NUMBERING_TASKS).withColumn(
                self.key, id_offset + self._highest_id + 1
            ),
            load,
        )


def get_last_per_key(df: DataFrame, key: str, order_by: Sequence[str]) -> DataFrame:
    """Deduplicate by ``key``, keeping the last row according to ``order_by``. Null keys are dropped."""
    last_row = F.max_by(
        F.struct(*(name for name in df.columns if name != key)), F.struct(*order_by)
    )
    return (
        df.filter(F.isnotnull(key))
        .groupBy(key)
        .agg(last_row.alias("row"))
        .select(key, "row.*")
    )


def get_first_per_key(df: DataFrame, key: str, order_by: Sequence[str]) -> DataFrame:
    """Deduplicate by ``key``, keeping the first row according to ``order_by``. Null keys are dropped."""
    first_row = F.min_by(
        F.struct(*(name for name in df.columns if name != key)), F.struct(*order_by)
    )
    return (
        df.filter(F.isnotnull(key))
        .groupBy(key)
        .agg(first_row.alias("row"))
        .select(key, "row.*")
    )


def collect_distinct_days(df: DataFrame, date_col: Column) -> set[date]:
    """Collect the distinct dates in ``df``. The result size is bounded by the date range, regardless of row count."""
    return {row[0] for row in df.select(date_col).distinct().collect()}


def insert_absent(
    table: Table, df: DataFrame, keys: Sequence[str], load: LoadId | None = None
) -> None:
    """Insert the rows of ``df`` (one per key) whose key is not in the table. Existing rows are never updated.

    The scan skips files outside the incoming key range, which is most files if keys increase over time.
    """
    if not table.is_new():
        keys, df = list(keys), materialize(df)
        in_range = F.col(keys[0]).between(
            *df.agg(F.min(keys[0]), F.max(keys[0])).first()
        )
        existing_keys = (
            table.read()
            .select(*keys)
            .filter(in_range)
            .join(broadcast_if_small(df.select(*keys)), keys, "semi")
        )
        df = df.join(existing_keys, keys, "anti")
    table.append(df, load)


def replace_by_key(
    table: Table,
    keys_df: DataFrame,
    replacement_df: DataFrame | None,
    days: Collection[date] | None = None,
    load: LoadId | None = None,
) -> None:
    """Delete the rows that match the distinct keys in ``keys_df`` and insert ``replacement_df``.

    If ``days`` is given, only those date partitions are read and overwritten.
    """
    result_df = table.read(days)
    if not table.is_new():
        result_df = result_df.join(broadcast_if_small(keys_df), keys_df.columns, "anti")
    if replacement_df is not None:
        result_df = result_df.unionByName(
            conform_to_schema(replacement_df, table.schema)
        )
    table.replace(result_df, days, load)


def delete_by_key(table: Table, df: DataFrame, key: str) -> None:
    """Delete the table rows whose key appears in ``df``."""
    replace_by_key(table, materialize(df.select(key).dropna().distinct()), None)


def upsert_last_wins(
    table: Table, df: DataFrame, key: str, order_by: Sequence[str]
) -> DataFrame:
    """Upsert each key's last row according to ``order_by``, overwriting all columns. Return the upserted rows."""
    latest_df = materialize(get_last_per_key(df, key, order_by))
    replace_by_key(table, latest_df.select(key), latest_df)
    return latest_df


def append_changes(
    table: Table, old_df: DataFrame, new_df: DataFrame, load: LoadId | None = None
) -> None:
    """Append change records that turn the stored ``old_df`` into ``new_df`` when read through ``active_rows_sql``."""
    signed_df = old_df.withColumn("change", F.lit(-1)).unionByName(
        new_df.withColumn("change", F.lit(1))
    )
    net_changes = signed_df.groupBy(*old_df.columns).agg(
        F.sum("change").cast("int").alias("change")
    )
    change_records = net_changes.withColumn(
        WITHDRAWN, F.explode(F.array_repeat(F.col("change") < 0, F.abs("change")))
    )
    table.append(change_records, load)


def classify_upsert_outcomes(
    existing_df: DataFrame, updates_df: DataFrame, key: str
) -> DataFrame:
    """Return the post-upsert rows, each with its ``outcome``: inserted, updated, unchanged or untouched."""
    values = F.struct(*(name for name in existing_df.columns if name != key))
    joined_df = existing_df.select(key, values.alias("old")).join(
        updates_df.select(key, values.alias("new")), key, "full"
    )
    outcome = (
        F.when(F.isnull("new"), "untouched")
        .when(F.isnull("old"), "inserted")
        .when(F.col("old") == F.col("new"), "unchanged")
        .otherwise("updated")
    )
    return joined_df.withColumns(
        {"row": F.coalesce("new", "old"), "outcome": outcome}
    ).select(key, "row.*", "outcome")


def add_totals(
    table: Table, totals: DataFrame, keys: Sequence[str], load: LoadId
) -> None:
    """Add the materialized ``totals`` to the existing totals with the same keys. Idempotent per ``load`` id.

    If the table is partitioned by day, only the partitions present in ``totals`` are read and overwritten.
    """
    if table.includes(load):
        return
    if table.is_new():
        table.append(totals, load)
        return
    days = (
        collect_distinct_days(totals, F.col(table.day_column))
        if table.day_column
        else None
    )
    measure_cols = [name for name in totals.columns if name not in keys]
    table.replace(
        table.read(days)
        .unionByName(totals)
        .groupBy(*keys)
        .agg(*sum_columns(measure_cols)),
        days,
        load,
    )
