"""Join helpers that check data size before broadcasting and handle skewed keys."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, DataType, StringType, StructType

from adtally.scratch import materialize

BROADCAST_LIMIT_SETTING = "spark.adtally.broadcastLimitBytes"
DEFAULT_BROADCAST_LIMIT = 64 * 1024 * 1024

# A key is hot if it accounts for more than 1 / HOT_KEYS of the rows, so there are always fewer hot keys than this.
HOT_KEYS = 10_000


def get_unused_column_name(rows: DataFrame, name: str) -> str:
    """Append underscores to ``name`` until it does not collide with any column in ``rows``."""
    existing_names = {column.lower() for column in rows.columns}
    while name.lower() in existing_names:
        name += "_"
    return name


def fits_broadcast(rows: DataFrame) -> bool:
    """Check whether the estimated size of ``rows`` in Spark's in-memory format is within the broadcast limit."""
    row_size = sum(
        (
            _estimate_size_bytes(F.col(column.name), column.dataType)
            for column in rows.schema
        ),
        F.lit(16),
    )
    limit = int(
        rows.sparkSession.conf.get(
            BROADCAST_LIMIT_SETTING, str(DEFAULT_BROADCAST_LIMIT)
        )
    )
    return (rows.agg(F.sum(row_size)).first()[0] or 0) <= limit


def broadcast_if_small(rows: DataFrame) -> DataFrame:
    """Add a broadcast hint if ``rows`` fits the limit, else fall back to a shuffle join. The size check runs an action."""
    return F.broadcast(rows) if fits_broadcast(rows) else rows


def join_dimension(
    facts: DataFrame,
    dimension: DataFrame,
    join_keys: Sequence[str],
    how: str = "inner",
    nulls_match: bool = False,
) -> DataFrame:
    """Join ``facts``, whose keys may be skewed, with ``dimension``, which has one row per key.

    A small dimension is broadcast in full. For a large one, only the hot-key rows are broadcast and the remaining
    facts use a shuffle join. ``how`` is 'inner', 'left', 'semi' or 'anti'. Both sides may be evaluated more
    than once, so materialize them first if they are expensive to compute.
    """

    def join_on_keys(
        left: DataFrame, right: DataFrame, kind: str, null_safe: bool = True
    ) -> DataFrame:
        key_aliases = {
            key: get_unused_column_name(left, f"_joined_{key}") for key in join_keys
        }
        conditions = [
            F.equal_null(key, alias) if null_safe else F.col(key) == F.col(alias)
            for key, alias in key_aliases.items()
        ]
        return left.join(right.withColumnsRenamed(key_aliases), conditions, kind).drop(
            *key_aliases.values()
        )

    if fits_broadcast(dimension):
        return join_on_keys(facts, F.broadcast(dimension), how, nulls_match)

    key_counts = facts.groupBy(*join_keys).count()
    is_hot = F.col("count") > key_counts.agg(F.sum("count")).scalar() / HOT_KEYS
    hot_keys = F.broadcast(materialize(key_counts.filter(is_hot).select(*join_keys)))
    skewed_df = join_on_keys(
        join_on_keys(facts, hot_keys, "semi"),
        F.broadcast(join_on_keys(dimension, hot_keys, "semi")),
        how,
        nulls_match,
    )
    non_skewed_df = join_on_keys(
        join_on_keys(facts, hot_keys, "anti"), dimension, how, nulls_match
    )
    return skewed_df.unionByName(non_skewed_df)


def _estimate_size_bytes(value: Column, kind: DataType) -> Column:
    if isinstance(kind, StringType | BinaryType):
        payload_size = F.octet_length(value)
    elif isinstance(kind, ArrayType):
        payload_size = F.aggregate(
            value,
            F.lit(0).cast("long"),
            lambda acc, x: acc + _estimate_size_bytes(x, kind.elementType),
        )
    elif isinstance(kind, StructType):
        payload_size = sum(
            (_estimate_size_bytes(value[field.name], field.dataType) for field in kind),
            F.lit(0),
        )
    else:
        return F.lit(8)
    return F.coalesce(payload_size, F.lit(0)) + 16
