"""Join, sampling and constant-table helpers shared by the corpus operators, using only DataFrame functions."""

import json
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from adtally.operators.joins import HOT_KEYS, get_unused_column_name
from adtally.scratch import materialize

# Keys with at most this many rows are never worth salting.
MIN_ROWS_FOR_SALTING = 256


def hash_uniform(*columns: Column | str) -> Column:
    """Hash ``columns`` to a uniform value strictly between 0 and 1, deterministic across runs and retries."""
    return (F.shiftrightunsigned(F.xxhash64(*columns), 12) + 0.5) / float(2**52)


def salt_bucket(num_buckets: Column | str, *columns: Column | str) -> Column:
    """Hash ``columns`` to a zero-based bucket index below ``num_buckets``."""
    return F.pmod(F.xxhash64(*columns), num_buckets)


def all_salt_buckets(num_buckets: Column) -> Column:
    """Return an array of all bucket indices, from 0 to ``num_buckets - 1``."""
    return F.sequence(F.lit(0).cast("long"), num_buckets - 1)


def bounded_sample(df: DataFrame, max_rows: int, *keys: str) -> DataFrame:
    """Sample at most ``max_rows`` rows by a hash of ``keys``. A prefilter passes only about twice that to the sort."""
    sample_hash = hash_uniform(F.lit("sample"), *keys)
    return (
        df.filter(sample_hash * df.count() <= 2 * max_rows + 50)
        .orderBy(sample_hash)
        .limit(max_rows)
    )


def salted_join(df: DataFrame, totals: DataFrame, key: str) -> DataFrame:
    """Join ``df`` to its materialized per-key ``totals``, which must include each key's row ``count``.

    Skewed keys are salted by ``doc_id`` across as many tasks as they need. Only the list of these hot keys is
    broadcast, and there are always fewer than ``HOT_KEYS`` of them.
    """
    rows_per_task = max(
        MIN_ROWS_FOR_SALTING, (totals.agg(F.sum("count")).first()[0] or 0) / HOT_KEYS
    )
    num_salts = F.ceil(F.col("count") / rows_per_task)
    hot_keys = F.broadcast(
        totals.filter(num_salts > 1).select(key, num_salts.alias("salts"))
    )
    salted = df.join(hot_keys, key, "left").withColumn(
        "salt", F.coalesce(salt_bucket("salts", "doc_id"), F.lit(0))
    )
    return salted.join(
        totals.withColumn("salt", F.explode(all_salt_buckets(num_salts))), [key, "salt"]
    ).drop("salt", "salts")


def document_key() -> Column:
    """Build a join key that identifies a document even when ``doc_id`` is null or shared by different texts."""
    return F.struct(
        F.col("doc_id").alias("doc_id"), F.xxhash64("text").alias("revision")
    )


def join_findings(docs: DataFrame, findings: DataFrame) -> DataFrame:
    """Left join ``docs`` to ``findings``, which has one row per ``document_key`` in its ``document`` column."""
    key = get_unused_column_name(docs, "document")
    # Precompute the join key in its own column so that the text is only shuffled if it is used downstream.
    keyed = docs.drop(
        *(name for name in findings.columns if name != "document")
    ).withColumn(key, document_key())
    return keyed.join(findings.withColumnRenamed("document", key), key, "left").drop(
        key
    )


def alias_passthrough_columns(docs: DataFrame, *required: str) -> DataFrame:
    """Alias all but the ``required`` columns so that outputs cannot overwrite them. Restore the names with ``toDF``."""
    return docs.toDF(
        *(
            name if name.lower() in required else f"_{index}"
            for index, name in enumerate(docs.columns)
        )
    )


def constant_table(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame from ``rows``. Unlike with ``createDataFrame``, reading it needs no Python worker."""
    row_type = StructType.fromDDL(schema)
    payload = json.dumps([dict(zip(row_type.names, row, strict=True)) for row in rows])
    return materialize(
        spark.range(1, numPartitions=1).select(
            F.inline(F.from_json(F.lit(payload), ArrayType(row_type)))
        )
    )
