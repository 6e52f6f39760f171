"""Resample sources to target weights with Poisson sampling, using only DataFrame functions."""

import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adtally.llm.frames import constant_table, hash_uniform
from adtally.operators.joins import join_dimension, get_unused_column_name
from adtally.scratch import materialize

# Beyond this many standard deviations, the Poisson tail probability is below the resolution of a 52-bit uniform draw.
TAIL_DEVIATIONS = 9

# Copies are generated in chunks of this size so that heavily upsampled documents can be spread across partitions.
RUN_COPIES = 64


def mix_sources(
    docs: DataFrame,
    weights: Mapping[str | None, float] | None = None,
    temperature: float = 2.0,
    epochs: float = 1.0,
    seed: int = 0,
) -> DataFrame:
    """Resample and shuffle documents so that each ``source`` contributes characters in proportion to its weight.

    The expected output size is ``epochs`` times the input size. Each document's copy count is drawn from a Poisson
    distribution whose mean is its source's ``repeat_rate``. ``copy`` numbers the copies from 1, and the output is
    sorted by ``shuffle_key``. Sampling and order derive from the seed, id and text, so they are deterministic across
    runs, retries and partitionings.

    A null source is treated as its own source. Null and empty texts count as zero characters but are still sampled at
    their source's rate. Rows with the same id (null included) and text get the same copy count and shuffle keys.
    """
    source_col = get_unused_column_name(docs, "source_name")
    copies_col = get_unused_column_name(docs, "copies")
    rates = compute_repeat_rates(docs, weights, temperature, epochs).withColumnRenamed(
        "source", source_col
    )
    keyed = docs.drop("repeat_rate", "copy", "shuffle_key").withColumn(
        source_col, F.col("source").cast("string")
    )
    seeded = join_dimension(keyed, rates, [source_col], nulls_match=True).withColumn(
        "shuffle_key", F.xxhash64(F.lit(seed), "doc_id", "text")
    )
    num_copies = poisson_quantile(F.col("repeat_rate"), hash_uniform("shuffle_key"))
    # Wrapping the count in a generator makes Spark evaluate it once instead of once per reference.
    sampled = seeded.withColumn(copies_col, F.explode(F.array(num_copies))).filter(
        F.col(copies_col) > 0
    )
    chunks = sampled.withColumn(
        "copy", F.explode(F.sequence(F.lit(1), copies_col, F.lit(RUN_COPIES)))
    )
    if not rates.filter(F.col("repeat_rate") > RUN_COPIES).isEmpty():
        chunks = chunks.repartition(
            int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")),
            "shuffle_key",
            "copy",
        )
    copies = chunks.withColumn(
        "copy",
        F.explode(
            F.sequence("copy", F.least(F.col("copy") + RUN_COPIES - 1, copies_col))
        ),
    )
    shuffled = copies.withColumn("shuffle_key", F.xxhash64("shuffle_key", "copy")).drop(
        source_col, copies_col
    )
    return shuffled.orderBy("shuffle_key")


def compute_repeat_rates(
    docs: DataFrame,
    weights: Mapping[str | None, float] | None = None,
    temperature: float = 2.0,
    epochs: float = 1.0,
) -> DataFrame:
    """Return the ``repeat_rate`` of each ``source``: its target character count divided by its actual count.

    ``weights`` are relative, and unlisted sources get zero weight. By default, a source's weight is its size raised
    to ``1 / temperature``. A source with no characters gets rate 0, and its weight is redistributed to the others.
    """
    if temperature <= 0 or not all(
        0 <= value < math.inf for value in (epochs, *(weights or {}).values())
    ):
        raise ValueError(
            "the temperature must be positive, and epochs and weights finite and not negative"
        )
    size = F.coalesce(F.sum(F.length("text")), F.lit(0))
    sizes = materialize(
        docs.groupBy(F.col("source").cast("string").alias("source")).agg(
            size.alias("size")
        )
    )
    if weights is None:
        weighted = sizes.withColumn("weight", F.pow("size", 1 / temperature))
    else:
        weights_df = constant_table(
            docs.sparkSession, weights.items(), "source string, weight double"
        )
        weighted = join_dimension(
            sizes, weights_df, ["source"], "left", nulls_match=True
        )
    weight = F.when(F.col("size") > 0, F.col("weight"))
    total_weight, total_size = weighted.agg(F.sum(weight), F.sum("size")).first()
    rate = F.try_divide(
        weight * epochs * F.lit(total_size), F.col("size") * F.lit(total_weight)
    )
    return weighted.select("source", F.coalesce(rate, F.lit(0.0)).alias("repeat_rate"))


def poisson_quantile(mean: Column, probability: Column) -> Column:
    """Return the smallest count at which the Poisson CDF is at least ``probability``.

    PMF terms are computed in log space to stay stable for any mean. For large means, the sum skips the negligible
    lower tail and approximates the first factorial with Stirling's series.
    """
    margin = TAIL_DEVIATIONS * F.sqrt(mean)
    low = F.when(mean - margin >= 50, F.floor(mean - margin)).otherwise(0)
    log_factorial = (
        low * F.log(low)
        - low
        + F.log(2 * math.pi * low) / 2
        + 1 / (12.0 * low)
        - 1 / (360 * F.pow(low, 3))
    )
    log_first = F.when(low > 0, low * F.log(mean) - log_factorial).otherwise(0.0) - mean

    def make_state(log_term: Column, total: Column, count: Column) -> Column:
        return F.struct(
            log_term.alias("log_term"), total.alias("total"), count.alias("below")
        )

    def add_term(acc: Column, count: Column) -> Column:
        total = acc.total + F.exp(acc.log_term)
        num_below = acc.below + (total < probability).cast("long")
        return make_state(acc.log_term + F.log(mean / (count + 1)), total, num_below)

    counts = F.sequence(low, F.ceil(mean + margin) + 15)
    return F.when(
        mean > 0,
        F.aggregate(counts, make_state(log_first, F.lit(0.0), low), add_term).below,
    ).otherwise(0)
