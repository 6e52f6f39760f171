"""Frequent pattern mining to explain anomalous segments."""

from itertools import batched

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adtally.operators.anomalies import compute_global_thresholds
from adtally.operators.joins import join_dimension
from adtally.operators.performance import sum_columns
from adtally.schemas import DIMENSIONS
from adtally.scratch import materialize

_COUNTS = ("segments", "anomalies")

# Each pass costs a shuffle and a join, and each dimension in a pass can double the row count before pruning.
_DIMENSIONS_PER_PASS = 3


def explain_anomalies(
    analysis: DataFrame, min_anomalies: int = 5, min_percent: int = 1, min_lift: int = 2
) -> DataFrame:
    """Find patterns of dimension values whose anomaly rate is at least ``min_lift`` times the overall rate.

    A null in a pattern is a wildcard. A pattern must cover at least ``min_anomalies`` and ``min_percent`` of all
    anomalies. Frequent patterns are mined from the anomalies alone, a few dimensions at a time. Narrowing a pattern
    never increases its support, so infrequent prefixes are pruned and segments are expanded only for the rest.
    """
    analysis = materialize(analysis)
    count_exprs = F.count("*").alias("segments"), F.count_if(
        compute_global_thresholds(analysis).broken()
    ).alias("anomalies")
    cells = materialize(analysis.groupBy(*DIMENSIONS).agg(*count_exprs))
    total_segments, total_anomalies = (
        total or 0 for total in cells.agg(*sum_columns(_COUNTS)).first()
    )
    segments, anomalies = (F.col(name).cast("decimal(19,0)") for name in _COUNTS)

    anomalous_cells = materialize(cells.filter(anomalies > 0))
    is_frequent = (anomalies >= min_anomalies) & (
        100 * anomalies >= min_percent * total_anomalies
    )
    prefix_columns: list[str] = []
    for dimension_batch in batched(
        _sort_dimensions_by_cardinality(anomalous_cells), _DIMENSIONS_PER_PASS
    ):
        prefix_columns += dimension_batch
        for name in dimension_batch:
            anomalous_cells, cells = _expand_with_wildcard(
                anomalous_cells, name
            ), _expand_with_wildcard(cells, name)
        frequent_prefixes = materialize(
            anomalous_cells.groupBy(*prefix_columns)
            .agg(*sum_columns(["anomalies"]))
            .filter(is_frequent)
            .select(*prefix_columns)
        )
        anomalous_cells = join_dimension(
            anomalous_cells, frequent_prefixes, prefix_columns, "semi", nulls_match=True
        )
        cells = join_dimension(
            cells, frequent_prefixes, prefix_columns, "semi", nulls_match=True
        )

    patterns = cells.groupBy(*DIMENSIONS).agg(*sum_columns(_COUNTS))
    lift = F.col("anomalies") / F.col("segments") * total_segments / total_anomalies
    return patterns.filter(
        anomalies * total_segments >= segments * (min_lift * total_anomalies)
    ).withColumn("lift", lift)


def _sort_dimensions_by_cardinality(rows: DataFrame) -> list[str]:
    """Sort dimensions by descending approximate cardinality to prune early. Any order yields the same patterns."""
    cardinalities = rows.agg(
        *(F.approx_count_distinct(name, rsd=0.2).alias(name) for name in DIMENSIONS)
    ).first()
    return sorted(DIMENSIONS, key=lambda name: -cardinalities[name])


def _expand_with_wildcard(rows: DataFrame, dimension: str) -> DataFrame:
    return rows.withColumn(
        dimension, F.explode(F.array_distinct(F.array(dimension, F.lit(None))))
    )
