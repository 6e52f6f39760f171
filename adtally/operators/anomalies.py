"""Anomaly detection rules: a CPC or CTR far above the mean, or more conversions than clicks.

Means are unweighted and include zeros and the outliers themselves. Comparisons are strict.
"""

from collections.abc import Sequence
from decimal import Decimal
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adtally.functions.metrics import FRACTION, PERCENT
from adtally.functions.numbers import floor_divide, to_hundredths
from adtally.operators.joins import join_dimension
from adtally.schemas import RATIOS, SEGMENT_KEY
from adtally.scratch import cached, materialize

# A ratio is anomalous when it exceeds this multiple of the mean.
DEFAULT_THRESHOLD_FACTOR = 3


class AnomalyThresholds(NamedTuple):
    """Upper bounds on the normal CPC and CTR of an analysis row. A None threshold (empty input) flags nothing."""

    cpc: Column | float | None
    ctr: Column | float | None

    def rules(self) -> dict[str, Column]:
        """Return a mapping from rule name to its predicate on an analysis row."""
        return {
            "cpc": F.col("cpc") > self.cpc,
            "ctr": F.col("ctr") > self.ctr,
            "conversion": F.col("conversion_rate") > PERCENT,
        }

    def broken(self) -> Column:
        """Return a predicate that is true when an analysis row violates any rule."""
        cpc, ctr, conversion = self.rules().values()
        return cpc | ctr | conversion


def compute_baseline(
    analysis: DataFrame,
    group_cols: Sequence[str] = (),
    factor: float = DEFAULT_THRESHOLD_FACTOR,
    weight: str | None = None,
) -> DataFrame:
    """Compute the mean CPC and CTR, and the resulting thresholds, for each group of analysis rows.

    Ratios have two decimal places, so they are summed as integer hundredths and each threshold is floored to two
    places. This avoids floating-point errors that would misclassify a ratio exactly at its threshold.
    ``weight`` names a frequency column: the number of analysis rows that each input row represents.
    """
    row_weight = F.col(weight) if weight else F.lit(1)
    count = F.sum(row_weight)
    agg_exprs = []
    for ratio in AnomalyThresholds._fields:
        total = F.sum(to_hundredths(F.col(ratio)) * row_weight)
        threshold = floor_divide(total * F.lit(Decimal(str(factor))), count)
        agg_exprs += [
            (total / count / 100).alias(f"mean_{ratio}"),
            (threshold / 100).alias(f"{ratio}_limit"),
        ]
    return analysis.groupBy(*group_cols).agg(*agg_exprs)


def compute_global_thresholds(
    analysis: DataFrame,
    factor: float = DEFAULT_THRESHOLD_FACTOR,
    weight: str | None = None,
) -> AnomalyThresholds:
    """Compute the thresholds across all analysis rows."""
    return AnomalyThresholds(
        *compute_baseline(analysis, (), factor, weight)
        .select("cpc_limit", "ctr_limit")
        .first()
    )


def summarize_anomalies(
    analysis: DataFrame, factor: float = DEFAULT_THRESHOLD_FACTOR
) -> DataFrame:
    """Return one row with the baseline means and the number of analysis rows flagged by each rule."""
    histogram = materialize(_build_ratio_histogram(analysis))
    baseline = compute_baseline(histogram, factor=factor, weight="segments").first()
    thresholds = AnomalyThresholds(baseline.cpc_limit, baseline.ctr_limit)

    def count_segments_if(condition: Column) -> Column:
        return F.coalesce(F.sum(F.when(condition, F.col("segments"))), F.lit(0))

    return histogram.agg(
        count_segments_if(F.lit(True)).alias("row_count"),
        *(
            F.lit(baseline[mean]).cast("double").alias(mean)
            for mean in ("mean_cpc", "mean_ctr")
        ),
        *(
            count_segments_if(rule).alias(f"{name}_hits")
            for name, rule in thresholds.rules().items()
        ),
        count_segments_if(thresholds.broken()).alias("anomaly_count"),
    )


def detect_peer_anomalies(
    analysis: DataFrame,
    peer_keys: Sequence[str] = ("country", "campaign_type"),
    factor: float = DEFAULT_THRESHOLD_FACTOR,
) -> DataFrame:
    """Find segments with an anomalous CPC or CTR for their peer group, which expensive markets would otherwise mask."""
    segments = materialize(analysis.select(*SEGMENT_KEY, "cpc", "ctr"))
    joined_df = join_dimension(
        segments,
        materialize(compute_baseline(segments, peer_keys, factor)),
        peer_keys,
        nulls_match=True,
    )
    rules = AnomalyThresholds(F.col("cpc_limit"), F.col("ctr_limit")).rules()
    return joined_df.filter(rules["cpc"] | rules["ctr"]).select(
        *segments.columns,
        F.col("mean_cpc").alias("peer_mean_cpc"),
        F.col("mean_ctr").alias("peer_mean_ctr"),
    )


def flag_anomalies_iteratively(
    analysis: DataFrame, factor: float = DEFAULT_THRESHOLD_FACTOR
) -> DataFrame:
    """Reapply the rules to the remaining rows until none is flagged, exposing outliers masked by larger ones.

    The passes run on a histogram of the ratios. The segments are scanned once more at the end, to find the
    first pass whose thresholds each segment exceeds.
    """
    segments = materialize(analysis.select(*SEGMENT_KEY, *RATIOS))
    with cached(materialize(_build_ratio_histogram(segments))) as histogram:
        thresholds_per_pass = _compute_thresholds_per_pass(histogram, factor)
    violations = F.array(
        *(thresholds.broken() for thresholds in thresholds_per_pass)
    ).cast("array<boolean>")
    flagged_df = segments.withColumn(
        "found_in_round", F.array_position(violations, True).cast("int")
    )
    return flagged_df.filter(F.col("found_in_round") > 0)


def compute_record_cpc_threshold(
    records: DataFrame, factor: float = DEFAULT_THRESHOLD_FACTOR
) -> float | None:
    """Compute the record-level CPC threshold. Null ratios are excluded from the mean."""
    return records.agg(factor * F.avg("cpc")).first()[0]


def record_anomaly_reason(cpc_threshold: float | None) -> Column:
    """Return the rule a record violates: 'cpc', 'conversion_rate' or 'both'; null if it violates neither."""
    is_high_cpc = F.col("cpc") > cpc_threshold
    has_excess_conversions = F.col("conversion_rate") > FRACTION
    return (
        F.when(is_high_cpc & has_excess_conversions, "both")
        .when(is_high_cpc, "cpc")
        .when(has_excess_conversions, "conversion_rate")
    )


def _build_ratio_histogram(analysis: DataFrame) -> DataFrame:
    """Count segments by CTR, CPC and conversion rule result. Ratios have two decimal places, so cardinality is low."""
    grouped = analysis.groupBy(
        "ctr", "cpc", (F.col("conversion_rate") > PERCENT).alias("overconverts")
    )
    return grouped.agg(
        F.max("conversion_rate").alias("conversion_rate"),
        F.count("*").alias("segments"),
    )


def _compute_thresholds_per_pass(
    histogram: DataFrame, factor: float
) -> list[AnomalyThresholds]:
    """Return the effective thresholds after each pass.

    A mean can increase as rows are removed, but flagged rows stay excluded, so each threshold is a running
    minimum. Once the thresholds stop decreasing, no more rows can be flagged.
    """
    thresholds_per_pass: list[AnomalyThresholds] = []
    remaining_df = histogram
    while (
        thresholds := compute_global_thresholds(remaining_df, factor, weight="segments")
    ).cpc is not None:
        if thresholds_per_pass:
            thresholds = AnomalyThresholds(
                *map(min, thresholds, thresholds_per_pass[-1])
            )
            if thresholds == thresholds_per_pass[-1]:
                break
        thresholds_per_pass.append(thresholds)
        remaining_df = histogram.filter(~thresholds.broken())
    return thresholds_per_pass
