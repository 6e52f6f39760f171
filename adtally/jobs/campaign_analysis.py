"""The main job, which builds the analysis and anomaly tables from campaign records."""

from dataclasses import dataclass

from pyspark.sql import DataFrame

from adtally.operators.anomalies import (
    DEFAULT_THRESHOLD_FACTOR,
    AnomalyThresholds,
    compute_global_thresholds,
)
from adtally.operators.performance import analyze_segments
from adtally.operators.reports import show
from adtally.periods import Lookback
from adtally.schemas import CAMPAIGN
from adtally.sources.table import conform_to_schema_strict
from adtally.sources.targets import ParquetFolder, Target, overwrite_if_nonempty

PREVIEW_ROWS = 5


@dataclass(frozen=True)
class CampaignAnalysisResult:
    """The result of one run: the analysis rows written, the thresholds applied and whether anomalies were found."""

    segments: DataFrame
    limits: AnomalyThresholds
    has_anomalies: bool

    @property
    def anomalies(self) -> DataFrame:
        """The analysis rows that violate an anomaly rule."""
        return self.segments.filter(self.limits.broken())

    def flagged(self) -> DataFrame:
        """Return all analysis rows with an ``is_anomaly`` column."""
        return self.segments.withColumn("is_anomaly", self.limits.broken())

    def show(self, num_rows: int = PREVIEW_ROWS) -> None:
        """Print up to ``num_rows`` rows each of the segments and the anomalies."""
        show("Campaign segments:", self.segments, num_rows)
        if self.has_anomalies:
            show("Anomalous segments:", self.anomalies, num_rows)
        else:
            print("No anomalies were found.")


def publish_analysis(
    campaigns: DataFrame, location: str, lookback: Lookback
) -> DataFrame:
    """Write the analysis table to ``location`` as plain Parquet for dashboards, and return the published rows."""
    segments = analyze_segments(conform_to_schema_strict(campaigns, CAMPAIGN), lookback)
    return ParquetFolder(campaigns.sparkSession, location).overwrite(segments)


def run_campaign_analysis(
    campaigns: DataFrame,
    analytics_target: Target,
    anomalies_target: Target,
    lookback: Lookback,
    factor: float = DEFAULT_THRESHOLD_FACTOR,
    clear_stale: bool = False,
) -> CampaignAnalysisResult:
    """Overwrite ``analytics_target`` with per-segment metrics and ``anomalies_target`` with the anomalous segments.

    The source is read once and anomalies are derived from the rows just written, so both tables reflect the
    same snapshot. A run with no anomalies leaves the previous ones in place unless ``clear_stale`` is set.
    """
    segments = analytics_target.overwrite(analyze_segments(campaigns, lookback))
    thresholds = compute_global_thresholds(segments, factor)
    has_anomalies = overwrite_if_nonempty(
        anomalies_target, segments.filter(thresholds.broken())
    )
    if clear_stale and not has_anomalies:
        anomalies_target.overwrite(segments.limit(0))
    return CampaignAnalysisResult(segments, thresholds, has_anomalies)
