"""Row-level job that computes CPC and conversion rate for each cleaned campaign record."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame

from adtally.operators.anomalies import (
    DEFAULT_THRESHOLD_FACTOR,
    record_anomaly_reason,
    compute_record_cpc_threshold,
)
from adtally.operators.cleaning import clean_records
from adtally.operators.performance import with_record_ratios
from adtally.operators.reports import show
from adtally.sources.targets import Target

PREVIEW_ROWS = 20


@dataclass(frozen=True)
class RowAnalyticsResult:
    """The output of one run: the stored records with their ratios, and the CPC anomaly threshold."""

    records: DataFrame
    cpc_limit: float | None

    @property
    def anomalies(self) -> DataFrame:
        """The records that match an anomaly rule. They are reported but not removed from ``records``."""
        return self.records.filter(self._is_anomaly())

    def flagged(self) -> DataFrame:
        """Return all records with an added ``is_anomaly`` column."""
        return self.records.withColumn("is_anomaly", self._is_anomaly())

    def show(self, n_rows: int = PREVIEW_ROWS) -> None:
        """Print up to ``n_rows`` anomalies, if there are any."""
        if not self.anomalies.isEmpty():
            show("Anomalous records:", self.anomalies, n_rows)

    def _is_anomaly(self) -> Column:
        return record_anomaly_reason(self.cpc_limit).isNotNull()


def run_row_analytics(
    campaigns: DataFrame,
    target: Target,
    idle_as_null: bool = False,
    threshold_factor: float = DEFAULT_THRESHOLD_FACTOR,
) -> RowAnalyticsResult:
    """Overwrite ``target`` with all cleaned records, regardless of date, and their CPC and conversion rate.

    If ``idle_as_null`` is set, 0/0 is stored as null so that records with no activity do not lower the CPC threshold.
    """
    records = target.overwrite(
        with_record_ratios(clean_records(campaigns), idle_as_null)
    )
    return RowAnalyticsResult(
        records, compute_record_cpc_threshold(records, threshold_factor)
    )
