"""Per-campaign text reports and human-readable table previews."""

from dataclasses import dataclass
from string import Formatter

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adtally.operators.cleaning import fill_measures, filter_to_lookback
from adtally.operators.performance import compute_exact_totals, rounded_metric_columns
from adtally.periods import Lookback
from adtally.schemas import CAMPAIGN_KEY


@dataclass(frozen=True)
class ReportTemplate:
    """A report format string with ``{column}`` placeholders, and a fallback for null campaign names."""

    template: str
    unknown_name: str


# Campaign report templates by language code.
REPORT_TEMPLATES = {
    "es": ReportTemplate(
        "Campaña: {name}\n"
        "  Impresiones: {impressions}\n"
        "  Clics (del anuncio): {clicks}\n"
        "  Conversiones (del anuncio): {conversions}\n"
        "  Costo: ${cost}\n"
        "  CTR (Click-Through Rate): {ctr}%\n"
        "  Tasa de conversión (basada en conversiones): {conversion_rate}%",
        unknown_name="Desconocido",
    ),
    "en": ReportTemplate(
        "Campaign: {name}\n"
        "  Impressions: {impressions}\n"
        "  Ad clicks: {clicks}\n"
        "  Ad conversions: {conversions}\n"
        "  Cost: ${cost}\n"
        "  Click-through rate: {ctr}%\n"
        "  Conversion rate: {conversion_rate}%",
        unknown_name="Unknown",
    ),
}
DEFAULT_LANGUAGE = "es"
DEFAULT_TEMPLATE = REPORT_TEMPLATES[DEFAULT_LANGUAGE]


def build_campaign_reports(
    campaigns: DataFrame,
    lookback: Lookback,
    report_template: ReportTemplate = DEFAULT_TEMPLATE,
) -> DataFrame:
    """Render one ``report`` per campaign id and name from all records in the lookback window, including duplicates."""
    totals = compute_exact_totals(
        fill_measures(filter_to_lookback(campaigns, lookback)), CAMPAIGN_KEY
    )
    substitutions = {
        "name": F.coalesce("name", F.lit(report_template.unknown_name)),
        **rounded_metric_columns(),
    }
    parts = []
    for literal, column, _, _ in Formatter().parse(report_template.template):
        parts.append(F.lit(literal))
        if column:
            parts.append(substitutions.get(column, F.col(column)).cast("string"))
    return totals.select(*CAMPAIGN_KEY, F.concat(*parts).alias("report"))


def show(title: str, df: DataFrame, num_rows: int) -> None:
    """Print a title and up to ``num_rows`` arbitrary rows. Rows are left unsorted to avoid a full table scan."""
    print(title)
    df.show(num_rows, truncate=False)
