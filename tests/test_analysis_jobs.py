"""Tests for the campaign analysis and row-level jobs against hand-calculated results."""

import math
from datetime import date

import pytest

from adtally import Lookback
from adtally.jobs.campaign_analysis import run_campaign_analysis
from adtally.jobs.row_analytics import run_row_analytics
from adtally.operators.anomalies import flag_anomalies_iteratively
from adtally.operators.cleaning import clean_records
from adtally.operators.performance import analyze_segments
from adtally.operators.reports import build_campaign_reports
from adtally.schemas import ANALYSIS_ROW, CAMPAIGN, RATIOS
from adtally.sources.table import Table
from tests.support import assert_rows, make_campaign, make_dataframe

AUGUST = Lookback(date(2024, 8, 31))
RECORDS = [
    make_campaign(1, day=date(2024, 8, 1)),
    make_campaign(1, day=date(2024, 8, 1)),
    make_campaign(1, clicks=30, cost=30.0),
    make_campaign(2, day=date(2024, 7, 31)),
    make_campaign(3, 0, 0, 0.0, 0.0),
    make_campaign(4, 1000, 0, 0.0, 50.0),
    make_campaign(5, None, 8, math.nan, 1.0, day=date(2024, 9, 5)),
    make_campaign(6, cost=900.0),
    make_campaign(7, 1000, 900, 9.0, 90.0),
    make_campaign(8, conversions=11.0),
    make_campaign(9, conversions=10.0),
    make_campaign(10, day=None),
]


@pytest.fixture
def tables(spark, tmp_path):
    return Table(spark, f"{tmp_path}/analytics"), Table(spark, f"{tmp_path}/anomalies")


def collect_ids(df):
    return sorted(row.id for row in df.collect())


def test_analysis_writes_ratios_and_anomalies_idempotently(spark, tables, capsys):
    analytics, anomalies = tables
    for _ in range(2):
        run_campaign_analysis(
            make_dataframe(spark, RECORDS, CAMPAIGN), analytics, anomalies, AUGUST
        ).show()
        assert (
            analytics.read().schema.simpleString()
            == anomalies.read().schema.simpleString()
        )
        assert analytics.read().schema.simpleString() == ANALYSIS_ROW.simpleString()
        assert_rows(
            analytics.read().select("id", *RATIOS),
            [
                (1, 2.0, 5.0, 1.0),
                (3, 0.0, 0.0, 0.0),
                (4, 0.0, 0.0, 0.0),
                (5, 0.0, 0.0, 0.13),
                (6, 1.0, 10.0, 90.0),
                (7, 90.0, 1.0, 0.1),
                (8, 1.0, 110.0, 1.0),
                (9, 1.0, 100.0, 1.0),
            ],
        )
        assert collect_ids(anomalies.read()) == [6, 7, 8]
    assert "Anomalous segments:" in capsys.readouterr().out


def test_run_without_anomalies_retains_previous_anomalies_unless_clear_stale(
    spark, tables, capsys
):
    run_campaign_analysis(make_dataframe(spark, RECORDS, CAMPAIGN), *tables, AUGUST)
    normal_df = make_dataframe(spark, [make_campaign(1), make_campaign(2)], CAMPAIGN)

    run_campaign_analysis(normal_df, *tables, AUGUST).show()
    assert [collect_ids(table.read()) for table in tables] == [[1, 2], [6, 7, 8]]
    assert "No anomalies" in capsys.readouterr().out

    run_campaign_analysis(normal_df, *tables, AUGUST, clear_stale=True)
    assert collect_ids(tables[1].read()) == []


@pytest.mark.parametrize(("factor", "flagged"), [(3, []), (2.99, [1])])
def test_ratio_equal_to_threshold_is_not_flagged(spark, tables, factor, flagged):
    assert 0.9 > 3 * (0.9 / 3)
    records = [
        make_campaign(1, cost=9.0),
        make_campaign(2, cost=0.0),
        make_campaign(3, cost=0.0),
    ]
    assert (
        collect_ids(
            run_campaign_analysis(
                make_dataframe(spark, records, CAMPAIGN), *tables, AUGUST, factor
            ).anomalies
        )
        == flagged
    )


@pytest.mark.parametrize(
    ("idle_as_null", "idle_cpc", "limit"), [(False, 0.0, 2.0), (True, None, 3.0)]
)
def test_idle_records_lower_cpc_threshold_only_when_treated_as_zero(
    spark, tables, idle_as_null, idle_cpc, limit
):
    records = [
        make_campaign(1, clicks=2, cost=4.0),
        make_campaign(2, clicks=0, cost=1.0),
        make_campaign(3, clicks=0, cost=0.0),
    ]
    result = run_row_analytics(
        make_dataframe(spark, records, CAMPAIGN), tables[0], idle_as_null
    )
    assert_rows(
        tables[0].read().select("id", "cpc"), [(1, 2.0), (2, 0.0), (3, idle_cpc)]
    )
    assert result.cpc_limit == pytest.approx(limit)


def test_deduplication_compares_unused_string_columns(spark):
    locations = [
        ("a", None),
        (None, "a"),
        ("", "a"),
        ("a", ""),
        ("ab", "c"),
        ("a", "bc"),
        (None, None),
        (None, None),
    ]
    campaigns_df = make_dataframe(
        spark,
        [make_campaign(region=region, city=city) for region, city in locations],
        CAMPAIGN,
    )
    assert clean_records(campaigns_df).count() == 7


def test_iterative_detection_flags_masked_outliers_in_later_rounds(spark):
    costs = [10.0] * 9 + [100.0, 1000.0, 10000.0]
    campaigns_df = make_dataframe(
        spark, [make_campaign(n, cost=cost) for n, cost in enumerate(costs)], CAMPAIGN
    )
    anomalies_df = flag_anomalies_iteratively(analyze_segments(campaigns_df, AUGUST))
    assert_rows(anomalies_df.select("id", "found_in_round"), [(11, 1), (10, 2), (9, 3)])


def test_report_includes_duplicates_and_defaults_null_campaign_name(spark):
    records = [make_campaign(1, 800_000, 1000, None, 617.2525, name=None)] * 2
    assert build_campaign_reports(
        make_dataframe(spark, records, CAMPAIGN), AUGUST
    ).first().report.split("\n") == [
        "Campaña: Desconocido",
        "  Impresiones: 1600000",
        "  Clics (del anuncio): 2000",
        "  Conversiones (del anuncio): 0.00",
        "  Costo: $1234.51",
        "  CTR (Click-Through Rate): 0.13%",
        "  Tasa de conversión (basada en conversiones): 0.00%",
    ]
