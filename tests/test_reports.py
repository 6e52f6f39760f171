"""Boundary-condition tests for reports, with hand-computed expected results."""

from datetime import date, datetime, timedelta

from pyspark.sql import functions as F

from adtally.jobs.star_schema import StarSchema
from adtally.plans import attribution, dashboard, quality, spend, traffic
from adtally.schemas import CAMPAIGN
from adtally.sources.table import LoadId
from tests.support import (
    NOON,
    assert_rows,
    make_campaign,
    make_event,
    make_dataframe,
    make_visit,
    write_datasets,
)

MINUTES_PER_DAY = 24 * 60


def august_date(day):
    return date(2024, 8, 1) + timedelta(days=day - 1)


def make_budget(campaign_id, amount_micros=10_000_000, customer_id=1):
    settings = {
        "channel_type": "SEARCH",
        "status": "ENABLED",
        "amount_micros": amount_micros,
    }
    return {"campaign_id": campaign_id, "customer_id": customer_id, **settings}


def make_ad_click(event_id, minutes, user_id=1, campaign_id=1, start=NOON):
    return make_event(
        event_id, minutes, user_id, "click", f"/?campaign_id={campaign_id}", start
    )


def test_daily_spend_equal_to_budget_is_not_over_budget(spark, tmp_path):
    records = [
        make_campaign(cost=cost, day=august_date(day))
        for day, cost in [(0, 99.0), (1, 10.0), (31, 10.01), (32, 99.0)]
    ]
    data_dir = write_datasets(
        tmp_path,
        {
            "campaigns": records,
            "campaign_budgets": [make_budget(1), make_budget(2, None)],
        },
    )
    expected = [
        (1, "ENABLED", 10.0, 2, 20.01, 1, 1.0005),
        (2, "ENABLED", None, 0, 0.0, None, None),
    ]
    assert_rows(spend.budget_pacing(spark, data_dir), expected)


def test_comparison_periods_are_contiguous(spark, tmp_path):
    daily_costs = [
        (1, 0, 10.0),
        (1, 1, 30.0),
        (2, -30, 5.0),
        (3, 31, 7.0),
        (4, -31, 1.0),
        (4, 32, 1.0),
    ]
    data_dir = write_datasets(
        tmp_path,
        {
            "campaigns": [
                make_campaign(n, cost=cost, day=august_date(day))
                for n, day, cost in daily_costs
            ]
        },
    )
    comparison_df = spend.campaign_period_comparison(spark, data_dir)
    expected = [
        (1, "both", 3.0, 1.0, 3.0),
        (2, "stopped", None, 0.5, None),
        (3, "new", 0.7, None, None),
    ]
    assert_rows(
        comparison_df.select("id", "presence", "cpc", "previous_cpc", "cost_ratio"),
        expected,
    )


def test_delivery_gap_includes_days_without_impressions(spark, tmp_path):
    records = [
        make_campaign(1, impressions, day=august_date(day))
        for day, impressions in [(1, 5), (2, 5), (3, 0), (5, 5), (9, None)]
    ]
    gaps_df = spend.campaign_delivery_gaps(
        spark, write_datasets(tmp_path, {"campaigns": records})
    )
    assert_rows(gaps_df, [(1, august_date(3), august_date(4), 2)])


def test_cohort_weeks_and_weekdays_roll_over_at_start_of_monday(spark, tmp_path):
    monday = datetime(2024, 8, 19)
    events = [
        make_event("a", -1, start=monday),
        make_ad_click("b", 0, start=monday),
        make_event("c", -1, 2, "purchase", start=monday),
    ]
    data_dir = write_datasets(tmp_path, {"stored_events": events})
    assert_rows(
        traffic.weekly_retention_cohorts(spark, data_dir),
        [(august_date(12), 0, 2, 2, 1.0), (august_date(12), 1, 2, 1, 0.5)],
    )
    assert_rows(
        traffic.hour_of_week_traffic(spark, data_dir),
        [(7, 23, 1, 0, 1, None), (1, 0, 0, 1, 0, 0.0)],
    )


def test_purchase_window_includes_visit_date_through_day_thirty(spark, tmp_path):
    users = [
        make_visit(1, 3, visit_date=NOON.date()),
        make_visit(2, 3),
        make_visit(3, 3, visit_date=None),
    ]
    events = [
        make_event(str(days), days * MINUTES_PER_DAY, 1, "purchase")
        for days in (-1, 0, 30, 31)
    ]
    data_dir = write_datasets(
        tmp_path, {"user_interactions": users, "stored_events": events}
    )
    assert_rows(
        traffic.engagement_purchase_rates(spark, data_dir),
        [(3, 2, 1, 2, 0.5, 0.5, 60.0)],
    )


def test_duplicate_event_id_is_classified_as_resend_or_collision(spark, tmp_path):
    events = [
        make_event("a", -60),
        make_event("a", -60),
        make_event("a", 1),
        make_event("b", None),
    ]
    data_dir = write_datasets(
        tmp_path,
        {
            "user_events": [
                {"seq": n, "sent_at": NOON, **e} for n, e in enumerate(events)
            ]
        },
    )
    columns = (
        "sent",
        "no_timestamp",
        "early",
        "max_delay_seconds",
        "resent",
        "collisions",
    )
    assert_rows(
        quality.event_lateness_profile(spark, data_dir).select(*columns),
        [(4, 1, 1, 3600.0, 1, 1)],
    )


def test_gap_of_exactly_thirty_minutes_continues_session(spark, tmp_path):
    events = [
        make_event("a", 0, url="/a?x"),
        make_event("b", 30, url="/b#y"),
        make_event("c", 61, url="/c"),
    ]
    events += [
        make_event("d", 0, 2, url="/a"),
        make_event("e", 1, 2, url="/c"),
        make_event("f", 2, 2, "purchase"),
    ]
    data_dir = write_datasets(tmp_path, {"stored_events": events})
    assert_rows(
        traffic.page_transitions(spark, data_dir),
        [("/a", "/b", 1, 0.5, 1800.0), ("/a", "/c", 1, 0.5, 60.0)],
    )
    assert_rows(
        traffic.landing_page_performance(spark, data_dir),
        [("/a", 2, 2.0, 0.0, 0.5), ("/c", 1, 1.0, 1.0, 0.0)],
    )


def test_click_attribution_window_is_exactly_thirty_days(spark, tmp_path):
    purchases = [
        make_event(str(minutes), minutes, 1, "purchase")
        for minutes in (
            0,
            MINUTES_PER_DAY - 1,
            30 * MINUTES_PER_DAY,
            30 * MINUTES_PER_DAY + 1,
        )
    ]
    data_dir = write_datasets(
        tmp_path,
        {
            "stored_events": [make_ad_click("ad", 0), *purchases],
            "campaign_budgets": [make_budget(1)],
        },
    )
    assert_rows(
        attribution.purchase_lag_profile(spark, data_dir),
        [("SEARCH", 0, 2, 2 / 3), ("SEARCH", 30, 1, 1.0)],
    )


def test_reconciliation_keeps_unmatched_billed_and_tracked_clicks(spark, tmp_path):
    clicks = [
        make_ad_click("a", 0, None),
        make_ad_click("b", 0, campaign_id=3),
        make_ad_click("c", 0, start=datetime(2024, 9, 1)),
    ]
    data_dir = write_datasets(
        tmp_path,
        {
            "stored_events": clicks,
            "campaigns": [make_campaign(1), make_campaign(1), make_campaign(2)],
        },
    )
    expected = [(1, 10.0, 10, 1, 0.1), (2, 10.0, 10, 0, 0.0), (3, 0.0, 0, 1, None)]
    assert_rows(attribution.ad_click_reconciliation(spark, data_dir), expected)


def test_keyword_overlap_breaks_ties_within_account_by_lowest_cost(spark, tmp_path):
    records = [
        make_campaign(1, cost=8.0),
        make_campaign(2, cost=5.0),
        make_campaign(3, conversions=9.0),
        make_campaign(4, country="x"),
    ]
    budgets = [
        make_budget(1),
        make_budget(2),
        make_budget(3, customer_id=2),
        make_budget(4),
    ]
    data_dir = write_datasets(
        tmp_path, {"campaigns": records, "campaign_budgets": budgets}
    )
    assert_rows(
        dashboard.keyword_overlap(spark, data_dir),
        [(1, "cou", "key", 2, 2.0, 13.0, 2, 8.0)],
    )


def test_most_frequent_spelling_is_canonical(spark, tmp_path):
    records = [
        make_campaign(city=city)
        for city in ("Lima", "Lima", "LIMA", " Lima ", "Quito", None)
    ]
    variants_df = quality.dimension_spelling_variants(
        spark, write_datasets(tmp_path, {"campaigns": records})
    )
    assert_rows(
        variants_df, [("city", "LIMA", "Lima", 1), ("city", " Lima ", "Lima", 1)]
    )


def test_star_schema_load_is_idempotent(spark, tmp_path):
    star_schema = StarSchema(spark, str(tmp_path))
    for _ in range(2):
        star_schema.load(
            make_dataframe(spark, [make_campaign()], CAMPAIGN),
            F.lit(True),
            LoadId("all"),
        )
    assert star_schema.facts.read().count() == 1
