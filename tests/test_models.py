"""Tests for model accuracy on held-out data, data leakage and handling of degenerate input."""

import math
from collections import defaultdict
from datetime import date, datetime, timedelta

import numpy as np
import pytest

from adtally.models.clusters import cluster_users
from adtally.models.ctr import predict_segment_ctr
from adtally.models.outliers import score_segments
from adtally.models.propensity import score_users
from adtally.models.spend import forecast_spend
from adtally.plans import models
from adtally.plans.shared import (
    CLEANED_CTE,
    DEFAULT_PERIOD,
    DIMENSION_LIST,
    SEGMENT_LIST,
    START_SQL,
    TRACKED_CTE,
)
from adtally.schemas import CAMPAIGN, EVENT, SEGMENT_KEY, VISIT
from tests.support import (
    assert_rows,
    make_campaign,
    dataset_rows,
    fetch_duckdb_rows,
    make_event,
    make_dataframe,
    make_visit,
)

JULY, AUGUST = date(2024, 7, 1), date(2024, 8, 1)


def test_ctr_is_predicted_for_every_holdout_segment(spark, data_dir):
    predictions = models.ctr_prediction_model(spark, data_dir).collect()
    segments_sql = f"""WITH {CLEANED_CTE} SELECT {DIMENSION_LIST}, sum(impressions), sum(clicks) FROM recent
        WHERE impressions > 0 AND clicks BETWEEN 0 AND impressions GROUP BY ALL"""
    assert_rows(
        [row[:-1] for row in predictions], fetch_duckdb_rows(data_dir, segments_sql)
    )
    assert all(0 <= row.predicted_ctr <= 100 for row in predictions)


@pytest.mark.parametrize("data", ["medium_data", "large_data"])
def test_ctr_model_outperforms_pooled_baseline(spark, request, data):
    data_dir = request.getfixturevalue(data)
    ((pooled_ctr,),) = fetch_duckdb_rows(
        data_dir,
        f"""WITH {CLEANED_CTE} SELECT 100 * sum(clicks) / sum(impressions) FROM cleaned
        WHERE date < {START_SQL} AND impressions > 0 AND clicks BETWEEN 0 AND impressions""",
    )
    rows = models.ctr_prediction_model(spark, data_dir).collect()
    model_error = sum(
        abs(row.predicted_ctr * row.impressions - 100 * row.clicks) for row in rows
    )
    assert model_error <= 0.3 * sum(
        abs(pooled_ctr * row.impressions - 100 * row.clicks) for row in rows
    )


def test_holdout_clicks_do_not_leak_into_predicted_ctr(spark):
    def predict_ctr_by_keyword(holdout_clicks):
        train = [
            make_campaign(clicks=10, day=JULY, keyword="dull"),
            make_campaign(clicks=300, day=JULY, keyword="bright"),
        ]
        holdout = [
            make_campaign(clicks=holdout_clicks, keyword=keyword)
            for keyword in ("dull", "unseen", "bright")
        ]
        rows = predict_segment_ctr(
            make_dataframe(spark, train + holdout, CAMPAIGN), AUGUST
        ).collect()
        return {row.keyword: row.predicted_ctr for row in rows}

    ctr = predict_ctr_by_keyword(0)
    assert ctr["dull"] < ctr["unseen"] < ctr["bright"]
    assert predict_ctr_by_keyword(1000) == pytest.approx(ctr)


def test_high_volume_segment_history_outweighs_dimension_effects(spark):
    clicks = {
        ("a", "x"): 10_000,
        ("a", "y"): 90_000,
        ("b", "x"): 90_000,
        ("b", "y"): 10_000,
    }
    records = [
        make_campaign(1, 1_000_000, count, day=day, city=city, keyword=keyword)
        for (city, keyword), count in clicks.items()
        for day in (JULY, AUGUST)
    ]
    rows = predict_segment_ctr(
        make_dataframe(spark, records, CAMPAIGN), AUGUST
    ).collect()
    assert {
        (row.city, row.keyword): 10_000 * row.predicted_ctr for row in rows
    } == pytest.approx(clicks, rel=0.01)


@pytest.mark.parametrize(
    ("past_clicks", "expected"), [([], None), ([0], 0.0), ([1000], 100.0)]
)
def test_ctr_with_empty_or_single_class_training_data(spark, past_clicks, expected):
    records = [
        make_campaign(),
        *(make_campaign(clicks=clicks, day=JULY) for clicks in past_clicks),
    ]
    assert (
        predict_segment_ctr(make_dataframe(spark, records, CAMPAIGN), AUGUST)
        .first()
        .predicted_ctr
        == expected
    )


def test_every_known_user_gets_a_propensity_score(spark, data_dir):
    scored_users = models.purchase_propensity_model(spark, data_dir).collect()
    known_users_sql = f"""WITH {TRACKED_CTE} SELECT user_id, count(*), count(*) FILTER (event_type = 'purchase') FROM tracked
        WHERE timestamp < {START_SQL} GROUP BY user_id"""
    assert_rows(
        [row[:-1] for row in scored_users], fetch_duckdb_rows(data_dir, known_users_sql)
    )
    assert all(0 <= row.score <= 1 for row in scored_users)


def test_propensity_scores_meet_minimum_holdout_auc(spark, large_data):
    august_buyers_sql = """SELECT user_id FROM stored_events
        WHERE event_type = 'purchase' AND strftime(timestamp, '%Y%m') = '202408'"""
    buyers = {
        user_id for (user_id,) in fetch_duckdb_rows(large_data, august_buyers_sql)
    }
    rows = models.purchase_propensity_model(spark, large_data).collect()
    pos_scores, neg_scores = (
        np.array([row.score for row in rows if (row.user_id in buyers) == label])
        for label in (True, False)
    )
    assert (np.sign(pos_scores[:, None] - neg_scores).mean() + 1) / 2 >= 0.7


def test_holdout_events_do_not_leak_into_propensity_scores(spark):
    june, july, august = (datetime(2024, month, 1) for month in (6, 7, 8))
    train = [
        make_event(f"{user}-{n}", n, user, start=june)
        for user in range(1, 7)
        for n in range(user)
    ]
    train += [
        make_event(f"buy-{user}", 0, user, "purchase", start=july) for user in (5, 6)
    ]
    holdout = [
        make_event(f"later-{user}", 0, user, "purchase", start=august)
        for user in (1, 9)
    ]
    assert_rows(
        score_users(make_dataframe(spark, train + holdout, EVENT), AUGUST),
        score_users(make_dataframe(spark, train, EVENT), AUGUST),
    )


def check_clusters(users, clusters_df):
    """Validate cluster assignments and centroid distances.

    Return the fraction of valid users assigned to their nearest centroid and the fraction of variance unexplained.
    """
    features = {
        row["user_id"]: [row["page_views"], row["bounce_rate"], row["session_duration"]]
        for row in users
    }
    valid_users = [
        user
        for user, values in features.items()
        if all(v is not None and 0 <= v < math.inf for v in values)
    ]
    assignments = {row.user_id: row for row in clusters_df.collect()}
    assert assignments.keys() == features.keys()
    assert all(
        assignments[user][1:] == (None, None) for user in features.keys() - valid_users
    )

    points = np.array([features[user] for user in valid_users])
    points[:, 2] = np.log1p(points[:, 2])
    points = (points - points.mean(axis=0)) / np.where(
        np.ptp(points, axis=0) > 0, points.std(axis=0), math.inf
    )
    labels = np.unique(
        [assignments[user].cluster for user in valid_users], return_inverse=True
    )[1]
    assert {assignments[user].cluster for user in valid_users} <= {0, 1, 2, 3}
    assert labels.max() + 1 == min(4, len(np.unique(points, axis=0)))

    centroids = np.array(
        [points[labels == label].mean(axis=0) for label in range(labels.max() + 1)]
    )
    sq_distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assigned_sq_distances = sq_distances[np.arange(len(points)), labels]
    assert [assignments[user].distance for user in valid_users] == pytest.approx(
        np.sqrt(assigned_sq_distances), abs=1e-9
    )
    return (
        sq_distances.argmin(axis=1) == labels
    ).mean(), assigned_sq_distances.sum() / (points**2).sum()


@pytest.mark.parametrize("data", ["medium_data", "large_data"])
def test_clusters_converge_with_low_unexplained_variance(spark, request, data):
    data_dir = request.getfixturevalue(data)
    users = dataset_rows(data_dir, "user_interactions")
    nearest_centroid_rate, unexplained_variance = check_clusters(
        users, models.visitor_engagement_clusters(spark, data_dir)
    )
    assert nearest_centroid_rate >= 0.98
    assert unexplained_variance <= 0.4


@pytest.mark.parametrize("page_views", [[1], [1, 1, 2], [1] * 300 + [2, 3, 10**6]])
def test_few_distinct_points_each_get_a_cluster(spark, page_views):
    invalid_users = [
        make_visit(-1, None),
        make_visit(-2, -1),
        make_visit(-3, bounce_rate=math.nan),
        make_visit(-4, bounce_rate=math.inf),
    ]
    users = [
        make_visit(user, views, bounce_rate=0.1)
        for user, views in enumerate(page_views)
    ] + invalid_users
    check_clusters(users, cluster_users(make_dataframe(spark, users, VISIT)))


SPEND_WITH_PRIOR_WEEK_SQL = f"""WITH {CLEANED_CTE}, daily AS (SELECT id, date, sum(cost) AS cost FROM cleaned GROUP BY ALL),
    days AS (
        SELECT id, DATE '2024-08-25' + unnest(range(7))::INT AS date
        FROM (SELECT DISTINCT id FROM daily WHERE date < DATE '2024-08-25'))
    SELECT d.id, d.date, coalesce(now.cost, 0), coalesce(before.cost, 0) FROM days d
    LEFT JOIN daily now ON now.id = d.id AND now.date = d.date
    LEFT JOIN daily before ON before.id = d.id AND before.date = d.date - 7"""


def test_every_known_campaign_gets_a_week_of_forecasts(spark, data_dir):
    rows = models.campaign_spend_forecast(spark, data_dir).collect()
    assert_rows(
        [row[:3] for row in rows],
        [row[:3] for row in fetch_duckdb_rows(data_dir, SPEND_WITH_PRIOR_WEEK_SQL)],
    )
    assert all(0 <= row.forecast_cost < math.inf for row in rows)


def test_forecast_outperforms_seasonal_naive_baseline(spark, medium_data):
    forecasts = models.campaign_spend_forecast(spark, medium_data).collect()
    model_error = sum(abs(row.forecast_cost - row.actual_cost) for row in forecasts)
    baseline_rows = fetch_duckdb_rows(medium_data, SPEND_WITH_PRIOR_WEEK_SQL)
    assert model_error < 0.9 * sum(
        abs(actual_cost - prior_cost) for _, _, actual_cost, prior_cost in baseline_rows
    )


def test_forecast_follows_weekly_seasonality_and_ignores_holdout_spend(spark):
    monday = date(2024, 8, 26)
    cost_by_weekday = [10.0] * 5 + [5.0, 0.0]
    train = [
        make_campaign(cost=cost_by_weekday[n % 7], day=monday + timedelta(days=n))
        for n in range(-28, 0)
    ]
    forecast_df = forecast_spend(
        make_dataframe(spark, [*train, make_campaign(cost=1e6, day=monday)], CAMPAIGN),
        monday,
    )
    assert [
        row.forecast_cost for row in forecast_df.orderBy("date").collect()
    ] == pytest.approx(cost_by_weekday)


def test_segment_scores_are_squared_mahalanobis_distances(spark, data_dir):
    segments_by_type = defaultdict(list)
    totals_sql = f"""SELECT {SEGMENT_LIST}, sum(impressions), sum(clicks), sum(conversions), sum(cost)
        FROM recent GROUP BY ALL"""
    for row in fetch_duckdb_rows(data_dir, f"WITH {CLEANED_CTE} {totals_sql}"):
        segments_by_type[row[SEGMENT_KEY.index("campaign_type")]].append(row)
    expected = []
    for rows in segments_by_type.values():
        centred = np.log1p(np.maximum([row[-4:] for row in rows], 0))
        centred -= centred.mean(axis=0)
        scores = (
            (centred @ np.linalg.pinv(centred.T @ centred / len(rows)) * centred)
            .sum(axis=1)
            .tolist()
        )
        expected += [
            (*row[:-4], score if len(rows) >= 20 else None)
            for row, score in zip(rows, scores, strict=True)
        ]
    assert_rows(models.multivariate_anomaly_scores(spark, data_dir), expected)


def test_small_constant_and_collinear_campaign_types_are_not_scored(spark):
    def make_segments(campaign_type, count, conversions_fn, cost_fn):
        return [
            make_campaign(
                n,
                100 + n * n,
                n % 7,
                conversions_fn(n),
                cost_fn(n),
                campaign_type=campaign_type,
            )
            for n in range(count)
        ]

    records = [
        *make_segments("small", 19, lambda n: n % 3, lambda n: n % 5),
        *make_segments("constant", 20, lambda n: n % 3, lambda n: 0.1),
        *make_segments("collinear", 20, lambda n: n % 3, lambda n: n % 7),
        *make_segments(None, 20, lambda n: n % 3, lambda n: n % 5),
    ]
    avg_scores_df = (
        score_segments(make_dataframe(spark, records, CAMPAIGN), DEFAULT_PERIOD)
        .groupBy("campaign_type")
        .avg("score")
    )
    assert_rows(
        avg_scores_df,
        [("small", None), ("constant", None), ("collinear", None), (None, 4.0)],
    )
