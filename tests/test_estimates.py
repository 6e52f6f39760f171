"""Tests that approximate aggregations stay within their stated error bounds."""

from bisect import bisect_left, bisect_right

from adtally.analytics.estimates import QUANTILES, find_frequent_urls
from adtally.plans import estimates
from adtally.plans.shared import CLEANED_CTE, CLICKED_CAMPAIGN_SQL, TRACKED_CTE
from adtally.schemas import EVENT
from tests.support import assert_rows, fetch_duckdb_rows, make_event, make_dataframe


def is_close_count(estimate, exact):
    return abs(estimate - exact) <= max(2, 0.05 * exact)


def test_rolling_active_users(spark, data_dir):
    exact = fetch_duckdb_rows(
        data_dir,
        f"""WITH {TRACKED_CTE}, days AS (SELECT timestamp::DATE AS day, user_id FROM tracked)
        SELECT day, count(*), count(DISTINCT user_id),
            (SELECT count(DISTINCT user_id) FROM days earlier WHERE earlier.day BETWEEN d.day - 30 AND d.day)
        FROM days d GROUP BY day ORDER BY day""",
    )
    estimated = sorted(estimates.approx_rolling_active_users(spark, data_dir).collect())
    for row, (day, event_count, daily_users, lookback_users) in zip(
        estimated, exact, strict=True
    ):
        assert (row.date, row.event_count) == (day, event_count)
        assert is_close_count(row.daily_users, daily_users)
        assert is_close_count(row.lookback_users, lookback_users)


def test_campaign_reach(spark, data_dir):
    exact = fetch_duckdb_rows(
        data_dir,
        f"""SELECT ['campaign', 'account', NULL, 'all'][grouping(customer_id, campaign_id) + 1],
            customer_id, campaign_id, count(*), count(DISTINCT user_id)
        FROM stored_events JOIN campaign_budgets ON campaign_id = {CLICKED_CAMPAIGN_SQL}
        WHERE user_id IS NOT NULL GROUP BY ROLLUP (customer_id, campaign_id)""",
    )
    estimated = {
        row[:4]: row.reach
        for row in estimates.approx_campaign_reach(spark, data_dir).collect()
    }
    assert_rows(estimated, [row[:4] for row in exact])
    assert all(is_close_count(estimated[row[:4]], row[4]) for row in exact)


def test_metric_quantiles_are_observed_values_within_rank_tolerance(
    spark, awkward_data, large_data
):
    for data_dir in (awkward_data, large_data):
        exact = fetch_duckdb_rows(
            data_dir,
            f"""WITH {CLEANED_CTE}
            SELECT country, campaign_type, 'cpc', list_sort(list(cost / clicks))
            FROM cleaned WHERE clicks > 0 GROUP BY ALL
            UNION ALL SELECT country, campaign_type, 'ctr', list_sort(list(100 * clicks::DOUBLE / impressions))
            FROM cleaned WHERE impressions > 0 GROUP BY ALL""",
        )
        estimated = {
            row[:3]: row
            for row in estimates.approx_metric_quantiles(spark, data_dir).collect()
        }
        assert len(estimated) == len(exact)
        for *group_key, values in exact:
            row, tolerance = estimated[tuple(group_key)], 0.001 * len(values) + 1
            assert row.value_count == len(values)
            assert row.p50 <= row.p90 <= row.p99
            for name, quantile in QUANTILES.items():
                min_rank = bisect_left(values, row[name]) + 1
                max_rank = bisect_right(values, row[name])
                assert min_rank <= max_rank
                assert (
                    min_rank - tolerance
                    <= quantile * len(values)
                    <= max_rank + tolerance
                )


def test_frequent_urls_min_share_is_inclusive(spark):
    urls = (
        ["/common"] * 7
        + ["/nearly"] * 6
        + [f"/rare/{n}" for n in range(87)]
        + [None] * 50
    )
    events_df = make_dataframe(
        spark, [make_event(str(n), url=url) for n, url in enumerate(urls)], EVENT
    )
    assert_rows(find_frequent_urls(events_df, min_share=0.07), [("/common", 7, 100)])
