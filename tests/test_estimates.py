"""Test that sketch-based reports match exact results within their documented error bounds."""

from bisect import bisect_left, bisect_right
from itertools import combinations

import pytest

from tests.support import sql_rows
from touchledger import analytics


@pytest.fixture(params=["awkward_shop", "large_shop"])
def shop(request) -> str:
    """Provide an edge-case dataset and one large enough to put the sketches in estimation mode."""
    return request.getfixturevalue(request.param)


def test_channel_reach(spark, shop):
    query = """SELECT channel_name, period, date_trunc(period, day)::DATE, count(*),
                      count(DISTINCT user_id)
               FROM (SELECT *, unnest(['day', 'week', 'month']) AS period FROM sessions)
               WHERE day IS NOT NULL GROUP BY ALL"""
    exact_counts = {row[:4]: row[4] for row in sql_rows(shop, query)}
    reach_df = analytics.approx_channel_reach(spark, shop)
    estimates = {row[:4]: row.users for row in reach_df.collect()}
    assert estimates.keys() == exact_counts.keys()
    for key, user_count in exact_counts.items():
        assert estimates[key] >= 1
        assert estimates[key] == pytest.approx(user_count, rel=0.05, abs=2)


def test_audience_overlap(spark, shop):
    rows = sql_rows(
        shop, "SELECT channel_name, list(user_id) FROM session_sources GROUP BY ALL"
    )
    audiences = {channel: set(users) for channel, users in rows}
    estimates = analytics.approx_audience_overlap(spark, shop).collect()
    assert sorted(row[:2] for row in estimates) == list(
        combinations(sorted(audiences), 2)
    )
    for a, b, intersection_size, union_size in estimates:
        exact_union_size = len(audiences[a] | audiences[b])
        tolerance = max(2, 0.03 * exact_union_size)
        assert (
            0
            <= intersection_size
            <= union_size
            == pytest.approx(exact_union_size, abs=tolerance)
        )
        assert intersection_size == pytest.approx(
            len(audiences[a] & audiences[b]), abs=tolerance
        )


def test_lag_quantiles(spark, shop):
    query = (
        "SELECT channel_name, list(epoch(conv_at - event_at)) FROM touches GROUP BY ALL"
    )
    exact_lags = {channel: sorted(lags) for channel, lags in sql_rows(shop, query)}
    estimates = analytics.approx_lag_quantiles(spark, shop).collect()
    assert {row[:2] for row in estimates} == {
        (name, len(lags)) for name, lags in exact_lags.items()
    }
    for channel, touch_count, *quantiles in estimates:
        lags = exact_lags[channel]
        assert quantiles == sorted(quantiles)
        for probability, lag in zip((0.5, 0.9, 0.99), quantiles):
            assert lag in lags
            assert bisect_left(lags, lag) / touch_count <= probability + 0.005
            assert bisect_right(lags, lag) / touch_count >= probability - 0.005


def test_heavy_users(spark, shop):
    exact_counts = dict(
        sql_rows(shop, "SELECT user_id, count(*) FROM session_sources GROUP BY ALL")
    )
    exact_total = sum(exact_counts.values())
    estimates = analytics.approx_heavy_users(spark, shop).collect()
    heavy_hitters = {
        user for user, count in exact_counts.items() if count >= 0.002 * exact_total
    }
    assert heavy_hitters <= {row.user_id for row in estimates}
    for user, session_count, total_sessions in estimates:
        assert exact_counts[user] >= 0.001 * exact_total
        assert session_count == pytest.approx(
            exact_counts[user], abs=0.0005 * exact_total
        )
        assert total_sessions == exact_total
