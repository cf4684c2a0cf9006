"""Test models against single-node reference solutions, optimality conditions or holdout data."""

import random
from collections import Counter, defaultdict
from itertools import pairwise, permutations

import numpy as np
import pandas as pd
import pytest
from pyspark.ml import PipelineModel

from tests.support import assert_same_rows, sql_rows, write_tables
from touchledger import analytics, models
from touchledger.models.propensity import build_session_examples
from touchledger.operators.components import connected_components
from touchledger.sources.inputs import read_history


def make_session(
    session_id: str, user: str, channel: str, date: str = "2024-01-01"
) -> tuple:
    return session_id, user, date, "10:00:00", channel, 1, 0, 0


def order(user: str, date: str = "2024-02-01") -> tuple:
    return f"{user} on {date}", user, date, "10:00:00", 10


def removal_effects(shop: str) -> list[tuple]:
    """Compute reference removal effects by solving the Markov chain once per removed channel."""
    paths = sql_rows(
        shop,
        """SELECT list(channel_name ORDER BY event_at, session_id), next_at IS NOT NULL
           FROM sessions
           LEFT JOIN (SELECT session_id, min(conv_at) AS next_at FROM touches GROUP BY ALL)
               USING (session_id)
           WHERE event_at IS NOT NULL GROUP BY user_id, next_at""",
    )
    names = sorted({name for channels, _ in paths for name in channels})
    num_states = len(names) + 1
    transitions = np.zeros((num_states, num_states + 2))
    for channels, converted in paths:
        for src, dst in pairwise(
            [num_states - 1, *map(names.index, channels), num_states + converted]
        ):
            transitions[src, dst] += 1
    transitions /= transitions.sum(axis=1, keepdims=True)

    def solve_conversion_prob(removed_index: int) -> float:
        transient = transitions[:, :num_states] * (
            np.arange(num_states) != removed_index
        )
        return np.linalg.solve(np.eye(num_states) - transient, transitions[:, -1])[-1]

    effects = [
        1 - solve_conversion_prob(i) / solve_conversion_prob(-1)
        for i in range(len(names))
    ]
    num_conversions = sum(converted for _, converted in paths)
    return [
        (name, e, num_conversions * e / sum(effects)) for name, e in zip(names, effects)
    ]


@pytest.mark.parametrize("block_size", [500, 17])
def test_markov_removal_effects(spark, shop, block_size):
    result = models.markov_removal_attribution(spark, shop, block_size)
    assert_same_rows(result, removal_effects(shop))


def test_non_converting_channel_has_zero_removal_effect(spark, tmp_path):
    sessions = [
        make_session("1", "a", "Ads"),
        make_session("2", "b", "Ads"),
        make_session("3", "b", "Dead end"),
    ]
    source = write_tables(tmp_path, session_sources=sessions, conversions=[order("a")])
    result = models.markov_removal_attribution(spark, source)
    assert_same_rows(result, [("Ads", 1.0, 1.0), ("Dead end", 0.0, 0.0)], tolerance=0)


def test_shapley_values_are_mean_marginal_contributions(spark, tmp_path):
    journeys = {"a": "X", "b": "XYX", "c": "YZ", "d": "ZXY", "e": "ZZ", "f": "WXZ"}
    sessions = [
        make_session(f"{u}{n}", u, c)
        for u, path in journeys.items()
        for n, c in enumerate(path)
    ]
    source = write_tables(
        tmp_path, session_sources=sessions, conversions=map(order, journeys)
    )

    def coalition_value(players) -> int:
        return sum(set(path) <= set(players) for path in journeys.values())

    values = Counter()
    for players in (orderings := list(permutations("WXYZ"))):
        for i, player in enumerate(players):
            values[player] += (
                coalition_value(players[: i + 1]) - coalition_value(players[:i])
            ) / len(orderings)
    expected = [(player, value, 10 * value) for player, value in values.items()]
    assert_same_rows(analytics.shapley_attribution(spark, source), expected)


def reference_calibration(shop: str, iterations: int) -> list[tuple]:
    query = "SELECT channel_name, count(*) FROM sessions WHERE event_at IS NOT NULL GROUP BY ALL"
    session_counts = dict(sql_rows(shop, query))
    journeys = sql_rows(shop, "SELECT list(channel_name) FROM touches GROUP BY conv_id")
    weights = dict.fromkeys(session_counts, 1.0)
    for _ in range(iterations):
        credit = dict.fromkeys(session_counts, 0.0)
        for (channels,) in journeys:
            journey_weight = sum(weights[channel] for channel in channels)
            for channel in channels:
                credit[channel] += weights[channel] / journey_weight
        weights = {
            channel: credit[channel] / session_counts[channel]
            for channel in session_counts
        }
    return [
        (channel, session_counts[channel], credit[channel], weights[channel])
        for channel in session_counts
    ]


def test_self_calibration(spark, small_shop):
    assert_same_rows(
        models.weight_self_calibration(spark, small_shop),
        reference_calibration(small_shop, 10),
    )


def test_self_calibration_with_hot_users(spark, awkward_shop, small_keys_are_hot):
    result = models.weight_self_calibration(spark, awkward_shop, iterations=3)
    assert_same_rows(result, reference_calibration(awkward_shop, 3))


def test_learned_weights_match_ridge_regression(spark, shop, tmp_path):
    query = """SELECT channel_label, list(ihc),
                      list([impression_interaction, holder_engagement, closer_engagement])
               FROM examples GROUP BY ALL"""
    expected = []
    for channel, scores, flags in sql_rows(shop, query):
        design = np.vstack([np.array(flags) / 3, np.eye(3)])
        expected.append(
            (channel, len(scores), *np.linalg.lstsq(design, [*scores, 1, 1, 1])[0])
        )
    assert_same_rows(models.learn_channel_weights(spark, shop, str(tmp_path)), expected)

    (part_file,) = (tmp_path / "channel_weights.csv").glob("*.csv")
    saved = pd.read_csv(part_file, keep_default_na=False)
    assert list(saved) == [
        "channel",
        "initializer weight",
        "holder weight",
        "closer weight",
    ]
    assert_same_rows(
        saved.itertuples(index=False), [(row[0], *row[2:]) for row in expected]
    )


def connected_id_sets(id_groups) -> dict[str, set[str]]:
    """Map each ID to its connected component by merging overlapping groups."""
    components = {}
    for ids in id_groups:
        merged = set(ids).union(*[components.get(member, ()) for member in ids])
        components |= dict.fromkeys(merged, merged)
    return components


def test_identity_stitching(spark, shop):
    query = """SELECT list(user_id)
               FROM (SELECT * FROM session_sources UNION ALL BY NAME SELECT * FROM session_feed)
               WHERE session_id IS NOT NULL AND user_id IS NOT NULL GROUP BY session_id"""
    components = connected_id_sets(ids for (ids,) in sql_rows(shop, query))
    expected = [(user, min(ids), len(ids)) for user, ids in components.items()]
    assert_same_rows(models.identity_stitching(spark, shop), expected)


def test_connected_components_on_long_chain_and_star_graphs(spark):
    chain = random.Random(3).sample(range(300), 300)
    edges = [
        *pairwise(chain),
        *[(2_000, leaf) for leaf in range(1_000, 1_200)],
        (5_000, 5_000),
    ]
    expected = [
        (node, min(ids))
        for node, ids in connected_id_sets(edges).items()
        if node != min(ids)
    ]
    assert_same_rows(connected_components(spark.createDataFrame(edges)), expected)


@pytest.mark.parametrize(
    "shared_ids, credit", [((), [1 / 3] * 3), (["guest"], [0.5, 0.5, 0])]
)
def test_stitched_journeys_include_pre_login_sessions(
    spark, tmp_path, shared_ids, credit
):
    sessions = [
        make_session("1", "phone", "Ads"),
        make_session("2", "ann", "Mail"),
        make_session("3", "guest", "TV"),
    ]
    logins = [(n, "2024-01-02", *make_session(str(n), "ann", "Ads")) for n in (1, 3)]
    source = write_tables(
        tmp_path,
        session_sources=sessions,
        session_feed=logins,
        conversions=[order("ann")],
        shared_user_ids=[(1, user, "placeholder") for user in shared_ids],
    )
    report = models.stitched_channel_metrics(spark, source)
    assert [row.ihc for row in sorted(report.collect())] == pytest.approx(credit)


def test_budget_reallocation_matches_bisection_solution(spark, shop):
    query = """SELECT channel_name, sum(cost)::DOUBLE AS c, sum(ihc_revenue) AS r
               FROM ledger GROUP BY ALL HAVING c > 0 AND r > 0"""
    channels, cost, revenue = map(np.array, zip(*sql_rows(shop, query)))
    low, high = 1e-12, 1e12
    for _ in range(200):
        marginal_return = np.sqrt(low * high)
        budget = np.clip(
            (revenue / (2 * marginal_return)) ** 2 / cost, cost / 2, cost * 2
        )
        low, high = (
            (marginal_return, high)
            if budget.sum() > cost.sum()
            else (low, marginal_return)
        )
    expected = zip(channels, cost, revenue, budget, revenue * np.sqrt(budget / cost))
    assert_same_rows(models.budget_reallocation(spark, shop), expected)


@pytest.mark.parametrize("block_size", [500, 12])
def test_odds_ratios_minimize_regularized_log_loss(spark, shop, block_size):
    users = sql_rows(
        shop,
        """SELECT list(DISTINCT channel_name), first_at IS NOT NULL
           FROM sessions
           LEFT JOIN (SELECT user_id, min(conv_at) AS first_at FROM purchases GROUP BY ALL)
               USING (user_id)
           WHERE event_at < coalesce(first_at, 'infinity') GROUP BY user_id, first_at""",
    )
    result = models.channel_conversion_effects(spark, shop, block_size).toPandas()
    assert set(result.channel_name) == {
        name for channels, _ in users for name in channels
    }
    exposures = np.array(
        [result.channel_name.isin(channels) for channels, _ in users], float
    )
    labels = np.array([label for _, label in users], float)
    assert list(result.users) == list(exposures.sum(axis=0))
    assert list(result.buyers) == list(labels @ exposures)

    coefficients = np.log(result.odds_ratio.to_numpy())
    intercept = 0.0
    for _ in range(500):
        errors = 1 / (1 + np.exp(-exposures @ coefficients - intercept)) - labels
        intercept -= 4 * errors.mean()
    assert np.abs(errors @ exposures + coefficients).max() < 1e-8


def test_odds_ratio_is_one_without_conversions(spark, tmp_path):
    source = write_tables(tmp_path, session_sources=[make_session("1", "a", "Ads")])
    assert models.channel_conversion_effects(spark, source).collect() == [
        ("Ads", 1, 0, 1.0)
    ]


@pytest.mark.parametrize("channels_per_step", [200, 2])
def test_media_mix_fit_satisfies_optimality_conditions(spark, shop, channels_per_step):
    fit = models.media_mix_model(
        spark, shop, channels_per_step=channels_per_step
    ).toPandas()
    spend_sql = "SELECT channel_name, day, cost FROM sessions WHERE day IS NOT NULL"
    sessions = sql_rows(shop, spend_sql)
    days = np.array(sorted({day.toordinal() for _, day, _ in sessions}))
    adstock_by_channel = defaultdict(float)
    costs = Counter()
    for channel, day, cost in sessions:
        lags = days - day.toordinal()
        adstock_by_channel[channel] += float(cost or 0) * (lags >= 0) * 0.5**lags
        costs[channel] += cost or 0
    orders = sql_rows(
        shop, "SELECT conv_day, revenue FROM purchases WHERE conv_day IS NOT NULL"
    )
    revenue = sum(float(amount) * (days == day.toordinal()) for day, amount in orders)

    assert dict(zip(fit.channel_name, fit.cost)) == +costs
    adstock = np.column_stack(
        [adstock_by_channel[channel] for channel in fit.channel_name]
    )
    assert list(fit.contribution) == pytest.approx(
        list(fit.coefficient * adstock.sum(axis=0))
    )
    (intercept,) = set(fit.base_revenue)
    residual = (revenue - intercept - adstock @ fit.coefficient) / np.linalg.norm(
        revenue
    )
    neg_gradient = residual @ adstock / np.linalg.norm(adstock, axis=0)
    assert abs(residual.sum()) < 1e-8
    assert fit.coefficient.min() >= 0 and neg_gradient.max() < 1e-8
    assert np.abs(neg_gradient[fit.coefficient > 0]).max() < 1e-8


def area_under_roc(labels: pd.Series, scores: pd.Series) -> float:
    positives = labels.sum()
    return (scores.rank()[labels == 1].mean() - (positives + 1) / 2) / (
        len(labels) - positives
    )


LABELS = """SELECT session_id, (session_id IN (SELECT session_id FROM touches
                                              WHERE conv_at <= event_at + INTERVAL 1 DAY))::INT,
                   closer_engagement
            FROM sessions WHERE event_at IS NOT NULL QUALIFY day > max(day) OVER () - 14"""


def test_propensity_labels_last_two_weeks(spark, shop):
    scored = models.conversion_propensity(spark, shop).collect()
    assert_same_rows(
        [row[:2] for row in scored], [row[:2] for row in sql_rows(shop, LABELS)]
    )
    assert all(0 <= row.probability <= 1 for row in scored)


@pytest.mark.parametrize("size", ["medium_shop", "large_shop"])
def test_propensity_beats_closer_flag_baseline_on_holdout(
    spark, request, tmp_path, size
):
    shop = request.getfixturevalue(size)
    scored = models.conversion_propensity(spark, shop, str(tmp_path)).toPandas()
    closer_flags = scored.session_id.map(
        {row[0]: row[2] for row in sql_rows(shop, LABELS)}
    )
    auc = area_under_roc(scored.label, scored.probability)
    assert auc >= max(0.64, area_under_roc(scored.label, closer_flags) + 0.02)
    assert scored.probability.mean() == pytest.approx(scored.label.mean(), rel=0.25)
    assert PipelineModel.load(str(tmp_path / "propensity_model")).stages


def test_propensity_model_is_saved_when_there_are_no_conversions(spark, tmp_path):
    sessions = [
        make_session(str(day), "a", "Ads", f"2024-01-{day}") for day in range(10, 30)
    ]
    source = write_tables(tmp_path, session_sources=sessions)
    scored = models.conversion_propensity(spark, source, source).collect()
    assert len(scored) == 14 and all(0 < row.probability < 0.2 for row in scored)
    assert PipelineModel.load(str(tmp_path / "propensity_model")).stages


def test_features_do_not_leak_same_timestamp_or_future_events(spark, tmp_path):
    def build_features(subdir: str, sessions: list, orders: list):
        source = write_tables(
            tmp_path / subdir, session_sources=sessions, conversions=orders
        )
        examples = build_session_examples(read_history(spark, source))
        return examples.where("session_id = 'z'").drop("label").collect()

    past = [
        make_session("old", "a", "Ads"),
        make_session("z", "a", "Ads", "2024-01-05"),
    ]
    tied_and_future = [
        make_session("tie", "a", "Ads", "2024-01-05"),
        make_session("next", "a", "Ads", "2024-01-06"),
    ]
    orders = [order("a", "2024-01-05"), order("a", "2024-01-06")]
    assert build_features("past", past, []) == build_features(
        "all", past + tied_and_future, orders
    )


def test_segments_have_low_within_cluster_variance(spark, medium_shop):
    segments = models.journey_segments(spark, medium_shop).toPandas()
    features = segments.iloc[:, 1:6].assign(
        sessions=np.log(segments.sessions), days=np.log1p(segments.days)
    )
    features = (features - features.mean()) / features.std()
    centroids = features.groupby(segments.segment).mean()
    distances = np.array(
        [
            ((features - centroid) ** 2).sum(axis=1)
            for _, centroid in centroids.iterrows()
        ]
    )
    assert list(centroids.index) == list(range(6))
    assert (distances.argmin(axis=0) == segments.segment).mean() >= 0.95
    assert (
        np.choose(segments.segment, distances).sum() <= 0.5 * (features**2).sum().sum()
    )


def test_segment_features_match_sql_for_every_journey(spark, shop):
    query = """SELECT conv_id, count(*), max(epoch(conv_at - event_at)) / 86400,
                      avg((impression_interaction > 0)::INT), avg((holder_engagement > 0)::INT),
                      avg((closer_engagement > 0)::INT)
               FROM touches GROUP BY ALL"""
    assert_same_rows(
        models.journey_segments(spark, shop).drop("segment"), sql_rows(shop, query)
    )


@pytest.mark.parametrize("kinds", [1, 3, 7])
def test_segment_count_is_capped_by_distinct_feature_vectors(spark, tmp_path, kinds):
    users = [str(i) for i in range(2 * kinds)]
    sessions = [
        make_session(user, user, "Ads", f"2024-01-2{int(user) % kinds}")
        for user in users
    ]
    source = write_tables(
        tmp_path, session_sources=sessions, conversions=map(order, users)
    )
    segments = set(
        models.journey_segments(spark, source).select("days", "segment").collect()
    )
    assert len(segments) == kinds
    assert {segment for _, segment in segments} == set(range(min(kinds, 6)))


def test_forecast_beats_trailing_mean_baseline(spark, large_shop):
    query = """SELECT channel_name, day, max(day) OVER () - day, coalesce(sum(cost), 0)
               FROM sessions WHERE day IS NOT NULL GROUP BY channel_name, day"""
    actual, baseline = Counter(), Counter()
    for channel, day, days_ago, cost in sql_rows(large_shop, query):
        actual[channel, day] = cost
        if days_ago >= 14:
            baseline[channel] += float(cost) / 28 * (days_ago < 42)

    forecast = models.channel_spend_forecast(spark, large_shop).collect()
    assert Counter(row.channel_name for row in forecast) == dict.fromkeys(baseline, 14)
    assert all(
        row.actual_cost == actual[row[:2]] and row.forecast_cost >= 0
        for row in forecast
    )
    error = sum(abs(row.forecast_cost - float(row.actual_cost)) for row in forecast)
    assert error <= sum(
        abs(baseline[row.channel_name] - float(row.actual_cost)) for row in forecast
    )


def test_forecast_does_not_leak_holdout_costs(spark, tmp_path):
    days = pd.date_range("2024-01-01", periods=50).strftime("%Y-%m-%d")
    source = write_tables(
        tmp_path,
        session_sources=[make_session(day, "a", "Ads", day) for day in days],
        session_costs=[(day, 3 if day < days[-14] else 1_000) for day in days],
    )
    forecast = models.channel_spend_forecast(spark, source).select(
        "actual_cost", "forecast_cost"
    )
    assert forecast.collect() == [(1_000, 3.0)] * 14
