"""Tests comparing iterative and approximate reports with brute-force reference results."""

from collections import Counter
from itertools import combinations

import numpy as np
import pandas as pd
import pytest

from roundcast.analytics import positions, ratings
from roundcast.learning import logistic, profile
from roundcast.plans import analytics, preparation, training
from roundcast.plans.sql import load_statement
from tests import brute_force
from tests.compare import assert_same_rows, connect
from tests.made_up import make_kill, frame


@pytest.fixture(params=["messy_folder", "small_folder"])
def folder(request):
    if request.param == "messy_folder":
        request.getfixturevalue("as_if_large")
    return request.getfixturevalue(request.param)


def assert_optimal_ratings(actual, duels):
    players = sorted({player for pair in duels for player in pair})
    design_matrix = np.array(
        [[(p == winner) - (p == loser) for p in players] for winner, loser in duels]
    )
    strengths = np.exp(
        brute_force.fit_ridge_logistic(design_matrix, np.ones(len(duels)))
    )
    assert sorted(actual.collect()) == [
        (
            player,
            (column == 1).sum(),
            (column == -1).sum(),
            pytest.approx(strength, rel=0.006),
        )
        for player, column, strength in zip(
            players, design_matrix.T, strengths, strict=True
        )
    ]


def test_duel_ratings(spark, folder):
    duels = [row[2:] for row in connect(folder).sql(load_statement("duels")).fetchall()]
    assert_optimal_ratings(analytics.player_duel_ratings(spark, folder), duels)


def test_ratings_with_one_sided_chain_and_disconnected_pair(spark):
    duels = [(1, 2), (2, 3), (3, 4)] * 30 + [(8, 9)] * 3 + [(9, 8)]
    deaths = frame(
        spark,
        "player_death",
        [make_kill(1, tick, *pair) for tick, pair in enumerate(duels)],
    )
    assert_optimal_ratings(ratings.fit_duel_ratings(deaths), duels)


def test_squads(spark, folder):
    rosters = (
        connect(folder)
        .sql("FROM player_info WHERE steamid IS NOT NULL ORDER BY seq")
        .df()
    )
    match_players = rosters.drop_duplicates(["match_id", "steamid"])
    teams = match_players[match_players["team_number"].isin([2, 3])].groupby(
        ["match_id", "team_number"]
    )["steamid"]
    pair_counts = Counter(
        pair for _, team in teams for pair in combinations(sorted(team), 2)
    )
    edges = [pair for pair, n_matches in pair_counts.items() if n_matches >= 2]
    squads = brute_force.components(edges)
    partner_counts = Counter(p for pair in edges for p in pair)
    squad_sizes = Counter(squads.values())
    assert edges
    assert_same_rows(
        analytics.squad_groups(spark, folder),
        [
            (player, partner_counts[player], squad, squad_sizes[squad])
            for player, squad in squads.items()
        ],
    )


def test_logistic_weights(spark, folder):
    kills = (
        connect(folder)
        .sql(load_statement("sided_kills"))
        .df()
        .dropna(subset="round_time_left")
    )
    kills = kills.assign(intercept=1, minutes_left=kills["round_time_left"] / 60)
    expected = {}
    for map_name, map_kills in kills.groupby("map", dropna=False):
        design_matrix = map_kills[list(logistic.TERMS)].to_numpy(float)
        weights = brute_force.fit_ridge_logistic(
            design_matrix, map_kills["t_won_round"].to_numpy()
        )
        for term, odds_ratio in zip(logistic.TERMS, np.exp(weights), strict=True):
            expected[None if pd.isna(map_name) else map_name, term] = (
                len(map_kills),
                pytest.approx(odds_ratio),
            )
    actual = training.logistic_win_model(spark, folder).collect()
    assert {row[:2]: row[2:] for row in actual} == expected


def assert_valid_hotspots(actual, points):
    assert set(actual["map"]) == set(points["map"])
    for map_name, hotspots in actual.sort_values(["centre_x", "centre_y"]).groupby(
        "map"
    ):
        map_points = points.loc[
            points["map"] == map_name, ["user_x", "user_y"]
        ].to_numpy()
        centroids = hotspots[["centre_x", "centre_y"]].to_numpy()
        assert list(hotspots["hotspot"]) == list(
            range(1, min(8, len(np.unique(map_points, axis=0))) + 1)
        )
        squared_distances = ((map_points[:, None] - centroids) ** 2).sum(axis=2)
        for i, hotspot in enumerate(hotspots.itertuples()):
            in_cluster = squared_distances.argmin(axis=1) == i
            assert hotspot.deaths == in_cluster.sum() > 0
            assert hotspot.mean_squared_distance == pytest.approx(
                squared_distances[in_cluster, i].mean()
            )
            assert (
                np.linalg.norm(map_points[in_cluster].mean(axis=0) - centroids[i]) <= 5
            )


def test_hotspots(spark, folder):
    points = (
        connect(folder)
        .sql(load_statement("clean_kills"))
        .df()[["map", "user_x", "user_y"]]
    )
    assert_valid_hotspots(
        analytics.kill_hotspots(spark, folder).toPandas(), points.dropna()
    )


def test_hotspots_handle_extreme_outlier_and_few_distinct_points(spark):
    inliers = np.random.default_rng(1).normal(0, 300, (150, 2)).tolist()
    points = [("wild", x, y) for x, y in [*inliers, (1e9, 1e9)]]
    points += [
        ("few", 0.1, 0.7),
        ("few", 0.1, 0.8),
        ("few", 90.0, 0.7),
        ("one", 0.1, 0.1),
    ] * 7
    points_pdf = pd.DataFrame(points, columns=["map", "user_x", "user_y"])
    kills = frame(spark, "processed_kills", points_pdf.to_dict("records"))
    assert_valid_hotspots(positions.find_kill_hotspots(kills).toPandas(), points_pdf)


def test_approx_distinct_players_is_within_tolerance(spark, folder):
    exact_counts = connect(folder).sql("""
        SELECT map_name, date_trunc('month', recorded_at)::DATE AS month, count(DISTINCT steamid)
        FROM player_ticks JOIN demo_headers USING (match_id)
        WHERE team_num IN (2, 3) AND map_name IS NOT NULL AND recorded_at IS NOT NULL
        GROUP BY ROLLUP (map_name, month)
        """)
    rollup_levels = ["map_month", "map", "all"]
    actual = analytics.approx_distinct_players(spark, folder).collect()
    assert {row[:3]: row.players for row in actual} == {
        (rollup_levels[group.count(None)], *group): pytest.approx(
            n_players, rel=0.05, abs=2
        )
        for *group, n_players in exact_counts.fetchall()
    }


def test_bin_edges_are_within_rank_error_tolerance(spark, folder):
    kills = connect(folder).sql(load_statement("clean_kills")).df()
    actual = preparation.approx_feature_bins(spark, folder).toPandas()
    assert set(actual["feature"]) == set(profile.CONTINUOUS)
    for feature, edges in actual.sort_values("edge").groupby("feature"):
        values = np.sort(kills[feature].dropna())
        rank = len(values) * edges["edge"] / 255
        tolerance = 0.001 * len(values) + 1
        assert list(edges["edge"]) == list(range(1, 255))
        assert (
            edges["value"].is_monotonic_increasing and edges["value"].isin(values).all()
        )
        assert (
            np.searchsorted(values, edges["value"], "left") + 1 <= rank + tolerance
        ).all()
        assert (
            np.searchsorted(values, edges["value"], "right") >= rank - tolerance
        ).all()


@pytest.mark.parametrize(
    "query",
    [
        analytics.player_duel_ratings,
        analytics.squad_groups,
        analytics.state_chain_win_probability,
        analytics.kill_hotspots,
        analytics.approx_distinct_players,
        preparation.approx_feature_bins,
        training.logistic_win_model,
    ],
)
def test_empty_input_returns_no_rows(spark, empty_folder, query):
    assert query(spark, empty_folder).collect() == []
