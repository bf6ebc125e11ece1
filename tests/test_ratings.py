import numpy as np
from pyspark.sql import functions as F

from formbook.operators import effects
from formbook.plans.ratings import compute_adjusted_ratings
from formbook.queries.histories import opponent_adjusted_ratings
from formbook.queries.inputs import load_current_lines
from formbook.sources.literals import create_small_df
from tests.compare import assert_same_rows
from tests.helpers import physical_plan

RATING_SCHEMA = (
    "season long, team string, games_for long, games_against long, "
    "adj_gained double, adj_allowed double"
)
LINE_SCHEMA = "league_id long, season long, week long, team string, opp string, receiving_yards double"


def solve_dense_ratings(lines):
    totals = (
        lines.toPandas()
        .groupby(["season", "week", "team", "opp"])
        .receiving_yards.sum()
    )
    ratings = []
    for season, games in totals.reset_index().groupby("season"):
        teams = np.array(sorted({*games.team, *games.opp}), dtype=object)
        indicators = [
            games[side].to_numpy()[:, None] == teams for side in ("team", "opp")
        ]
        design = np.hstack(indicators).astype(float)
        mean = games.receiving_yards.mean()
        normal_matrix = design.T @ design + 2 * np.eye(2 * len(teams))
        effects = np.linalg.solve(
            normal_matrix, design.T @ (games.receiving_yards - mean)
        )
        columns = [
            teams,
            *(one_hot.sum(axis=0) for one_hot in indicators),
            *(mean + effects.reshape(2, -1)),
        ]
        ratings += [(season, *row) for row in zip(*columns, strict=True)]
    return create_small_df(lines.sparkSession, ratings, RATING_SCHEMA)


def test_independent_leagues_match_dense_solution(spark, data_dir):
    assert_same_rows(
        opponent_adjusted_ratings(spark, data_dir),
        solve_dense_ratings(load_current_lines(spark, data_dir)),
    )


def test_leagues_sharing_an_id_are_solved_without_conjugate_gradients(
    spark, data_dir, monkeypatch
):
    monkeypatch.delattr(effects, "_conjugate_gradients")
    lines = load_current_lines(spark, data_dir).withColumn("league_id", F.lit(1))
    ratings = compute_adjusted_ratings(lines, "receiving_yards", block_size=30)
    assert_same_rows(ratings, solve_dense_ratings(lines))


def test_ratings_include_cross_block_games(spark):
    games = [
        (1, 2024, 1, "a", "b", 300.0),
        (1, 2024, 1, "a", "b", 20.0),
        (1, 2024, 2, "a", "b", 100.0),
        (1, 2024, 1, "b", "c", -5.0),
        (1, 2024, 2, "c", "c", 70.0),
        (1, 2024, 3, "c", "z", 250.0),
        (2, 2024, 1, "y", "z", 180.0),
        (2, 2024, 2, "y", "b", 0.0),
        (2, 2024, 3, None, "z", 999.0),
        (None, 2025, 1, "", "a", 50.0),
    ]
    lines = create_small_df(spark, games, LINE_SCHEMA)
    assert_same_rows(
        compute_adjusted_ratings(lines, "receiving_yards", block_size=3),
        solve_dense_ratings(lines),
    )


def test_skewed_problem_key_is_salted(spark):
    observations = spark.range(2500).selectExpr(
        "0 AS problem", "2 * id AS left", "2 * id + 1 AS right", "id % 2 * 8D AS value"
    )
    effects_df = effects.fit_crossed_effects(
        observations.withColumn("cluster", F.expr("left div 100")), 2.0
    )
    assert "_salt" in physical_plan(effects_df)
    # Each value is 4 from the mean. With two effects and a penalty of 2, |effect| = 4 / (2 + 2) = 1.
    assert dict(effects_df.groupBy(F.round("effect", 9)).count().collect()) == {
        -1.0: 2500,
        1.0: 2500,
    }


def test_empty_input_returns_no_ratings(spark):
    assert compute_adjusted_ratings(
        create_small_df(spark, [], LINE_SCHEMA), "receiving_yards"
    ).isEmpty()
