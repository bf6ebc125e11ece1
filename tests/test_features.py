"""Test features on a four-team league small enough to verify by hand. The players are fictional."""

import pytest
from pyspark.sql import functions as F

from formbook.markets import MARKETS, RECEPTION_YARDS, RECEPTIONS
from formbook.plans.features import (
    history_features,
    compute_median_fill_values,
    training_table,
)
from formbook.plans.panel import build_panel, load_season_data
from formbook.sources.feeds import Feed
from formbook.sources.literals import create_small_df
from tests.helpers import column

GAMES = [
    (2022, 17, "AAA", "BBB", "2023-01-01"),
    (2022, 17, "CCC", "DDD", "2023-01-01"),
    (2023, 1, "BBB", "AAA", "2023-09-10"),
    (2023, 1, "DDD", "CCC", "2023-09-10"),
    (2023, 2, "AAA", "CCC", "2023-09-14"),
    (2023, 2, "BBB", "DDD", "2023-09-14"),
    (2023, 3, "AAA", "BBB", "2023-09-16"),
    (2023, 3, "CCC", "DDD", "TBD"),
]
CHECKED_COLUMNS = (
    "is_home",
    "days_rest",
    "receptions_l3",
    "receptions_l5",
    "receptions_h2h",
    "targets_l5",
    "receptions_allowed_l3",
)
EXPECTED_FEATURES_BY_LINE = {
    ("Ash", "AAA", "BBB", 2022, 17, 4, 6): (1, 7, None, None, None, None, None),
    ("Ash", "AAA", "BBB", 2023, 1, 6, 8): (0, 21, 4, 4, 4, 6, 4),
    ("Ash", "AAA", "CCC", 2023, 2, 2, 3): (1, 4, 5, 5, None, 7, 3),
    ("Ash", "AAA", "BBB", 2023, 3, 8, 10): (1, 3, 4, 4, 5, 17 / 3, 6),
    ("Ash", "AAA", "CCC", 2023, 4, 5, 7): (None, 7, 16 / 3, 5, 2, 6.75, 14 / 3),
    ("Blake", "AAA", "BBB", 2023, 1, 1, 2): (0, 7, None, None, None, None, 4),
    ("Blake", "AAA", "BBB", 2023, 3, None, 1): (1, 6, 1, 1, 1, 2, 6),
    ("Casey", "DDD", "CCC", 2022, 17, 3, 5): (0, 7, None, None, None, None, None),
    ("Casey", "DDD", "BBB", 2023, 2, 7, 9): (0, 21, 3, 3, None, 5, 5.5),
    ("Casey", "DDD", "CCC", 2023, 3, 9, 11): (0, 7, 5, 5, 3, 7, 2.5),
    ("Casey", "DDD", None, 2023, 4, 2, 4): (
        None,
        7,
        19 / 3,
        19 / 3,
        None,
        25 / 3,
        None,
    ),
}


@pytest.fixture
def raw(spark):
    schema = (
        "row_id long, player string, team string, opponent string, season int, week int, "
        "receptions int, targets int"
    )
    return create_small_df(
        spark,
        [(row_id, *line) for row_id, line in enumerate(EXPECTED_FEATURES_BY_LINE)],
        schema,
    )


def load_test_seasons(raw_df, games=GAMES):
    schema = "season int, week int, home_team string, away_team string, gameday string"
    return load_season_data(
        [Feed("hand", raw_df)], [create_small_df(raw_df.sparkSession, games, schema)]
    )


def test_computes_history_features_and_median_fill_values(raw):
    features_df = history_features(load_test_seasons(raw), [RECEPTIONS])
    for row in features_df.collect():
        assert [row[name] for name in CHECKED_COLUMNS] == pytest.approx(
            list(EXPECTED_FEATURES_BY_LINE.values())[row.row_id]
        )

    fill_values = compute_median_fill_values(features_df, [RECEPTIONS])
    assert [fill_values[name] for name in CHECKED_COLUMNS[2:]] == pytest.approx(
        [4.5, 4.5, 3, 6.375, 13 / 3]
    )
    rows = sorted(
        training_table(features_df, RECEPTIONS, fill_values).collect(),
        key=lambda row: row.row_id,
    )
    assert (rows[0].h2h_mean_alltime, rows[4].is_home, rows[6].y) == (3, None, 0)


def test_markets_define_expected_columns_and_sigma_floors():
    assert [
        (len(m.table_columns), len(m.features), m.sigma_floor) for m in MARKETS
    ] == [
        (19, 10, 0.9),
        (20, 11, 12),
        (19, 10, 9),
        (18, 9, 35),
    ]
    form_cols, allowed_cols = (
        [f"receiving_yards{suffix}_l{n}" for n in (3, 5, 8)]
        for suffix in ("", "_allowed")
    )
    support_cols = ["receptions_l5", "targets_l5"]
    h2h_col = "h2h_mean_alltime"
    assert RECEPTION_YARDS.features == (
        "is_home",
        "days_rest",
        *form_cols,
        *support_cols,
        *allowed_cols,
        h2h_col,
    )
    assert RECEPTION_YARDS.table_columns[10:] == (
        "y",
        *form_cols,
        h2h_col,
        *support_cols,
        *allowed_cols,
    )


def test_opponents_are_derived_only_when_missing_from_all_rows(raw):
    derived_opponents = column(
        build_panel(load_test_seasons(raw.drop("opponent"))), "opp"
    )
    assert derived_opponents == [
        None if line[4] == 4 else line[2] for line in EXPECTED_FEATURES_BY_LINE
    ]
    one_opponent_df = raw.withColumn("opponent", F.when(F.col("row_id") == 0, "BBB"))
    assert column(build_panel(load_test_seasons(one_opponent_df)), "opp") == [
        "BBB",
        *[None] * 10,
    ]


def test_schedule_rows_are_deduplicated_and_conflicts_are_excluded(raw, caplog):
    seasons = load_test_seasons(
        raw, [*GAMES, GAMES[0], (2023, 1, "BBB", "AAA", "2023-09-11")]
    )
    assert column(build_panel(seasons), "is_home") == [
        1,
        None,
        1,
        1,
        None,
        None,
        1,
        0,
        0,
        0,
        None,
    ]
    assert column(seasons.games.conflicts, "team", "team") == ["AAA", "BBB"]
    assert "several differing schedule rows: {2023: 2}" in caplog.text


def test_missing_schedule_falls_back_to_defaults(raw, caplog):
    seasons = load_test_seasons(raw, [(1999, 1, "AAA", "BBB", "1999-09-12")])
    for df in (build_panel(seasons), history_features(seasons, [RECEPTIONS])):
        assert {(row.is_home, row.days_rest) for row in df.collect()} == {(None, 7)}
    assert "No schedule at all" in caplog.text


def test_rows_without_player_have_no_history_but_count_toward_defense_features(raw):
    rows = history_features(
        load_test_seasons(raw.drop("player")), [RECEPTIONS]
    ).collect()
    assert {(row.days_rest, row.receptions_l8, row.receptions_h2h) for row in rows} == {
        (7, None, None)
    }
    assert all(
        row.receptions_allowed_l3
        == list(EXPECTED_FEATURES_BY_LINE.values())[row.row_id][-1]
        for row in rows
    )
