"""Test each report on a small synthetic dataset against hand-computed results."""

import math
from datetime import date

import pytest
from formbook.plans import audits
from formbook.queries.histories import supplier_week_history
from formbook.sources.feeds import Feed, clean_lines
from formbook.sources.literals import create_small_df


def assert_rows(df, *expected):
    actual = sorted(map(tuple, df.collect()), key=str)
    assert actual == [pytest.approx(row) for row in expected]


@pytest.fixture
def feed(spark):
    rows = [
        (1, 2015, "2015", "1", "Ash", "2.5"),
        (2, 2015, "2015.0", "2", "Ash", "-3"),
        (3, 2015, "2015", "2", None, None),
        (4, 2016, "2016", "PO", "Kim", "7d"),
        (5, 2016, None, "2.5", "Kim", "4"),
        (6, 2016, "2016", "3", "Lee", "NaN"),
    ]
    schema = "row_id long, file_year int, season string, week string, player string, carries string"
    return Feed("old", create_small_df(spark, rows, schema), "file_year")


@pytest.fixture
def lines(spark):
    rows = [
        ("Ash", 1, "A", "B", 2024, 1, 3),
        ("Ash", 1, "A", "B", 2024, 1, 3),
        ("Ash", 2, "C", "X", 2024, 1, 3),
        ("A. Ash", 1, "A", "B", 2023, 2, 0),
        ("Kim", 3, "E", "F", 2024, 1, 0),
    ]
    schema = "player string, player_id long, team string, opponent string, season int, week int"
    return clean_lines(create_small_df(spark, rows, f"{schema}, carries int"))


@pytest.fixture
def predictions(spark):
    """Return predictions with residuals of 1, -3 and 5 and a sigma of 2.5."""
    rows = [("QB", 1, 11.0), ("QB", 1, 7.0), ("RB", 2, 15.0)]
    return create_small_df(
        spark, rows, "position string, week long, y double"
    ).selectExpr("*", "'m' AS market", "2024 AS season", "10d AS mu", "2.5d AS sigma")


def test_season_report(spark, feed):
    schedule = create_small_df(spark, [(2015,), (2015,), (2016,)], "season int")
    assert_rows(
        audits.season_report(spark, [feed], [schedule], range(2015, 2018)),
        (2015, "loaded", 3, 0, 3, 1, 2),
        (2016, "rejected", 3, 2, 0, 0, 0),
        (2017, "missing", 0, 0, 0, 0, 0),
    )


def test_quarantine_bad_keys(feed, warehouse):
    assert_rows(
        audits.quarantine_bad_keys(feed, warehouse.table("held")),
        (4, "week", 2016, "PO", "not_a_number", 3),
        (5, "season", 2016, None, "null", 3),
        (5, "week", 2016, "2.5", "not_whole", 3),
    )


def test_cleaning_report(feed):
    assert_rows(
        audits.cleaning_report([feed]).filter("stat IN ('carries', 'targets')"),
        ("old", 2015, "carries", 3, 1, 0, 1, 1, -3, 2.5),
        ("old", 2015, "targets", 3, 3, 0, 0, 0, None, None),
        ("old", 2016, "carries", 3, 0, 2, 0, 0, 4, 4),
        ("old", 2016, "targets", 3, 3, 0, 0, 0, None, None),
    )


def test_schedule_coverage(spark, lines):
    games = [
        (1, "A", "B", None),
        (1, "C", "D", 1),
        (1, "E", None, 1),
        (1, "E", None, 2),
    ]
    schedule = create_small_df(
        spark,
        [*games, (9, "A", "B", 1)],
        "week long, home string, away string, day int",
    ).selectExpr(
        "*", "2024L AS season", "make_timestamp_ntz(2024, 9, day, 0, 0, 0) AS game_date"
    )
    assert_rows(
        audits.schedule_coverage(lines, schedule),
        (2023, 2, "A", "no_game", 1, 0),
        (2024, 1, "A", "no_date", 2, 1),
        (2024, 1, "B", "no_stats", 0, 1),
        (2024, 1, "C", "opp_differs", 1, 1),
        (2024, 1, "D", "no_stats", 0, 1),
        (2024, 1, "E", "several_games", 1, 2),
    )


def test_duplicate_weeks_and_name_id_conflicts(lines):
    assert_rows(audits.find_duplicate_weeks(lines), ("Ash", 2024, 1, 3, 2, 2, 1))
    assert_rows(
        audits.find_name_id_conflicts(lines),
        ("A. Ash", 1, 1, 2, 1, 2023, 2023),
        ("Ash", 1, 2, 2, 2, 2024, 2024),
        ("Ash", 2, 2, 1, 1, 2024, 2024),
    )


def test_supplier_week_history(spark, tmp_path):
    shipments = [
        (1, 1, 1, 2.0),
        (1, 2, 7, 4.0),
        (2, 1, 3, 10.0),
        (1, 3, 8, 3.0),
        (1, 1, 15, 9.0),
    ]
    items = [
        (*keys, date(2024, 1, day), quantity) for *keys, day, quantity in shipments
    ]
    schema = "l_suppkey long, l_partkey long, l_shipdate date, l_quantity double"
    create_small_df(spark, items, schema).write.parquet(f"{tmp_path}/lineitem.parquet")
    parts = create_small_df(
        spark, [(1, "x"), (2, "x"), (3, "z")], "p_partkey long, p_brand string"
    )
    parts.write.parquet(f"{tmp_path}/part.parquet")
    assert_rows(
        supplier_week_history(spark, str(tmp_path)),
        (1, "x", 2024, 1, 6, None, None, None, None, None),
        (1, "x", 2024, 3, 9, 4.5, 4.5, 4.5, 6, 16),
        (1, "z", 2024, 2, 3, 6, 6, 6, None, None),
        (2, "x", 2024, 1, 10, None, None, None, None, None),
    )
