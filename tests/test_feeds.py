from datetime import datetime

import pytest

from formbook.errors import NoSeasonsError
from formbook.schema import FACT_COLUMNS
from formbook.seasons import Week
from formbook.sources.catalog import Catalog
from formbook.sources.feeds import Feed, load_facts
from formbook.sources.literals import create_small_df
from formbook.sources.schedules import count_games, normalize_schedule, select_games
from tests.helpers import column


@pytest.fixture
def text_feed(spark):
    # Synthetic yearly batches: 2021 is valid, 2022 has a fractional week and 2023 has a null week.
    rows = [
        (1, 2021, "2021", "1", "12"),
        (2, 2021, "2020.0", "2.0", "junk"),
        (3, 2022, "2022", "1", "1"),
        (4, 2022, "2022", "2.5", "1"),
        (5, 2023, "2023", "1", "1"),
        (6, 2023, "2023", None, "1"),
    ]
    schema = "row_id long, filed int, season string, week string, receptions string"
    return Feed("text", create_small_df(spark, rows, schema), "filed")


@pytest.fixture
def typed_feed(spark):
    rows = [
        (7, 2022, 9, None, "A.Ash", "WR", "stale", "extra"),
        (8, 2022, 3, "", "B.Bay", None, "stale", ""),
    ]
    schema = (
        "row_id int, season int, week int, player_display_name string, player_name string, "
        "position string, opp string, remark string"
    )
    return Feed("typed", create_small_df(spark, rows, schema))


def test_invalid_key_rejects_only_the_affected_feed_and_year(
    text_feed, typed_feed, caplog
):
    facts = load_facts([text_feed, typed_feed], range(2021, 2025))
    assert facts.rows.columns == list(FACT_COLUMNS)
    assert column(facts.rows, "row_id") == [1, 2, 7, 8]
    assert (facts.row_count, facts.seasons) == (4, [2020, 2021, 2022])
    assert facts.latest_week() == Week(2022, 9)
    for message in (
        "Rejected 2022 of feed text",
        "Rejected 2023 of feed text",
        "lines: [2024]",
    ):
        assert message in caplog.text


def test_feeds_are_normalized_to_a_common_schema(text_feed, typed_feed):
    facts_df = load_facts([text_feed, typed_feed]).rows
    assert column(facts_df, "player") == [None, None, "A.Ash", ""]
    assert column(facts_df, "opp") == [None] * 4
    assert column(facts_df, "position") == [None, None, "WR", None]
    assert column(facts_df, "receptions") == [12, 0, 0, 0]


def test_position_defaults_to_empty_string_when_no_loaded_feed_has_it(
    text_feed, typed_feed
):
    facts = load_facts([text_feed, typed_feed], range(2021, 2022))
    assert column(facts.rows, "position") == ["", ""]


@pytest.mark.parametrize(
    "years", [range(2022, 2024), range(1990, 1991), range(2021, 2021)]
)
def test_raises_when_no_seasons_are_loaded(text_feed, years):
    with pytest.raises(NoSeasonsError, match="missing or rejected"):
        load_facts([text_feed], years)


def test_feed_without_week_column_is_rejected(typed_feed):
    with pytest.raises(NoSeasonsError):
        load_facts([Feed("bare", typed_feed.rows.drop("week"))])


def test_generated_row_ids_are_unique_across_batches(spark):
    yearly_dfs = [
        create_small_df(spark, [(year, 1)] * 3, "season int, week int")
        for year in (2021, 2022)
    ]
    row_ids = column(load_facts([Feed("bare", df) for df in yearly_dfs]).rows, "row_id")
    assert len(set(row_ids)) == 6


def test_missing_tables_are_skipped_and_logged(spark, tmp_path, caplog):
    catalog = Catalog(spark, str(tmp_path))
    assert catalog.schedules() == [] and "game_schedule.parquet" in caplog.text
    with pytest.raises(NoSeasonsError):
        load_facts(catalog.feeds())


def test_null_date_does_not_fall_back_to_another_column(spark):
    rows = [
        (2023, 1, "A", None, None, "2023-09-10"),
        (2023, None, "a ", "B", "09/17/2023", "TBD"),
    ]
    schema = "season int, week int, home_team string, away string, gameday string, game_date string"
    raw_df = create_small_df(spark, rows, schema)
    assert list(map(tuple, normalize_schedule(raw_df).collect())) == [
        (2023, 1, "A", None, None),
        (2023, None, "a ", "B", datetime(2023, 9, 17)),
    ]
    undated_df = normalize_schedule(raw_df.drop("gameday", "game_date"))
    assert column(undated_df, "game_date", "home") == [None, None]


def test_seasons_without_a_schedule_are_logged(spark, caplog):
    raw_df = create_small_df(
        spark, [(2021, 1), (2021, 1), (2019, 1)], "season int, week int"
    )
    assert count_games(select_games(spark, [raw_df], [2021, 2022]), [2021, 2022]) == {
        2021: 2,
        2022: 0,
    }
    assert "No schedule for seasons [2022]" in caplog.text
