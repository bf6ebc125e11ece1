"""Queries that join stat lines to the game schedule."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from formbook.plans import games
from formbook.plans.panel import build_panel, build_game_log, load_season_data
from formbook.queries.inputs import load_history_seasons
from formbook.schema import TEAM_WEEK
from formbook.sources.catalog import Catalog
from formbook.sources.feeds import ARCHIVE, BOX
from formbook.sources.schedules import normalize_schedule


def enriched_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every stat line enriched with its home flag and the player's days of rest."""
    return build_panel(load_history_seasons(spark, data_dir))


def panel_derived_opponent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the panel from box scores, deriving their missing opponents from the schedule."""
    catalog = Catalog(spark, data_dir)
    season_data = load_season_data(
        [catalog.feed(BOX)], [catalog.table("game_schedule")]
    )
    return build_panel(season_data).drop("feed")


def panel_without_schedule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the full archive's panel with no schedule: null home flags and default days of rest."""
    return build_panel(
        load_season_data([Catalog(spark, data_dir).feed(ARCHIVE)], [])
    ).drop("feed")


def player_game_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number each player's games chronologically and include the raw gaps used for days of rest."""
    return build_game_log(load_history_seasons(spark, data_dir))


def join_week_games(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each current stat line to every game in its league and week, flagging home or away."""
    catalog = Catalog(spark, data_dir)
    schedule_df = normalize_schedule(
        catalog.table("game_schedule"), keep=["league_id", "game_id"]
    )
    return games.join_week_games(catalog.current_lines(), schedule_df).select(
        "row_id", "league_id", *TEAM_WEEK, "game_id", "home", "away", "is_home"
    )
