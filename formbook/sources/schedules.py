"""Normalize schedule tables to a common schema."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from formbook.functions.columns import coalesce_aliases
from formbook.functions.dates import safe_timestamp
from formbook.functions.numbers import strict_integer
from formbook.operators.joins import union_all
from formbook.schema import PERIOD
from formbook.sources.literals import create_small_df

log = logging.getLogger(__name__)

SCHEDULE_TABLES = ("game_schedule", "schedule_archive")
# Candidate game date columns, in order of preference.
DATE_COLUMNS = ("gameday", "game_date", "start_time", "game_time", "game_date_time")
GAME_COLUMNS = (*PERIOD, "home", "away", "game_date")
_GAME_SCHEMA = (
    "season long, week long, home string, away string, game_date timestamp_ntz"
)


def normalize_schedule(raw: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Select each row's period, home and away teams and game date, plus the ``keep`` columns."""
    date_col = find_date_column(raw)
    game_date = (
        safe_timestamp(raw, date_col) if date_col else F.lit(None).cast("timestamp_ntz")
    )
    return raw.select(
        *[strict_integer(raw, name).alias(name) for name in PERIOD],
        coalesce_aliases(raw, ("home_team", "home")).alias("home"),
        coalesce_aliases(raw, ("away_team", "away")).alias("away"),
        game_date.alias("game_date"),
        *keep,
    )


def find_date_column(raw: DataFrame) -> str | None:
    """Return the preferred date column, if any. The others often hold only a time of day."""
    candidates = [name for name in DATE_COLUMNS if name in raw.columns]
    return candidates[0] if candidates else None


def select_games(
    spark: SparkSession,
    schedule_dfs: Sequence[DataFrame],
    seasons: Sequence[int] | None = None,
) -> DataFrame:
    """Normalize and union the schedules, optionally filtering by season. Duplicates are kept."""
    if not schedule_dfs:
        return create_small_df(spark, [], _GAME_SCHEMA)
    games = union_all(map(normalize_schedule, schedule_dfs))
    return (
        games if seasons is None else games.filter(F.col("season").isin(list(seasons)))
    )


def count_games(games: DataFrame, seasons: Sequence[int]) -> dict[int, int]:
    """Count the schedule rows in each given season, logging seasons that have none."""
    counts = dict(games.groupBy("season").count().collect())
    log_missing_schedules(seasons, list(counts))
    return {season: counts.get(season, 0) for season in seasons}


def log_missing_schedules(
    expected_seasons: Sequence[int], found_seasons: Sequence[int]
) -> None:
    missing_seasons = sorted(set(expected_seasons) - set(found_seasons))
    if missing_seasons:
        log.warning("No schedule for seasons %s", missing_seasons)
