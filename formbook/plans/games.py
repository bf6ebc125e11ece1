"""Join stat lines to scheduled games."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from formbook.functions.columns import all_not_null
from formbook.functions.dates import elapsed_days
from formbook.functions.numbers import fill_and_clip
from formbook.operators.joins import lookup_join, salted_lookup_join
from formbook.operators.salting import NO_HEAVY_KEYS, HeavyKeys, find_heavy_keys
from formbook.schema import LEAGUE_WEEK, LINE_KEY, PERIOD, TEAM_WEEK
from formbook.sources.schedules import GAME_COLUMNS, log_missing_schedules, select_games
from formbook.sources.scratch import materialize

log = logging.getLogger(__name__)

# Default days of rest when a date is missing, and the bounds that rest is clipped to.
USUAL_REST, MIN_REST, MAX_REST = 7.0, 3.0, 21.0


@dataclass(frozen=True)
class Games:
    """A schedule lookup table keyed by team and week; see :func:`team_weeks`."""

    team_weeks: DataFrame
    is_empty: bool

    @property
    def settled(self) -> DataFrame:
        """Team-weeks with exactly one game, with its ``rival``, ``is_home`` and ``game_date``."""
        return self.team_weeks.filter(F.col("games") == 1).drop("games")

    @property
    def conflicts(self) -> DataFrame:
        """Team-weeks with conflicting schedule rows, which are treated as having no game."""
        return self.team_weeks.filter(F.col("games") > 1).select(*TEAM_WEEK, "games")

    def attach(self, lines: DataFrame, heavy: HeavyKeys = NO_HEAVY_KEYS) -> DataFrame:
        """Join ``is_home`` and ``game_date`` by team and week; unmatched lines get nulls."""
        return lookup_join(lines, self.settled.drop("rival"), TEAM_WEEK, heavy=heavy)

    def attach_salted(self, lines: DataFrame) -> DataFrame:
        """Like :meth:`attach`, but first sample the stat lines to detect skewed team-week keys."""
        return self.attach(lines, find_heavy_keys(lines, [TEAM_WEEK], LINE_KEY))

    def derive_opponents(self, lines: DataFrame) -> DataFrame:
        """Set ``opp`` to the team's scheduled opponent, or to null if no game matches."""
        opponents_df = self.settled.select(*TEAM_WEEK, "rival")
        joined_df = salted_lookup_join(lines, opponents_df, TEAM_WEEK, LINE_KEY)
        return joined_df.withColumn("opp", F.col("rival")).drop("rival")


def load_team_schedule(
    spark: SparkSession,
    schedules: Sequence[DataFrame],
    seasons: Sequence[int] | None = None,
) -> Games:
    """Load the schedule for ``seasons`` (default: all), logging missing seasons and conflicts."""
    team_weeks_df = materialize(team_weeks(select_games(spark, schedules, seasons)))
    conflict_counts = dict(
        team_weeks_df.groupBy("season").agg(F.count_if(F.col("games") > 1)).collect()
    )
    log_missing_schedules(seasons or (), list(conflict_counts))
    if not conflict_counts:
        log.warning(
            "No schedule at all: is_home stays unknown and days_rest is %g", USUAL_REST
        )
    if any(conflict_counts.values()):
        log.warning(
            "Team-weeks left without a game for having several differing schedule rows: %s",
            {
                season: count
                for season, count in sorted(conflict_counts.items())
                if count
            },
        )
    return Games(team_weeks_df, is_empty=not conflict_counts)


def team_weeks(schedule: DataFrame) -> DataFrame:
    """Return one row per season, week and team, with its count of distinct ``games``.

    ``rival``, ``is_home`` and ``game_date`` are only meaningful when there is exactly one game.
    """
    return (
        schedule.select(*GAME_COLUMNS)
        .distinct()
        .select(*PERIOD, "game_date", _explode_game_teams())
        .filter(all_not_null(TEAM_WEEK))
        .groupBy(*TEAM_WEEK)
        .agg(
            F.count("*").alias("games"),
            *[F.min(name).alias(name) for name in ("rival", "is_home", "game_date")],
        )
    )


def join_week_games(lines: DataFrame, schedule: DataFrame) -> DataFrame:
    """Join each stat line to every schedule row of its league and week, and add ``is_home``.

    This join fans out to one row per fixture. Features must use :meth:`Games.attach`
    instead: the duplicated lines would be treated as earlier games and cause target leakage.
    """
    joined_df = salted_lookup_join(lines, schedule, LEAGUE_WEEK, LINE_KEY)
    return joined_df.withColumn(
        "is_home", home_flag(F.col("team"), F.col("home"), F.col("away"))
    )


def with_home_away_counts(lines: DataFrame, schedule: DataFrame) -> DataFrame:
    """Add the number of home and away schedule rows for each line's league, week and team."""
    join_key = [*LEAGUE_WEEK, "team"]
    flag_by_column = {"home_games": 1, "away_games": 0}
    counts_df = (
        schedule.select(*LEAGUE_WEEK, "home", "away", _explode_game_teams())
        .withColumn("flag", home_flag(F.col("team"), F.col("home"), F.col("away")))
        .groupBy(*join_key)
        .agg(
            *[
                F.count_if(F.col("flag") == flag).alias(name)
                for name, flag in flag_by_column.items()
            ]
        )
    )
    return salted_lookup_join(lines, counts_df, join_key, LINE_KEY).fillna(
        0, subset=list(flag_by_column)
    )


def home_flag(team: Column, home: Column, away: Column) -> Column:
    """Return 1 for the home team, 0 for the away team, and null otherwise."""
    return F.when(team == home, 1.0).when(team == away, 0.0)


def days_rest(previous_date: Column, game_date: Column) -> Column:
    """Return whole days since the previous game, clipped to the range in which rest matters."""
    return fill_and_clip(
        elapsed_days(previous_date, game_date), USUAL_REST, MIN_REST, MAX_REST
    )


def _explode_game_teams() -> Column:
    """Explode each game into two rows, one per team."""
    home, away = F.col("home"), F.col("away")
    return F.inline(
        F.array(
            _team_struct(home, away, 1.0), _team_struct(F.nullif(away, home), home, 0.0)
        )
    )


def _team_struct(team: Column, opponent: Column, is_home: float) -> Column:
    return F.struct(
        team.alias("team"), opponent.alias("rival"), F.lit(is_home).alias("is_home")
    )
