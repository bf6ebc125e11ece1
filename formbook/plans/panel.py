"""The player-week panel: every stat line with its home flag and days of rest."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import ExitStack, contextmanager
from dataclasses import dataclass, replace
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from formbook.functions.dates import elapsed_days
from formbook.operators.history import Lag, running_count, with_history
from formbook.operators.salting import HeavyKeys, heavy_keys_from_sample
from formbook.operators.slicing import Sample, draw_sizing_sample
from formbook.plans.games import USUAL_REST, Games, days_rest, load_team_schedule
from formbook.schema import (
    DEFENSE,
    FIXTURE,
    HISTORY_ORDER,
    LINE_KEY,
    MATCHUP,
    PANEL_COLUMNS,
    PERIOD,
    PLAYER,
    TEAM,
    TEAM_WEEK,
)
from formbook.sources.feeds import Facts, Feed, load_facts
from formbook.sources.scratch import staged

RAW = "raw"
PREVIOUS_DATE = Lag("prev_date", "game_date")
JOIN_KEYS = (
    TEAM,
    TEAM_WEEK,
    FIXTURE,
    *(
        key
        for entity_key in (PLAYER, MATCHUP, DEFENSE)
        for key in (entity_key, (*entity_key, *PERIOD))
    ),
)


@dataclass(frozen=True)
class Seasons:
    """Loaded stat lines and the schedule for their seasons.

    ``origin`` identifies the data source. ``player_key`` is the column that player history is
    partitioned by.
    """

    facts: Facts
    games: Games
    origin: str = RAW
    player_key: str = "player"

    @contextmanager
    def held(self) -> Iterator[Seasons]:
        """Yield a copy with the cleaned facts staged and the sample cached, for multi-pass jobs."""
        with ExitStack() as stack:
            facts = self.facts
            if not facts.is_stored:
                staged_df = stack.enter_context(staged(facts.rows, facts.row_count))
                facts = replace(facts, rows=staged_df, is_stored=True)
            seasons = replace(self, facts=facts)
            if seasons.sample:
                stack.callback(seasons.sample.rows.persist().unpersist)
            yield seasons

    @cached_property
    def lines(self) -> DataFrame:
        """The fact rows. Opponents are derived from the schedule only if no row has one."""
        facts_df = self.facts.rows
        return (
            facts_df
            if self.facts.names_opponents
            else self.games.derive_opponents(facts_df)
        )

    @cached_property
    def sample(self) -> Sample | None:
        return draw_sizing_sample(self.lines, self.facts.row_count)

    @cached_property
    def heavy(self) -> HeavyKeys:
        """The skewed values of each join key of the stat lines."""
        return heavy_keys_from_sample(self.sample, JOIN_KEYS, LINE_KEY)

    def attach_games(self, lines: DataFrame) -> DataFrame:
        return self.games.attach(lines, self.heavy)


def load_season_data(
    feeds: Sequence[Feed],
    schedules: Sequence[DataFrame],
    years: range | None = None,
    extra_columns: Sequence[str] = (),
) -> Seasons:
    """Load the feeds for the given years, then the schedules for the seasons they contain."""
    return with_schedule(load_facts(feeds, years, extra_columns), schedules)


def with_schedule(facts: Facts, schedules: Sequence[DataFrame]) -> Seasons:
    return Seasons(
        facts, load_team_schedule(facts.rows.sparkSession, schedules, facts.seasons)
    )


def build_panel(seasons: Seasons) -> DataFrame:
    """Return each stat line with ``is_home`` and ``days_rest`` since the player's previous line."""
    if seasons.games.is_empty:
        defaults = {
            "is_home": F.lit(None).cast("double"),
            "days_rest": F.lit(USUAL_REST),
        }
        return seasons.facts.rows.withColumns(defaults).select(*PANEL_COLUMNS)
    history_df = with_history(
        seasons.lines,
        PLAYER,
        HISTORY_ORDER,
        [PREVIOUS_DATE],
        enrich=seasons.attach_games,
        row_count=seasons.facts.row_count,
    )
    return with_days_rest(history_df).select(*PANEL_COLUMNS)


def with_days_rest(df: DataFrame) -> DataFrame:
    """Compute ``days_rest`` from ``prev_date`` and ``game_date``, then drop ``prev_date``."""
    rest_days = days_rest(F.col("prev_date"), F.col("game_date"))
    return df.withColumn("days_rest", rest_days).drop("prev_date")


def build_game_log(seasons: Seasons) -> DataFrame:
    """Number each non-null player's stat lines chronologically, with the unclipped gap in days."""
    history_df = with_history(
        seasons.lines.filter(F.isnotnull("player")),
        PLAYER,
        HISTORY_ORDER,
        [PREVIOUS_DATE],
        running=[running_count("earlier")],
        enrich=seasons.attach_games,
        row_count=seasons.facts.row_count,
    )
    return history_df.select(
        *LINE_KEY,
        "player",
        *PERIOD,
        (F.coalesce("earlier", F.lit(0)) + 1).alias("game_no"),
        "game_date",
        "prev_date",
        elapsed_days(F.col("prev_date"), F.col("game_date")).alias("gap_days"),
    )
