"""Intermediate steps from the raw tables to the panel, exposed as queries for tracing lineage."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from formbook.functions import columns, dates, numbers
from formbook.operators.joins import union_all
from formbook.plans import games
from formbook.plans.panel import build_panel, load_season_data
from formbook.queries.inputs import YEARS, load_current_lines, load_history_seasons
from formbook.queries.panels import enriched_panel, player_game_log
from formbook.schema import LINE_KEY, PERIOD, SCHEDULE_CONTEXT, STATS, TEAM_WEEK
from formbook.sources import feeds, schedules
from formbook.sources.catalog import Catalog
from formbook.sources.feeds import COLUMN_ALIASES, ARCHIVE, BOX, CURRENT
from formbook.sources.literals import create_small_df


def safe_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct raw stat value in the archive with its parsed number."""
    archive_df = Catalog(spark, data_dir).feed(ARCHIVE).rows
    stat_columns = [stat for stat in STATS if stat in archive_df.columns]
    return _parse_distinct_values(archive_df, stat_columns, numbers.safe_numeric)


def strict_integer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct raw season or week value in the archive with its parsed integer."""
    return _parse_distinct_values(
        Catalog(spark, data_dir).feed(ARCHIVE).rows, PERIOD, numbers.strict_integer
    )


def safe_timestamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct raw game date in the schedules with its parsed timestamp."""
    return union_all(
        _parse_distinct_values(schedule_df, [date_column], dates.safe_timestamp)
        for schedule_df in Catalog(spark, data_dir).schedules()
        if (date_column := schedules.find_date_column(schedule_df))
    )


def is_finite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag which stats are finite numbers in each row of the current feed."""
    flags = [numbers.is_finite(F.col(stat)).alias(stat) for stat in STATS]
    return Catalog(spark, data_dir).feed(CURRENT).rows.select("row_id", *flags)


def zero_fill_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stats from all feeds, with missing or invalid values filled with 0."""
    return _load_unvalidated_lines(spark, data_dir, STATS)


def coalesce_aliases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return both team columns of each box score and their coalesced value."""
    box_scores_df = Catalog(spark, data_dir).feed(BOX).rows
    coalesced_team = columns.coalesce_aliases(
        box_scores_df, COLUMN_ALIASES["team"]
    ).alias("chosen")
    return box_scores_df.select("row_id", *COLUMN_ALIASES["team"], coalesced_team)


def canonical_identity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return player, team and opponent from all feeds, using the canonical column names."""
    return _load_unvalidated_lines(spark, data_dir, list(COLUMN_ALIASES))


def reject_bad_seasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each (feed, year) batch; one invalid season or week rejects the whole batch."""
    rows = [
        (batch.feed, batch.year, batch.raw_rows, batch.bad_key_rows, batch.accepted)
        for feed_batches in feeds.inspect_batches(
            _load_all_feeds(spark, data_dir), None
        )
        for batch in feed_batches
    ]
    schema = (
        "feed string, year long, raw_rows long, bad_key_rows long, accepted boolean"
    )
    return create_small_df(spark, rows, schema)


def scan_weekly_seasons(
    spark: SparkSession, data_dir: str, years: range = YEARS
) -> DataFrame:
    """Count stat lines per feed and week for a range of seasons."""
    facts = feeds.load_facts(Catalog(spark, data_dir).feeds(), years)
    return facts.rows.groupBy("feed", *PERIOD).agg(F.count("*").alias("row_count"))


def union_seasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the accepted stat lines of all years and feeds, box scores included, in one schema."""
    return feeds.load_facts(_load_all_feeds(spark, data_dir)).rows


def default_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count stat lines per position in a feed with positions and one without, loaded separately."""
    catalog = Catalog(spark, data_dir)
    facts_df = union_all(
        feeds.load_facts([catalog.feed(name)]).rows for name in (CURRENT, BOX)
    )
    return facts_df.groupBy("feed", "position").agg(F.count("*").alias("row_count"))


def normalize_schedule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union all schedule tables into a common schema."""
    return schedules.select_games(spark, Catalog(spark, data_dir).schedules())


def scan_schedule_seasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the schedule rows for each season that has stat lines."""
    catalog = Catalog(spark, data_dir)
    seasons = feeds.load_facts(catalog.feeds(), YEARS).seasons
    games_df = schedules.select_games(spark, catalog.schedules(), seasons)
    counts = schedules.count_games(games_df, seasons)
    return create_small_df(spark, counts.items(), "season long, schedule_rows long")


def home_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each current stat line, count its team's home and away games in that league and week."""
    catalog = Catalog(spark, data_dir)
    schedule_df = schedules.normalize_schedule(
        catalog.table("game_schedule"), keep=["league_id"]
    )
    counts_df = games.with_home_away_counts(catalog.current_lines(), schedule_df)
    return counts_df.select("row_id", "home_games", "away_games")


def join_own_game(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each stat line to the home flag and date of its team's single game that week."""
    season_data = load_history_seasons(spark, data_dir)
    return season_data.attach_games(season_data.lines.select(*LINE_KEY, *TEAM_WEEK))


def derive_opponent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive the opponent of each box score from the schedule."""
    catalog = Catalog(spark, data_dir)
    season_data = load_season_data(
        [catalog.feed(BOX)], [catalog.table("game_schedule")]
    )
    return season_data.lines.select("row_id", *TEAM_WEEK, "opp")


def no_schedule_defaults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each stat line's default home flag and days of rest when there is no schedule."""
    season_data = load_season_data(Catalog(spark, data_dir).feeds(), [], YEARS)
    return build_panel(season_data).select(*LINE_KEY, *SCHEDULE_CONTEXT)


def elapsed_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lag in whole days from game date to load time for each current stat line."""
    team_schedule = games.load_team_schedule(
        spark, [Catalog(spark, data_dir).table("game_schedule")]
    )
    lag_days = dates.elapsed_days(F.col("game_date"), F.col("loaded_at")).alias(
        "lag_days"
    )
    joined_df = team_schedule.attach_salted(load_current_lines(spark, data_dir))
    return joined_df.select("row_id", "game_date", "loaded_at", lag_days)


def format_utc_timestamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each league's latest load time, formatted to be comparable with model build times."""
    latest_loaded_at = dates.format_utc_column(F.max("loaded_at")).alias(
        "loaded_at_utc"
    )
    return (
        load_current_lines(spark, data_dir).groupBy("league_id").agg(latest_loaded_at)
    )


def chronological_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each stat line's per-player sequence number, which defines chronological order."""
    return player_game_log(spark, data_dir).select(*LINE_KEY, "player", "game_no")


def previous_game_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the player's previous game date for each stat line with a non-null player."""
    return player_game_log(spark, data_dir).select(*LINE_KEY, "game_date", "prev_date")


def fill_and_clip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows per raw gap between games, alongside the filled and clipped days of rest."""
    days_rest_col = games.days_rest(F.col("prev_date"), F.col("game_date")).alias(
        "days_rest"
    )
    grouped_by_gap = player_game_log(spark, data_dir).groupBy("gap_days", days_rest_col)
    return grouped_by_gap.agg(F.count("*").alias("row_count"))


def days_rest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the days of rest for each stat line."""
    return enriched_panel(spark, data_dir).select(*LINE_KEY, "days_rest")


def project_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the panel without its source row key, for downstream use."""
    return enriched_panel(spark, data_dir).drop(*LINE_KEY)


def _load_all_feeds(spark: SparkSession, data_dir: str) -> list[feeds.Feed]:
    return [Catalog(spark, data_dir).feed(name) for name in (CURRENT, ARCHIVE, BOX)]


def _load_unvalidated_lines(
    spark: SparkSession, data_dir: str, column_names: Sequence[str]
) -> DataFrame:
    return union_all(
        feeds.clean_lines(feed.rows, feed.name).select(*LINE_KEY, *column_names)
        for feed in _load_all_feeds(spark, data_dir)
    )


def _parse_distinct_values(
    df: DataFrame,
    column_names: Sequence[str],
    parse: Callable[[DataFrame, str], Column],
) -> DataFrame:
    """Return each distinct raw value in the given columns with its count and ``parse`` result."""
    value_counts_df = (
        df.unpivot([], list(column_names), "field", "raw_value")
        .groupBy("field", "raw_value")
        .agg(F.count("*").alias("row_count"))
    )
    return value_counts_df.withColumn("read_as", parse(value_counts_df, "raw_value"))
