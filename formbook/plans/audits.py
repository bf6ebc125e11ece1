"""Data quality reports on records that ingestion silently drops, modifies or fails to match."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from formbook.functions.columns import all_not_null, coalesce_aliases, merge_bucket
from formbook.functions.numbers import is_decimal_text, safe_numeric, strict_integer
from formbook.operators.joins import lookup_join, salted_lookup_join, union_all
from formbook.operators.salting import find_heavy_keys
from formbook.plans.games import team_weeks
from formbook.schema import PERIOD, STATS, TEAM_WEEK
from formbook.seasons import in_weeks, collect_weeks
from formbook.sources.feeds import COLUMN_ALIASES, FeedBatch, Feed, inspect_batches
from formbook.sources.literals import create_small_df
from formbook.sources.schedules import count_games, select_games
from formbook.sources.scratch import materialize
from formbook.sources.tables import Table

# 2^15 HyperLogLog registers keep the standard error of a distinct count near 0.6%.
_SKETCH_BITS = 15


def season_report(
    spark: SparkSession,
    feeds: Sequence[Feed],
    schedules: Sequence[DataFrame],
    years: range,
) -> DataFrame:
    """Return each year's status (``loaded``, ``rejected`` or ``missing``) and counts."""
    batches_by_feed = inspect_batches(feeds, years)
    batches = [batch for feed_batches in batches_by_feed for batch in feed_batches]
    player_counts = _count_players_per_year(feeds, batches_by_feed) if batches else {}
    seasons = sorted({season for b in batches if b.accepted for season in b.seasons})
    game_counts = count_games(select_games(spark, schedules, seasons), seasons)

    rows = []
    for year in years:
        year_batches = [batch for batch in batches if batch.year == year]
        raw_count = sum(b.raw_rows for b in year_batches)
        bad_key_count = sum(b.bad_key_rows for b in year_batches)
        accepted_count = sum(batch.raw_rows for batch in year_batches if batch.accepted)
        status = "loaded" if accepted_count else "rejected" if raw_count else "missing"
        rows.append(
            (
                year,
                status,
                raw_count,
                bad_key_count,
                accepted_count,
                player_counts.get(year, 0),
                game_counts.get(year, 0),
            )
        )
    schema = (
        "season long, status string, raw_rows long, bad_key_rows long, fact_rows long, "
        "players long, schedule_rows long"
    )
    return create_small_df(spark, rows, schema)


def quarantine_bad_keys(feed: Feed, table: Table) -> DataFrame:
    """Quarantine rows with an invalid season or week unchanged, and return each invalid value.

    ``file_rows`` is the row count of that year's batch, which is rejected in full as a result.
    """
    table.overwrite(feed.rows.filter(feed.has_bad_key))
    quarantined_df = table.read()
    field_checks = [
        F.struct(
            F.lit(name).alias("field"),
            F.col(name).cast("string").alias("raw_value"),
            _invalid_key_reason(quarantined_df, name).alias("reason"),
        )
        for name in PERIOD
    ]
    year_column = feed.year_column
    errors_df = quarantined_df.select(
        "row_id", year_column, F.inline(F.array(*field_checks))
    ).dropna(subset="reason")
    batch_sizes_df = feed.rows.groupBy(year_column).agg(F.count("*").alias("file_rows"))
    return salted_lookup_join(
        errors_df, batch_sizes_df, [year_column], ["row_id"]
    ).select("row_id", "field", year_column, "raw_value", "reason", "file_rows")


def cleaning_report(feeds: Sequence[Feed]) -> DataFrame:
    """Report, per feed, year and stat, how many values are set to 0 and the range of the rest."""
    return union_all(map(_cleaning_counts, feeds))


def schedule_coverage(lines: DataFrame, schedule: DataFrame) -> DataFrame:
    """Return team-weeks where stat lines and schedule disagree, each with its first ``issue``."""
    played_df = lines.groupBy(*TEAM_WEEK).agg(
        F.count("*").alias("stat_rows"),
        F.min("opp").alias("first_opp"),
        F.max("opp").alias("last_opp"),
    )
    scheduled_df = team_weeks(
        schedule.filter(in_weeks(collect_weeks(lines.dropna(subset=PERIOD))))
    )
    joined_df = played_df.dropna(subset="team").join(
        scheduled_df, list(TEAM_WEEK), "full"
    )

    game_count = F.col("games")
    opponent = F.col("rival")
    opponent_mismatch = (
        opponent.isNull()
        | (opponent != F.col("first_opp"))
        | (opponent != F.col("last_opp"))
    )
    issue = (
        F.when(game_count == 0, "no_game")
        .when(game_count > 1, "several_games")
        .when(F.col("stat_rows") == 0, "no_stats")
        .when(opponent_mismatch, "opp_differs")
        .when(F.isnull("game_date"), "no_date")
    )
    return (
        joined_df.fillna(0, subset=["stat_rows", "games"])
        .select(*TEAM_WEEK, issue.alias("issue"), "stat_rows", "games")
        .dropna(subset="issue")
    )


def find_duplicate_weeks(lines: DataFrame) -> DataFrame:
    """Return player names with multiple stat lines in a week, and how many are exact duplicates."""
    player_week_key = ["player", *PERIOD]
    return (
        lines.dropna(subset="player")
        .groupBy(*player_week_key, "player_id", "team", "opp", *STATS)
        .count()
        .groupBy(*player_week_key)
        .agg(
            F.sum("count").alias("row_count"),
            F.count_distinct("player_id").alias("player_ids"),
            F.count_distinct("team").alias("teams"),
            F.sum(F.col("count") - 1).alias("resent_rows"),
        )
        .filter(F.col("row_count") > 1)
    )


def find_name_id_conflicts(lines: DataFrame) -> DataFrame:
    """Return (name, ID) pairs where the name has multiple IDs or the ID has multiple names."""
    pairs_df = materialize(
        lines.dropna(subset=["player", "player_id"])
        .groupBy("player", "player_id")
        .agg(
            F.count("*").alias("row_count"),
            F.min("season").alias("first_season"),
            F.max("season").alias("last_season"),
        )
    )
    result_df = pairs_df
    heavy_keys = find_heavy_keys(
        pairs_df, [["player"], ["player_id"]], pairs_df.columns[:2]
    )
    for key_column, count_column in (
        ("player", "ids_for_name"),
        ("player_id", "names_for_id"),
    ):
        counts_df = pairs_df.groupBy(key_column).agg(F.count("*").alias(count_column))
        result_df = lookup_join(result_df, counts_df, [key_column], heavy=heavy_keys)
    return result_df.filter(F.greatest("ids_for_name", "names_for_id") > 1).select(
        "player", "player_id", "ids_for_name", "names_for_id", *pairs_df.columns[2:]
    )


def estimate_season_sizes(lines: DataFrame) -> DataFrame:
    """Estimate distinct players, defenses and matchups per season and overall (null season)."""
    entity_keys = {
        "players": ["player"],
        "defenses": ["opp"],
        "matchups": ["player", "opp"],
    }
    # HLL sketches ignore empty strings, so hash the keys first.
    sketches = [
        F.hll_sketch_agg(
            F.when(all_not_null(key), F.xxhash64(*key)), _SKETCH_BITS
        ).alias(name)
        for name, key in entity_keys.items()
    ]
    merge_aggs = [
        F.coalesce(F.sum("row_count"), F.lit(0)).alias("row_count"),
        *[F.hll_union_agg(name).alias(name) for name in entity_keys],
    ]
    by_season_df = (
        lines.withColumn("lane", merge_bucket())
        .groupBy("season", "lane")
        .agg(F.count("*").alias("row_count"), *sketches)
        .groupBy("season")
        .agg(*merge_aggs)
    )
    overall_df = by_season_df.agg(*merge_aggs)
    estimates = {name: F.hll_sketch_estimate(name) for name in entity_keys}
    return union_all([by_season_df, overall_df]).withColumns(estimates)


def _count_players_per_year(
    feeds: Sequence[Feed], batches_by_feed: list[list[FeedBatch]]
) -> dict[int, int]:
    players_df = union_all(
        feed.rows.filter(
            feed.year.isin([b.year for b in batches if b.accepted])
        ).select(
            feed.year.alias("year"),
            coalesce_aliases(feed.rows, COLUMN_ALIASES["player"]).alias("player"),
        )
        for feed, batches in zip(feeds, batches_by_feed, strict=True)
    )
    return dict(players_df.groupBy("year").agg(F.count_distinct("player")).collect())


def _invalid_key_reason(df: DataFrame, column: str) -> Column:
    return (
        F.when(F.isnull(column), "null")
        .when(~is_decimal_text(F.col(column).cast("string")), "not_a_number")
        .when(strict_integer(df, column).isNull(), "not_whole")
    )


def _cleaning_counts(feed: Feed) -> DataFrame:
    def build_stat_metrics(stat: str) -> Column:
        row_count = F.count("*")
        value = F.col(f"usable_{stat}")
        non_null_count = F.count(stat) if stat in feed.rows.columns else F.lit(0)
        return F.struct(
            F.lit(stat).alias("stat"),
            row_count.alias("row_count"),
            (row_count - non_null_count).alias("n_null"),
            (non_null_count - F.count(value)).alias("n_unusable"),
            F.count_if(value < 0).alias("n_negative"),
            F.count_if(value != F.rint(value)).alias("n_fractional"),
            F.min(value).alias("min_value"),
            F.max(value).alias("max_value"),
        )

    return (
        feed.rows.withColumns(
            {f"usable_{stat}": safe_numeric(feed.rows, stat) for stat in STATS}
        )
        .groupBy(feed.year.alias("season"))
        .agg(F.array(*map(build_stat_metrics, STATS)).alias("stats"))
        .select(F.lit(feed.name).alias("feed"), "season", F.inline("stats"))
    )
