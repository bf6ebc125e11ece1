"""Streaming jobs for stat lines and their corrections."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from formbook.functions.dates import elapsed_days
from formbook.markets import MARKET_STATS
from formbook.plans.corrections import defer_corrections, read_weekly
from formbook.plans.facts import stat_sums
from formbook.plans.features import allowed_sum_columns
from formbook.plans.games import Games
from formbook.schema import FACT_COLUMNS, LINE_KEY, PERIOD, STATS, TEAM_WEEK
from formbook.sources.feeds import clean_lines
from formbook.sources.tables import Table
from formbook.sources.warehouse import Warehouse
from formbook.streaming.sinks import upsert_aggregate, for_each_batch

LATE_AFTER_DAYS = 7

_LIVE_COLUMNS = (
    "row_id",
    "player",
    "team",
    "opp",
    *PERIOD,
    "position",
    "is_home",
    "game_date",
)
_ALLOWED_SUMS = allowed_sum_columns(MARKET_STATS)


def ingest_lines(
    stream_df: DataFrame, schedule: Games, warehouse: Warehouse
) -> DataStreamWriter:
    """Clean stat lines, join their games, and append exactly once to a season-partitioned table."""

    def join_schedule(batch_df: DataFrame) -> DataFrame:
        return schedule.attach_salted(batch_df).select(*_LIVE_COLUMNS, *STATS)

    return upsert_aggregate(
        clean_lines(stream_df).select(*FACT_COLUMNS),
        _live_table(warehouse),
        join_schedule,
    )


def read_ingested(warehouse: Warehouse) -> DataFrame:
    """Read the stat lines from all batches committed by :func:`ingest_lines`."""
    return _live_table(warehouse).read()


def upsert_defense_totals(
    stream_df: DataFrame, warehouse: Warehouse
) -> DataStreamWriter:
    """Upsert the weekly totals allowed by each defense, including arbitrarily late stat lines."""
    lines_df = clean_lines(stream_df).dropna(subset="opp")
    increments_df = lines_df.select(
        F.col("opp").alias("def_team"),
        *PERIOD,
        F.lit(1).alias("row_count"),
        *[F.col(stat).alias(name) for name, stat in _ALLOWED_SUMS.items()],
        F.col("loaded_at").alias("last_loaded_at"),
    )
    return upsert_aggregate(
        increments_df,
        _defense_table(warehouse),
        _aggregate_defense_totals,
        _aggregate_defense_totals,
    )


def read_defenses(warehouse: Warehouse) -> DataFrame:
    return _aggregate_defense_totals(_defense_table(warehouse).read())


def upsert_lateness_totals(
    stream_df: DataFrame, schedule: Games, warehouse: Warehouse
) -> DataStreamWriter:
    """Upsert metrics on the lag from game date to load time, per league and load day."""

    def aggregate_batch(batch_df: DataFrame) -> DataFrame:
        lag_days = elapsed_days(F.col("game_date"), F.col("loaded_at"))
        increments_df = schedule.attach_salted(batch_df).select(
            "league_id",
            F.col("loaded_at").cast("date").alias("load_day"),
            F.year("loaded_at").alias("load_year"),
            F.lit(1).alias("row_count"),
            F.isnull("game_date").cast("int").alias("undated_rows"),
            F.when(lag_days >= LATE_AFTER_DAYS, 1).otherwise(0).alias("late_rows"),
            lag_days.alias("max_lag_days"),
        )
        return _aggregate_lateness_totals(increments_df)

    lines_df = clean_lines(stream_df).select(
        *LINE_KEY, *TEAM_WEEK, "league_id", "loaded_at"
    )
    return upsert_aggregate(
        lines_df,
        _lateness_table(warehouse),
        aggregate_batch,
        _aggregate_lateness_totals,
    )


def read_lateness(warehouse: Warehouse) -> DataFrame:
    return _aggregate_lateness_totals(_lateness_table(warehouse).read()).drop(
        "load_year"
    )


def apply_corrections(stream_df: DataFrame, warehouse: Warehouse) -> DataStreamWriter:
    """Apply each batch of corrections to the weekly table, which must already exist."""
    table = warehouse.weekly
    return for_each_batch(
        stream_df, table, lambda batch_df, _: defer_corrections(table, batch_df)
    )


def read_league_totals(warehouse: Warehouse) -> DataFrame:
    """Aggregate the weekly table by league and week, including a count of corrected rows."""
    return (
        clean_lines(read_weekly(warehouse.weekly))
        .groupBy("league_id", *PERIOD)
        .agg(
            F.count("*").alias("row_count"),
            F.count("correction_id").alias("corrected_rows"),
            *stat_sums(),
        )
    )


def _totals(
    rows: DataFrame, group_cols: Sequence[str], sum_cols: Sequence[str], max_col: str
) -> DataFrame:
    """Compute sums and a maximum per group; raw rows and partial aggregates give the same result."""
    sum_exprs = [F.sum(name).alias(name) for name in sum_cols]
    return rows.groupBy(*group_cols).agg(*sum_exprs, F.max(max_col).alias(max_col))


def _aggregate_defense_totals(rows: DataFrame) -> DataFrame:
    return _totals(
        rows, ["def_team", *PERIOD], ["row_count", *_ALLOWED_SUMS], "last_loaded_at"
    )


def _aggregate_lateness_totals(rows: DataFrame) -> DataFrame:
    count_cols = ["row_count", "undated_rows", "late_rows"]
    return _totals(
        rows, ["league_id", "load_day", "load_year"], count_cols, "max_lag_days"
    )


def _live_table(warehouse: Warehouse) -> Table:
    return warehouse.table("live_facts", "season")


def _defense_table(warehouse: Warehouse) -> Table:
    return warehouse.table("defense_totals", "season")


def _lateness_table(warehouse: Warehouse) -> Table:
    return warehouse.table("feed_lateness", "load_year")
