"""Each player's current form, updated incrementally from stat lines that may arrive out of order.

A stored row holds the player's game count and most recent stat lines. Older lines can never fall
within a rolling window, so no other state is needed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from formbook.functions.columns import composite_sort_key
from formbook.markets import MARKET_STATS, MARKETS
from formbook.operators.history import RollingMean
from formbook.plans.features import form_means
from formbook.schema import HISTORY_ORDER, STATS, TEAM_WEEK
from formbook.sources.feeds import clean_lines
from formbook.sources.tables import Table
from formbook.sources.warehouse import Warehouse
from formbook.streaming.sinks import upsert_aggregate

_FORM_MEANS = sorted(
    form_means(MARKETS), key=lambda mean: mean.column not in MARKET_STATS
)
_MAX_RECENT_LINES = max(mean.reach for mean in _FORM_MEANS)


def upsert_player_form(stream_df: DataFrame, warehouse: Warehouse) -> DataStreamWriter:
    """Upsert form for the players in each batch, without reading or writing other players' rows."""
    lines = clean_lines(stream_df).dropna(subset="player")
    return upsert_aggregate(lines, _form_table(warehouse), _aggregate_form, _merge_form)


def read_form(warehouse: Warehouse) -> DataFrame:
    """Return each player's game count, latest week and team, and current rolling means."""
    last_game_cols = {f"last_{name}": F.col("recent")[0][name] for name in TEAM_WEEK}
    mean_cols = {mean.name: _mean_of_recent(mean) for mean in _FORM_MEANS}
    return (
        _merge_form(_form_table(warehouse).read())
        .withColumns(last_game_cols | mean_cols)
        .drop("recent")
    )


def _aggregate_form(lines: DataFrame) -> DataFrame:
    # Both the count and the top-N filter start map-side, before the shuffle, so a skewed player
    # name does not send a large share of the batch to one task.
    counts_df = lines.groupBy("player").agg(F.count("*").alias("games"))
    newest_first = Window.partitionBy("player").orderBy(
        *map(F.desc_nulls_first, HISTORY_ORDER)
    )
    line_struct = F.struct(
        composite_sort_key(HISTORY_ORDER).alias("position"), *TEAM_WEEK, *STATS
    )
    recent_df = (
        lines.withColumn("age", F.row_number().over(newest_first))
        .filter(F.col("age") <= _MAX_RECENT_LINES)
        .groupBy("player")
        .agg(F.collect_list(line_struct).alias("recent"))
    )
    return counts_df.join(recent_df, "player")


def _merge_form(rows: DataFrame) -> DataFrame:
    newest_first = F.sort_array(F.flatten(F.collect_list("recent")), asc=False)
    return rows.groupBy("player").agg(
        F.sum("games").alias("games"),
        F.slice(newest_first, 1, _MAX_RECENT_LINES).alias("recent"),
    )


def _mean_of_recent(mean: RollingMean) -> Column:
    values = F.slice(F.col("recent")[mean.column], 1, mean.reach)
    return F.aggregate(values, F.lit(0.0), lambda acc, x: acc + x) / F.size(values)


def _form_table(warehouse: Warehouse) -> Table:
    return warehouse.table("player_form")
