"""Standalone queries that apply the history operators to the current feed and other datasets."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from formbook.functions.numbers import numeric_or_zero
from formbook.markets import FORM_WINDOW_SIZES, MARKET_STATS
from formbook.operators.encounters import (
    ColumnRoles,
    build_counterpart_history,
    with_entity_history,
)
from formbook.operators.history import RollingMean, rolling_means, with_history
from formbook.operators.joins import lookup_join
from formbook.operators.salting import find_heavy_keys
from formbook.plans.features import PLAYER_ROLES, defense_series, h2h_mean_columns
from formbook.plans.ratings import compute_adjusted_ratings
from formbook.plans.tuning import search_window_widths
from formbook.queries.inputs import load_current_lines
from formbook.schema import HISTORY_ORDER, PERIOD, STATS
from formbook.sources.catalog import Catalog
from formbook.sources.scratch import materialize


def rolling_prior_mean(
    spark: SparkSession, data_dir: str, entity: str = "player_id"
) -> DataFrame:
    """Compute each stat's mean over the entity's previous 3, 5 and 8 rows, without imputation."""
    means = [mean for stat in STATS for mean in rolling_means(stat, FORM_WINDOW_SIZES)]
    features_df = with_history(
        load_current_lines(spark, data_dir), [entity], HISTORY_ORDER, means
    )
    return features_df.select("row_id", entity, *PERIOD, *[mean.name for mean in means])


def rolling_means_by_group(
    spark: SparkSession,
    data_dir: str,
    stat: str = "rushing_yards",
    groups: Sequence[str] = ("player", "team", "season"),
    widths: Sequence[int] = (2, 4, 16),
    suffixes: Sequence[str] = ("short", "mid", "long"),
) -> DataFrame:
    """Compute means over prior rows per group; by default, rushing yards per player-team-season."""
    means = rolling_means(stat, widths, suffixes)
    features_df = with_history(
        load_current_lines(spark, data_dir), groups, HISTORY_ORDER, means
    )
    key_columns = dict.fromkeys(["row_id", *groups, *PERIOD])
    return features_df.select(*key_columns, *[mean.name for mean in means])


def h2h_expanding_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute expanding means over the player's prior games against the same opponent."""
    means = h2h_mean_columns(MARKET_STATS)
    features_df = with_entity_history(
        load_current_lines(spark, data_dir), PLAYER_ROLES, [], means
    )
    prior_games = F.col("meetings").alias("prior_games")
    return features_df.select("row_id", "player", "opp", *PERIOD, prior_games, *means)


def defense_allowed_rolling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weekly stats allowed per defense, with means over the previous 3, 5 and 8 games."""
    defense_df = defense_series(load_current_lines(spark, data_dir), MARKET_STATS)
    return defense_df.withColumnRenamed("opp", "def_team").drop("row_count")


def defense_allowed_by_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weekly stats allowed per defense and position, with means over the prior 5 games."""
    defense_df = defense_series(
        load_current_lines(spark, data_dir), MARKET_STATS, [5], split_by=["position"]
    )
    return defense_df.withColumnRenamed("opp", "def_team")


def window_width_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate how well a player's mean over the last 1 to 16 rows predicts each market's stat."""
    return search_window_widths(load_current_lines(spark, data_dir), MARKET_STATS)


def opponent_adjusted_ratings(
    spark: SparkSession, data_dir: str, stat: str = "receiving_yards"
) -> DataFrame:
    """Compute opponent-adjusted per-game offense and defense ratings for each team and season."""
    return compute_adjusted_ratings(load_current_lines(spark, data_dir), stat)


def supplier_week_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the history features to non-sports data: weekly shipments per supplier and brand."""
    catalog = Catalog(spark, data_dir)
    line_items = catalog.table("lineitem").dropna(subset=["l_suppkey", "l_shipdate"])
    brands = catalog.table("part").select(
        F.col("p_partkey").alias("l_partkey"), "p_brand"
    )
    heavy_part_keys = find_heavy_keys(
        line_items, [["l_partkey"]], ["l_suppkey", "l_shipdate"]
    )
    shipments = materialize(
        lookup_join(line_items, brands, ["l_partkey"], heavy=heavy_part_keys)
        .groupBy(
            F.col("l_suppkey").alias("supplier"),
            F.col("p_brand").alias("brand"),
            F.year("l_shipdate").cast("long").alias("season"),
            F.ceil(F.dayofyear("l_shipdate") / 7).alias("week"),
        )
        .agg(F.sum(numeric_or_zero(line_items, "l_quantity")).alias("y"))
    )
    roles = ColumnRoles(
        entity="supplier", counterpart="brand", period=PERIOD, order=(*PERIOD, "brand")
    )
    supplier_means = rolling_means("y", FORM_WINDOW_SIZES)
    supplier_history = with_entity_history(
        shipments, roles, supplier_means, {"pair_mean_alltime": "y"}
    )
    brand_means = [RollingMean("brand_l5", "total", 5)]
    brand_history = build_counterpart_history(
        shipments, roles, {"total": "y"}, brand_means
    )
    join_keys = ["brand", *PERIOD]
    heavy_brand_keys = find_heavy_keys(shipments, [join_keys], ["supplier"])
    return lookup_join(
        supplier_history, brand_history, join_keys, heavy=heavy_brand_keys
    ).select(
        *shipments.columns,
        *[mean.name for mean in supplier_means],
        "pair_mean_alltime",
        "brand_l5",
    )
