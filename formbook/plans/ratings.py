"""Team ratings adjusted for strength of schedule."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from formbook.models.ridge import ALPHA
from formbook.operators.effects import BLOCK_SIZE, fit_crossed_effects


def compute_adjusted_ratings(
    lines: DataFrame, stat: str, penalty: float = ALPHA, block_size: int = BLOCK_SIZE
) -> DataFrame:
    """Estimate ``stat`` gained and allowed per game vs. an average opponent, by season and team."""
    game_totals_df = (
        lines.dropna(subset=["team", "opp"])
        .groupBy(
            F.col("season").alias("problem"),
            "week",
            F.col("team").alias("left"),
            F.col("opp").alias("right"),
        )
        .agg(F.sum(stat).alias("value"), F.min("league_id").alias("cluster"))
    )
    is_offense = F.col("is_left")
    is_defense = ~F.col("is_left")

    def sum_if(condition: Column, column: str) -> Column:
        return F.sum(F.when(condition, F.col(column)).otherwise(0))

    return (
        fit_crossed_effects(game_totals_df, penalty, block_size)
        .groupBy(F.col("problem").alias("season"), F.col("member").alias("team"))
        .agg(
            sum_if(is_offense, "meetings").alias("games_for"),
            sum_if(is_defense, "meetings").alias("games_against"),
            (F.max("mean") + sum_if(is_offense, "effect")).alias("adj_gained"),
            (F.max("mean") + sum_if(is_defense, "effect")).alias("adj_allowed"),
        )
    )
