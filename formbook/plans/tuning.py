"""Tuning experiments for the regularization strength, feature set and window sizes.

The ridge experiments compute each market's moments once and reuse them to fit every variant.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from formbook.models.examples import Examples, compute_moments_by, union_by_market
from formbook.models.ridge import fit_ridge
from formbook.operators.history import Lag, with_history
from formbook.operators.joins import union_all
from formbook.operators.moments import combine_moments
from formbook.plans.evaluation import before_holdout, mae_of, rmse_of
from formbook.plans.training import fit_model
from formbook.schema import HISTORY_ORDER, IS_TEST, LABEL
from formbook.sources.literals import create_small_df

ALPHAS = (2, 20, 200, 2_000, 20_000, 200_000, 2_000_000)


def walk_forward(markets: Sequence[Examples]) -> DataFrame:
    """Backtest each market: evaluate every season after the first, training on all prior ones."""
    spark = markets[0].rows.sparkSession
    moments_by_market = compute_moments_by(markets, "season")

    def compute_residuals(examples: Examples) -> DataFrame:
        features = examples.market.features
        season_moments = moments_by_market[examples.market]
        seasons = sorted(season_moments)
        cumulative_moments = accumulate(
            season_moments[season] for season in seasons[:-1]
        )
        model_rows = [
            (season, train.n, list(fit_ridge(train, features).terms.values()))
            for season, train in zip(seasons[1:], cumulative_moments, strict=True)
        ]
        # Safe to broadcast at any input size: only about a dozen coefficients per season.
        models_df = create_small_df(
            spark, model_rows, "season long, n_train long, terms array<double>"
        )
        terms = F.col("terms")
        mu = sum(
            (terms[i] * F.col(name) for i, name in enumerate(features, 1)), terms[0]
        )
        joined_df = examples.rows.join(F.broadcast(models_df), "season")
        return joined_df.select("season", "n_train", (F.col(LABEL) - mu).alias("error"))

    error = F.col("error")
    return (
        union_by_market(markets, compute_residuals)
        .groupBy("market", "season", "n_train")
        .agg(F.count("*").alias("n_test"), rmse_of(error), mae_of(error))
    )


def search_alpha(
    markets: Sequence[Examples], alphas: Sequence[int] = ALPHAS
) -> DataFrame:
    """Validate each alpha on the last season before the holdout, training on earlier seasons."""
    rows = []
    for market, season_moments in compute_moments_by(markets, "season").items():
        pre_holdout = before_holdout(season_moments)
        if len(pre_holdout) < 2:
            continue
        train, valid = combine_moments(pre_holdout[:-1]), pre_holdout[-1]
        rmse_by_alpha = {
            alpha: fit_ridge(train, market.features, alpha).rmse(valid)
            for alpha in alphas
        }
        best_alpha = min(sorted(rmse_by_alpha), key=rmse_by_alpha.get)
        rows += [
            (market.name, a, train.n, valid.n, rmse, a == best_alpha)
            for a, rmse in rmse_by_alpha.items()
        ]
    schema = "market string, alpha long, n_train long, n_valid long, valid_rmse double, is_best boolean"
    return create_small_df(markets[0].rows.sparkSession, rows, schema)


def ablate_families(markets: Sequence[Examples]) -> DataFrame:
    """Compare each market's test RMSE without each feature family to that of the full model."""
    split_moments = compute_moments_by(markets, IS_TEST)
    rows = []
    for examples in markets:
        market = examples.market
        full_model = fit_model(examples, split_moments[market])
        for family, family_features in market.families.items():
            if family_features:
                remaining_features = [
                    feature
                    for feature in market.features
                    if feature not in family_features
                ]
                rmse = fit_ridge(split_moments[market][False], remaining_features).rmse(
                    split_moments[market][True]
                )
                rows.append(
                    (
                        market.name,
                        family,
                        len(remaining_features),
                        rmse,
                        full_model.rmse,
                    )
                )
    schema = (
        "market string, family string, n_features int, rmse double, full_rmse double"
    )
    return create_small_df(markets[0].rows.sparkSession, rows, schema)


def search_window_widths(
    lines: DataFrame, stats: Sequence[str], max_width: int = 16
) -> DataFrame:
    """Evaluate the player's prior rolling mean as a predictor, per stat and window width."""
    widths = range(1, max_width + 1)
    lags = [
        Lag(f"{stat}_{offset}", stat, offset) for stat in stats for offset in widths
    ]
    lagged_df = with_history(
        lines.dropna(subset="player"), ["player"], HISTORY_ORDER, lags
    )
    stat_structs = [
        F.struct(
            F.lit(stat).alias("stat"),
            F.col(stat).alias("actual"),
            *[F.col(f"{stat}_{offset}").alias(f"back_{offset}") for offset in widths],
        )
        for stat in stats
    ]
    unpivoted_df = lagged_df.select(F.inline(F.array(*stat_structs)))

    # A window longer than the player's history sums to null, so fall back to the widest full one.
    window_sums = dict(
        zip(
            widths,
            accumulate(F.col(f"back_{offset}") for offset in widths),
            strict=True,
        )
    )
    residuals_df = unpivoted_df.select(
        "stat",
        *[(F.col("actual") - window_sums[w] / w).alias(f"miss_{w}") for w in widths],
    )
    errors = {
        w: F.coalesce(*[f"miss_{size}" for size in range(w, 0, -1)]) for w in widths
    }
    metrics = [
        F.struct(F.lit(width).alias("width"), rmse_of(error), mae_of(error))
        for width, error in errors.items()
    ]
    # A placeholder row per stat keeps it in the report even when no rows can be scored.
    placeholders_df = create_small_df(
        lines.sparkSession, [(stat,) for stat in stats], "stat string"
    )
    return (
        union_all([residuals_df, placeholders_df])
        .groupBy("stat")
        .agg(F.count("miss_1").alias("n_scored"), F.array(*metrics).alias("scores"))
        .select("stat", "n_scored", F.inline("scores"))
        .select("stat", "width", "n_scored", "rmse", "mae")
    )
