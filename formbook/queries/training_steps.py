"""Individual training pipeline steps for a single market, from the panel to a saved model."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from formbook.markets import (
    AUXILIARY_WINDOW_SIZE,
    HEAD_TO_HEAD,
    MARKETS,
    RECEPTIONS,
    Market,
)
from formbook.models.store import ModelStore
from formbook.operators import splits
from formbook.operators.encounters import with_entity_history
from formbook.operators.history import rolling_means, with_history
from formbook.operators.series import period_totals
from formbook.plans import features, training
from formbook.plans.evaluation import rmse_of
from formbook.plans.history import build_history
from formbook.queries.inputs import load_examples, load_history_seasons
from formbook.queries.tables import market_table
from formbook.queries.training import train_market
from formbook.schema import HISTORY_ORDER, IS_TEST, LABEL, LINE_KEY, PERIOD
from formbook.sources.literals import create_small_df
from formbook.sources.scratch import materialize
from formbook.sources.warehouse import Warehouse


def derive_label(
    spark: SparkSession, data_dir: str, market: Market = RECEPTIONS
) -> DataFrame:
    """Return the market's label for each stat line."""
    return features.with_label(
        load_history_seasons(spark, data_dir).lines, market
    ).select(*LINE_KEY, LABEL)


def rolling_aux_mean(
    spark: SparkSession, data_dir: str, market: Market = RECEPTIONS
) -> DataFrame:
    """Return rolling means of the market's auxiliary stats for each stat line."""
    seasons = load_history_seasons(spark, data_dir)
    means = [
        mean
        for stat in market.auxiliary
        for mean in rolling_means(stat, [AUXILIARY_WINDOW_SIZE])
    ]
    features_df = with_history(
        seasons.lines,
        ["player"],
        HISTORY_ORDER,
        means,
        row_count=seasons.facts.row_count,
    )
    return features_df.select(*LINE_KEY, *market.families["auxiliary"])


def defense_weekly_total(
    spark: SparkSession, data_dir: str, market: Market = RECEPTIONS
) -> DataFrame:
    """Sum the market's stat allowed by each defence per week, across all loaded seasons."""
    lines = load_history_seasons(spark, data_dir).lines
    totals_df = period_totals(
        lines, ["opp"], PERIOD, features.allowed_sum_columns([market.stat])
    )
    return totals_df.withColumnRenamed("opp", "def_team")


def join_defense_features(
    spark: SparkSession, data_dir: str, market: Market = RECEPTIONS
) -> DataFrame:
    """Join each stat line to its opponent's defensive means over prior weeks, before imputation."""
    seasons = load_history_seasons(spark, data_dir)
    keys_df = seasons.lines.select(*LINE_KEY, "opp", *PERIOD)
    return features.with_defense_features(
        keys_df, seasons.lines, [market], seasons.heavy
    )


def join_h2h_features(
    spark: SparkSession, data_dir: str, market: Market = RECEPTIONS
) -> DataFrame:
    """Return the player's prior head-to-head mean for each stat line, before imputation."""
    seasons = load_history_seasons(spark, data_dir)
    mean_spec = {HEAD_TO_HEAD: market.stat}
    features_df = with_entity_history(
        seasons.lines,
        features.PLAYER_ROLES,
        [],
        mean_spec,
        row_count=seasons.facts.row_count,
    )
    return features_df.select(*LINE_KEY, "player", "opp", HEAD_TO_HEAD)


def project_training_table(
    spark: SparkSession, data_dir: str, market: Market = RECEPTIONS
) -> DataFrame:
    """Return the market's training table without the line key columns. It is not saved."""
    return _build_training_table(spark, data_dir, market).drop(*LINE_KEY)


def median_impute(
    spark: SparkSession, data_dir: str, market: Market = RECEPTIONS
) -> DataFrame:
    """Return each stat line's mean features after median imputation."""
    return _build_training_table(spark, data_dir, market).select(
        *LINE_KEY, *market.means
    )


def write_training_table(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    market: Market = RECEPTIONS,
) -> DataFrame:
    """Write the market's training table and return the row count per season partition."""
    table_df = market_table(spark, data_dir, market, out_dir)
    return table_df.groupBy("season").agg(F.count("*").alias("row_count"))


def load_summary(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Run the history job, and return its counts of seasons, facts, panel rows and table rows."""
    report = build_history(
        load_history_seasons(spark, data_dir), Warehouse.at(spark, out_dir)
    )
    load_counts = (len(report.seasons), report.fact_rows, report.panel_rows)
    rows = [
        (market, *load_counts, row_count)
        for market, row_count in report.table_rows.items()
    ]
    schema = (
        "market string, seasons long, fact_rows long, panel_rows long, table_rows long"
    )
    return create_small_df(spark, rows, schema)


def read_training_table(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    market: Market = RECEPTIONS,
) -> DataFrame:
    """Write the market's table and read it back with the trainer's cleaning and split applied."""
    warehouse = Warehouse.at(spark, out_dir)
    build_history(load_history_seasons(spark, data_dir), warehouse, [market])
    return training.read_examples(warehouse, market).rows


def clean_features(
    spark: SparkSession, data_dir: str, market: Market = RECEPTIONS
) -> DataFrame:
    """Return each stat line's features in model order, with a null home flag filled with 0."""
    [examples] = load_examples(spark, data_dir, [market])
    return examples.rows.select(*LINE_KEY, *market.features)


def split_recent_seasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign the last two seasons to the test split and the rest to the training split."""
    lines = load_history_seasons(spark, data_dir).lines
    is_test, _ = splits.recent_seasons_condition(lines)
    return _select_split(lines, is_test)


def split_with_fallback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the trainer's split and the random fallback used when there is no season column."""
    lines = load_history_seasons(spark, data_dir).lines
    fallback = splits.split_name(splits.choose_holdout(lines.drop("season"), LINE_KEY))
    return _select_split(
        lines, splits.choose_holdout(lines, LINE_KEY), fallback.alias("fallback_split")
    )


def ridge_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit each market's model and return its coefficients without saving it."""
    models = training.fit_models(load_examples(spark, data_dir))
    rows = [
        (model.market.name, *term)
        for model in models
        for term in model.linear.terms.items()
    ]
    return create_small_df(spark, rows, "market string, term string, weight double")


def ridge_predict(
    spark: SparkSession, data_dir: str, market: Market = RECEPTIONS
) -> DataFrame:
    """Fit the market's model and return predictions for both training and test rows."""
    [examples] = load_examples(spark, data_dir, [market])
    [model] = training.fit_models([examples])
    return training.score(examples.rows, model).select(*LINE_KEY, IS_TEST, LABEL, "mu")


def holdout_rmse(
    spark: SparkSession, data_dir: str, market: Market = RECEPTIONS
) -> DataFrame:
    """Return the row count and model RMSE for the training and test splits."""
    predictions_df = ridge_predict(spark, data_dir, market)
    return predictions_df.groupBy(IS_TEST).agg(
        F.count("*").alias("row_count"), rmse_of(F.col(LABEL) - F.col("mu"))
    )


def sigma_with_floor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each market's test RMSE, sigma floor and sigma (the larger of the two)."""
    models = training.fit_models(load_examples(spark, data_dir))
    rows = [
        (model.market.name, model.rmse, model.market.sigma_floor, model.sigma)
        for model in models
    ]
    return create_small_df(
        spark, rows, "market string, rmse double, sigma_floor double, sigma double"
    )


def save_model(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Train and save the receptions model, and return the reloaded weights."""
    return train_market(spark, data_dir, out_dir, RECEPTIONS)


def write_model_metadata(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Train and save all models, and return their stored metadata."""
    store = ModelStore.of(Warehouse.at(spark, out_dir))
    training.train_and_save(load_examples(spark, data_dir), store)
    fields = ("features", "sigma", "built_at_utc", "model", "target")
    rows = [
        (market.name, *map(store.metadata(market).get, fields)) for market in MARKETS
    ]
    schema = (
        "market string, features array<string>, sigma double, built_at_utc string, model string, "
        "target string"
    )
    return create_small_df(spark, rows, schema)


def _build_training_table(
    spark: SparkSession, data_dir: str, market: Market
) -> DataFrame:
    with load_history_seasons(spark, data_dir).held() as seasons:
        features_df = materialize(features.history_features(seasons, [market]))
    return features.training_table(
        features_df, market, features.compute_median_fill_values(features_df, [market])
    )


def _select_split(lines: DataFrame, is_test: Column, *extra_cols: Column) -> DataFrame:
    return lines.select(*LINE_KEY, "season", splits.split_name(is_test), *extra_cols)
