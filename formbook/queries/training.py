"""Queries that train and save models."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from formbook.markets import RECEPTION_YARDS, RECEPTIONS, RUSH_YARDS, Market
from formbook.models.store import ModelStore
from formbook.operators.splits import (
    SEED,
    TEST_FRACTION,
    seeded_sample_condition,
    split_name,
)
from formbook.plans import rebuild, training, variants
from formbook.plans.history import build_history
from formbook.queries.inputs import (
    YEARS,
    load_examples,
    load_current_lines,
    load_history_seasons,
)
from formbook.schema import LINE_KEY, PERIOD
from formbook.sources.catalog import Catalog
from formbook.sources.warehouse import Warehouse


def train_all_markets(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build all training tables, train and save a ridge model on each, and return a summary."""
    warehouse = Warehouse.at(spark, out_dir)
    build_history(load_history_seasons(spark, data_dir), warehouse)
    training.train_markets(warehouse)
    return training.describe_models(ModelStore.of(warehouse))


def train_market(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    market: Market = RECEPTION_YARDS,
) -> DataFrame:
    """Build one market's table, train and save its model, and return the reloaded weights."""
    warehouse = Warehouse.at(spark, out_dir)
    build_history(load_history_seasons(spark, data_dir), warehouse, [market])
    training.train_markets(warehouse, [market])
    return training.list_weights(ModelStore.of(warehouse), market)


def rebuild_and_retrain(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    interrupt_after: Sequence[rebuild.Step] = (),
) -> DataFrame:
    """Build all tables and models in one job and return a summary of the stored outputs.

    To test recovery, the job is aborted and restarted after each step in ``interrupt_after``.
    """
    catalog = Catalog(spark, data_dir)
    warehouse = Warehouse.at(spark, out_dir)
    for stop_step in interrupt_after:
        for step in rebuild.rebuild_steps(catalog, warehouse, YEARS):
            if step == stop_step:
                break
    rebuild.rebuild_and_retrain(catalog, warehouse, YEARS)
    return rebuild.describe_outputs(warehouse)


def holdout_predictions(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Train and save each market's model, then score its holdout rows with the saved model."""
    datasets = load_examples(spark, data_dir)
    store = ModelStore.of(Warehouse.at(spark, out_dir))
    training.train_and_save(datasets, store)
    return training.score_holdout(datasets, store)


def split_seeded_random(
    spark: SparkSession,
    data_dir: str,
    fraction: float = TEST_FRACTION,
    seed: int = SEED,
) -> DataFrame:
    """Split the current feed reproducibly into ``train`` and an exact fraction of ``test`` rows."""
    lines = load_current_lines(spark, data_dir)
    return lines.select(
        "row_id",
        *PERIOD,
        split_name(seeded_sample_condition(lines, LINE_KEY, fraction, seed)),
    )


def refit_on_all_seasons(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Save models refitted on all seasons for upcoming games; return refit and holdout weights."""
    return variants.refit_on_all_rows(
        load_examples(spark, data_dir), Warehouse.at(spark, out_dir)
    )


def ridge_by_position(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Save a model and sigma per market and position, and compare each with the pooled model."""
    datasets = load_examples(spark, data_dir)
    warehouse = Warehouse.at(spark, out_dir)
    models_df = variants.train_by_group(
        datasets, "position", warehouse, training.fit_models(datasets)
    )
    return models_df.drop("intercept", "weights")


def ridge_by_league(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Save a model per market and league, and return each model's home advantage and metrics."""
    datasets = load_examples(spark, data_dir, keep=["league_id"])
    models_df = variants.train_by_group(
        datasets, "league_id", Warehouse.at(spark, out_dir)
    )
    home_weight = models_df["weights"]["is_home"].alias("home_weight")
    return models_df.select(
        "market",
        "league_id",
        "n_train",
        "n_test",
        "intercept",
        home_weight,
        "rmse",
        "sigma",
    )


def poisson_receptions_model(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Save a Poisson model for receptions and return its strictly positive mean per test row."""
    [examples] = load_examples(spark, data_dir, [RECEPTIONS])
    return variants.train_count_model(examples, Warehouse.at(spark, out_dir))


def nonlinear_challenger(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Save a random forest for rushing yards and compare its test predictions with ridge's."""
    [examples] = load_examples(spark, data_dir, [RUSH_YARDS])
    return variants.train_challenger(examples, Warehouse.at(spark, out_dir))
