"""Model variants: refits on all seasons, per-group models and alternative model types."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from formbook.models.examples import Examples, compute_moments_by, union_by_market
from formbook.models.forest import fit_forest, save_forest
from formbook.models.poisson import PoissonModel, fit_poisson
from formbook.models.ridge import fit_ridge, fit_ridge_by_group
from formbook.models.store import MarketModel, ModelStore
from formbook.operators.moments import combine_moments
from formbook.plans.evaluation import rmse_of
from formbook.plans.training import fit_model, fit_models
from formbook.schema import IS_TEST, LABEL, LINE_KEY
from formbook.sources.literals import create_small_df
from formbook.sources.warehouse import Warehouse


def refit_on_all_rows(markets: Sequence[Examples], warehouse: Warehouse) -> DataFrame:
    """Refit on both train and test rows, and return the weights alongside the holdout model's.

    Models are saved to ``refitted_models``. They reuse the holdout model's sigma because no unseen
    rows remain to estimate it from.
    """
    store = ModelStore.of(warehouse, "refitted_models")
    split_moments = compute_moments_by(markets, IS_TEST)
    rows = []
    for examples in markets:
        market = examples.market
        holdout_model, total_moments = fit_model(
            examples, split_moments[market]
        ), combine_moments(split_moments[market].values())
        linear = fit_ridge(total_moments, market.features)
        store.save(
            replace(holdout_model, linear=linear, n_train=total_moments.n, n_test=0)
        )
        rows += [
            (
                market.name,
                term,
                weight,
                holdout_model.linear.terms[term],
                total_moments.n,
                holdout_model.sigma,
            )
            for term, weight in linear.terms.items()
        ]
    schema = (
        "market string, term string, weight double, holdout_weight double, row_count long, "
        "sigma double"
    )
    return create_small_df(warehouse.spark, rows, schema)


def train_by_group(
    markets: Sequence[Examples],
    group: str,
    warehouse: Warehouse,
    pooled_models: Sequence[MarketModel] = (),
) -> DataFrame:
    """Fit a model and sigma per market and group, and write them to ``models_by_<group>``.

    If ``pooled_models`` has a model for the market, its per-group error is included as a baseline.
    """
    baselines = {model.market: model.linear for model in pooled_models}

    def fit_group_models(examples: Examples) -> DataFrame:
        market, rmse = examples.market, F.col("rmse")
        models_df = fit_ridge_by_group(
            examples.rows, group, market.features, baselines.get(market)
        )
        sigma = F.when(rmse < market.sigma_floor, market.sigma_floor).otherwise(rmse)
        return models_df.withColumn("sigma", sigma)

    table = warehouse.table(f"models_by_{group}")
    table.overwrite(union_by_market(markets, fit_group_models))
    return table.read()


def train_count_model(examples: Examples, warehouse: Warehouse) -> DataFrame:
    """Fit and save a Poisson model, and return its predicted mean ``mu`` for each test row."""
    path = warehouse.path(f"count_models/{examples.market.name}.json")
    fit_poisson(examples).save(warehouse.spark, path)
    mu = PoissonModel.load(warehouse.spark, path).predict()
    return examples.test.select(*LINE_KEY, LABEL, mu.alias("mu"))


def train_challenger(examples: Examples, warehouse: Warehouse) -> DataFrame:
    """Fit and save a random forest, and return its ``mu`` with ``ridge_mu`` for each test row."""
    [ridge], forest = fit_models([examples]), fit_forest(examples)
    scored_df = forest.transform(examples.test).select(
        *LINE_KEY, LABEL, ridge.linear.predict().alias("ridge_mu"), "mu"
    )
    rmse = scored_df.agg(rmse_of(F.col(LABEL) - F.col("mu"))).first()[0]
    save_forest(
        warehouse.spark, forest, warehouse.path(f"forests/{examples.market.name}"), rmse
    )
    return scored_df
