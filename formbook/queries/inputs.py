"""Shared input loaders for the predefined queries."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from formbook.markets import MARKETS, Market
from formbook.models.examples import Examples
from formbook.models.store import MarketModel, ModelStore
from formbook.plans.history import store_features, get_or_compute_fill_values
from formbook.plans.panel import Seasons, load_season_data
from formbook.plans.training import (
    compute_examples,
    build_examples_from_features,
    train_and_save,
)
from formbook.seasons import season_range
from formbook.sources.catalog import Catalog
from formbook.sources.warehouse import Warehouse

# Use a fixed season range so that query results do not depend on the run date.
YEARS = season_range(2015, 2025)


def load_current_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the cleaned stat lines from the current feed."""
    return Catalog(spark, data_dir).current_lines()


def load_history_seasons(
    spark: SparkSession, data_dir: str, keep: Sequence[str] = ()
) -> Seasons:
    """Load the stat lines and schedules for all history feeds."""
    catalog = Catalog(spark, data_dir)
    return load_season_data(catalog.feeds(), catalog.schedules(), YEARS, keep)


def load_examples(
    spark: SparkSession,
    data_dir: str,
    markets: Sequence[Market] = MARKETS,
    keep: Sequence[str] = (),
) -> list[Examples]:
    """Compute the training and test sets for the given markets."""
    return compute_examples(load_history_seasons(spark, data_dir, keep), markets, keep)


def load_stored_examples(
    warehouse: Warehouse, keep: Sequence[str] = ()
) -> list[Examples]:
    """Build the training and test sets for all markets from the stored features."""
    return build_examples_from_features(
        warehouse.features.read(),
        get_or_compute_fill_values(warehouse, MARKETS),
        MARKETS,
        keep,
    )


def build_and_load_models(seasons: Seasons, warehouse: Warehouse) -> list[MarketModel]:
    """Store the features, train and save a model per market, and return the reloaded models."""
    store_features(seasons, warehouse, MARKETS)
    return train_and_load(load_stored_examples(warehouse), warehouse)


def train_and_load(
    markets: Sequence[Examples], warehouse: Warehouse
) -> list[MarketModel]:
    """Train and save a model per market, then reload the models from the store."""
    store = ModelStore.of(warehouse)
    train_and_save(markets, store)
    return [store.load(examples.market) for examples in markets]
