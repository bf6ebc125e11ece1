"""Training job: fit a ridge model per market, evaluate it on the holdout set and save it."""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from formbook.errors import MissingInputError, TrainingError
from formbook.markets import MARKETS, Market, predicted_stats, shared_mean_columns
from formbook.models.examples import (
    Examples,
    holdout_condition,
    compute_moments_by,
    prepare_examples,
    attach_shared_rows,
    union_by_market,
)
from formbook.models.ridge import ALPHA, fit_ridge
from formbook.models.store import MarketModel, ModelStore
from formbook.operators.joins import union_all
from formbook.operators.moments import Moments
from formbook.operators.passes import in_passes
from formbook.operators.splits import (
    HELD_OUT_SEASONS,
    number_duplicates,
    season_holdout,
    seeded_sample_condition,
)
from formbook.parallel import parallel_imap
from formbook.plans.features import (
    history_features,
    get_market_fill_values,
    compute_median_fill_values,
    training_table,
)
from formbook.plans.history import export_table_path
from formbook.plans.panel import Seasons
from formbook.schema import (
    IS_TEST,
    LABEL,
    LINE_COLUMNS,
    LINE_KEY,
    PERIOD,
    SCHEDULE_CONTEXT,
)
from formbook.sources import files
from formbook.sources.literals import create_small_df
from formbook.sources.scratch import materialize, materialize_numeric
from formbook.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

_DUPLICATE_INDEX_COL = "_copy"


def train_markets(
    warehouse: Warehouse, markets: Sequence[Market] = MARKETS, alpha: float = ALPHA
) -> None:
    """Train each market on its stored table, saving models in order until the first failure."""

    def fit_market(market: Market) -> list[MarketModel]:
        return fit_models([read_examples(warehouse, market)], alpha)

    for models in parallel_imap(warehouse.spark, fit_market, markets):
        _save_models(models, ModelStore.of(warehouse))


def read_examples(warehouse: Warehouse, market: Market) -> Examples:
    """Read the market's stored training table, clean it and split it into train and test sets."""
    table = warehouse.training_table(market)
    return prepare_examples(table.read(), market, table.notes().get("fills"))


def train_from_files(
    warehouse: Warehouse,
    folder: str,
    markets: Sequence[Market] = MARKETS,
    alpha: float = ALPHA,
) -> list[Examples]:
    """Train and save models from ``<folder>/train_<market>.parquet``, and return the examples."""
    market_examples = [
        read_external_examples(warehouse.spark, folder, market) for market in markets
    ]
    train_and_save(market_examples, ModelStore.of(warehouse), alpha)
    return market_examples


def read_external_examples(
    spark: SparkSession, folder: str, market: Market
) -> Examples:
    """Read an externally produced training table from a Parquet file or directory.

    Only ``y`` is required. Missing and invalid values default to 0. If a season-based holdout is
    not possible, exactly 20% of the rows are held out, even when the table has duplicate rows.
    """
    path = export_table_path(folder, market)
    if not files.exists(spark, path):
        raise MissingInputError(f"The training table {path} does not exist")
    df = spark.read.parquet(path)
    is_test = season_holdout(df)
    if is_test is None:
        df = _with_duplicate_index(df)
        is_test = seeded_sample_condition(df, sorted(df.columns))
    examples = prepare_examples(df, market, is_test=is_test)
    return replace(examples, rows=examples.rows.drop(_DUPLICATE_INDEX_COL))


def _with_duplicate_index(df: DataFrame) -> DataFrame:
    """Add an index that distinguishes duplicates. Unique line keys avoid shuffling full rows."""
    row_count = df.count()
    has_key = set(LINE_KEY) <= set(df.columns)
    if has_key and df.select(*LINE_KEY).distinct().count() == row_count:
        return df.withColumn(_DUPLICATE_INDEX_COL, F.lit(0).cast("long"))
    batches = in_passes(df, df.columns, row_count)
    return union_all(
        materialize(number_duplicates(batch, _DUPLICATE_INDEX_COL)) for batch in batches
    )


def compute_examples(
    seasons: Seasons,
    markets: Sequence[Market] = MARKETS,
    extra_columns: Sequence[str] = (),
) -> list[Examples]:
    """Compute what :func:`read_examples` returns after a build, without writing training tables."""
    required_columns = (
        *LINE_COLUMNS,
        *SCHEDULE_CONTEXT,
        *predicted_stats(markets),
        *shared_mean_columns(markets),
    )
    is_recent = (
        F.col("season") > max(seasons.facts.seasons, default=0) - HELD_OUT_SEASONS
    )
    with seasons.held() as staged_seasons:
        features = materialize_numeric(
            history_features(staged_seasons, markets).select(
                *required_columns, *extra_columns
            ),
            is_recent,
        )
    return build_examples_from_features(
        features, compute_median_fill_values(features, markets), markets, extra_columns
    )


def build_examples_from_features(
    features: DataFrame,
    fills: Mapping[str, float],
    markets: Sequence[Market] = MARKETS,
    extra_columns: Sequence[str] = (),
) -> list[Examples]:
    """Build each market's examples directly from the shared feature table."""
    is_test = holdout_condition(features)
    tables = {
        market: training_table(features, market, fills, extra_columns)
        for market in markets
    }
    market_examples = [
        prepare_examples(table, market, get_market_fill_values(fills, market), is_test)
        for market, table in tables.items()
    ]
    imputed_df = features.fillna(
        {column: fills[column] for column in shared_mean_columns(markets)}
    )
    return attach_shared_rows(market_examples, imputed_df.withColumn(IS_TEST, is_test))


def train_and_save(
    markets: Sequence[Examples], store: ModelStore, alpha: float = ALPHA
) -> None:
    _save_models(fit_models(markets, alpha), store)


def _save_models(models: Sequence[MarketModel], store: ModelStore) -> None:
    for model in models:
        store.save(model)
        log.info(
            "Saved the model of %s with sigma %.2f", model.market.name, model.sigma
        )


def fit_models(markets: Sequence[Examples], alpha: float = ALPHA) -> list[MarketModel]:
    """Fit and evaluate each market's model in a single pass over its rows."""
    split_moments = compute_moments_by(markets, IS_TEST)
    return [
        fit_model(examples, split_moments[examples.market], alpha)
        for examples in markets
    ]


def fit_model(
    examples: Examples, split_moments: Mapping[bool, Moments], alpha: float = ALPHA
) -> MarketModel:
    """Fit and evaluate a model from moments keyed by split (False for train, True for test)."""
    market = examples.market
    train = split_moments.get(False)
    test = split_moments.get(True)
    if train is None or test is None:
        raise TrainingError(
            f"No {'training' if train is None else 'test'} rows are left for {market.name}; "
            "the table needs seasons before the two that are held out"
        )
    linear = fit_ridge(train, market.features, alpha)
    rmse = linear.rmse(test)
    return MarketModel(
        market, linear, market.sigma(rmse), examples.fills, alpha, rmse, train.n, test.n
    )


def score(df: DataFrame, model: MarketModel) -> DataFrame:
    """Add the predicted mean ``mu`` and the error scale ``sigma`` to rows with cleaned features."""
    return df.withColumns({"mu": model.linear.predict(), "sigma": F.lit(model.sigma)})


def score_holdout(markets: Sequence[Examples], store: ModelStore) -> DataFrame:
    """Score each market's holdout set with its saved model."""
    columns = (*LINE_KEY, "player", "position", *PERIOD, LABEL, "mu", "sigma")
    return union_by_market(
        markets,
        lambda examples: score(examples.test, store.load(examples.market)).select(
            *columns
        ),
    )


def describe_models(
    store: ModelStore, markets: Sequence[Market] = MARKETS
) -> DataFrame:
    """Return one row per saved model with its metadata, row counts, RMSE and sigma."""
    rows = []
    for market in markets:
        model = store.load(market)
        metadata = store.metadata(market)
        metrics = (model.n_train, model.n_test, model.rmse, model.sigma)
        model_info = (metadata["model"], metadata["target"])
        rows.append((market.name, metadata["features"], *metrics, *model_info))
    schema = (
        "market string, features array<string>, n_train long, n_test long, rmse double, "
        "sigma double, model string, target string"
    )
    return create_small_df(store.spark, rows, schema)


def list_weights(store: ModelStore, market: Market) -> DataFrame:
    """Return one row per coefficient of a saved model, starting with the intercept."""
    model = store.load(market)
    terms = enumerate(model.linear.terms.items())
    rows = [(term, ordinal, weight, model.sigma) for ordinal, (term, weight) in terms]
    return create_small_df(
        store.spark, rows, "term string, ordinal int, weight double, sigma double"
    )
