import json
from dataclasses import replace
from datetime import UTC, datetime
from pathlib import Path

import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from formbook.errors import MissingOutputError, TrainingError
from formbook.markets import PASS_YARDS, RECEPTIONS, RUSH_YARDS, Market
from formbook.models.examples import prepare_examples
from formbook.models.poisson import fit_poisson
from formbook.models.ridge import LinearModel
from formbook.models.store import ModelStore
from formbook.plans.training import fit_models, score, train_markets
from formbook.plans.tuning import search_alpha, search_window_widths, walk_forward
from formbook.plans.variants import refit_on_all_rows, train_challenger
from formbook.sources.feeds import clean_lines


@pytest.fixture
def table(spark):
    """Return four seasons of data whose label is a noisy step function of `receptions_l3`.

    Most feature columns are omitted.
    """
    return spark.range(0, 800, 1, 3).selectExpr(
        "'made-up' AS feed",
        "id AS row_id",
        "2020 + id % 4 AS season",
        "if(id % 5 = 0, NULL, double(id % 3 = 0)) AS is_home",
        "if(id % 50 = 0, 'junk', string(3 + id % 9)) AS days_rest",
        "double(id % 7 - 1) AS receptions_l3",
        "if(id % 7 > 3, 9, 0) + double(id % 11 - 1) / 4 AS y",
    )


def fit_model(df, market=RECEPTIONS):
    [model] = fit_models([prepare_examples(df, market)])
    return model


def test_model_minimizes_ridge_loss_on_training_seasons(table):
    examples = prepare_examples(table, RECEPTIONS)
    model = fit_model(table)
    scored = score(examples.rows, model).toPandas()
    train = scored[scored.season < 2022]
    test = scored[scored.season >= 2022]
    residuals = train.y - train.mu
    assert residuals.sum() == pytest.approx(0, abs=1e-9)
    for feature, weight in model.linear.weights.items():
        assert residuals @ train[feature] == pytest.approx(2 * weight, abs=1e-8)
    assert (model.n_train, model.n_test, model.linear.weights["targets_l5"]) == (
        400,
        400,
        0,
    )
    assert (
        model.sigma
        == model.rmse
        == pytest.approx(np.sqrt(((test.y - test.mu) ** 2).mean()))
    )


def test_sigma_is_clamped_to_market_minimum(table):
    constant_label_df = table.withColumn("y", F.lit(3.0))
    assert fit_model(constant_label_df, PASS_YARDS).sigma == 35
    assert fit_model(constant_label_df, Market("player_carries", "carries")).sigma == 1


@pytest.mark.parametrize("dropped", [["season"], ["season", "feed"]])
def test_holds_out_20_percent_without_season_column(table, dropped):
    model = fit_model(table.where("row_id > 3").drop(*dropped))
    assert (model.n_train, model.n_test) == (636, 160)


def test_invalid_training_data_raises_training_error(table):
    for invalid_df in (table.where("season >= 2022"), table.limit(0), table.drop("y")):
        with pytest.raises(TrainingError, match=RECEPTIONS.name):
            fit_model(invalid_df)


def test_missing_table_aborts_run_and_keeps_earlier_models(table, warehouse):
    for market in (RECEPTIONS, PASS_YARDS):
        warehouse.training_table(market).overwrite(table)
    with pytest.raises(MissingOutputError, match="train_player_rush_yds"):
        train_markets(warehouse, [RECEPTIONS, RUSH_YARDS, PASS_YARDS])
    assert ModelStore.of(warehouse).load(RECEPTIONS).n_train == 400
    with pytest.raises(MissingOutputError, match="train it first"):
        ModelStore.of(warehouse).load(PASS_YARDS)


def test_model_is_visible_only_after_metadata_is_published(table, warehouse):
    store = ModelStore.of(warehouse)
    old_model = fit_model(table)
    store.save(old_model, built_at=datetime(2024, 9, 8, 17, tzinfo=UTC))
    assert json.loads(
        Path(store.folder, RECEPTIONS.name, "metadata.json").read_text()
    ) == {
        "features": list(RECEPTIONS.features),
        "sigma": old_model.sigma,
        "built_at_utc": "2024-09-08T17:00:00Z",
        "model": "Ridge(alpha=2.0)",
        "target": "y",
        "weights_file": "weights-a.json",
    }
    new_model = replace(
        old_model, linear=LinearModel(1.0, {"days_rest": 0.5}), sigma=9.0
    )
    weights_file = store.write_weights(new_model)
    assert store.load(RECEPTIONS) == old_model
    store.publish(new_model, weights_file)
    assert store.load(RECEPTIONS) == new_model


def test_refitted_models_are_stored_separately_with_holdout_sigma(table, warehouse):
    refit_on_all_rows([prepare_examples(table, RECEPTIONS)], warehouse)
    refitted = ModelStore.of(warehouse, "refitted_models").load(RECEPTIONS)
    assert (refitted.n_train, refitted.sigma) == (
        800,
        pytest.approx(fit_model(table).sigma),
    )
    assert not Path(ModelStore.of(warehouse).folder).exists()


def test_tuning_returns_no_scores_with_insufficient_history(table):
    assert search_alpha(
        [prepare_examples(table.where("season > 2020"), RECEPTIONS)]
    ).isEmpty()
    assert walk_forward(
        [prepare_examples(table.where("season = 2020"), RECEPTIONS)]
    ).isEmpty()
    width_scores = search_window_widths(
        clean_lines(table), ["carries"], max_width=2
    ).collect()
    assert sorted(map(tuple, width_scores)) == [
        ("carries", width, 0, None, None) for width in (1, 2)
    ]


def test_poisson_model_minimizes_penalized_loss(table):
    examples = prepare_examples(table, RECEPTIONS)
    model = fit_poisson(examples)
    train = examples.train.withColumn("mu", model.predict()).toPandas()
    residuals = train.y.clip(lower=0) - train.mu
    assert residuals.sum() == pytest.approx(0, abs=1e-7)
    for name, weight in model.score.weights.items():
        values = (
            train[name]
            if name in ("is_home", "days_rest")
            else np.log1p(train[name].clip(0))
        )
        assert residuals @ values == pytest.approx(2 * weight, abs=1e-7)


def test_poisson_model_allows_constant_features_but_requires_positive_counts(table):
    no_features_df = table.select("season", F.lit(np.e).alias("y"))
    assert fit_poisson(
        prepare_examples(no_features_df, RECEPTIONS)
    ).score.intercept == pytest.approx(1)
    with pytest.raises(TrainingError, match="positive count"):
        fit_poisson(
            prepare_examples(no_features_df.withColumn("y", F.lit(-1)), RECEPTIONS)
        )


def test_forest_outperforms_ridge_on_step_function(table, warehouse):
    examples = prepare_examples(table, RECEPTIONS)
    predictions = train_challenger(examples, warehouse).toPandas()
    forest_rmse, ridge_rmse = (
        np.sqrt(((predictions.y - mu) ** 2).mean())
        for mu in (predictions.mu, predictions.ridge_mu)
    )
    assert forest_rmse < ridge_rmse

    model_dir = warehouse.path(f"forests/{RECEPTIONS.name}")
    summary = json.loads(Path(model_dir, "summary.json").read_text())
    assert summary == {
        "features": list(RECEPTIONS.features),
        "rmse": pytest.approx(forest_rmse),
    }
    reloaded = (
        PipelineModel.load(model_dir)
        .transform(examples.test.drop("y"))
        .select("mu")
        .toPandas()
    )
    assert sorted(reloaded.mu) == sorted(predictions.mu)
