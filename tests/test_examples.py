"""Test training all markets from shared features, using synthetic values and league data."""

from dataclasses import replace

import numpy as np
import pyarrow.parquet as pq
import pytest

from formbook.markets import MARKET_STATS, MARKETS, shared_mean_columns
from formbook.models import examples
from formbook.models.examples import compute_moments_by
from formbook.operators.moments import group_moments
from formbook.plans.training import build_examples_from_features
from formbook.queries.inputs import load_examples
from formbook.schema import IS_TEST, SCHEDULE_CONTEXT

MEANS = shared_mean_columns(MARKETS)


@pytest.fixture(scope="module")
def markets(spark):
    """Build per-market examples with column-specific values, nulls, NaNs, infinities and fill values."""
    numeric_exprs = [
        f"""CASE (id + {i}) % 19 WHEN 0 THEN NULL WHEN 1 THEN double('nan')
            WHEN 2 THEN double('inf') ELSE {i} + sin(id * {i}) END AS {name}"""
        for i, name in enumerate([*SCHEDULE_CONTEXT, *MARKET_STATS, *MEANS], 1)
    ]
    string_exprs = [
        f"'made-up' AS {name}" for name in ("feed", "player", "team", "opp", "position")
    ]
    features_df = spark.range(800, numPartitions=3).selectExpr(
        "id AS row_id",
        "2020 + id % 4 AS season",
        "id % 17 AS week",
        *string_exprs,
        *numeric_exprs,
    )
    return build_examples_from_features(
        features_df.localCheckpoint(), {name: i / 2 for i, name in enumerate(MEANS)}
    )


@pytest.mark.parametrize("column", [IS_TEST, "season"])
def test_computes_moments_for_all_markets_in_one_pass(markets, monkeypatch, column):
    calls = []
    monkeypatch.setattr(
        examples,
        "group_moments",
        lambda *args: calls.append(args) or group_moments(*args),
    )
    actual = compute_moments_by(markets, column)
    assert len(calls) == 1
    for dataset in markets:
        groups = dataset.rows.toArrow().to_pandas().groupby(column)
        assert set(actual[dataset.market]) == set(groups.groups)
        for key, group_pdf in groups:
            moments = actual[dataset.market][key]
            matrix = group_pdf[list(dataset.columns)].to_numpy()
            assert (moments.names, moments.n) == (dataset.columns, len(matrix))
            np.testing.assert_allclose(moments.mean, matrix.mean(axis=0))
            np.testing.assert_allclose(
                moments.scatter / moments.n, np.cov(matrix.T, bias=True)
            )


def test_moments_respect_per_market_row_filters(markets):
    first, second, *_ = markets
    actual = compute_moments_by(
        [replace(first, rows=first.rows.where("row_id < 100")), second], IS_TEST
    )
    assert [actual[dataset.market][True].n for dataset in (first, second)] == [50, 400]


def test_staged_features_use_separate_holdout_files_and_no_dictionary_encoding(
    spark, league_dir
):
    df = load_examples(spark, league_dir)[0].rows
    files = [pq.ParquetFile(path.removeprefix("file://")) for path in df.inputFiles()]
    seasons_per_file = [
        set(file.read(["season"])["season"].to_pylist()) for file in files
    ]
    first_holdout_season = max(map(max, seasons_per_file)) - 1
    holdout_flags = {
        frozenset(season >= first_holdout_season for season in seasons)
        for seasons in seasons_per_file
    }
    assert holdout_flags == {frozenset([True]), frozenset([False])}
    for file in files:
        column_chunk = file.metadata.row_group(0).column(
            file.schema.names.index(MEANS[0])
        )
        assert not column_chunk.has_dictionary_page
