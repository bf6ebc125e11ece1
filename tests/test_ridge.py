import re

import numpy as np
import pyarrow as pa
import pytest
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression

from formbook.models.ridge import fit_ridge, fit_ridge_by_group
from formbook.operators import moments
from formbook.operators.moments import Moments, combine_moments, group_moments
from formbook.sources.literals import create_small_df
from tests.helpers import physical_plan

COLUMNS = ("a", "b", "flat", "y")
SCHEMA = "a double, b double, flat double, y double"


@pytest.fixture(scope="module")
def matrix():
    rng = np.random.default_rng(1)
    a = rng.normal(1e6, 2, 300)
    noise = rng.normal(size=(2, 300))
    return np.column_stack(
        [a, a / 3 + noise[0], np.full(300, 0.1), a * 2 + noise[1] * 5]
    )


def solve_least_squares(matrix, alpha):
    """Return the ridge intercept and weights, using least squares on a penalty-augmented matrix."""
    centered = matrix - matrix.mean(axis=0)
    n_features = matrix.shape[1] - 1
    design = np.vstack([centered[:, :-1], np.sqrt(alpha) * np.eye(n_features)])
    weights = np.linalg.lstsq(design, np.append(centered[:, -1], np.zeros(n_features)))[
        0
    ]
    return [matrix[:, -1].mean() - matrix[:, :-1].mean(axis=0) @ weights, *weights]


def test_fit_matches_hand_computed_example():
    train = Moments.of(["x", "y"], np.array([[0.0, 1], [1, 3], [2, 5]]))
    model = fit_ridge(train, ["x"])
    assert model.terms == pytest.approx({"intercept": 2, "x": 1})
    test = Moments.of(["x", "y"], np.array([[3.0, 8], [4, 2]]))
    assert model.rmse(test) == pytest.approx(3.535534)


def test_fit_on_combined_moments_matches_fit_on_full_data(matrix):
    combined = combine_moments(
        Moments.of(COLUMNS, chunk) for chunk in np.split(matrix, [1, 40, 290])
    )
    model = fit_ridge(combined, COLUMNS[:-1], 20)
    assert list(model.terms.values()) == pytest.approx(
        solve_least_squares(matrix, 20), rel=1e-7
    )
    assert model.weights["flat"] == 0 and combined.correlation("flat", "y") is None
    assert combined.correlation("a", "y") == pytest.approx(
        np.corrcoef(matrix[:, 0], matrix[:, 3])[0, 1]
    )


def test_fit_matches_mllib(spark, matrix):
    rows = (matrix - matrix[0])[:, [0, 1, 3]]
    df = create_small_df(spark, rows.tolist(), "a double, b double, label double")
    estimator = LinearRegression(
        solver="normal",
        standardization=False,
        regParam=2 * rows[:, 2].std() / len(rows),
    )
    mllib_model = estimator.fit(
        VectorAssembler(inputCols=["a", "b"], outputCol="features").transform(df)
    )
    model = fit_ridge(Moments.of(["a", "b", "y"], rows), ["a", "b"])
    assert list(model.terms.values()) == pytest.approx(
        [mllib_model.intercept, *mllib_model.coefficients], rel=1e-9
    )


def test_fit_rejects_non_positive_alpha(matrix):
    with pytest.raises(ValueError, match="positive"):
        fit_ridge(Moments.of(COLUMNS, matrix), ["a"], 0)


@pytest.mark.parametrize("groups_in_memory", [2, 10_000])
def test_group_moments_distinguishes_null_and_large_keys(
    spark, matrix, monkeypatch, groups_in_memory
):
    monkeypatch.setattr(moments, "_GROUPS_IN_MEMORY", groups_in_memory)
    keys = [None, 2**62, 2**62 + 1]
    rows = [(keys[i % 3], *row) for i, row in enumerate(matrix.tolist())]
    df = create_small_df(spark, rows, f"k long, {SCHEMA}").repartition(5)
    moments_by_key = dict(group_moments(df, ["k"], COLUMNS).collect())
    assert set(moments_by_key) == set(keys)
    for i, key in enumerate(keys):
        group = Moments.unpack(COLUMNS, moments_by_key[key])
        np.testing.assert_allclose(group.mean, matrix[i::3].mean(axis=0))
        np.testing.assert_allclose(
            group.scatter / group.n, np.cov(matrix[i::3].T, bias=True), atol=1e-9
        )


def test_fits_one_model_per_group(spark, matrix):
    labels = [("both", False)] * 150 + [("both", True)] * 100
    labels += [(None, False)] + [("untrained", True)] * 49
    rows = [(*label, *row) for label, row in zip(labels, matrix.tolist(), strict=True)]
    df = create_small_df(spark, rows, f"g string, is_test boolean, {SCHEMA}")
    fits = {fit.g: fit for fit in fit_ridge_by_group(df, "g", COLUMNS[:-1]).collect()}
    assert set(fits) == {"both", None}

    intercept, *weights = solve_least_squares(matrix[:150], 2)
    residuals = matrix[150:250, -1] - intercept - matrix[150:250, :-1] @ weights
    assert (fits["both"].n_train, fits["both"].n_test) == (150, 100)
    assert fits["both"].rmse == pytest.approx(np.sqrt(np.mean(residuals**2)))
    assert (fits[None].intercept, fits[None].n_test, fits[None].rmse) == (
        matrix[250, -1],
        0,
        None,
    )


def test_partial_moments_are_merged_in_bulk(matrix, monkeypatch):
    monkeypatch.setattr(Moments, "__add__", lambda *_: pytest.fail("merged one by one"))
    partials = [
        Moments.of(COLUMNS, chunk).pack() for chunk in np.array_split(matrix, 70)
    ]
    batch = pa.record_batch({"k": [1] * len(partials), "moments": partials})
    [merged] = moments._merge_sorted_moments([batch], COLUMNS, batch.schema)
    actual = Moments.unpack(COLUMNS, merged["moments"][0].as_py())
    expected = Moments.of(COLUMNS, matrix)
    assert actual.n == 300 and actual.deviation_of("flat") == 0
    np.testing.assert_allclose(actual.mean, expected.mean)
    np.testing.assert_allclose(actual.scatter, expected.scatter)


def test_row_values_are_passed_to_python_as_one_column(spark, matrix):
    df = create_small_df(
        spark, [(1, *row) for row in matrix.tolist()], f"k long, {SCHEMA}"
    )
    plan = physical_plan(group_moments(df, ["k"], COLUMNS))
    [udf_inputs] = re.findall(r"MapInArrow .*?\((k#\d+L, (?!moments).*?)\)#", plan)
    assert len(udf_inputs.split(", ")) == 2
