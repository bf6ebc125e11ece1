"""Check approximate queries and models against exact reference results."""

import numpy as np
from formbook.queries.audits import season_summary_approx
from formbook.queries.evaluation import residual_quantiles_approx
from formbook.queries.inputs_sql import LINES
from formbook.queries.training import nonlinear_challenger, poisson_receptions_model
from formbook.queries.training_sql import HOLDOUT_PREDICTIONS_SQL
from tests.compare import run_sql

EXACT_COUNTS_SQL = f"""
WITH {LINES}
SELECT season, count(*) AS row_count, count(DISTINCT player) AS players,
    count(DISTINCT opp) AS defenses,
    count(DISTINCT (player, opp)) FILTER (player IS NOT NULL AND opp IS NOT NULL) AS matchups
FROM lines GROUP BY ROLLUP (season)
"""


def assert_is_near_quantile(values, estimate, quantile, tolerance):
    assert values.min() - 1e-9 <= estimate <= values.max() + 1e-9
    assert (values < estimate - 1e-9).sum() <= (quantile + tolerance) * len(values) + 1
    assert (values > estimate + 1e-9).sum() <= (1 - quantile + tolerance) * len(
        values
    ) + 1


def join_ridge_predictions(predictions_df, market, data_dir):
    ridge_pdf = (
        run_sql(HOLDOUT_PREDICTIONS_SQL, data_dir)
        .to_pandas()
        .query("market == @market")
    )
    joined_pdf = predictions_df.toPandas().merge(
        ridge_pdf, on=["feed", "row_id", "y"], suffixes=("", "_exact")
    )
    assert len(joined_pdf) == len(ridge_pdf)
    return joined_pdf


def rmse(errors):
    return np.sqrt((errors**2).mean())


def test_approximate_season_counts_are_within_tolerance(spark, data_dir, league_dir):
    for input_dir in (data_dir, league_dir):
        exact = {
            row["season"]: row
            for row in run_sql(EXACT_COUNTS_SQL, input_dir).to_pylist()
        }
        estimates = season_summary_approx(spark, input_dir).collect()
        assert len(estimates) == len(exact)
        for row in estimates:
            assert row.row_count == exact[row.season]["row_count"]
            for name in ("players", "defenses", "matchups"):
                assert abs(row[name] - exact[row.season][name]) <= 0.03 * row[name]


def test_approximate_residual_quantiles_are_within_tolerance(spark, data_dir):
    exact = (
        run_sql(HOLDOUT_PREDICTIONS_SQL, data_dir)
        .to_pandas()
        .fillna({"position": "none"})
    )
    groups = (exact.y - exact.mu).groupby([exact.market, exact.position])
    estimates = (
        residual_quantiles_approx(spark, data_dir)
        .fillna({"position": "none"})
        .collect()
    )
    assert len(estimates) == 5 * len(groups)
    for row in estimates:
        residuals = groups.get_group((row.market, row.position))
        assert row.n_test == len(residuals)
        assert_is_near_quantile(residuals, row.residual, row.pct / 100, 0.002)


def test_challenger_rmse_is_comparable_to_ridge(spark, data_dir):
    pdf = join_ridge_predictions(
        nonlinear_challenger(spark, data_dir), "player_rush_yds", data_dir
    )
    np.testing.assert_allclose(pdf.ridge_mu, pdf.mu_exact, atol=1e-8)
    assert rmse(pdf.y - pdf.mu) < min(1.05 * rmse(pdf.y - pdf.ridge_mu), pdf.y.std())


def test_poisson_predictions_are_positive_with_rmse_comparable_to_ridge(
    spark, data_dir
):
    pdf = join_ridge_predictions(
        poisson_receptions_model(spark, data_dir), "player_receptions", data_dir
    )
    assert (pdf.mu > 0).all()
    assert rmse(pdf.y - pdf.mu) < 1.05 * rmse(pdf.y - pdf.mu_exact)
