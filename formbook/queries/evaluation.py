"""Model evaluation and feature diagnostics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from formbook.plans import evaluation, tuning
from formbook.queries.inputs import load_examples
from formbook.queries.training import holdout_predictions


def sigma_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the calibration of each market's sigma against the holdout residuals, per position."""
    return evaluation.sigma_calibration(holdout_predictions(spark, data_dir))


def weekly_error_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each model's holdout error by week, to show when it needs retraining."""
    return evaluation.weekly_errors(holdout_predictions(spark, data_dir))


def residual_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate holdout residual quantiles, for intervals that do not assume normality."""
    return evaluation.residual_quantiles(holdout_predictions(spark, data_dir))


def baseline_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each model with simple mean baselines on the holdout seasons."""
    return evaluation.compare_with_baselines(load_examples(spark, data_dir))


def feature_drift_by_season(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each feature's per-season mean with its training mean to detect feed changes."""
    return evaluation.feature_drift(load_examples(spark, data_dir))


def feature_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations among each market's features and label."""
    return evaluation.feature_correlations(load_examples(spark, data_dir))


def walk_forward_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each season with a model trained on all prior seasons."""
    return tuning.walk_forward(load_examples(spark, data_dir))


def ridge_alpha_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search for the best ridge alpha per market without using the holdout seasons."""
    return tuning.search_alpha(load_examples(spark, data_dir))


def feature_ablation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each feature family's contribution by retraining without it."""
    return tuning.ablate_families(load_examples(spark, data_dir))
