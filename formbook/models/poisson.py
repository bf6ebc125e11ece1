"""Poisson regression for count stats. Predicted means are always positive."""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from formbook.errors import MissingOutputError, TrainingError
from formbook.models.examples import Examples
from formbook.models.ridge import LinearModel
from formbook.schema import LABEL, SCHEDULE_CONTEXT
from formbook.sources import files

_MAX_STEPS = 100


@dataclass(frozen=True)
class PoissonModel:
    """A log-link model over the schedule context and ``log1p`` of the historical mean features."""

    score: LinearModel

    def predict(self) -> Column:
        return F.exp(self.score.predict(_transform_feature))

    def save(self, spark: SparkSession, path: str) -> None:
        payload = {
            "features": list(self.score.weights),
            "weights": list(self.score.weights.values()),
            "intercept": self.score.intercept,
        }
        files.write_json(spark, path, payload)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> PoissonModel:
        payload = files.read_json(spark, path)
        if payload is None:
            raise MissingOutputError(f"No count model at {path}; train it first")
        weights = dict(zip(payload["features"], payload["weights"], strict=True))
        return cls(LinearModel(payload["intercept"], weights))


def fit_poisson(examples: Examples, penalty: float = 1.0) -> PoissonModel:
    """Minimise the negative log-likelihood plus ``penalty`` times the sum of squared weights.

    The intercept is not penalised, and negative labels are clipped to 0.

    Raises:
        TrainingError: If no training label is positive, since the optimal mean would then be 0.
    """
    features = examples.market.features
    train_df = examples.train.select(
        *[_transform_feature(name).alias(name) for name in features],
        F.greatest(LABEL, F.lit(0.0)).alias(LABEL),
    ).persist()
    try:
        variance_checks = [F.min(name) < F.max(name) for name in features]
        n, label_sum, *has_variance = train_df.agg(
            F.count("*"), F.sum(LABEL), *variance_checks
        ).first()
        if not label_sum:
            raise TrainingError(
                f"No training row of {examples.market.name} has a positive count"
            )
        # Drop constant features: their optimal weight is 0, and they make MLlib's system singular.
        selected = [
            name for name, varies in zip(features, has_variance, strict=True) if varies
        ]
        fitted = (
            _fit(train_df, selected, penalty, label_sum)
            if selected
            else LinearModel(math.log(label_sum / n), {})
        )
    finally:
        train_df.unpersist()
    weights = {name: fitted.weights.get(name, 0.0) for name in features}
    return PoissonModel(LinearModel(fitted.intercept, weights))


def _fit(
    df: DataFrame, features: list[str], penalty: float, label_sum: float
) -> LinearModel:
    # Rescale regParam: MLlib halves the penalty and multiplies it by the sum of the fitted means,
    # which equals the sum of the labels at the optimum.
    estimator = GeneralizedLinearRegression(
        family="poisson",
        labelCol=LABEL,
        regParam=2 * penalty / label_sum,
        tol=1e-9,
        maxIter=_MAX_STEPS,
    )
    model = estimator.fit(
        VectorAssembler(inputCols=features, outputCol="features").transform(df)
    )
    if model.summary.numIterations >= _MAX_STEPS:
        raise TrainingError(f"The count model did not settle in {_MAX_STEPS} steps")
    weights = model.coefficients.toArray().tolist()
    return LinearModel(model.intercept, dict(zip(features, weights, strict=True)))


def _transform_feature(name: str) -> Column:
    return (
        F.col(name)
        if name in SCHEDULE_CONTEXT
        else F.log1p(F.greatest(name, F.lit(0.0)))
    )
