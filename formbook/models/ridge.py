"""Ridge regression from moments, so that one pass over the rows serves any number of fits."""

from __future__ import annotations

import math
import sys
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from formbook.operators.moments import MOMENTS, Moments, group_moments
from formbook.schema import IS_TEST, LABEL

# Tasks run code of this module; it travels with them, so executors need not have it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

ALPHA = 2.0

_GROUP_FIT_SCHEMA = (
    "n_train long, n_test long, intercept double, weights map<string, double>, "
    "rmse double, pooled_rmse double"
)


@dataclass(frozen=True)
class LinearModel:
    """An intercept, and a weight per feature in the feature's own units."""

    intercept: float
    weights: Mapping[str, float]

    @property
    def terms(self) -> dict[str, float]:
        return {"intercept": self.intercept, **self.weights}

    def predict(self, value_of: Callable[[str], Column] = F.col) -> Column:
        """The prediction as a native expression. It is not clamped and can be negative."""
        products = (value_of(name) * weight for name, weight in self.weights.items())
        return sum(products, F.lit(self.intercept))

    def rmse(self, rows: Moments) -> float:
        """The root mean squared error on the rows that the moments describe."""
        rows = rows.select([*self.weights, LABEL])
        mix = np.array([*self.weights.values(), -1.0])
        bias = self.intercept + mix @ rows.mean
        return math.sqrt(max(mix @ rows.scatter @ mix, 0.0) / rows.n + bias**2)


def fit_ridge(
    rows: Moments, features: Sequence[str], alpha: float = ALPHA
) -> LinearModel:
    """Minimise the squared errors in the label plus ``alpha`` times the squared weights.

    Features are not scaled and the intercept is not penalised. A constant feature gets weight 0.
    """
    if alpha <= 0:
        raise ValueError(f"The penalty must be positive, not {alpha}")
    rows = rows.select([*features, LABEL])
    equations = rows.scatter[:-1, :-1] + alpha * np.eye(len(features))
    weights = np.linalg.solve(equations, rows.scatter[:-1, -1])
    intercept = rows.mean[-1] - weights @ rows.mean[:-1]
    return LinearModel(
        float(intercept), dict(zip(features, weights.tolist(), strict=True))
    )


def fit_ridge_by_group(
    rows: DataFrame,
    group: str,
    features: Sequence[str],
    pooled: LinearModel | None = None,
    alpha: float = ALPHA,
) -> DataFrame:
    """Fit and test one model per group that has training rows, all of it on the executors.

    Returns the group, ``n_train``, ``n_test``, ``intercept``, ``weights``, the model's test
    ``rmse``, and ``pooled_rmse``, the error of the ``pooled`` model on the same rows.
    """
    names = [*features, LABEL]
    schema = StructType([rows.schema[group], *StructType.fromDDL(_GROUP_FIT_SCHEMA)])
    arrow_schema = to_arrow_schema(schema)

    def fit(halves: dict) -> dict:
        train = Moments.unpack(names, halves["train"])
        test = Moments.unpack(names, halves["test"]) if halves["test"] else None
        model = fit_ridge(train, features, alpha)
        return {
            group: halves[group],
            "n_train": train.n,
            "n_test": test.n if test else 0,
            "intercept": model.intercept,
            "weights": model.weights,
            "rmse": model.rmse(test) if test else None,
            "pooled_rmse": pooled.rmse(test) if test and pooled else None,
        }

    def fit_all(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_pylist(
                list(map(fit, batch.to_pylist())), arrow_schema
            )

    is_test, moments = F.col(IS_TEST), F.col(MOMENTS)
    return (
        group_moments(rows, [group, IS_TEST], names)
        .groupBy(group)
        .agg(
            F.max(F.when(~is_test, moments)).alias("train"),
            F.max(F.when(is_test, moments)).alias("test"),
        )
        .where(F.isnotnull("train"))
        .mapInArrow(fit_all, schema)
    )
