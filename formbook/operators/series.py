"""Time series with one row per key and period.

Aggregating first limits each key to one row per period, regardless of its input row count, so
ordinary window functions over a series cannot be skewed.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from formbook.functions.columns import all_not_null
from formbook.operators.history import RollingMean


def period_totals(
    df: DataFrame, key: Sequence[str], period: Sequence[str], sums: Mapping[str, str]
) -> DataFrame:
    """Compute ``row_count`` and ``sums`` (output name to column) per non-null key and period."""
    sum_exprs = [F.sum(column).alias(name) for name, column in sums.items()]
    return (
        df.filter(all_not_null([*key, *period]))
        .groupBy(*key, *period)
        .agg(F.count("*").alias("row_count"), *sum_exprs)
    )


def with_prior_means(
    series_df: DataFrame,
    key: Sequence[str],
    period: Sequence[str],
    means: Sequence[RollingMean],
) -> DataFrame:
    """Add rolling means over each key's preceding periods, skipping periods that have no row."""
    window = Window.partitionBy(*key).orderBy(*period)
    return series_df.withColumns(
        {mean.name: mean.over(window, F.col(mean.column)) for mean in means}
    )
