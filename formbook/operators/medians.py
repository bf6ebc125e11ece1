"""Exact and approximate medians of many columns in a single table scan."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from formbook.functions.columns import merge_bucket, quoted
from formbook.functions.numbers import is_finite
from formbook.operators.history import RunningSum, with_history
from formbook.operators.tallies import value_counts
from formbook.sources.parquet import large_pass
from formbook.sources.scratch import staged

# (value, count) rows are very narrow, so a task can sort many of them.
_VALUES_PER_SLICE = 100_000
# A sketch of this size has a rank error under 0.02% with 99% confidence.
_SKETCH_SIZE = 16384


class Median(NamedTuple):
    """A column's count of non-missing values and their median, which is 0 if none is finite."""

    present: int = 0
    value: float = 0.0


def exact_medians(
    df: DataFrame, columns: Sequence[str], weight: Column | None = None
) -> dict[str, Median]:
    """Compute each column's exact median, averaging the two middle values for an even count.

    Spark's ``median`` holds all distinct values of a column in one task's memory. Here values are
    pre-aggregated into counts before the shuffle, and a sliced running sum locates the median.
    ``weight`` is an optional frequency weight: the number of times each row is counted.
    """
    with staged(
        value_counts(df, list(map(_nan_to_null, columns)), weight)
    ) as counts_df:
        column_stats = (
            counts_df.groupBy("column")
            .agg(
                F.sum("n").alias("present"),
                F.count("*").alias("distinct"),
                F.bool_or(is_finite(F.col("value"))).alias("any_finite"),
            )
            .collect()
        )
        non_null_counts = {stats.column: stats.present for stats in column_stats}
        total = F.lit([non_null_counts.get(index, 0) for index in range(len(columns))])[
            F.col("column")
        ]
        median_values = _medians_from_counts(
            counts_df, total, sum(stats.distinct for stats in column_stats)
        )
    medians = {
        columns[stats.column]: Median(
            stats.present, median_values[stats.column] if stats.any_finite else 0.0
        )
        for stats in column_stats
    }
    return {name: medians.get(name, Median()) for name in columns}


def approximate_medians(df: DataFrame, columns: Sequence[str]) -> dict[str, Median]:
    """Estimate medians with mergeable KLL sketches, whose cost does not grow with cardinality."""
    median_expr = F.kll_sketch_get_quantile_double("sketch", F.lit(0.5))
    with large_pass(df.sparkSession):
        estimates = (
            build_column_sketches(df, columns)
            .select("column", "present", median_expr)
            .collect()
        )
    medians = {columns[index]: Median(*stats) for index, *stats in estimates}
    return {name: medians.get(name, Median()) for name in columns}


def build_column_sketches(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the ``column`` index, count (``present``) and KLL ``sketch`` of each non-empty column.

    Partial sketches are merged by bucket first and then by column, so no task receives them all.
    """
    summaries = [
        F.struct(
            F.count(value).alias("present"),
            F.kll_sketch_agg_double(value, _SKETCH_SIZE).alias("sketch"),
        )
        for value in map(_nan_to_null, columns)
    ]
    return (
        df.withColumn("lane", merge_bucket())
        .groupBy("lane")
        .agg(F.array(*summaries).alias("summaries"))
        .select(F.posexplode("summaries").alias("column", "summary"))
        .filter(F.col("summary.present") > 0)
        .groupBy("column")
        .agg(
            F.sum("summary.present").alias("present"),
            F.expr(f"kll_merge_agg_double(summary.sketch, {_SKETCH_SIZE}) AS sketch"),
        )
    )


def _nan_to_null(name: str) -> Column:
    return F.expr(f"nanvl(double({quoted(name)}), NULL)")


def _medians_from_counts(
    counts_df: DataFrame, total: Column, row_count: int
) -> dict[int, float]:
    """Per column, average the one or two values whose cumulative count range spans the midpoint."""
    cumulative_df = with_history(
        counts_df,
        ["column"],
        ["value"],
        running=[RunningSum("below", F.col("n"))],
        row_count=row_count,
        min_slice_rows=_VALUES_PER_SLICE,
    )
    count_below = F.coalesce("below", F.lit(0))
    midpoint_df = cumulative_df.filter(
        total.between(2 * count_below, 2 * (count_below + F.col("n")))
    )
    return dict(midpoint_df.groupBy("column").agg(F.avg("value")).collect())
