"""Exact window features over preceding rows, robust to heavily skewed keys.

All features in a call share one shuffle. Heavy keys are range-partitioned into slices (see
``slicing``), and each slice gets helper rows that carry state from earlier slices: lookback copies
of the last few rows for lags and rolling means, and an opening-totals row for running sums. Helper
rows sort before the slice's data rows and are dropped after the windows are evaluated.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from formbook.functions.columns import all_not_null
from formbook.operators.slicing import (
    MIN_SLICE_ROWS,
    Sample,
    repartition_by_row_count,
    draw_sizing_sample,
    slices_from_sample,
    task_count,
)

_SLICE = "_slice"
_ROLE = "_role"
_TOTALS = "_totals"
_OPENING, _LEAD_IN, _OWN = 0, 1, 2
_KEY_HASH = "_history_hash"
_RUN_HASH = "_run_hash"
_RUN_BITS = 20


@dataclass(frozen=True)
class Lag:
    """The value ``reach`` rows before the current row; nulls are not skipped."""

    name: str
    column: str
    reach: int = 1

    def over(self, window: WindowSpec, value: Column) -> Column:
        return F.lag(value, self.reach).over(window)


@dataclass(frozen=True)
class RollingMean:
    """The mean of up to ``reach`` preceding rows, excluding the current row."""

    name: str
    column: str
    reach: int

    def over(self, window: WindowSpec, value: Column) -> Column:
        return F.avg(value).over(window.rowsBetween(-self.reach, -1))

    def including_current(self, window: WindowSpec) -> Column:
        """Return the mean ending at the current row, which is the next row's feature value."""
        return F.avg(self.column).over(window.rowsBetween(1 - self.reach, 0))


@dataclass(frozen=True)
class RunningSum:
    """The sum of ``amount`` over all preceding rows; null if there are none."""

    name: str
    amount: Column


def running_count(name: str) -> RunningSum:
    """Build a feature that counts the preceding rows; its value is null if there are none."""
    return RunningSum(name, F.lit(1))


def rolling_means(
    column: str, window_sizes: Sequence[int], suffixes: Sequence[str] | None = None
) -> list[RollingMean]:
    """Build one mean per window size, named ``<column>_<suffix>`` (default suffix: ``l<size>``)."""
    suffixes = [f"l{size}" for size in window_sizes] if suffixes is None else suffixes
    return [
        RollingMean(f"{column}_{suffix}", column, size)
        for size, suffix in zip(window_sizes, suffixes, strict=True)
    ]


def with_history(
    df: DataFrame,
    key: Sequence[str],
    order: Sequence[str],
    window_features: Sequence[Lag | RollingMean] = (),
    *,
    running: Sequence[RunningSum] = (),
    running_by: Sequence[str] = (),
    simultaneous: Sequence[str] = (),
    enrich: Callable[[DataFrame], DataFrame] | None = None,
    restore: Callable[[DataFrame], DataFrame] | None = None,
    row_count: int | None = None,
    sample: Sample | None = None,
    min_slice_rows: int = MIN_SLICE_ROWS,
) -> DataFrame:
    """Add features over preceding rows with the same key. Rows with a null key have no history.

    Args:
        df: Input rows. Scanned more than once, so stage it first if costly or non-deterministic.
        key: The window partition columns.
        order: The window sort columns, ascending with nulls last. Should be unique within a key.
        window_features: Lags and rolling means over the last few rows.
        running: Running sums over all preceding rows that also match on ``running_by``.
        running_by: Additional partition columns for the running sums only.
        simultaneous: A prefix of ``order``. Rows that tie on these columns are excluded from each
            other's means and sums. A key's tied rows all go to one task.
        enrich: Adds lookup columns needed by ``window_features``, without dropping or duplicating
            rows. A join passed here runs once, instead of on every scan of ``df``.
        restore: Runs after the shuffle to decode the columns that ``enrich`` has encoded.
        row_count: The number of rows in ``df``, if known.
        sample: An existing sample of ``df`` to reuse.
        min_slice_rows: The approximate minimum number of rows per slice.
    """
    if any(feature.reach < 1 for feature in window_features):
        raise ValueError("A history feature must reach back at least one row")
    row_count = df.count() if row_count is None else row_count
    sample = sample or draw_sizing_sample(df, row_count, min_slice_rows)
    slices = slices_from_sample(sample, key, simultaneous or order)
    sliced_df = slices.number(df, _SLICE) if slices else df.withColumn(_SLICE, F.lit(0))

    work_df = sliced_df.withColumn(_ROLE, F.lit(_OWN))
    if slices and window_features:
        lookback = max(feature.reach for feature in window_features)
        lookback_df = _build_lookback_rows(
            sliced_df.filter(slices.is_cut), key, order, lookback
        )
        work_df = work_df.unionByName(lookback_df, allowMissingColumns=True)
    if enrich:
        work_df = enrich(work_df)
    if slices and running:
        opening_df = _build_opening_totals(
            sliced_df.filter(slices.is_cut), [*key, *running_by], running
        )
        work_df = work_df.unionByName(opening_df, allowMissingColumns=True)
    shuffle_key = [*key, _SLICE] if slices else key
    history_key = [*key, _SLICE]
    running_key = [*key, _SLICE, *running_by]
    has_key, has_running_key = all_not_null(key), all_not_null([*key, *running_by])
    if restore:
        work_df = restore(
            work_df.repartition(task_count(df.sparkSession, row_count), *shuffle_key)
        )
        work_df = _with_key_hashes(work_df, key, running_by)
        history_key = [_KEY_HASH, *history_key]
        running_key = [_RUN_HASH if running_by else _KEY_HASH, *running_key]
        # Each null-key row has its own window partition, which avoids copying every row to mask it.
        has_key = has_running_key = F.lit(True)
    else:
        work_df = repartition_by_row_count(work_df, row_count, shuffle_key)

    base_window = Window.orderBy(_ROLE, *map(F.asc_nulls_last, order))
    history_window = base_window.partitionBy(*history_key)
    running_window = base_window.partitionBy(*running_key).rowsBetween(
        Window.unboundedPreceding, -1
    )
    opening_columns = {name.lower() for name in (*key, *running_by)}

    def mask_opening_rows(column: str) -> Column:
        """Null the column in synthetic opening rows, only if needed: masks widen the shuffle."""
        if column.partition(".")[0].lower() in opening_columns:
            return F.when(F.col(_ROLE) != _OPENING, F.col(column))
        return F.col(column)

    def sum_preceding(spec: RunningSum) -> Column:
        opening_total = F.col(_TOTALS)[spec.name] if slices else None
        return F.sum(
            F.when(F.col(_ROLE) == _OWN, spec.amount).otherwise(opening_total)
        ).over(running_window)

    feature_exprs = {s.name: F.when(has_running_key, sum_preceding(s)) for s in running}
    feature_exprs |= {
        f.name: F.when(has_key, f.over(history_window, mask_opening_rows(f.column)))
        for f in window_features
    }
    work_df = work_df.withColumns(feature_exprs).filter(F.col(_ROLE) == _OWN)
    if simultaneous:
        tie_key = [*key, _SLICE, *simultaneous]
        mean_columns = [f.name for f in window_features if isinstance(f, RollingMean)]
        work_df = _propagate_first_values(
            work_df, [*tie_key, *running_by], order, [s.name for s in running]
        )
        work_df = _propagate_first_values(work_df, tie_key, order, mean_columns)
    return work_df.drop(_SLICE, _ROLE, _TOTALS, _KEY_HASH, _RUN_HASH)


def _with_key_hashes(
    df: DataFrame, key: Sequence[str], running_by: Sequence[str]
) -> DataFrame:
    """Add hashes to prefix the window partition keys. Rows with a null key get a unique ID instead.

    A numeric prefix resolves most sort comparisons; the key columns after it handle collisions.
    Because the two hashes differ, running sums are computed first and the many lag columns are
    never sorted. They differ only in their low bits, so the second sort gets nearly sorted input.
    """
    history_hash = F.xxhash64(*key).bitwiseXOR(
        F.shiftleft(F.col(_SLICE).cast("long"), _RUN_BITS)
    )
    running_hash = history_hash.bitwiseXOR(
        F.shiftrightunsigned(F.xxhash64(_SLICE, *running_by), 64 - _RUN_BITS)
    )
    unique_id = F.monotonically_increasing_id()
    return df.withColumns(
        {
            _KEY_HASH: F.when(all_not_null(key), history_hash).otherwise(unique_id),
            _RUN_HASH: F.when(
                all_not_null([*key, *running_by]), running_hash
            ).otherwise(unique_id),
        }
    )


def _propagate_first_values(
    df: DataFrame,
    group_key: Sequence[str],
    order: Sequence[str],
    columns: Sequence[str],
) -> DataFrame:
    """Overwrite ``columns`` with the values from the first row of each group."""
    base_window = Window.partitionBy(*group_key).orderBy(*map(F.asc_nulls_last, order))
    running_window = base_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return df.withColumns(
        {name: F.first(name).over(running_window) for name in columns}
    )


def _build_lookback_rows(
    df: DataFrame, key: Sequence[str], order: Sequence[str], lookback: int
) -> DataFrame:
    """For each slice, copy the ``lookback`` rows with the same key that immediately precede it."""
    desc_window = Window.partitionBy(*key, _SLICE).orderBy(
        *map(F.desc_nulls_first, order)
    )
    tail_df = df.withColumn("_age", F.row_number().over(desc_window)).filter(
        F.col("_age") <= lookback
    )

    # Copy each row to every later slice up to the one containing the row `lookback` positions
    # ahead. This matters when slices are shorter than the lookback.
    key_window = Window.partitionBy(*key)
    lead_slice = F.lead(_SLICE, lookback).over(
        key_window.orderBy(_SLICE, F.desc("_age"))
    )
    return (
        tail_df.withColumn(
            "_until", F.coalesce(lead_slice, F.max(_SLICE).over(key_window))
        )
        .filter(F.col("_until") > F.col(_SLICE))
        .withColumn(_SLICE, F.explode(F.sequence(F.col(_SLICE) + 1, "_until")))
        .withColumn(_ROLE, F.lit(_LEAD_IN))
        .drop("_age", "_until")
    )


def _build_opening_totals(
    df: DataFrame, key: Sequence[str], sums: Sequence[RunningSum]
) -> DataFrame:
    """Return one row per key and slice with the key's totals over all preceding slices."""
    running_window = (
        Window.partitionBy(*key)
        .orderBy(_SLICE)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    slice_totals_df = df.groupBy(*key, _SLICE).agg(
        *[F.sum(s.amount).alias(s.name) for s in sums]
    )
    return slice_totals_df.select(
        *key,
        _SLICE,
        F.lit(_OPENING).alias(_ROLE),
        F.struct(
            *[F.sum(s.name).over(running_window).alias(s.name) for s in sums]
        ).alias(_TOTALS),
    )
