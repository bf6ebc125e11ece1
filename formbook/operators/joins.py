"""Unions and skew-aware joins.

No broadcast hints are used: Spark broadcasts a side only if it estimates it to be small. Otherwise
the ``heavy`` keys supplied by the caller are salted, and adaptive query execution (AQE) splits any
other skewed partition.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from formbook.functions.columns import quoted
from formbook.operators.salting import (
    NO_HEAVY_KEYS,
    SALT,
    HeavyKeys,
    find_heavy_keys,
    assume_light_keys,
)
from formbook.operators.slicing import repartition_by_row_count, task_count

VALID_AFTER = "valid_after"
VALID_THROUGH = "valid_through"
_TASK = "_task"


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    key: Sequence[str],
    how: str = "left",
    heavy: HeavyKeys = NO_HEAVY_KEYS,
) -> DataFrame:
    """Left, inner, semi or anti join to a table with few rows per key. Null keys never match."""
    return _skew_aware_join(df, lookup_df, key, how, heavy)


def salted_lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    key: Sequence[str],
    salt_columns: Sequence[str],
    how: str = "left",
) -> DataFrame:
    """Run a :func:`lookup_join` with bounded task sizes, salting heavy keys by ``salt_columns``."""
    row_count = df.count()
    heavy = find_heavy_keys(df, [key], salt_columns, row_count=row_count)
    return _skew_aware_join(df, lookup_df, key, how, heavy, row_count=row_count)


def null_safe_lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    key: Sequence[str],
    heavy: HeavyKeys = NO_HEAVY_KEYS,
) -> DataFrame:
    """Left join to a table with one row per key, using null-safe equality.

    Unique keys partition evenly, so a shuffle hash join is safe and avoids sorting ``df``.
    """
    return _skew_aware_join(
        df, lookup_df.hint("shuffle_hash"), key, "left", heavy, equals="<=>"
    )


def clustered_lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    key: Sequence[str],
    heavy: HeavyKeys,
    *,
    group: Sequence[str],
    member: str,
    row_count: int,
) -> DataFrame:
    """Run a :func:`null_safe_lookup_join`, clustering the rows of each ``member`` of a ``group``.

    These rows are similar, so keeping them adjacent improves compression in a later shuffle.
    ``group`` is a subset of the join key. Rows are partitioned by ``group``, except for heavy
    groups, which are partitioned by the full key.
    """
    df, lookup_df, key = heavy.salt(df, lookup_df, key)
    num_tasks = task_count(df.sparkSession, row_count)
    partition_hash = F.when(heavy.is_heavy(group), F.hash(*key)).otherwise(
        F.hash(*group)
    )
    left, right = (
        side.select(
            F.pmod(partition_hash, num_tasks).alias(_TASK), "*"
        ).repartitionById(num_tasks, _TASK)
        for side in (df, lookup_df)
    )
    aliases = {name: f"_{name}_sought" for name in (_TASK, *key)}
    key_conditions = [F.col(name).eqNullSafe(F.col(aliases[name])) for name in key]
    joined_df = left.join(
        right.withColumnsRenamed(aliases).hint("shuffle_hash"),
        [F.col(_TASK) == F.col(aliases[_TASK]), *key_conditions],
        "left",
    )
    return joined_df.drop(_TASK, SALT, *aliases.values()).sortWithinPartitions(
        F.xxhash64(member)
    )


def skew_safe_inner_join(
    left: DataFrame,
    right: DataFrame,
    key: Sequence[str],
    heavy_left: HeavyKeys,
    heavy_right: HeavyKeys,
) -> DataFrame:
    """Inner join two DataFrames whose join key may be skewed on either or both sides."""
    salt_columns = []
    for heavy, salt_name in ((heavy_left, "_left_salt"), (heavy_right, "_right_salt")):
        *sides, salted_key = heavy.salt(left, right, key)
        right, left = (side.withColumnRenamed(SALT, salt_name) for side in sides)
        salt_columns += [salt_name] if SALT in salted_key else []
    key = [*key, *salt_columns]
    return lookup_join(left, right, key, "inner", assume_light_keys(key)).drop(
        *salt_columns
    )


def filter_by_keys(
    df: DataFrame,
    keys_df: DataFrame,
    *,
    present: bool = True,
    heavy: HeavyKeys = NO_HEAVY_KEYS,
) -> DataFrame:
    """Keep rows whose key is (or is not) in the distinct ``keys_df``, using null-safe equality."""
    how = "left_semi" if present else "left_anti"
    return _skew_aware_join(df, keys_df, keys_df.columns, how, heavy, equals="<=>")


def with_validity_range(
    series_df: DataFrame, key: Sequence[str], period: Sequence[str]
) -> DataFrame:
    """Convert one row per key and period into snapshots for :func:`as_of_join`.

    A snapshot is valid from its own period (exclusive) to that of the key's next one (inclusive).
    """
    current_period = F.struct(*period)
    next_period = F.lead(current_period).over(Window.partitionBy(*key).orderBy(*period))
    return series_df.withColumns(
        {VALID_AFTER: current_period, VALID_THROUGH: next_period}
    ).drop(*period)


def as_of_join(
    df: DataFrame,
    snapshots_df: DataFrame,
    key: Sequence[str],
    period: Sequence[str],
    heavy: HeavyKeys = NO_HEAVY_KEYS,
) -> DataFrame:
    """Left join each row to its key's latest snapshot from a strictly earlier period.

    A key has at most one snapshot per period, so the number of periods bounds the work per row.
    """
    current_period = F.struct(*period)
    is_effective = F.col(VALID_AFTER) < current_period
    not_expired = F.isnull(VALID_THROUGH) | (current_period <= F.col(VALID_THROUGH))
    joined_df = _skew_aware_join(
        df, snapshots_df, key, "left", heavy, also=is_effective & not_expired
    )
    return joined_df.drop(VALID_AFTER, VALID_THROUGH)


def _skew_aware_join(
    df: DataFrame,
    lookup_df: DataFrame,
    key: Sequence[str],
    how: str,
    heavy: HeavyKeys,
    *,
    equals: str = "=",
    also: Column | None = None,
    row_count: int | None = None,
) -> DataFrame:
    """Run an equi-join, salting it if ``heavy`` covers the key and otherwise relying on AQE.

    AQE splits a skewed join only if both sides come directly from the join's own shuffles and no
    downstream operator relies on them. A key not checked for skew is therefore wrapped in
    ``greatest(x, x)``, which prevents partitioning reuse. All other joins may share partitioning.
    """
    operand_template = "{0}" if heavy.covers(key) else "greatest({0}, {0})"
    df, lookup_df, key = heavy.salt(df, lookup_df, key)
    df, lookup_df = (
        repartition_by_row_count(side, row_count, key) for side in (df, lookup_df)
    )
    aliases = {name: f"_{name}_sought" for name in key}
    operands = [
        [operand_template.format(quoted(name)) for name in pair]
        for pair in aliases.items()
    ]
    key_condition = F.expr(
        " AND ".join(f"{left} {equals} {right}" for left, right in operands)
    )
    condition = key_condition if also is None else key_condition & also
    joined_df = df.join(lookup_df.withColumnsRenamed(aliases), condition, how)
    return joined_df.drop(SALT, *aliases.values())
