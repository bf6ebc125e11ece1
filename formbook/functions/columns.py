"""Expressions that combine multiple columns of a row."""

from __future__ import annotations

import operator
from collections.abc import Callable, Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier."""
    return f"`{name.replace('`', '``')}`"


def coalesce_aliases(
    df: DataFrame, col_names: Sequence[str], default: str | None = None
) -> Column:
    """Coalesce the ``col_names`` present in ``df`` as strings, or use ``default`` if none exist."""
    exprs = [f"string({quoted(name)})" for name in col_names if name in df.columns]
    return (
        F.expr(f"coalesce({', '.join(exprs)})")
        if exprs
        else F.lit(default).cast("string")
    )


def all_of(conditions: Iterable[Column]) -> Column:
    return reduce(operator.and_, conditions, F.lit(True))


def all_not_null(col_names: Iterable[str]) -> Column:
    """Return a predicate that is true when all of the columns are non-null."""
    return F.expr(
        " AND ".join(f"{quoted(name)} IS NOT NULL" for name in col_names) or "true"
    )


def single_distinct_value(value: Column) -> Column:
    """Aggregate to the group's only distinct non-null value, or null if it has none or several."""
    return F.when(F.min(value) == F.max(value), F.min(value))


def merge_bucket(num_buckets: int = 256) -> Column:
    """Return a grouping key that spreads large per-task partial aggregates across reducers."""
    return F.spark_partition_id() % num_buckets


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once however often ``func`` references it."""
    return F.transform(F.array(value), func)[0]


def composite_sort_key(col_names: Sequence[str]) -> Column:
    """Return a struct that sorts by the columns in order, each ascending with nulls last."""
    columns = enumerate(map(quoted, col_names))
    fields = ", ".join(
        f"{column} IS NULL AS n{i}, {column} AS v{i}" for i, column in columns
    )
    return F.expr(f"struct({fields})")


def row_hash(col_names: Sequence[str], seed: int = 0) -> Column:
    """Hash the columns to 64 bits. Unlike plain ``xxhash64``, the position of a null matters."""
    fields = ", ".join(
        f"{column}, {column} IS NULL" for column in map(quoted, col_names)
    )
    return F.expr(f"xxhash64({seed:d}L, {fields})")
