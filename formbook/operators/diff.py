"""The differences between two versions of a keyed table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import FractionalType, StructField

from formbook.functions.columns import all_of

_OLD, _NEW = "_old", "_new"


def changed_rows(
    before: DataFrame, after: DataFrame, key: Sequence[str], tolerance: float = 1e-9
) -> DataFrame:
    """One row per key that differs, with ``change_kind`` and its latest values.

    The kind is ``insert``, ``update`` or ``delete``. Fractional numbers within ``tolerance`` of
    each other are equal, and null equals only null. The key must be unique and not null.
    """
    fields = [field for field in after.schema if field.name not in key]

    def side(rows: DataFrame, name: str) -> DataFrame:
        values = [F.col(field.name).alias(f"{name}_{field.name}") for field in fields]
        return rows.select(*key, F.lit(True).alias(name), *values)

    is_deleted = F.isnull(_NEW)
    kind = (
        F.when(F.isnull(_OLD), "insert")
        .when(is_deleted, "delete")
        .when(~all_of(_agrees(field, tolerance) for field in fields), "update")
    )
    latest = [
        F.when(is_deleted, old).otherwise(new).alias(field.name)
        for field, (old, new) in zip(fields, map(_versions, fields), strict=True)
    ]
    paired = side(before, _OLD).join(side(after, _NEW), list(key), "full")
    return paired.select(*key, kind.alias("change_kind"), *latest).dropna(
        subset="change_kind"
    )


def _versions(field: StructField) -> tuple[Column, Column]:
    return F.col(f"{_OLD}_{field.name}"), F.col(f"{_NEW}_{field.name}")


def _agrees(field: StructField, tolerance: float) -> Column:
    old, new = _versions(field)
    if isinstance(field.dataType, FractionalType):
        return old.eqNullSafe(new) | F.coalesce(
            F.abs(old - new) <= tolerance, F.lit(False)
        )
    return old.eqNullSafe(new)
