"""History features for any table of entity-counterpart interactions by period.

Examples include a player facing a defence, or a supplier shipping a brand.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from formbook.operators.history import (
    Lag,
    RollingMean,
    RunningSum,
    running_count,
    with_history,
)
from formbook.operators.series import period_totals, with_prior_means
from formbook.operators.slicing import Sample


@dataclass(frozen=True)
class ColumnRoles:
    """Column names by role. ``order`` lists the period columns, followed by any tie-breakers.

    With ``strictly_earlier``, an entity's means exclude its other rows from the same period.
    """

    entity: str
    counterpart: str
    period: tuple[str, ...]
    order: tuple[str, ...]
    strictly_earlier: bool = False


def with_entity_history(
    df: DataFrame,
    roles: ColumnRoles,
    window_features: Sequence[Lag | RollingMean],
    pair_means: Mapping[str, str],
    *,
    enrich: Callable[[DataFrame], DataFrame] | None = None,
    restore: Callable[[DataFrame], DataFrame] | None = None,
    row_count: int | None = None,
    sample: Sample | None = None,
) -> DataFrame:
    """Add lags and rolling means per entity, and cumulative means per entity-counterpart pair.

    ``pair_means`` maps output names to measure columns, which must not be null. ``meetings`` counts
    the preceding rows included in those means. Keyword arguments are passed to ``with_history``.
    """
    running_sums = [
        RunningSum(name, F.col(measure)) for name, measure in pair_means.items()
    ]
    history_df = with_history(
        df,
        [roles.entity],
        roles.order,
        window_features,
        running=[running_count("meetings"), *running_sums],
        running_by=[roles.counterpart],
        simultaneous=roles.period if roles.strictly_earlier else (),
        enrich=enrich,
        restore=restore,
        row_count=row_count,
        sample=sample,
    )
    mean_exprs = {name: F.col(name) / F.col("meetings") for name in pair_means}
    return history_df.withColumns(
        mean_exprs | {"meetings": F.coalesce("meetings", F.lit(0))}
    )


def build_counterpart_history(
    df: DataFrame,
    roles: ColumnRoles,
    sums: Mapping[str, str],
    means: Sequence[RollingMean],
    split_by: Sequence[str] = (),
) -> DataFrame:
    """Sum over all entities by counterpart and period, and add rolling means of prior periods."""
    key = [roles.counterpart, *split_by]
    return with_prior_means(
        period_totals(df, key, roles.period, sums), key, roles.period, means
    )
