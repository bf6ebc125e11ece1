"""Prepare each market's training and test examples."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from formbook.errors import TrainingError
from formbook.functions.numbers import numeric_or_zero
from formbook.markets import Market
from formbook.operators.joins import union_all
from formbook.operators.moments import Moments, group_moments
from formbook.operators.splits import choose_holdout
from formbook.schema import IS_TEST, LABEL, LINE_KEY
from formbook.sources.parquet import large_pass


@dataclass(frozen=True)
class SharedRows:
    """A wide DataFrame of several markets' cleaned columns, with each market's view of it."""

    rows: DataFrame
    views: Mapping[Market, DataFrame]

    def stand_for(self, markets: Sequence[Examples]) -> bool:
        """Return whether all examples still use the original views, unfiltered and unmodified."""
        return all(
            examples.rows is self.views.get(examples.market) for examples in markets
        )


@dataclass(frozen=True)
class Examples:
    """Rows with cleaned features, label and ``is_test``, plus the values used for imputation."""

    market: Market
    rows: DataFrame
    fills: Mapping[str, float]
    shared: SharedRows | None = None

    @property
    def columns(self) -> tuple[str, ...]:
        return (*self.market.features, LABEL)

    @property
    def shared_columns(self) -> tuple[str, ...]:
        """The names of ``columns`` in the shared DataFrame."""
        return (*map(self.market.shared_name, self.market.features), self.market.stat)

    @property
    def train(self) -> DataFrame:
        return self.rows.filter(~F.col(IS_TEST))

    @property
    def test(self) -> DataFrame:
        return self.rows.filter(F.col(IS_TEST))


def prepare_examples(
    df: DataFrame,
    market: Market,
    fills: Mapping[str, float] | None = None,
    is_test: Column | None = None,
) -> Examples:
    """Clean a training table and split it by ``is_test`` (default: :func:`holdout_condition`)."""
    if LABEL not in df.columns:
        raise TrainingError(f"The table of {market.name} has no label column {LABEL!r}")
    flagged_df = df.withColumn(
        IS_TEST, holdout_condition(df) if is_test is None else is_test
    )
    return Examples(
        market, clean_features(flagged_df, [*market.features, LABEL]), fills or {}
    )


def attach_shared_rows(markets: Sequence[Examples], df: DataFrame) -> list[Examples]:
    """Return copies of the examples linked to the imputed, split table they were derived from."""
    views = {examples.market: examples.rows for examples in markets}
    shared = SharedRows(clean_features(df, _shared_columns(markets)), views)
    return [replace(examples, shared=shared) for examples in markets]


def holdout_condition(df: DataFrame) -> Column:
    """Return the test set predicate: the last two seasons, or a seeded 20% sample as a fallback."""
    has_key = set(LINE_KEY) <= set(df.columns)
    return choose_holdout(df, LINE_KEY if has_key else df.columns)


def clean_features(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Cast the named columns to double, using 0 for missing columns and null or invalid values."""
    return df.withColumns({name: numeric_or_zero(df, name) for name in names})


def union_by_market(
    markets: Sequence[Examples], build_df: Callable[[Examples], DataFrame]
) -> DataFrame:
    """Union the DataFrames built from each market's examples, prepending a ``market`` column."""
    return union_all(
        build_df(examples).select(F.lit(examples.market.name).alias("market"), "*")
        for examples in markets
    )


def compute_moments_by(
    markets: Sequence[Examples], column: str
) -> dict[Market, dict[Any, Moments]]:
    """Compute each market's moments grouped by a low-cardinality column (e.g. season) in one job."""
    shared = markets[0].shared
    if shared and shared.stand_for(markets) and column in shared.rows.columns:
        return _compute_shared_moments(shared.rows, markets, column)
    examples_by_name = {examples.market.name: examples for examples in markets}
    moments_by_market: dict[Market, dict[Any, Moments]] = {
        examples.market: {} for examples in markets
    }
    packed_df = union_by_market(
        markets, lambda ex: group_moments(ex.rows, [column], ex.columns)
    )
    for name, value, moments in packed_df.collect():
        examples = examples_by_name[name]
        moments_by_market[examples.market][value] = Moments.unpack(
            examples.columns, moments
        )
    return moments_by_market


def _compute_shared_moments(
    rows: DataFrame, markets: Sequence[Examples], column: str
) -> dict[Market, dict[Any, Moments]]:
    """Compute moments over all shared columns once, then select each market's subset."""
    names = _shared_columns(markets)
    with large_pass(rows.sparkSession):
        packed_rows = group_moments(rows, [column], names).collect()
    shared_moments = {
        value: Moments.unpack(names, moments) for value, moments in packed_rows
    }
    return {
        examples.market: {
            value: replace(
                moments.select(examples.shared_columns), names=examples.columns
            )
            for value, moments in shared_moments.items()
        }
        for examples in markets
    }


def _shared_columns(markets: Sequence[Examples]) -> list[str]:
    return list(
        dict.fromkeys(name for examples in markets for name in examples.shared_columns)
    )
