"""Calendar helpers for season ranges and individual weeks."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import UTC, datetime
from itertools import groupby
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from formbook.schema import PERIOD

FIRST_SEASON = 2015


class Week(NamedTuple):
    """A week of a season, with period filters that support predicate pushdown."""

    season: int
    week: int

    @property
    def is_current(self) -> Column:
        """Predicate matching rows in this week."""
        return (F.col("season") == self.season) & (F.col("week") == self.week)

    @property
    def is_over(self) -> Column:
        """Predicate matching rows after this week."""
        season = F.col("season")
        return (season >= self.season) & (
            (season > self.season) | (F.col("week") > self.week)
        )


def collect_weeks(df: DataFrame) -> list[Week]:
    """Collect the distinct weeks in sorted order. The calendar bounds the result size."""
    return sorted(Week(*row) for row in df.select(*PERIOD).distinct().collect())


def in_weeks(weeks: Iterable[Week]) -> Column:
    """Return a filter for rows in any of the given weeks that supports predicate pushdown."""
    condition = F.lit(False)
    for season, group in groupby(sorted(weeks), key=lambda week: week.season):
        condition |= (F.col("season") == season) & F.col("week").isin(
            [week.week for week in group]
        )
    return condition


def season_range(
    first: int | str | None = None, last: int | str | None = None
) -> range:
    """Return the seasons from ``first`` to ``last``, inclusive.

    Schedulers pass unset parameters as blank strings, so a bound that cannot be parsed as an
    integer falls back to its default: 2015 for ``first``, the current UTC year for ``last``.
    """
    return range(
        _parse_year(first, FIRST_SEASON), _parse_year(last, datetime.now(UTC).year) + 1
    )


def _parse_year(value: int | str | None, default: int) -> int:
    try:
        return int(value)
    except (TypeError, ValueError):
        return default
