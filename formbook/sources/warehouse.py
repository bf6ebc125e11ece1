"""The root directory for all job output."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import SparkSession

from formbook.markets import Market
from formbook.schema import PERIOD
from formbook.sources.scratch import create_scratch_dir
from formbook.sources.tables import Table


@dataclass(frozen=True)
class Warehouse:
    """An output directory in which each job writes only to its own named tables."""

    spark: SparkSession
    folder: str

    @classmethod
    def at(cls, spark: SparkSession, folder: str | None = None) -> Warehouse:
        """Return the warehouse at ``folder``, or a temporary one deleted on application exit."""
        return cls(spark, folder or create_scratch_dir(spark))

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}"

    def table(self, name: str, *partition_by: str) -> Table:
        return Table(self.spark, self.path(name), partition_by)

    @property
    def weekly(self) -> Table:
        """The corrected current feed, partitioned by week because few weeks change at a time."""
        return self.table("weekly_corrected", *PERIOD)

    @property
    def facts(self) -> Table:
        """The validated stat lines from all feeds."""
        return self.table("weekly_facts", "season")

    @property
    def schedules(self) -> Table:
        """The games from all delivered schedules, normalized to one schema."""
        return self.table("schedules", "season")

    @property
    def features(self) -> Table:
        """The history features for all markets, before missing values are imputed."""
        return self.table("history_features", "season")

    @property
    def projections(self) -> Table:
        return self.table("projections", *PERIOD)

    @property
    def unpriced_lines(self) -> Table:
        return self.table("unpriced_lines")

    def training_table(self, market: Market) -> Table:
        return self.table(f"train_{market.name}", "season")

    def changes(self, market: Market) -> Table:
        """Return the table of the market's training rows that changed in the last refresh."""
        return self.table(f"changes_{market.name}")
