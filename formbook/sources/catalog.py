"""Catalog of raw input tables."""

from __future__ import annotations

import logging
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from formbook.errors import MissingInputError
from formbook.functions.columns import single_distinct_value
from formbook.sources import files
from formbook.sources.feeds import ARCHIVE, BOX, CURRENT, Feed, clean_lines
from formbook.sources.schedules import SCHEDULE_TABLES

log = logging.getLogger(__name__)

# Maps each feed to its table and the column that identifies a row's yearly batch.
_FEED_TABLES = {
    CURRENT: ("weekly_stats", "season"),
    ARCHIVE: ("weekly_archive", "file_year"),
    BOX: ("box_scores", "season"),
}
_HISTORY_FEEDS = (CURRENT, ARCHIVE)
# Lookup tables from row_id to player_id, for feeds that have no player_id column.
_ID_TABLES = {ARCHIVE: "archive_player_ids", BOX: "box_player_ids"}


@dataclass(frozen=True)
class Catalog:
    """A directory that stores each table as a ``<name>.parquet`` file or directory."""

    spark: SparkSession
    folder: str

    def path(self, table: str) -> str:
        return f"{self.folder}/{table}.parquet"

    def table(self, name: str) -> DataFrame:
        if not files.exists(self.spark, self.path(name)):
            raise MissingInputError(f"The table {self.path(name)} does not exist")
        return self.spark.read.parquet(self.path(name))

    def feed(self, name: str) -> Feed:
        table, year_column = _FEED_TABLES[name]
        return Feed(name, self.table(table), year_column)

    def current_lines(self) -> DataFrame:
        """Return all stat lines of the current feed with the fact columns added."""
        return clean_lines(self.feed(CURRENT).rows)

    def feeds(self) -> list[Feed]:
        """Return the feeds used to build history, skipping any that are missing."""
        return [self.feed(name) for name in _HISTORY_FEEDS if self.has_feed(name)]

    def with_player_ids(self, feed: Feed) -> Feed:
        """Return the feed with a ``player_id``, which is null for unmatched or ambiguous rows."""
        if feed.name not in _ID_TABLES:
            return feed
        player_id = single_distinct_value(F.col("player_id")).alias("player_id")
        player_ids_df = (
            self.table(_ID_TABLES[feed.name]).groupBy("row_id").agg(player_id)
        )
        return replace(feed, rows=feed.rows.join(player_ids_df, "row_id", "left"))

    def schedules(self) -> list[DataFrame]:
        """Return the schedule tables, skipping any that are missing."""
        return [self.table(name) for name in SCHEDULE_TABLES if self.has(name)]

    def digest(self) -> str:
        """Return a fingerprint of the files read by :meth:`feeds` and :meth:`schedules`."""
        tables = [*(_FEED_TABLES[name][0] for name in _HISTORY_FEEDS), *SCHEDULE_TABLES]
        return files.hash_file_listing(
            self.spark, [self.path(t) for t in tables if self.has(t)]
        )

    def has_feed(self, name: str) -> bool:
        return self.has(_FEED_TABLES[name][0])

    def has(self, table: str) -> bool:
        """Return whether an optional table exists, logging a warning if it does not."""
        table_exists = files.exists(self.spark, self.path(table))
        if not table_exists:
            log.warning("Going on without %s, which does not exist", self.path(table))
        return table_exists
