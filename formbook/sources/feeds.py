"""Validate stat feeds with different schemas by year and union them into one fact table."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from formbook.errors import NoSeasonsError
from formbook.functions.columns import coalesce_aliases
from formbook.functions.numbers import numeric_or_zero, strict_integer
from formbook.operators.joins import union_all
from formbook.schema import FACT_COLUMNS, PERIOD, STATS
from formbook.seasons import Week, collect_weeks
from formbook.sources.scratch import materialize

log = logging.getLogger(__name__)

CURRENT = "current"
ARCHIVE = "archive"
BOX = "box"

# Source column names for each identifier column, in order of preference.
COLUMN_ALIASES = {
    "player": ("player_display_name", "player_name", "player"),
    "team": ("recent_team", "team"),
    "opp": ("opponent_team", "opponent"),
}


@dataclass(frozen=True)
class Feed:
    """Raw stat lines from one source. ``year_column`` identifies each row's yearly batch."""

    name: str
    rows: DataFrame
    year_column: str = "season"

    @property
    def year(self) -> Column:
        return strict_integer(self.rows, self.year_column)

    @property
    def has_bad_key(self) -> Column:
        """Predicate matching rows whose season or week is not a valid integer."""
        season, week = (strict_integer(self.rows, name) for name in PERIOD)
        return season.isNull() | week.isNull()


@dataclass(frozen=True)
class FeedBatch:
    """Validation summary of one feed's yearly batch. Any invalid key rejects the whole batch."""

    feed: str
    year: int
    raw_rows: int
    bad_key_rows: int
    names_opponents: bool
    seasons: frozenset[int]

    @property
    def accepted(self) -> bool:
        return self.bad_key_rows == 0


@dataclass(frozen=True)
class Facts:
    """Accepted stat lines in the common schema, with the validation summary of each batch."""

    rows: DataFrame
    deliveries: tuple[FeedBatch, ...]
    # Whether the rows are read directly from a stored table instead of cleaned on every scan.
    is_stored: bool = False

    @property
    def accepted(self) -> list[FeedBatch]:
        return [batch for batch in self.deliveries if batch.accepted]

    @property
    def row_count(self) -> int:
        return sum(batch.raw_rows for batch in self.accepted)

    @property
    def seasons(self) -> list[int]:
        return sorted({season for batch in self.accepted for season in batch.seasons})

    @property
    def names_opponents(self) -> bool:
        return any(batch.names_opponents for batch in self.accepted)

    def latest_week(self) -> Week:
        """Return the latest week of the latest season."""
        return collect_weeks(self.rows.filter(F.col("season") == self.seasons[-1]))[-1]


def load_facts(
    feeds: Sequence[Feed],
    seasons: range | None = None,
    keep: Sequence[str] = (),
    default_position: str | None = "",
) -> Facts:
    """Load the feeds' batches for the given years, or for all years if ``seasons`` is None.

    Missing or rejected years are logged and skipped. ``keep`` lists extra input columns to
    pass through. ``default_position`` applies only if no loaded feed has a position column.

    Raises:
        NoSeasonsError: If every requested year is missing or rejected.
    """
    batches_by_feed = inspect_batches(feeds, seasons)
    batches = tuple(batch for feed_batches in batches_by_feed for batch in feed_batches)
    _log_skipped(batches, seasons)

    years_by_feed = [
        [batch.year for batch in feed_batches if batch.accepted]
        for feed_batches in batches_by_feed
    ]
    valid_feeds = [
        (feed.name, feed.rows.filter(feed.year.isin(accepted_years)))
        for feed, accepted_years in zip(feeds, years_by_feed, strict=True)
        if accepted_years
    ]
    if not valid_feeds:
        range_label = (
            "any year" if seasons is None else f"{seasons.start} to {seasons.stop - 1}"
        )
        raise NoSeasonsError(
            f"No stat lines for {range_label}: every season is missing or rejected"
        )

    df = union_all(
        clean_lines(raw, name).select(*FACT_COLUMNS, *keep) for name, raw in valid_feeds
    )
    if not all("row_id" in raw.columns for _, raw in valid_feeds):
        df = _with_row_ids(df)
    if not any("position" in raw.columns for _, raw in valid_feeds):
        df = df.withColumn("position", F.lit(default_position).cast("string"))
    facts = Facts(df, batches)
    log.info("Loaded %d stat lines of seasons %s", facts.row_count, facts.seasons)
    return facts


def clean_lines(raw: DataFrame, feed: str = CURRENT) -> DataFrame:
    """Add the fact columns to a batch or streaming DataFrame of raw stat lines in any schema.

    String values are left unchanged. Missing or invalid stats default to 0.
    """
    return raw.withColumns(
        {"feed": F.lit(feed), "position": coalesce_aliases(raw, ["position"])}
        | {
            name: coalesce_aliases(raw, aliases)
            for name, aliases in COLUMN_ALIASES.items()
        }
        | {name: strict_integer(raw, name) for name in ("row_id", *PERIOD)}
        | {stat: numeric_or_zero(raw, stat) for stat in STATS}
    )


def inspect_batches(
    feeds: Sequence[Feed], seasons: range | None
) -> list[list[FeedBatch]]:
    """Summarize each feed's yearly batches in a single pass over the key columns of all feeds."""
    batches_by_feed: list[list[FeedBatch]] = [[] for _ in feeds]
    if not feeds:
        return batches_by_feed
    keys_df = union_all(
        feed.rows.select(
            F.lit(index).alias("source"),
            feed.year.alias("year"),
            feed.has_bad_key.alias("is_bad"),
            strict_integer(feed.rows, "season").alias("season"),
            coalesce_aliases(feed.rows, COLUMN_ALIASES["opp"])
            .isNotNull()
            .alias("has_opp"),
        )
        for index, feed in enumerate(feeds)
    )
    year = F.col("year")
    year_filter = (
        year.isNotNull()
        if seasons is None
        else year.between(seasons.start, seasons.stop - 1)
    )
    summary_df = (
        keys_df.filter(year_filter)
        .groupBy("source", "year")
        .agg(
            F.count("*"),
            F.count_if("is_bad"),
            F.bool_or("has_opp"),
            F.collect_set("season"),
        )
    )
    for feed_index, *batch_fields, batch_seasons in sorted(summary_df.collect()):
        batches_by_feed[feed_index].append(
            FeedBatch(feeds[feed_index].name, *batch_fields, frozenset(batch_seasons))
        )
    return batches_by_feed


def _with_row_ids(lines: DataFrame) -> DataFrame:
    """Fill null row IDs with surrogate keys, offset far below the IDs that feeds supply.

    The result is materialized so that the generated IDs stay stable across later actions.
    """
    surrogate_id = F.monotonically_increasing_id() - (1 << 62)
    return materialize(lines.withColumn("row_id", F.coalesce("row_id", surrogate_id)))


def _log_skipped(batches: Sequence[FeedBatch], seasons: range | None) -> None:
    for batch in batches:
        if not batch.accepted:
            log.warning(
                "Rejected %d of feed %s: %d of its %d rows have a bad season or week",
                batch.year,
                batch.feed,
                batch.bad_key_rows,
                batch.raw_rows,
            )
    missing_years = sorted(set(seasons or ()) - {batch.year for batch in batches})
    if missing_years:
        log.warning("Skipped years without stat lines: %s", missing_years)
