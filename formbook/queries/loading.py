"""Queries that load feeds and schedules and apply backfills and corrections to stored data."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from formbook.plans import corrections, facts
from formbook.queries.inputs import YEARS
from formbook.schema import PERIOD, STATS
from formbook.sources.catalog import Catalog
from formbook.sources.feeds import BOX, CURRENT, clean_lines, load_facts
from formbook.sources.schedules import count_games, select_games
from formbook.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


def load_weekly_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load validated stat lines from the current and archive feeds in a common schema."""
    return load_facts(Catalog(spark, data_dir).feeds(), YEARS).rows


def load_schedules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load schedules with parsed dates for seasons that have stat lines, logging coverage gaps."""
    catalog = Catalog(spark, data_dir)
    seasons = load_facts(catalog.feeds(), YEARS).seasons
    games_df = select_games(spark, catalog.schedules(), seasons)
    log.info("Schedule rows per season: %s", count_games(games_df, seasons))
    return games_df


def backfill_seasons(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, num_reloads: int = 1
) -> DataFrame:
    """Write the fact table, backfill seasons from the box scores, and return per-season totals.

    The backfill runs ``num_reloads`` times. It is idempotent, so repeated runs, such as
    scheduler retries, do not change the totals.
    """
    catalog = Catalog(spark, data_dir)
    warehouse = Warehouse.at(spark, out_dir)
    facts.store_facts(warehouse, catalog.feeds(), YEARS)
    for _ in range(num_reloads):
        facts.backfill_seasons(warehouse, catalog.feed(BOX))
    return facts.season_digest(warehouse.facts.read())


def merge_stat_corrections(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the current feed, merge its corrections, and return the corrected stat lines."""
    catalog = Catalog(spark, data_dir)
    table = Warehouse.at(spark, out_dir).weekly
    corrections.store_weekly(table, catalog.feed(CURRENT).rows)
    corrections.merge_corrections(table, catalog.table("stat_corrections"))
    return clean_lines(corrections.read_weekly(table)).select(
        "row_id", "origin", "correction_id", "player", "team", "opp", *PERIOD, *STATS
    )
