"""Data quality checks on the raw tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from formbook.plans import audits
from formbook.queries.inputs import YEARS, load_current_lines
from formbook.sources.catalog import Catalog
from formbook.sources.feeds import ARCHIVE
from formbook.sources.schedules import normalize_schedule
from formbook.sources.warehouse import Warehouse


def season_load_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the status (loaded, rejected or missing) and counts of each requested season."""
    catalog = Catalog(spark, data_dir)
    return audits.season_report(spark, catalog.feeds(), catalog.schedules(), YEARS)


def bad_key_quarantine(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Quarantine archive rows whose invalid keys get their year rejected, and list those values."""
    quarantine = Warehouse.at(spark, out_dir).table("quarantine")
    return audits.quarantine_bad_keys(
        Catalog(spark, data_dir).feed(ARCHIVE), quarantine
    )


def stat_cleaning_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the values coerced to zero during loading, per feed, year and stat."""
    return audits.cleaning_report(Catalog(spark, data_dir).feeds())


def schedule_coverage_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find team-weeks where stats and schedule disagree, corrupting home flags and rest days."""
    schedule = normalize_schedule(Catalog(spark, data_dir).table("game_schedule"))
    return audits.schedule_coverage(load_current_lines(spark, data_dir), schedule)


def repeated_player_weeks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find player names with multiple rows in one week, which leak into each other's history."""
    return audits.find_duplicate_weeks(load_current_lines(spark, data_dir))


def namesake_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find cases where keying by name merges different players or splits one player's history."""
    return audits.find_name_id_conflicts(load_current_lines(spark, data_dir))


def season_summary_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct counts of players, defenses and matchups, per season and overall."""
    return audits.estimate_season_sizes(load_current_lines(spark, data_dir))
