"""Shared test helpers."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from formbook.sources.tables import Table


class SimulatedCrash(Exception):
    """Raised to simulate an application crash at a chosen point."""


def column(df: DataFrame, name: str, order_by: str = "row_id") -> list:
    """Collect the values of a column, sorted by ``order_by``."""
    return [row[name] for row in sorted(df.collect(), key=lambda row: row[order_by])]


def list_data_files(directory: str) -> set[Path]:
    """List Parquet files. Writes use unique file names, so an unchanged set means no rewrite."""
    return set(Path(directory).rglob("*.parquet"))


def list_active_files(table: Table, *seasons: int) -> set[str]:
    """List the table's active files, optionally only for ``seasons``. Fail if there are none."""
    partition_values = [
        values for values in table.partition_values() if values[0] in seasons
    ]
    active_files = set(
        table.read(
            table.partitions_at(partition_values) if seasons else None
        ).inputFiles()
    )
    assert active_files
    return active_files


def physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def configured(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    original_settings = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_settings.items():
            spark.conf.set(name, value)
