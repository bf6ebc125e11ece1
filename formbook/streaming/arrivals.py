"""Streaming Parquet file sources with explicit schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from formbook.schema import STATS

_LINE_FIELDS = (
    "league_id long, player_id long, player_name string, player_display_name string, "
    "position string, recent_team string, opponent_team string, season long, week long, "
    f"season_type string, {', '.join(f'{stat} double' for stat in STATS)}, note string"
)
STAT_LINES_SCHEMA = f"row_id long, {_LINE_FIELDS}, loaded_at timestamp_ntz"
CORRECTIONS_SCHEMA = f"correction_id long, issued_at timestamp_ntz, row_id long, withdrawn boolean, {_LINE_FIELDS}"
PROP_LINES = (
    "line_id long, posted_at timestamp_ntz, bookmaker string, market string, player string, "
    "team string, opp string, season long, week long, line_value double"
)


def read_arrivals(
    spark: SparkSession, source_dir: str, schema: str, files_per_batch: int = 1000
) -> DataFrame:
    """Stream existing and newly arriving Parquet files from ``source_dir``, oldest first."""
    reader = spark.readStream.schema(schema).option(
        "maxFilesPerTrigger", files_per_batch
    )
    # By default, Spark ignores files more than a week older than the newest one it has seen.
    return reader.option("maxFileAge", "36500d").parquet(source_dir)
