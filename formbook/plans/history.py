"""The history job: store the shared features and publish each market's training table from them.

The feature table's ``edition`` metadata holds the ID of its last full build, followed by the first
season affected by each later update. Each training table records the edition it was derived from,
so publishing rewrites only stale data and is safe to rerun after an interruption.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial
from typing import Any
from uuid import uuid4

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from formbook.markets import HEAD_TO_HEAD, MARKETS, Market, shared_mean_columns
from formbook.operators.diff import diff_tables
from formbook.operators.joins import union_all
from formbook.parallel import parallel_map
from formbook.plans.features import (
    history_features,
    get_market_fill_values,
    compute_median_fill_values,
    training_table,
)
from formbook.plans.panel import Seasons
from formbook.schema import LABEL, LINE_KEY
from formbook.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class BuildReport:
    """Row counts of a full build. The joins never fan out, so all counts should be equal."""

    seasons: list[int]
    fact_rows: int
    panel_rows: int
    table_rows: dict[str, int]


def build_history(
    seasons: Seasons, warehouse: Warehouse, markets: Sequence[Market] = MARKETS
) -> BuildReport:
    """Write ``train_<market>`` for each market, overwriting any existing table."""
    panel_rows = store_features(seasons, warehouse, markets)
    row_counts = publish_tables(warehouse, markets)
    table_rows = {
        market.name: count for market, count in zip(markets, row_counts, strict=True)
    }
    report = BuildReport(
        seasons.facts.seasons, seasons.facts.row_count, panel_rows, table_rows
    )
    log.info("Built history: %s", report)
    return report


def store_features(
    seasons: Seasons,
    warehouse: Warehouse,
    markets: Sequence[Market],
    build_id: str | None = None,
) -> int:
    """Write the features of all stat lines and return the row count.

    ``build_id`` identifies the inputs, if known.
    """
    with seasons.held() as cached_seasons:
        return warehouse.features.overwrite(
            history_features(cached_seasons, markets),
            edition=[build_id or uuid4().hex],
            names_opponents=seasons.facts.names_opponents,
            origin=seasons.origin,
            player_key=seasons.player_key,
        )


def update_features(
    warehouse: Warehouse,
    features_df: DataFrame,
    first_season: int,
    **metadata_updates: Any,
) -> None:
    """Overwrite the stored features from ``first_season`` onward with those in ``features_df``."""
    table = warehouse.features
    metadata = table.notes() | metadata_updates
    table.overwrite_partitions(
        features_df.filter(F.col("season") >= first_season).select(
            *table.read().columns
        ),
        table.partitions_at(
            values for values in table.partition_values() if values[0] >= first_season
        ),
        **metadata | {"edition": [*metadata["edition"], first_season], "fills": {}},
    )


def publish_tables(
    warehouse: Warehouse, markets: Sequence[Market], *, log_changes: bool = False
) -> list[int]:
    """Sync the training tables with the stored features and return the rows written per table.

    With ``log_changes``, a change log is written for each table first. Rerunning an interrupted
    job preserves the change logs it has already written.
    """
    fills = get_or_compute_fill_values(warehouse, markets)
    feature_table = warehouse.features
    if log_changes:
        metadata = feature_table.notes()
        refresh_metadata = {
            "edition": metadata["edition"],
            "number": metadata.get("refreshes", 0),
        }
        # Each diff shuffles two versions of a table, so run them sequentially to limit disk usage.
        for market in markets:
            if warehouse.changes(market).notes() != refresh_metadata:
                _write_change_log(warehouse, fills, refresh_metadata, market)
    row_counts = parallel_map(
        warehouse.spark, partial(publish_table, warehouse, fills=fills), markets
    )
    if log_changes:
        feature_table.annotate(refreshes=refresh_metadata["number"] + 1)
    return row_counts


def get_or_compute_fill_values(
    warehouse: Warehouse, markets: Sequence[Market]
) -> dict[str, float]:
    """Return the feature medians, computed once per edition and cached in the table metadata."""
    table = warehouse.features
    fills = table.notes().get("fills", {})
    if not fills.keys() >= set(shared_mean_columns(markets)):
        fills |= compute_median_fill_values(table.read(), markets)
        table.annotate(fills=fills)
    return fills


def publish_table(warehouse: Warehouse, market: Market, fills: dict[str, float]) -> int:
    """Rewrite the stale partitions of a training table and return the number of rows written."""
    table = warehouse.training_table(market)
    updated_df, metadata, is_stale = _plan_table_update(warehouse, market, fills)
    if is_stale is None:
        return table.overwrite(updated_df, **metadata)
    if table.notes() == metadata:
        return 0
    stale_partitions = table.partitions_of(table.read().filter(is_stale))
    return table.overwrite_partitions(
        updated_df.filter(is_stale), stale_partitions, **metadata
    )


def export_tables(
    warehouse: Warehouse, output_dir: str, markets: Sequence[Market] = MARKETS
) -> None:
    """Export the training tables to new, plain ``train_<market>.parquet`` directories."""
    for market in markets:
        warehouse.training_table(market).read().write.parquet(
            export_table_path(output_dir, market)
        )


def export_table_path(output_dir: str, market: Market) -> str:
    return f"{output_dir}/train_{market.name}.parquet"


def union_training_tables(
    warehouse: Warehouse, markets: Sequence[Market] = MARKETS
) -> DataFrame:
    """Union the stored training tables, renaming market-specific mean columns to common names."""

    def read_with_common_names(market: Market) -> DataFrame:
        renames = {
            mean: mean.replace(market.stat, "stat") for mean in market.families["form"]
        }
        renames |= {
            mean: mean.removeprefix(f"{market.stat}_")
            for mean in market.families["defense"]
        }
        df = warehouse.training_table(market).read().withColumnsRenamed(renames)
        return df.select(F.lit(market.name).alias("market"), "*")

    return union_all(map(read_with_common_names, markets))


def summarise_tables(
    warehouse: Warehouse, markets: Sequence[Market] = MARKETS
) -> DataFrame:
    """Return counts and means of the stored tables' main columns, per market and season."""
    combined_df = union_all(
        warehouse.training_table(market)
        .read()
        .select(
            F.lit(market.name).alias("market"),
            "season",
            "player",
            "is_home",
            *[
                F.col(column).alias(name)
                for name, column in summary_mean_columns(market).items()
            ],
        )
        for market in markets
    )
    group_key = ["market", "season"]
    mean_columns = summary_mean_columns(markets[0])
    totals_df = combined_df.groupBy(*group_key).agg(
        F.count("*").alias("row_count"),
        F.count_if(F.isnull("is_home")).alias("home_unknown"),
        *[F.avg(name).alias(name) for name in mean_columns],
    )
    # Count distinct players separately; a single aggregation would shuffle every sum per player.
    player_counts_df = combined_df.groupBy(*group_key).agg(
        F.count_distinct("player").alias("players")
    )
    return totals_df.join(player_counts_df, group_key).select(
        *group_key, "row_count", "players", "home_unknown", *mean_columns
    )


def summary_mean_columns(market: Market) -> dict[str, str]:
    """Map each summary mean used to compare tables to its source column for the market."""
    return {
        "days_rest_mean": "days_rest",
        "y_mean": LABEL,
        "stat_l5_mean": f"{market.stat}_l5",
        "allowed_l5_mean": f"{market.stat}_allowed_l5",
        "h2h_mean": HEAD_TO_HEAD,
    }


def _plan_table_update(
    warehouse: Warehouse, market: Market, fills: dict[str, float]
) -> tuple[DataFrame, dict[str, Any], Column | None]:
    """Return the training table's up-to-date rows and metadata, and a filter for its stale rows."""
    feature_metadata = warehouse.features.notes()
    extra_columns = {feature_metadata["player_key"]} - set(market.table_columns)
    updated_df = training_table(
        warehouse.features.read(), market, fills, sorted(extra_columns)
    )
    metadata = {
        "edition": feature_metadata["edition"],
        "fills": get_market_fill_values(fills, market),
    }
    return (
        updated_df,
        metadata,
        _stale_row_filter(warehouse.training_table(market).notes(), metadata),
    )


def _write_change_log(
    warehouse: Warehouse,
    fills: dict[str, float],
    refresh_metadata: dict[str, Any],
    market: Market,
) -> None:
    table = warehouse.training_table(market)
    updated_df, _, is_stale = _plan_table_update(warehouse, market, fills)
    existing_df = table.read() if table.exists() else updated_df.limit(0)
    if is_stale is not None:
        updated_df = updated_df.filter(is_stale)
        existing_df = existing_df.filter(is_stale)
    warehouse.changes(market).overwrite(
        diff_tables(existing_df, updated_df, LINE_KEY), **refresh_metadata
    )


def _stale_row_filter(
    published: dict[str, Any], current: dict[str, Any]
) -> Column | None:
    """Return a filter for rows that may have changed since publishing, or None if all may have."""
    published_edition = published.get("edition", [])
    if (
        published.get("fills") != current["fills"]
        or current["edition"][: len(published_edition)] != published_edition
    ):
        return None
    revised_seasons = current["edition"][len(published_edition) :]
    return F.col("season") >= min(revised_seasons) if revised_seasons else F.lit(False)
