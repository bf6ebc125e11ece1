"""Streaming jobs for bookmakers' lines: a live price board and settlement against results.

Both track processed events in a journal table that is partitioned by week and compacted, so each
batch reads only a few layers from the weeks it touches.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from formbook.markets import MARKET_STATS, MARKETS
from formbook.models.store import MarketModel
from formbook.operators.joins import lookup_join, skew_safe_inner_join, union_all
from formbook.operators.salting import find_heavy_keys, assume_light_keys
from formbook.plans.pricing import SETTLEMENT_KEY, by_market, usable_lines, with_price
from formbook.plans.snapshots import Snapshots
from formbook.schema import PERIOD
from formbook.seasons import Week, in_weeks, collect_weeks
from formbook.sources.feeds import clean_lines
from formbook.sources.scratch import staged
from formbook.sources.tables import Table
from formbook.sources.warehouse import Warehouse
from formbook.streaming.sinks import append_batch, for_each_batch, is_batch_committed

SETTLE_WITHIN_DAYS = 14

_BOARD_KEY = ("bookmaker", "market", "player", "team", *PERIOD)
_QUOTE_COLUMNS = ("line_id", "line_value", "mu", "p_over")
_WAGER_COLUMNS = ("line_id", "posted_at", "market", "line_value")
_RESULT_COLUMNS = ("row_id", "loaded_at", *MARKET_STATS)


def upsert_line_board(
    stream_df: DataFrame,
    snapshots: Snapshots,
    models: Sequence[MarketModel],
    warehouse: Warehouse,
) -> DataStreamWriter:
    """Upsert each bookmaker's latest line per market, player and game, priced with the models."""
    board = _board_table(warehouse)
    journal = _journal_table(board)
    lines = usable_lines(stream_df, [model.market for model in models]).dropna(
        subset="line_value"
    )
    snapshot_cache: dict[int, Snapshots] = {}

    def get_snapshots_since(season: int) -> Snapshots:
        """Materialize snapshots lazily, recomputing only if an earlier season is requested."""
        if not snapshot_cache or season < min(snapshot_cache):
            snapshot_cache[season] = snapshots.since(season).stored()
        return snapshot_cache[min(snapshot_cache)].since(season)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if is_batch_committed(journal, batch_id):
            return
        with staged(batch_df.distinct()) as staged_df:
            weeks = collect_weeks(staged_df)
            new_lines_df = _filter_new_lines(
                staged_df, _read_journal(journal, weeks, staged_df)
            )
            # An empty batch needs no lookups, but still writes the board so that it is readable.
            batch_snapshots = (
                get_snapshots_since(weeks[0].season) if weeks else snapshots
            )
            priced_df = with_price(
                batch_snapshots.describe(
                    new_lines_df.filter(in_weeks(weeks)), ["line_id"]
                ),
                models,
            )
            quotes_df = _latest_quotes(priced_df.withColumn("postings", F.lit(1)))
            append_batch(board, quotes_df, batch_id, _latest_quotes)
            append_batch(journal, new_lines_df.select("line_id", *PERIOD), batch_id)

    return for_each_batch(lines, board, process_batch)


def read_board(warehouse: Warehouse) -> DataFrame:
    return _latest_quotes(_board_table(warehouse).read()).drop("posted_at")


def settle_lines(
    lines_df: DataFrame, results_df: DataFrame, warehouse: Warehouse
) -> DataStreamWriter:
    """Append a settlement once a line and a matching result have both arrived, in either order.

    A result matches only if it was loaded within two weeks after the line was posted.
    """
    settlements = _settlement_table(warehouse)
    journal = _journal_table(settlements)
    events_df = union_all(
        [
            usable_lines(lines_df)
            .dropna(subset="line_value")
            .select(*SETTLEMENT_KEY, *_WAGER_COLUMNS),
            clean_lines(results_df).select(*SETTLEMENT_KEY, *_RESULT_COLUMNS),
        ]
    ).dropna(subset=list(SETTLEMENT_KEY))

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if is_batch_committed(journal, batch_id):
            return
        with staged(batch_df) as staged_df:
            journal_df = _read_journal(journal, collect_weeks(staged_df), staged_df)
            new_lines_df = _filter_new_lines(
                _select_wagers(staged_df).distinct(), journal_df
            )
            new_events_df = union_all([new_lines_df, _select_results(staged_df)])
            append_batch(
                settlements, _join_new_settlements(new_events_df, journal_df), batch_id
            )
            append_batch(journal, new_events_df.hint("rebalance", *PERIOD), batch_id)

    return for_each_batch(events_df, settlements, process_batch)


def read_settlements(warehouse: Warehouse) -> DataFrame:
    return _settlement_table(warehouse).read()


def _latest_quotes(rows: DataFrame) -> DataFrame:
    latest_quote = F.max_by(
        F.struct("posted_at", *_QUOTE_COLUMNS), F.struct("posted_at", "line_id")
    )
    postings = F.sum("postings").alias("postings")
    merged_df = rows.groupBy(*_BOARD_KEY).agg(postings, latest_quote.alias("last"))
    return merged_df.select(*_BOARD_KEY, "postings", "last.*")


def _join_new_settlements(new_events_df: DataFrame, journal_df: DataFrame) -> DataFrame:
    """Return the settlements from joining new events to each other and to journaled events."""
    events_df = union_all([new_events_df, journal_df])
    heavy_wager_keys = find_heavy_keys(
        _select_wagers(events_df), [SETTLEMENT_KEY], ["line_id"]
    )
    heavy_result_keys = find_heavy_keys(
        _select_results(events_df), [SETTLEMENT_KEY], ["row_id"]
    )
    joined_df = union_all(
        skew_safe_inner_join(
            _select_wagers(left_df),
            _select_results(right_df),
            SETTLEMENT_KEY,
            heavy_wager_keys,
            heavy_result_keys,
        )
        for left_df, right_df in (
            (new_events_df, events_df),
            (journal_df, new_events_df),
        )
    )
    deadline = F.col("posted_at") + F.make_dt_interval(F.lit(SETTLE_WITHIN_DAYS))
    actual = by_market({m: F.col(m.stat) for m in MARKETS})
    line_value = F.col("line_value")
    outcome = (
        F.when(actual > line_value, "over")
        .when(actual < line_value, "under")
        .otherwise("push")
    )
    return joined_df.filter(
        F.col("loaded_at").between(F.col("posted_at"), deadline)
    ).select(
        "line_id",
        "row_id",
        "market",
        "player",
        "line_value",
        actual.alias("actual"),
        outcome.alias("outcome"),
    )


def _select_wagers(events_df: DataFrame) -> DataFrame:
    return events_df.dropna(subset="line_id").select(*SETTLEMENT_KEY, *_WAGER_COLUMNS)


def _select_results(events_df: DataFrame) -> DataFrame:
    return events_df.dropna(subset="row_id").select(*SETTLEMENT_KEY, *_RESULT_COLUMNS)


def _filter_new_lines(lines: DataFrame, journal_df: DataFrame) -> DataFrame:
    join_key = ["line_id"]
    return lookup_join(
        lines,
        journal_df.select(*join_key).dropna(),
        join_key,
        "left_anti",
        assume_light_keys(join_key),
    )


def _read_journal(
    journal: Table, weeks: Sequence[Week], template_df: DataFrame
) -> DataFrame:
    """Read the events that previous batches journaled for the given weeks."""
    return (
        journal.read(journal.partitions_at(weeks))
        if journal.exists()
        else template_df.limit(0)
    )


def _journal_table(table: Table) -> Table:
    return Table(table.spark, f"{table.path}/_journal", PERIOD)


def _board_table(warehouse: Warehouse) -> Table:
    return warehouse.table("line_board", "season")


def _settlement_table(warehouse: Warehouse) -> Table:
    return warehouse.table("settlements")
