"""Test that each streaming job matches the batch result after out-of-order input and two restarts."""

import math
from collections import defaultdict
from datetime import timedelta
from pathlib import Path
from statistics import fmean

import pyarrow.parquet as pq
import pytest

from formbook.markets import MARKET_STATS, MARKETS
from formbook.plans.games import load_team_schedule
from formbook.sources.catalog import Catalog
from formbook.sources.tables import LAYERS_PER_TIER, Table
from formbook.streaming import form, lines, stats
from formbook.streaming.arrivals import (
    CORRECTIONS_SCHEMA,
    PROP_LINES,
    STAT_LINES_SCHEMA,
    read_arrivals,
)
from formbook.streaming.sinks import run_available_now
from tests.compare import assert_same_rows

SCHEMAS = {
    "weekly_stats": STAT_LINES_SCHEMA,
    "stat_corrections": CORRECTIONS_SCHEMA,
    "prop_lines": PROP_LINES,
}


@pytest.fixture
def catalog(spark, league_dir):
    return Catalog(spark, league_dir)


@pytest.fixture
def games(catalog):
    return load_team_schedule(catalog.spark, [catalog.table("game_schedule")])


@pytest.fixture
def run_with_stops(catalog, tmp_path, warehouse):
    """Run a job on an empty file and then on each half of the tables, restarting it each time.

    The second stop simulates a failure after a micro-batch's output is written but before it is
    committed to the checkpoint, so Spark replays that micro-batch.
    """

    def run(start_job, *tables):
        input_dirs = {table: tmp_path / table for table in tables}
        for run_index, fractions in enumerate([(0, 0), (0, 0.5), (0.5, 1)]):
            for table, input_dir in input_dirs.items():
                rows = pq.read_table(catalog.path(table))
                start, end = (int(fraction * len(rows)) for fraction in fractions)
                input_dir.mkdir(exist_ok=True)
                pq.write_table(rows[start:end], input_dir / f"{run_index}.parquet")
            streams = [
                read_arrivals(catalog.spark, str(input_dirs[t]), SCHEMAS[t])
                for t in tables
            ]
            run_available_now(start_job(*streams))
            if run_index == 1:
                [commits_dir] = Path(warehouse.folder).glob("*/_checkpoint/commits")
                (commits_dir / "1").unlink()
                (commits_dir / ".1.crc").unlink(missing_ok=True)

    return run


def group_rows(df, *key_cols):
    groups = defaultdict(list)
    for row in df.collect():
        groups[tuple(row[name] for name in key_cols)].append(row)
    return groups


def test_lines_are_ingested_exactly_once(catalog, games, warehouse, run_with_stops):
    run_with_stops(
        lambda stream: stats.ingest_lines(stream, games, warehouse), "weekly_stats"
    )
    ingested_df = stats.read_ingested(warehouse)
    assert_same_rows(
        ingested_df, games.attach(catalog.current_lines()).select(*ingested_df.columns)
    )


def test_defense_totals_match_batch_result(catalog, warehouse, run_with_stops):
    run_with_stops(
        lambda stream: stats.upsert_defense_totals(stream, warehouse), "weekly_stats"
    )
    rows_by_key = group_rows(
        catalog.current_lines().dropna(subset="opp"), "opp", "season", "week"
    )
    assert sorted(map(tuple, stats.read_defenses(warehouse).collect())) == sorted(
        (
            *key,
            len(rows),
            *(sum(row[stat] for row in rows) for stat in MARKET_STATS),
            max(row.loaded_at for row in rows),
        )
        for key, rows in rows_by_key.items()
    )


def test_lateness_totals_match_batch_result(catalog, games, warehouse, run_with_stops):
    run_with_stops(
        lambda stream: stats.upsert_lateness_totals(stream, games, warehouse),
        "weekly_stats",
    )
    lags_by_key = defaultdict(list)
    for row in games.attach(catalog.current_lines()).collect():
        lag = (row.loaded_at - row.game_date).days if row.game_date else None
        lags_by_key[row.league_id, row.loaded_at.date()].append(lag)
    expected = []
    for key, lags in lags_by_key.items():
        non_null_lags = [lag for lag in lags if lag is not None]
        late_count = sum(lag >= 7 for lag in non_null_lags)
        expected.append(
            (
                *key,
                len(lags),
                lags.count(None),
                late_count,
                max(non_null_lags, default=None),
            )
        )
    assert sorted(map(tuple, stats.read_lateness(warehouse).collect())) == sorted(
        expected
    )


def test_player_form_matches_batch_result(catalog, warehouse, run_with_stops):
    def sort_key(row):
        team_keys = [(name is None, name or "") for name in (row.team, row.opp)]
        return row.season, row.week, team_keys, row.row_id

    run_with_stops(
        lambda stream: form.upsert_player_form(stream, warehouse), "weekly_stats"
    )
    rows_by_player = group_rows(
        catalog.current_lines().dropna(subset="player"), "player"
    )
    actual = form.read_form(warehouse).collect()
    assert sorted((row.player,) for row in actual) == sorted(rows_by_player)
    for row in actual:
        history = sorted(rows_by_player[row.player,], key=sort_key)
        assert row[1:5] == (
            len(history),
            history[-1].season,
            history[-1].week,
            history[-1].team,
        )
        for name in row.__fields__[5:]:
            stat, width = name.rsplit("_l", 1)
            assert row[name] == pytest.approx(
                fmean(line[stat] for line in history[-int(width) :])
            )


def test_settlements_match_batch_result(catalog, warehouse, run_with_stops):
    run_with_stops(
        lambda *streams: lines.settle_lines(*streams, warehouse),
        "prop_lines",
        "weekly_stats",
    )
    join_keys = ["player", "team", "season", "week"]
    stat_by_market = {m.name: m.stat for m in MARKETS}
    results = group_rows(catalog.current_lines().dropna(subset=join_keys), *join_keys)
    expected = set()
    for line in catalog.table("prop_lines").dropna(subset="line_value").collect():
        for result in results[tuple(line[name] for name in join_keys)]:
            in_window = (
                timedelta(0) <= result.loaded_at - line.posted_at <= timedelta(14)
            )
            if (
                in_window
                and line.market in stat_by_market
                and math.isfinite(line.line_value)
            ):
                value = line.line_value
                actual = result[stat_by_market[line.market]]
                outcome = (
                    "push" if actual == value else "over" if actual > value else "under"
                )
                expected.add(
                    (
                        line.line_id,
                        result.row_id,
                        line.market,
                        line.player,
                        value,
                        actual,
                        outcome,
                    )
                )
    assert {row[-1] for row in expected} == {"over", "under", "push"}
    assert sorted(map(tuple, lines.read_settlements(warehouse).collect())) == sorted(
        expected
    )


@pytest.fixture
def deliver(catalog, tmp_path):
    """Return a helper that writes table slices to an input directory and reads it as a stream."""

    def create_stream(table, *row_slices):
        rows = pq.read_table(catalog.path(table))
        input_dir = tmp_path / table
        input_dir.mkdir(exist_ok=True)
        for row_slice in row_slices:
            pq.write_table(rows[row_slice], input_dir / f"{row_slice.start}.parquet")
        return read_arrivals(
            catalog.spark, str(input_dir), SCHEMAS[table], files_per_batch=1
        )

    return create_stream


def test_file_count_and_compactions_stay_bounded_over_twenty_batches(
    warehouse, deliver, monkeypatch
):
    layer_counts, original_read = [], Table._read

    def counting_read(table, layers):
        layer_counts.append(sum(map(len, layers.values())))
        return original_read(table, layers)

    monkeypatch.setattr(Table, "_read", counting_read)
    row_slices = [slice(start, start + 5) for start in range(0, 100, 5)]
    run_available_now(
        form.upsert_player_form(deliver("weekly_stats", *row_slices), warehouse)
    )
    assert layer_counts == [LAYERS_PER_TIER] * 6
    assert len(form.read_form(warehouse).inputFiles()) == 2
