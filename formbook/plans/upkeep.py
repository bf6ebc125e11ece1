"""Incremental updates to the stored history, for new weeks and late-arriving corrections.

Every job produces the same tables as a full rebuild and is safe to rerun after an interruption.
``markets`` must match the markets that the history was built for.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from formbook.errors import FormbookError, OutOfOrderError
from formbook.functions.columns import row_hash
from formbook.markets import MARKETS, Market, shared_mean_columns
from formbook.operators.joins import filter_by_keys, union_all
from formbook.operators.salting import HeavyKeys, find_heavy_keys, assume_light_keys
from formbook.operators.sieve import may_match
from formbook.plans.features import (
    PLAYER_ROLES,
    history_features,
    with_defense_features,
    with_player_features,
)
from formbook.plans.games import Games
from formbook.plans.history import publish_tables, update_features
from formbook.plans.panel import JOIN_KEYS, Seasons
from formbook.schema import FACT_COLUMNS, LINE_KEY, PERIOD, PLAYER, TEAM_WEEK
from formbook.seasons import Week, collect_weeks
from formbook.sources.scratch import staged
from formbook.sources.warehouse import Warehouse

_TEAM_WEEK_GAME_COLUMNS = (*TEAM_WEEK, "is_home", "game_date")
# All stat line columns that can affect the features of any row.
_FACT_GAME_COLUMNS = (*FACT_COLUMNS, "is_home", "game_date")
# Skipping unchanged players costs two extra shuffles, so it only pays off while the changed
# players account for at most this fraction of the rows.
_MAX_CHANGED_PLAYER_FRACTION = 0.25


def catch_up_history(
    warehouse: Warehouse, seasons: Seasons, markets: Sequence[Market] = MARKETS
) -> None:
    """Sync the stored history with ``seasons``, regardless of how many runs were missed.

    Weeks are compared by digest. If only weeks after the last stored one differ, they are appended.
    A late-arriving or changed row in any other week triggers :func:`refresh_history`.
    """
    stored_df = _read_stored_features(warehouse, markets)
    stored_digests = _compute_week_digests(
        stored_df.withColumns(_line_digest_columns())
    )
    source_digests = _compute_week_digests(
        seasons.games.attach(
            _compute_team_digests(seasons.lines), assume_light_keys(TEAM_WEEK)
        )
    )
    changed_weeks = sorted(
        week
        for week in stored_digests | source_digests
        if stored_digests.get(week) != source_digests.get(week)
    )
    warehouse.features.annotate(origin=seasons.origin)
    if not changed_weeks:
        publish_tables(warehouse, markets)
    elif all(week < changed_weeks[0] for week in stored_digests):
        append_week(
            warehouse, seasons.facts.rows, seasons.games, changed_weeks[0], markets
        )
    else:
        refresh_history(warehouse, seasons, markets)


def append_week(
    warehouse: Warehouse,
    facts: DataFrame,
    games: Games,
    week: Week,
    markets: Sequence[Market] = MARKETS,
) -> None:
    """Upsert ``week`` at the end of the stored history and recompute the medians.

    Any other weeks in ``facts`` after the stored ones are appended too, so no gaps are left.
    Earlier weeks are read from the stored features, and window features are computed only for
    players with new rows. If ``facts`` may contain late-arriving rows, use :func:`catch_up_history`.

    Raises:
        OutOfOrderError: If a later week is already stored; use :func:`refresh_history` instead.
    """
    stored_df = _read_stored_features(warehouse, markets)
    stored_weeks = [w for w in collect_weeks(stored_df) if w != week]
    if any(w > week for w in stored_weeks):
        raise OutOfOrderError(
            f"Weeks after {week} are stored already; refresh the history instead"
        )

    is_new = stored_weeks[-1].is_over if stored_weeks else F.lit(True)
    new_lines = facts.filter(is_new)
    had_opponents = warehouse.features.notes()["names_opponents"]
    has_opponents = had_opponents or not new_lines.dropna(subset="opp").isEmpty()
    if not has_opponents:
        new_lines = games.derive_opponents(new_lines)
    retained_df = stored_df.filter(~is_new)
    prior_lines = retained_df.select(*_FACT_GAME_COLUMNS)
    heavy = find_heavy_keys(union_all([prior_lines, new_lines]), JOIN_KEYS, LINE_KEY)
    new_lines = games.attach(new_lines, heavy).select(*_FACT_GAME_COLUMNS)

    if has_opponents and not had_opponents:
        # Once any row has an opponent, none are derived from the schedule, even for stored rows.
        lines = prior_lines.withColumn("opp", F.lit(None).cast("string")).unionByName(
            new_lines
        )
        _recompute_changed(warehouse, lines, markets, has_opponents, heavy)
    else:
        # The few false positives are harmless: those players have no new rows, so add no output.
        lookback_lines = prior_lines.filter(
            may_match(prior_lines, facts.filter(is_new).select(*PLAYER).dropna())
        )
        with staged(lookback_lines.unionByName(new_lines)) as lines:
            new_features = with_player_features(lines, markets).filter(is_new)
            new_features = with_defense_features(
                new_features, prior_lines.unionByName(new_lines), markets, heavy
            )
            first_season = min([week, *collect_weeks(lines.filter(is_new))]).season
            updated_df = retained_df.unionByName(new_features)
            update_features(
                warehouse, updated_df, first_season, names_opponents=has_opponents
            )
    publish_tables(warehouse, markets)


def refresh_history(
    warehouse: Warehouse, seasons: Seasons, markets: Sequence[Market] = MARKETS
) -> None:
    """Sync the stored history with ``seasons`` and record the changed rows of each table.

    Detects every type of change: inserted, updated and deleted stat lines, and rescheduled games.
    """
    warehouse.features.annotate(origin=seasons.origin)
    with replace(seasons, player_key=PLAYER_ROLES.entity).held() as seasons:
        has_opponents = seasons.facts.names_opponents
        first_season = _find_bulk_recompute_season(
            _read_stored_features(warehouse, markets), seasons
        )
        if first_season is None:
            with staged(
                seasons.attach_games(seasons.lines).select(*_FACT_GAME_COLUMNS)
            ) as lines:
                _recompute_changed(
                    warehouse, lines, markets, has_opponents, seasons.heavy
                )
        else:
            updated_df = history_features(seasons, markets)
            update_features(
                warehouse, updated_df, first_season, names_opponents=has_opponents
            )
    publish_tables(warehouse, markets, log_changes=True)


def _read_stored_features(warehouse: Warehouse, markets: Sequence[Market]) -> DataFrame:
    stored_df = warehouse.features.read()
    if set(stored_df.columns) != {
        *_FACT_GAME_COLUMNS,
        "days_rest",
        *shared_mean_columns(markets),
    }:
        market_names = [market.name for market in markets]
        raise FormbookError(
            f"The stored history was built for other markets than {market_names}"
        )
    return stored_df


def _find_bulk_recompute_season(stored_df: DataFrame, seasons: Seasons) -> int | None:
    """Return the first season to recompute in bulk, or None if no bulk recompute is called for.

    A bulk recompute is used when fact changes alone affect too many players to update selectively.
    Games are compared per team-week, which avoids shuffling the stat lines for the schedule join.
    """
    changed_players = _find_changed_players(stored_df, seasons.lines, FACT_COLUMNS)
    first_season, affected_row_count = changed_players.agg(
        F.min("first_season"), F.sum("lines")
    ).first()
    if (
        first_season is None
        or affected_row_count <= _MAX_CHANGED_PLAYER_FRACTION * stored_df.count()
    ):
        return None
    game_columns = [*TEAM_WEEK, "is_home", "game_date"]
    prior_games = (
        stored_df.filter(F.col("season") < first_season)
        .select(*game_columns)
        .distinct()
    )
    joined_games = seasons.games.attach(
        prior_games.select(*TEAM_WEEK, F.struct(*game_columns).alias("stored"))
    )
    rescheduled_games = joined_games.filter(
        ~F.col("stored").eqNullSafe(F.struct(*game_columns))
    )
    return rescheduled_games.agg(
        F.coalesce(F.min("season"), F.lit(first_season))
    ).first()[0]


def _recompute_changed(
    warehouse: Warehouse,
    lines: DataFrame,
    markets: Sequence[Market],
    has_opponents: bool,
    heavy: HeavyKeys,
) -> None:
    """Recompute features for all defenses and changed players, or all players if many changed."""
    stored_df = _read_stored_features(warehouse, markets)
    with staged(_find_changed_players(stored_df, lines)) as changed_players:
        first_season, affected_row_count = changed_players.agg(
            F.min("first_season"), F.sum("lines")
        ).first()
        if first_season is None:
            warehouse.features.annotate(names_opponents=has_opponents)
            return
        if affected_row_count > _MAX_CHANGED_PLAYER_FRACTION * stored_df.count():
            add_defense_features = partial(
                with_defense_features, lines=lines, markets=markets, heavy=heavy
            )
            updated_df = with_player_features(lines, markets, add_defense_features)
            update_features(
                warehouse, updated_df, first_season, names_opponents=has_opponents
            )
            return
        player_keys = changed_players.select("player")
        with staged(filter_by_keys(lines, player_keys, heavy=heavy)) as affected_lines:
            recomputed_df = with_player_features(affected_lines, markets)
            unchanged_df = filter_by_keys(
                stored_df, player_keys, present=False, heavy=heavy
            ).select(*recomputed_df.columns)
            updated_df = with_defense_features(
                unchanged_df.unionByName(recomputed_df), lines, markets, heavy
            )
            update_features(
                warehouse, updated_df, first_season, names_opponents=has_opponents
            )


def _line_digest_columns() -> dict[str, Column]:
    return {"digest": row_hash(FACT_COLUMNS), "lines": F.lit(1)}


def _compute_team_digests(lines: DataFrame) -> DataFrame:
    """Pre-aggregate stat lines to one digest row per team-week for the schedule join."""
    grouped = lines.withColumns(_line_digest_columns()).groupBy(*TEAM_WEEK)
    return grouped.agg(
        F.bit_xor("digest").alias("digest"), F.sum("lines").alias("lines")
    )


def _compute_week_digests(df: DataFrame) -> dict[Week, list[int]]:
    """Digest each week's stat lines and games; line- and team-level input give the same result."""
    game_hash = row_hash(_TEAM_WEEK_GAME_COLUMNS)
    hash_halves = (F.shiftright(game_hash, 32), game_hash.bitwiseAND(0xFFFFFFFF))
    game_checksums = [F.sum(half * F.col("lines")) for half in hash_halves]
    digests_df = df.groupBy(*PERIOD).agg(F.bit_xor("digest"), *game_checksums)
    return {
        Week(season, week): digest for season, week, *digest in digests_df.collect()
    }


def _find_changed_players(
    old_df: DataFrame, new_df: DataFrame, columns: Sequence[str] = _FACT_GAME_COLUMNS
) -> DataFrame:
    """Return each changed player with their first changed season and current row count ``lines``.

    Identical rows cancel out when their hashes are XORed, so only digests are shuffled.
    """
    projection = ["player", "season", row_hash(columns).alias("hash")]
    return (
        old_df.select(*projection, F.lit(0).alias("lines"))
        .unionByName(new_df.select(*projection, F.lit(1).alias("lines")))
        .groupBy("player", "season")
        .agg((F.bit_xor("hash") != 0).alias("differs"), F.sum("lines").alias("lines"))
        .groupBy("player")
        .agg(
            F.min(F.when(F.col("differs"), F.col("season"))).alias("first_season"),
            F.sum("lines").alias("lines"),
        )
        .dropna(subset="first_season")
    )
