"""History features, computed once for all markets and projected into per-market training tables."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from formbook.markets import (
    AUXILIARY_WINDOW_SIZE,
    FORM_WINDOW_SIZES,
    HEAD_TO_HEAD,
    Market,
    predicted_stats,
    shared_mean_columns,
)
from formbook.operators.encounters import (
    ColumnRoles,
    build_counterpart_history,
    with_entity_history,
)
from formbook.operators.history import RollingMean, rolling_means
from formbook.operators.joins import lookup_join, clustered_lookup_join
from formbook.operators.medians import exact_medians
from formbook.operators.narrowing import CompactEncoding
from formbook.operators.salting import HeavyKeys
from formbook.operators.slicing import Sample
from formbook.plans.panel import PREVIOUS_DATE, Seasons, with_days_rest
from formbook.schema import DEFENSE, FIXTURE, HISTORY_ORDER, LABEL, PERIOD, STATS, TEAM

PLAYER_ROLES = ColumnRoles(
    entity="player", counterpart="opp", period=PERIOD, order=HISTORY_ORDER
)
# Yardage can be negative, so the encoded range starts below zero.
_STATS_ENCODING = CompactEncoding(
    "stats", dict.fromkeys(STATS, 1), bits=10, lowest=-128
)
_WEEKS = "_weeks"


def history_features(
    seasons: Seasons, markets: Sequence[Market], roles: ColumnRoles = PLAYER_ROLES
) -> DataFrame:
    """Return the panel with every mean feature the markets use; means without history are null.

    Teammates share a game and an opposing defense, so both are computed per fixture and added to
    the stat lines in a single join. The shuffle by player runs last, so player means are never
    shuffled and each player's rows stay together, which keeps the stored tables small. Stats and
    defense means stay compactly encoded through both shuffles.
    """
    lines = seasons.lines
    roles = replace(roles, entity=seasons.player_key)
    scheduled_df = seasons.games.attach(lines.select(*FIXTURE).distinct())
    defense_df, defense_encoding = compact_defense_features(lines, markets)
    fixtures_df = lookup_join(scheduled_df, defense_df, [*DEFENSE, *PERIOD])
    join_fixtures = partial(
        _compact_and_join_fixtures,
        fixtures=fixtures_df,
        allowed=defense_encoding,
        seasons=seasons,
    )
    enriched_df = with_player_features(
        lines,
        markets,
        join_fixtures,
        seasons.facts.row_count,
        roles,
        seasons.sample,
        _STATS_ENCODING,
    )
    features_df = defense_encoding.widen(enriched_df).drop(_WEEKS)
    return features_df.select(*dict.fromkeys([*lines.columns, *features_df.columns]))


def compact_defense_features(
    lines: DataFrame, markets: Sequence[Market]
) -> tuple[DataFrame, CompactEncoding]:
    """Return :func:`defense_features` encoded as totals and a week count, plus the encoding.

    Twelve bits fit eight weeks of 500 yards each; larger totals fall back to doubles.
    """
    means = defense_rolling_means(predicted_stats(markets))
    encoding = CompactEncoding(
        "allowed", {m.name: f"least({_WEEKS}, {m.reach})" for m in means}, bits=12
    )
    prior_weeks = F.row_number().over(Window.partitionBy(*DEFENSE).orderBy(*PERIOD)) - 1
    week_count = F.greatest(
        F.least(prior_weeks, F.lit(max(FORM_WINDOW_SIZES))), F.lit(1)
    )
    return (
        encoding.narrow(
            defense_features(lines, markets).withColumn(_WEEKS, week_count)
        ),
        encoding,
    )


def _compact_and_join_fixtures(
    lines: DataFrame, fixtures: DataFrame, allowed: CompactEncoding, seasons: Seasons
) -> DataFrame:
    """Encode the stats compactly and join each stat line to its fixture.

    Shuffle data compresses best when the values shared by adjacent rows are contiguous. Columns
    are therefore ordered from least to most variable: among teammates for the first shuffle, and
    within a player's rows for the second.
    """
    stat_columns = _STATS_ENCODING.words
    game_columns = (*PERIOD, "is_home", "game_date", *allowed.words)
    team_column_order = (
        *PERIOD,
        "feed",
        "team",
        "opp",
        "position",
        "player",
        *stat_columns,
        "row_id",
    )
    stable_columns = (_WEEKS, "feed", "position", "player", "team")
    player_column_order = (
        *stable_columns,
        "opp",
        allowed.doubles,
        *game_columns,
        "row_id",
    )
    joined_df = clustered_lookup_join(
        _move_columns_last(_STATS_ENCODING.narrow(lines), team_column_order),
        fixtures,
        FIXTURE,
        seasons.heavy,
        group=TEAM,
        member=seasons.player_key,
        row_count=seasons.facts.row_count,
    )
    return _move_columns_last(joined_df, (*player_column_order, *stat_columns))


def _move_columns_last(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    return rows.select(
        *[name for name in rows.columns if name not in columns], *columns
    )


def with_player_features(
    lines: DataFrame,
    markets: Sequence[Market],
    attach_games: Callable[[DataFrame], DataFrame] | None = None,
    row_count: int | None = None,
    roles: ColumnRoles = PLAYER_ROLES,
    sample: Sample | None = None,
    encoding: CompactEncoding | None = None,
) -> DataFrame:
    """Add days of rest, recent form and head-to-head means in a single shuffle by player.

    Without ``attach_games``, ``lines`` must already have a ``game_date`` column. ``encoding`` is
    the compact encoding that ``attach_games`` applies to the stats, if any.
    """
    means = form_means(markets)
    use_lags = encoding is not None and not roles.strictly_earlier
    features_df = with_entity_history(
        lines,
        roles,
        [PREVIOUS_DATE, *(encoding.lags(means) if use_lags else means)],
        h2h_mean_columns(predicted_stats(markets)),
        enrich=attach_games,
        restore=encoding.with_values if encoding else None,
        row_count=row_count,
        sample=sample,
    )
    if use_lags:
        features_df = encoding.with_means(features_df, means)
    if encoding:
        # Decode the stats again here so the sorts do not have to carry them as doubles.
        features_df = encoding.widen(features_df)
    return with_days_rest(features_df).drop("meetings")


def with_defense_features(
    rows: DataFrame, lines: DataFrame, markets: Sequence[Market], heavy: HeavyKeys
) -> DataFrame:
    """Add the mean stats each row's opponent allowed in prior weeks, based on all of ``lines``."""
    return lookup_join(
        rows, defense_features(lines, markets), [*DEFENSE, *PERIOD], heavy=heavy
    )


def defense_features(lines: DataFrame, markets: Sequence[Market]) -> DataFrame:
    """Return rolling means of the stats allowed in prior weeks, per ``opp`` and week."""
    stats = predicted_stats(markets)
    return defense_series(lines, stats).drop("row_count", *allowed_sum_columns(stats))


def defense_series(
    lines: DataFrame,
    stats: Sequence[str],
    window_sizes: Sequence[int] = FORM_WINDOW_SIZES,
    split_by: Sequence[str] = (),
) -> DataFrame:
    """Return each stat's total allowed and its means over prior weeks, per ``opp`` and week."""
    sum_columns = allowed_sum_columns(stats)
    means = defense_rolling_means(stats, window_sizes)
    series_df = build_counterpart_history(
        lines, PLAYER_ROLES, sum_columns, means, split_by
    )
    metric_columns = [
        name
        for sum_column in sum_columns
        for name in (
            sum_column,
            *(mean.name for mean in means if mean.column == sum_column),
        )
    ]
    return series_df.select("opp", *split_by, *PERIOD, "row_count", *metric_columns)


def form_means(markets: Sequence[Market]) -> list[RollingMean]:
    """Return the deduplicated rolling means of player stats that the markets use."""
    means = []
    for market in markets:
        means += rolling_means(market.stat, FORM_WINDOW_SIZES)
        for stat in market.auxiliary:
            means += rolling_means(stat, [AUXILIARY_WINDOW_SIZE])
    return list(dict.fromkeys(means))


def h2h_mean_columns(stats: Sequence[str]) -> dict[str, str]:
    return {f"{stat}_h2h": stat for stat in stats}


def allowed_sum_columns(stats: Sequence[str]) -> dict[str, str]:
    return {f"{stat}_allowed": stat for stat in stats}


def defense_rolling_means(
    stats: Sequence[str], window_sizes: Sequence[int] = FORM_WINDOW_SIZES
) -> list[RollingMean]:
    return [
        mean
        for sum_column in allowed_sum_columns(stats)
        for mean in rolling_means(sum_column, window_sizes)
    ]


def compute_median_fill_values(
    features_df: DataFrame, markets: Sequence[Market]
) -> dict[str, float]:
    """Compute the exact median of each mean feature, used to impute missing values."""
    medians = exact_medians(features_df, shared_mean_columns(markets))
    return {name: median.value for name, median in medians.items()}


def get_market_fill_values(
    fills: Mapping[str, float], market: Market
) -> dict[str, float]:
    """Return the market's fill values, keyed by the column names of its training table."""
    return {mean: fills[market.shared_name(mean)] for mean in market.means}


def with_label(lines: DataFrame, market: Market) -> DataFrame:
    """Add the market's label column. Missing stats were already set to 0 during cleaning."""
    return lines.withColumn(LABEL, lines[market.stat])


def training_table(
    features_df: DataFrame,
    market: Market,
    fills: Mapping[str, float],
    extra_columns: Sequence[str] = (),
) -> DataFrame:
    """Select the market's label and features from the shared features, imputing missing means."""
    labeled_df = with_label(features_df, market)
    renamed_df = labeled_df.withColumnRenamed(
        market.shared_name(HEAD_TO_HEAD), HEAD_TO_HEAD
    )
    return renamed_df.select(*market.table_columns, *extra_columns).fillna(
        get_market_fill_values(fills, market)
    )
