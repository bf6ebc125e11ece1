"""DuckDB SQL equivalents of the queries in ``histories``."""

from collections.abc import Iterable

from formbook.markets import MARKET_STATS
from formbook.queries.inputs_sql import (
    ORDER_BY_OLDEST_FIRST,
    LINES,
    format_each,
    finite_or_null,
)
from formbook.schema import STATS


def prior_mean(
    column: str, width: int | str, window: str, keys: Iterable[str] = ()
) -> str:
    """Build SQL for the mean of the preceding rows in a named window; null if any key is null."""
    frame = f"{window} ROWS BETWEEN {width} PRECEDING AND 1 PRECEDING"
    keys_not_null = format_each("{0} IS NOT NULL", keys, " AND ") or "true"
    return f"CASE WHEN {keys_not_null} THEN avg({column}) OVER ({frame}) END"


def prior_means(
    column: str, window: str, keys: Iterable[str] = (), widths=(3, 5, 8)
) -> str:
    return ", ".join(
        f"{prior_mean(column, w, window, keys)} AS {column}_l{w}" for w in widths
    )


ALLOWED_SUMS = format_each("sum({0}) AS {0}_allowed", MARKET_STATS)

ROLLING_PRIOR_MEANS_SQL = f"""
WITH {LINES}
SELECT row_id, player_id, season, week, {format_each(prior_means("{0}", "career", ["player_id"]), STATS)}
FROM lines WINDOW career AS (PARTITION BY player_id {ORDER_BY_OLDEST_FIRST})
"""

RUSHING_FORM_BY_TEAM_SQL = f"""
WITH {LINES}
SELECT row_id, player, team, season, week,
    {prior_mean("rushing_yards", 2, "spell", ["player", "team"])} AS rushing_yards_short,
    {prior_mean("rushing_yards", 4, "spell", ["player", "team"])} AS rushing_yards_mid,
    {prior_mean("rushing_yards", 16, "spell", ["player", "team"])} AS rushing_yards_long
FROM lines WINDOW spell AS (PARTITION BY player, team, season {ORDER_BY_OLDEST_FIRST})
"""

H2H_MEANS = format_each(
    prior_mean("{0}", "UNBOUNDED", "matchup", ["player", "opp"]) + " AS {0}_h2h",
    MARKET_STATS,
)

HEAD_TO_HEAD_SQL = f"""
WITH {LINES}
SELECT row_id, player, opp, season, week,
    CASE WHEN player IS NULL OR opp IS NULL THEN 0 ELSE row_number() OVER matchup - 1 END
        AS prior_games,
    {H2H_MEANS}
FROM lines WINDOW matchup AS (PARTITION BY player, opp {ORDER_BY_OLDEST_FIRST})
"""

DEFENSE_SERIES_SQL = f"""
WITH {LINES}
SELECT opp AS def_team, season, week,
    {format_each("{0}_allowed, " + prior_means("{0}_allowed", "series"), MARKET_STATS)}
FROM (SELECT opp, season, week, {ALLOWED_SUMS} FROM lines WHERE opp IS NOT NULL GROUP BY ALL)
WINDOW series AS (PARTITION BY opp ORDER BY season, week)
"""

DEFENSE_BY_POSITION_SQL = f"""
WITH {LINES}
SELECT opp AS def_team, position, season, week, row_count,
    {format_each("{0}_allowed, " + prior_means("{0}_allowed", "series", widths=[5]), MARKET_STATS)}
FROM (
    SELECT opp, position, season, week, count(*) AS row_count, {ALLOWED_SUMS}
    FROM lines WHERE opp IS NOT NULL AND position IS NOT NULL GROUP BY ALL
)
WINDOW series AS (PARTITION BY opp, position ORDER BY season, week)
"""

_WIDTH_ERRORS = f"""
    SELECT stat, {{0}} AS width, actual - {prior_mean("actual", "{0}", "career")} AS error
    FROM long_lines WINDOW career AS (PARTITION BY stat, player {ORDER_BY_OLDEST_FIRST})"""

WIDTH_ERRORS_SQL = f"""
WITH {LINES}, long_lines AS (
    UNPIVOT (FROM lines WHERE player IS NOT NULL) ON {", ".join(MARKET_STATS)}
    INTO NAME stat VALUE actual
)
SELECT stat, width, count(error) AS n_scored, sqrt(avg(error * error)) AS rmse,
    avg(abs(error)) AS mae
FROM ({format_each(_WIDTH_ERRORS, range(1, 17), " UNION ALL ")})
GROUP BY stat, width
"""

SUPPLIER_HISTORY_SQL = f"""
WITH shipments AS (
    SELECT l_suppkey AS supplier, p_brand AS brand, year(l_shipdate) AS season,
        (dayofyear(l_shipdate) - 1) // 7 + 1 AS week, sum(coalesce({finite_or_null("l_quantity")}, 0)) AS y
    FROM lineitem LEFT JOIN part ON p_partkey = l_partkey
    WHERE l_suppkey IS NOT NULL AND l_shipdate IS NOT NULL
    GROUP BY ALL
), demand AS (
    SELECT brand, season, week, {prior_mean("sum(y)", 5, "series")} AS brand_l5
    FROM shipments GROUP BY brand, season, week
    WINDOW series AS (PARTITION BY brand ORDER BY season, week)
)
SELECT supplier, brand, season, week, y, {prior_means("y", "career")},
    {prior_mean("y", "UNBOUNDED", "pair", ["brand"])} AS pair_mean_alltime, brand_l5
FROM shipments LEFT JOIN demand USING (brand, season, week)
WINDOW career AS (PARTITION BY supplier ORDER BY season, week, brand),
    pair AS (PARTITION BY supplier, brand ORDER BY season, week)
"""
