"""DuckDB SQL equivalents of the queries in ``tables``."""

from collections.abc import Callable

from formbook.markets import (
    MARKET_STATS,
    MARKETS,
    PASS_YARDS,
    RECEPTION_YARDS,
    RECEPTIONS,
    RUSH_YARDS,
    Market,
)
from formbook.queries.histories_sql import ALLOWED_SUMS, H2H_MEANS, prior_means
from formbook.queries.inputs_sql import (
    BACKFILLED,
    CORRECTED,
    ORDER_BY_OLDEST_FIRST,
    LINE_COLUMN_NAMES,
    format_each,
    replace_facts_cte,
)
from formbook.queries.panels_sql import PANEL
from formbook.queries.tables import BY_PERSON_COLUMNS
from formbook.schema import STATS


def union_per_market(build_query: Callable[[Market], str]) -> str:
    """Union one query per market, with the market name as the first column."""
    return " UNION ALL ".join(
        f"SELECT '{m.name}' AS market, * FROM ({build_query(m)})" for m in MARKETS
    )


def training_table_sql(
    market: Market, source: str = "features", imputation_filter: str = "true"
) -> str:
    """Return SQL for the market's training table, with ``league_id`` as the last column."""
    imputed_means = ", ".join(
        f"coalesce({market.shared_name(feature)}, (SELECT median({market.shared_name(feature)}) "
        f"FROM {source} WHERE {imputation_filter}), 0) AS {feature}"
        for feature in market.means
    )
    return f"""SELECT {LINE_COLUMN_NAMES}, is_home, days_rest, {market.stat} AS y, {imputed_means}, league_id
        FROM {source}"""


FEATURES = f"""{PANEL},
defense_weeks AS (
    SELECT opp, season, week, {ALLOWED_SUMS} FROM panel WHERE opp IS NOT NULL GROUP BY ALL
), defenses AS (
    SELECT opp, season, week, {format_each(prior_means("{0}_allowed", "series"), MARKET_STATS)}
    FROM defense_weeks WINDOW series AS (PARTITION BY opp ORDER BY season, week)
), features AS MATERIALIZED (
    SELECT *, {format_each(prior_means("{0}", "career", ["player"]), STATS)}, {H2H_MEANS}
    FROM panel LEFT JOIN defenses USING (opp, season, week)
    WINDOW career AS (PARTITION BY player {ORDER_BY_OLDEST_FIRST}),
        matchup AS (PARTITION BY player, opp {ORDER_BY_OLDEST_FIRST})
)"""

IS_RECENT = "season >= (SELECT max(season) - 1 FROM features)"


def _stored_table_sql(market: Market) -> str:
    return f"WITH {FEATURES} SELECT * EXCLUDE league_id FROM ({training_table_sql(market)})"


RECEPTIONS_TABLE_SQL = _stored_table_sql(RECEPTIONS)
RECEPTION_YARDS_TABLE_SQL = _stored_table_sql(RECEPTION_YARDS)
RUSH_YARDS_TABLE_SQL = _stored_table_sql(RUSH_YARDS)
PASS_YARDS_TABLE_SQL = _stored_table_sql(PASS_YARDS)


def season_summary(market: Market) -> str:
    return f"""
    SELECT season, count(*) AS row_count, count(DISTINCT player) AS players,
        count(*) - count(is_home) AS home_unknown, avg(days_rest) AS days_rest_mean,
        avg(y) AS y_mean, avg({market.stat}_l5) AS stat_l5_mean,
        avg({market.stat}_allowed_l5) AS allowed_l5_mean, avg(h2h_mean_alltime) AS h2h_mean
    FROM ({training_table_sql(market)}) GROUP BY season"""


TABLE_SUMMARY_SQL = f"WITH {FEATURES} {union_per_market(season_summary)}"


def _fill_values_sql(market: Market) -> str:
    return " UNION ALL ".join(
        f"""SELECT '{feature}' AS feature, count(*) - count(mean) AS n_missing,
            count(mean) AS n_present, coalesce(median(mean), 0) AS fill_value
        FROM (SELECT {market.shared_name(feature)} AS mean FROM features)"""
        for feature in market.means
    )


FILL_VALUES_SQL = f"WITH {FEATURES} {union_per_market(_fill_values_sql)}"

# A week's first row sees only strictly earlier weeks, so the others reuse its means to avoid leakage.
_PLAYER_MEANS = (*RECEPTIONS.families["form"], *RECEPTIONS.families["auxiliary"])

LEAK_FREE_RECEPTIONS_SQL = f"""
WITH {FEATURES}, strict_features AS (
    SELECT * REPLACE (
        {format_each("first_value({0}) OVER player_week AS {0}", _PLAYER_MEANS)},
        first_value(receptions_h2h) OVER matchup_week AS receptions_h2h
    )
    FROM features
    WINDOW player_week AS (PARTITION BY player, season, week {ORDER_BY_OLDEST_FIRST}),
        matchup_week AS (PARTITION BY player, opp, season, week {ORDER_BY_OLDEST_FIRST})
)
SELECT * EXCLUDE league_id FROM ({training_table_sql(RECEPTIONS, "strict_features", f"NOT {IS_RECENT}")})
"""

_STRING_COLUMNS = ("player", "team", "opp", "position")
_NUMERIC_COLUMNS = [
    name for name in RECEPTIONS.table_columns[2:] if name not in _STRING_COLUMNS
]

CHANGED_RECEPTIONS_SQL = f"""
WITH {CORRECTED}, stale AS ({RECEPTIONS_TABLE_SQL}),
fresh AS (WITH weekly_stats AS (FROM corrected) FROM ({RECEPTIONS_TABLE_SQL}))
SELECT feed, row_id, change_kind, * EXCLUDE (feed, row_id, change_kind)
FROM (
    SELECT *, 'insert' AS change_kind FROM fresh ANTI JOIN stale USING (feed, row_id)
    UNION ALL SELECT *, 'delete' FROM stale ANTI JOIN fresh USING (feed, row_id)
    UNION ALL SELECT fresh.*, 'update' FROM fresh JOIN stale USING (feed, row_id)
    WHERE {format_each("stale.{0} IS DISTINCT FROM fresh.{0}", (*_STRING_COLUMNS, "is_home"), " OR ")}
        OR {format_each("abs(stale.{0} - fresh.{0}) > 1e-9", _NUMERIC_COLUMNS, " OR ")}
)
"""


def _common_schema_sql(market: Market) -> str:
    stat_renames = format_each(f"{market.stat}_l{{0}} AS stat_l{{0}}", (3, 5, 8))
    allowed_renames = format_each(
        f"{market.stat}_allowed_l{{0}} AS allowed_l{{0}}", (3, 5, 8)
    )
    return f"""SELECT '{market.name}' AS market, * RENAME ({stat_renames}, {allowed_renames})
        FROM ({training_table_sql(market)})"""


# The standard training tables, with ``player_id`` substituted for the player name.
_TABLES_BY_PLAYER_ID = replace_facts_cte(
    f"WITH {FEATURES} {' UNION ALL BY NAME '.join(map(_common_schema_sql, MARKETS))}",
    "SELECT * REPLACE (player_id AS player) FROM identified WHERE season BETWEEN 2015 AND 2025",
)

TABLES_BY_PERSON_SQL = f"""
WITH {BACKFILLED}, persons AS (
    SELECT feed, row_id, min(player_id) AS person
    FROM (
        SELECT 'archive' AS feed, * FROM archive_player_ids
        UNION ALL SELECT 'box', * FROM box_player_ids
    )
    GROUP BY ALL HAVING count(DISTINCT player_id) = 1
), identified AS MATERIALIZED (
    SELECT * REPLACE (coalesce(player_id, person) AS player_id)
    FROM backfilled LEFT JOIN persons USING (feed, row_id)
)
SELECT {", ".join(BY_PERSON_COLUMNS)}
FROM (SELECT * EXCLUDE player FROM ({_TABLES_BY_PLAYER_ID}))
JOIN (SELECT feed, row_id, player, player_id FROM identified) USING (feed, row_id)
"""
