"""DuckDB SQL equivalents of the queries in ``panels``."""

from formbook.queries.inputs_sql import (
    ARCHIVE_LINES,
    BOX_LINES,
    CURRENT_SCHEDULE,
    FACTS,
    GAMES,
    ORDER_BY_OLDEST_FIRST,
    LINE_COLUMN_NAMES,
    SCHEDULE,
    STAT_NAMES,
)


def days_between(start: str, end: str) -> str:
    return f"floor((epoch_us({end}) - epoch_us({start})) / 86400e6)::BIGINT"


def days_rest_from_gap(gap_days: str) -> str:
    return f"least(greatest(coalesce({gap_days}, 7), 3), 21)::DOUBLE"


# Requires the ``facts`` and ``games`` CTEs.
PANEL_FROM_FACTS = f"""
dated AS (
    SELECT facts.* REPLACE (CASE WHEN count(opp) OVER () = 0 THEN rival ELSE opp END AS opp),
        is_home, game_date
    FROM facts LEFT JOIN games USING (season, week, team)
), panel AS (
    SELECT *, {days_between("prev_date", "game_date")} AS gap_days,
        {days_rest_from_gap("gap_days")} AS days_rest
    FROM (
        SELECT *, lag(game_date) OVER career AS prev_date, row_number() OVER career AS game_no
        FROM dated WINDOW career AS (PARTITION BY player {ORDER_BY_OLDEST_FIRST})
    ) WHERE player IS NOT NULL
    UNION ALL BY NAME SELECT *, 7 AS days_rest FROM dated WHERE player IS NULL
)"""

PANEL = f"{FACTS}, {SCHEDULE}, {GAMES}, {PANEL_FROM_FACTS}"

ENRICHED_PANEL_SQL = f"""
WITH {PANEL} SELECT {LINE_COLUMN_NAMES}, is_home, days_rest, {STAT_NAMES} FROM panel
"""

DERIVED_OPPONENT_PANEL_SQL = f"""
WITH {BOX_LINES}, facts AS (FROM box_lines), {CURRENT_SCHEDULE}, {GAMES}, {PANEL_FROM_FACTS}
SELECT row_id, player, team, opp, season, week, position, is_home, days_rest, {STAT_NAMES}
FROM panel
"""

UNSCHEDULED_PANEL_SQL = f"""
WITH {ARCHIVE_LINES}
SELECT row_id, player, team, opp, season, week, '' AS position, NULL::DOUBLE AS is_home,
    7::DOUBLE AS days_rest, {STAT_NAMES}
FROM archive_lines
"""

GAME_LOG_SQL = f"""
WITH {PANEL}
SELECT feed, row_id, player, season, week, game_no, game_date, prev_date, gap_days
FROM panel WHERE player IS NOT NULL
"""

WEEK_GAMES_SQL = """
SELECT row_id, league_id, season, week, recent_team AS team, game_id, home_team AS home,
    away_team AS away, CASE recent_team WHEN home THEN 1 WHEN away THEN 0 END::DOUBLE AS is_home
FROM weekly_stats LEFT JOIN game_schedule USING (league_id, season, week)
"""
