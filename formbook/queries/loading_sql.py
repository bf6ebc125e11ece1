"""DuckDB SQL equivalents of the queries in ``loading``."""

from formbook.queries.inputs_sql import (
    BOX_LINES,
    CLEAN_STATS,
    CORRECTED,
    FACTS,
    LINE_COLUMN_NAMES,
    SCHEDULE,
    STAT_NAMES,
    STAT_SUMS,
)

WEEKLY_FACTS_SQL = f"WITH {FACTS} SELECT {LINE_COLUMN_NAMES}, {STAT_NAMES} FROM facts"

SCHEDULES_SQL = f"WITH {FACTS}, {SCHEDULE} SELECT * FROM schedule"

BACKFILLED_SEASONS_SQL = f"""
WITH {FACTS}, {BOX_LINES}
SELECT season, feed, count(*) AS row_count, count(DISTINCT player) AS players,
    count(DISTINCT team) AS teams, {STAT_SUMS}
FROM (
    SELECT * FROM facts WHERE season NOT IN (SELECT season FROM box_lines)
    UNION ALL BY NAME SELECT * FROM box_lines
)
GROUP BY season, feed
"""

CORRECTED_LINES_SQL = f"""
WITH {CORRECTED}
SELECT row_id, origin, correction_id, coalesce(player_display_name, player_name) AS player,
    recent_team AS team, opponent_team AS opp, season, week, {CLEAN_STATS}
FROM corrected
"""
