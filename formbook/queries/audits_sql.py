"""DuckDB SQL reference implementations of the ``audits`` queries."""

from formbook.queries.inputs_sql import (
    CURRENT_SCHEDULE,
    FACTS,
    GAMES,
    LINES,
    SCHEDULE,
    STAT_NAMES,
    finite_or_null,
    is_number,
    number,
    whole,
)
from formbook.schema import STATS

SEASON_REPORT_SQL = f"""
WITH {FACTS}, {SCHEDULE}, sent AS (FROM lines UNION ALL BY NAME FROM raw_archive_lines)
SELECT season, CASE WHEN raw_rows = 0 THEN 'missing' WHEN fact_rows = 0 THEN 'rejected'
    ELSE 'loaded' END AS status, * EXCLUDE season
FROM (
    SELECT wanted AS season,
        (SELECT count(*) FROM sent WHERE file_year = wanted) AS raw_rows,
        (SELECT count(*) - count(season + week) FROM sent WHERE file_year = wanted) AS bad_key_rows,
        (SELECT count(*) FROM facts WHERE file_year = wanted) AS fact_rows,
        (SELECT count(DISTINCT player) FROM facts WHERE file_year = wanted) AS players,
        (SELECT count(*) FROM schedule WHERE schedule.season = wanted) AS schedule_rows
    FROM range(2015, 2026) AS years(wanted)
)
"""

BAD_KEYS_SQL = f"""
SELECT row_id, field, file_year, raw_value,
    CASE WHEN raw_value IS NULL THEN 'null' WHEN {is_number("raw_value")} THEN 'not_whole'
        ELSE 'not_a_number' END AS reason,
    file_rows
FROM (
    SELECT *, unnest(['season', 'week']) AS field, unnest([season, week]) AS raw_value
    FROM (SELECT *, count(*) OVER (PARTITION BY file_year) AS file_rows FROM weekly_archive)
)
WHERE {whole("raw_value")} IS NULL
"""

_UNNESTED_STATS = f"unnest({list(STATS)}) AS stat, unnest([{STAT_NAMES}]) AS raw"

CLEANING_REPORT_SQL = f"""
SELECT feed, season, stat, count(*) AS row_count, count(*) FILTER (is_null) AS n_null,
    count(*) FILTER (NOT is_null AND usable IS NULL) AS n_unusable,
    count(*) FILTER (usable < 0) AS n_negative, count(*) FILTER (usable % 1 <> 0) AS n_fractional,
    min(usable) AS min_value, max(usable) AS max_value
FROM (
    SELECT 'current' AS feed, season, stat, raw IS NULL AS is_null, {finite_or_null("raw")} AS usable
    FROM (SELECT season, {_UNNESTED_STATS} FROM weekly_stats)
    UNION ALL
    SELECT 'archive', file_year, stat, raw IS NULL, {number("raw")}
    FROM (
        SELECT file_year, {_UNNESTED_STATS} FROM (SELECT *, NULL::VARCHAR AS targets FROM weekly_archive)
    )
)
GROUP BY feed, season, stat
"""

SCHEDULE_COVERAGE_SQL = f"""
WITH {LINES}, {CURRENT_SCHEDULE}, {GAMES}, counted AS (
    SELECT season, week, team, count(row_id) AS stat_rows, count(*) - count(row_id) AS games,
        list(DISTINCT opp) FILTER (opp IS NOT NULL) AS named
    FROM (FROM lines UNION ALL BY NAME FROM sides SEMI JOIN lines USING (season, week))
    WHERE team IS NOT NULL
    GROUP BY season, week, team
)
SELECT season, week, team,
    CASE WHEN counted.games = 0 THEN 'no_game' WHEN counted.games > 1 THEN 'several_games'
        WHEN stat_rows = 0 THEN 'no_stats' WHEN rival IS NULL OR named <> [rival] THEN 'opp_differs'
        WHEN game_date IS NULL THEN 'no_date' END AS issue,
    stat_rows, counted.games
FROM counted LEFT JOIN games USING (season, week, team)
WHERE issue IS NOT NULL
"""

REPEATED_WEEKS_SQL = f"""
WITH {LINES}
SELECT player, season, week, count(*) AS row_count, count(DISTINCT player_id) AS player_ids,
    count(DISTINCT team) AS teams,
    count(*) - count(DISTINCT (player_id, team, opp, {STAT_NAMES})) AS resent_rows
FROM lines WHERE player IS NOT NULL
GROUP BY player, season, week HAVING count(*) > 1
"""

NAMESAKES_SQL = f"""
WITH {LINES}
SELECT player, player_id, count(*) OVER (PARTITION BY player) AS ids_for_name,
    count(*) OVER (PARTITION BY player_id) AS names_for_id, count(*) AS row_count,
    min(season) AS first_season, max(season) AS last_season
FROM lines WHERE player IS NOT NULL AND player_id IS NOT NULL
GROUP BY player, player_id
QUALIFY ids_for_name > 1 OR names_for_id > 1
"""
