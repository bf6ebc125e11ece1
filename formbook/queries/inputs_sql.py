"""DuckDB common table expressions (CTEs) for the cleaned inputs, shared by the SQL modules."""

from collections.abc import Iterable

from formbook.schema import STATS


def format_each(template: str, values: Iterable, separator: str = ", ") -> str:
    """Format the template with each value and join the results with ``separator``."""
    return separator.join(template.format(value) for value in values)


def finite_or_null(expr: str) -> str:
    return f"CASE WHEN isfinite({expr}) THEN {expr}::DOUBLE END"


def is_number(text: str) -> str:
    return rf"regexp_full_match({text}, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *')"


def number(text: str) -> str:
    return f"CASE WHEN {is_number(text)} THEN {finite_or_null(f'try_cast({text} AS DOUBLE)')} END"


def whole(text: str) -> str:
    return (
        f"CASE WHEN {number(text)} % 1 = 0 THEN try_cast({number(text)} AS BIGINT) END"
    )


def timestamp(text: str) -> str:
    pattern = r"\d\d/\d\d/\d\d\d\d|\d\d\d\d-\d\d-\d\d([ T]\d\d:\d\d(:\d\d)?)?"
    formats = ["%m/%d/%Y", "%Y-%m-%d", "%Y-%m-%d %H:%M", "%Y-%m-%d %H:%M:%S"]
    return f"""CASE WHEN regexp_full_match(trim({text}, ' '), '{pattern}')
        THEN try_strptime(replace(trim({text}, ' '), 'T', ' '), {formats}) END"""


STAT_NAMES = ", ".join(STATS)
STAT_SUMS = format_each("sum({0}) AS {0}", STATS)
CLEAN_STATS = format_each(f"coalesce({finite_or_null('{0}')}, 0) AS {{0}}", STATS)
LINE_COLUMN_NAMES = "feed, row_id, player, team, opp, season, week, position"
ORDER_BY_OLDEST_FIRST = "ORDER BY season, week, team, opp, feed, row_id"
ORDER_BY_NEWEST_FIRST = """ORDER BY season DESC, week DESC, team DESC NULLS FIRST, opp DESC NULLS FIRST,
    feed DESC, row_id DESC"""

LINES = f"""
lines AS (
    SELECT 'current' AS feed, row_id, coalesce(player_display_name, player_name) AS player,
        recent_team AS team, opponent_team AS opp, season, week, position, {CLEAN_STATS},
        league_id, player_id, loaded_at, season AS file_year
    FROM weekly_stats
)"""

ARCHIVE_LINES = f"""
raw_archive_lines AS (
    SELECT 'archive' AS feed, row_id, player, team, opponent AS opp, {whole("season")} AS season,
        {whole("week")} AS week, {format_each(f"coalesce({number('{0}')}, 0) AS {{0}}", STATS)},
        league_id, file_year::BIGINT AS file_year
    FROM (SELECT *, NULL::VARCHAR AS targets FROM weekly_archive)
), archive_lines AS (
    SELECT * FROM raw_archive_lines
    QUALIFY bool_and(season IS NOT NULL AND week IS NOT NULL) OVER (PARTITION BY file_year)
)"""

BOX_LINES = f"""
box_lines AS (
    SELECT 'box' AS feed, row_id, coalesce(player_name, player) AS player,
        coalesce(recent_team, team) AS team, NULL::VARCHAR AS opp, season::BIGINT AS season,
        week::BIGINT AS week, '' AS position, {CLEAN_STATS}
    FROM (SELECT *, 0 AS targets, 0 AS carries FROM box_scores)
)"""

FACTS = f"""{LINES}, {ARCHIVE_LINES},
facts AS (
    SELECT * REPLACE (CASE WHEN bool_or(feed = 'current') OVER () THEN position ELSE '' END
        AS position)
    FROM (SELECT * FROM lines UNION ALL BY NAME SELECT * FROM archive_lines)
    WHERE file_year BETWEEN 2015 AND 2025
)"""

_CURRENT_GAMES = f"""
    SELECT season, week, home_team AS home, away_team AS away, {timestamp("gameday")} AS game_date
    FROM game_schedule"""

CURRENT_SCHEDULE = f"schedule AS ({_CURRENT_GAMES})"

ALL_SCHEDULES = f"""{_CURRENT_GAMES}
    UNION ALL SELECT season, week, home, away, {timestamp("start_time")} FROM schedule_archive"""

SCHEDULE = (
    f"schedule AS (FROM ({ALL_SCHEDULES}) WHERE season IN (SELECT season FROM facts))"
)

# Requires the ``schedule`` CTE.
GAMES = """
sides AS (
    SELECT DISTINCT * FROM (SELECT *, unnest([home, away]) AS team FROM schedule)
    WHERE team IS NOT NULL
), games AS (
    SELECT season, week, team, CASE WHEN team = home THEN away ELSE home END AS rival,
        CASE WHEN team = home THEN 1 ELSE 0 END::DOUBLE AS is_home, game_date
    FROM sides
    QUALIFY count(*) OVER (PARTITION BY season, week, team) = 1
)"""

CORRECTED = """
corrected AS (
    SELECT *, 'feed' AS origin FROM weekly_stats ANTI JOIN stat_corrections USING (row_id)
    UNION ALL BY NAME
    SELECT *, CASE WHEN row_id IN (SELECT row_id FROM weekly_stats) THEN 'updated'
        ELSE 'inserted' END AS origin
    FROM stat_corrections
    QUALIFY row_number() OVER (PARTITION BY row_id ORDER BY issued_at DESC, correction_id DESC) = 1
        AND NOT withdrawn
)"""

BACKFILLED = f"""
backfilled AS (
    WITH {FACTS}, {BOX_LINES}
    SELECT * FROM facts WHERE season NOT IN (SELECT season FROM box_lines)
    UNION ALL BY NAME SELECT * EXCLUDE position FROM box_lines
)"""


def replace_facts_cte(sql: str, facts_query: str) -> str:
    """Rewrite ``sql`` so its ``facts`` CTE uses ``facts_query`` instead of the raw feeds."""
    return sql.replace(FACTS, f"facts AS ({facts_query})")
