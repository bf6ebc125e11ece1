"""DuckDB SQL equivalents of the queries in ``loading_steps``."""

from collections.abc import Callable, Sequence

from formbook.queries.inputs_sql import (
    ALL_SCHEDULES,
    ARCHIVE_LINES,
    BOX_LINES,
    CURRENT_SCHEDULE,
    FACTS,
    GAMES,
    LINE_COLUMN_NAMES,
    LINES,
    SCHEDULE,
    STAT_NAMES,
    format_each,
    number,
    timestamp,
    whole,
)
from formbook.queries.panels_sql import (
    DERIVED_OPPONENT_PANEL_SQL,
    ENRICHED_PANEL_SQL,
    GAME_LOG_SQL,
    PANEL,
    WEEK_GAMES_SQL,
    days_between,
)
from formbook.schema import PERIOD, STATS


def _parsed_values_sql(
    table: str, column_names: Sequence[str], parse: Callable[[str], str]
) -> str:
    return f"""
    SELECT field, raw_value, count(*) AS row_count, {parse("raw_value")} AS read_as
    FROM (SELECT unnest({list(column_names)}) AS field, unnest([{", ".join(column_names)}]) AS raw_value
        FROM {table})
    GROUP BY field, raw_value"""


def _all_lines_sql(archive_cte: str) -> str:
    return f"""(
    WITH {LINES}, {ARCHIVE_LINES}, {BOX_LINES}
    FROM lines UNION ALL BY NAME FROM {archive_cte}
    UNION ALL BY NAME SELECT * EXCLUDE position, season AS file_year FROM box_lines
    )"""


_UNVALIDATED_LINES = _all_lines_sql("raw_archive_lines")

PARSED_STATS_SQL = _parsed_values_sql(
    "weekly_archive", [s for s in STATS if s != "targets"], number
)

PARSED_KEYS_SQL = _parsed_values_sql("weekly_archive", PERIOD, whole)

PARSED_DATES_SQL = f"""
{_parsed_values_sql("game_schedule", ["gameday"], timestamp)}
UNION ALL {_parsed_values_sql("schedule_archive", ["start_time"], timestamp)}
"""

FINITE_FLAGS_SQL = f"""
SELECT row_id, {format_each("coalesce(isfinite({0}), false) AS {0}", STATS)} FROM weekly_stats
"""

ZERO_FILLED_STATS_SQL = f"SELECT feed, row_id, {STAT_NAMES} FROM {_UNVALIDATED_LINES}"

COALESCED_TEAMS_SQL = """
SELECT row_id, recent_team, team, coalesce(recent_team, team) AS chosen FROM box_scores
"""

IDENTITIES_SQL = f"SELECT feed, row_id, player, team, opp FROM {_UNVALIDATED_LINES}"

BATCH_VALIDATION_SQL = f"""
SELECT feed, file_year AS year, count(*) AS raw_rows,
    count(*) FILTER (season IS NULL OR week IS NULL) AS bad_key_rows, bad_key_rows = 0 AS accepted
FROM {_UNVALIDATED_LINES} GROUP BY feed, file_year
"""

WEEKLY_COUNTS_SQL = f"""
WITH {FACTS} SELECT feed, season, week, count(*) AS row_count FROM facts GROUP BY ALL
"""

ALL_FACTS_SQL = (
    f"SELECT {LINE_COLUMN_NAMES}, {STAT_NAMES} FROM {_all_lines_sql('archive_lines')}"
)

POSITION_COUNTS_SQL = f"""
WITH {LINES}, {BOX_LINES}
SELECT feed, position, count(*) AS row_count
FROM (FROM lines UNION ALL BY NAME FROM box_lines) GROUP BY ALL
"""

ALL_GAMES_SQL = ALL_SCHEDULES

SCHEDULE_COUNTS_SQL = f"""
WITH {FACTS}, {SCHEDULE}
SELECT season, count(schedule.season) AS schedule_rows
FROM (SELECT DISTINCT season FROM facts) LEFT JOIN schedule USING (season) GROUP BY season
"""

HOME_AWAY_COUNTS_SQL = f"""
SELECT row_id, count(*) FILTER (is_home = 1) AS home_games,
    count(*) FILTER (is_home = 0) AS away_games
FROM ({WEEK_GAMES_SQL}) GROUP BY row_id
"""

TEAM_GAMES_SQL = f"""
WITH {PANEL} SELECT feed, row_id, season, week, team, is_home, game_date FROM dated
"""

DERIVED_OPPONENTS_SQL = f"""
SELECT row_id, season, week, team, opp FROM ({DERIVED_OPPONENT_PANEL_SQL})
"""

DEFAULT_CONTEXT_SQL = f"""
WITH {FACTS} SELECT feed, row_id, NULL::DOUBLE AS is_home, 7::DOUBLE AS days_rest FROM facts
"""

ARRIVAL_LAGS_SQL = f"""
WITH {LINES}, {CURRENT_SCHEDULE}, {GAMES}
SELECT row_id, game_date, loaded_at, {days_between("game_date", "loaded_at")} AS lag_days
FROM lines LEFT JOIN games USING (season, week, team)
"""

LATEST_ARRIVALS_SQL = """
SELECT league_id, strftime(max(loaded_at), '%Y-%m-%dT%H:%M:%SZ') AS loaded_at_utc
FROM weekly_stats GROUP BY league_id
"""

GAME_NUMBERS_SQL = f"SELECT feed, row_id, player, game_no FROM ({GAME_LOG_SQL})"

PREVIOUS_DATES_SQL = f"SELECT feed, row_id, game_date, prev_date FROM ({GAME_LOG_SQL})"

GAP_COUNTS_SQL = f"""
WITH {PANEL}
SELECT gap_days, days_rest, count(*) AS row_count FROM panel WHERE player IS NOT NULL GROUP BY ALL
"""

DAYS_REST_SQL = f"SELECT feed, row_id, days_rest FROM ({ENRICHED_PANEL_SQL})"

KEYLESS_PANEL_SQL = f"SELECT * EXCLUDE (feed, row_id) FROM ({ENRICHED_PANEL_SQL})"
