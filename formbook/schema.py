"""Column names and keys shared across the library's tables."""

STATS = (
    "receptions",
    "receiving_yards",
    "targets",
    "rushing_yards",
    "carries",
    "passing_yards",
)

PERIOD = ("season", "week")
TEAM = ("team",)
TEAM_WEEK = (*PERIOD, *TEAM)
FIXTURE = (*TEAM_WEEK, "opp")
LEAGUE_WEEK = ("league_id", *PERIOD)

# Keys of the three entities that have history features.
PLAYER = ("player",)
MATCHUP = ("player", "opp")
DEFENSE = ("opp",)

# row_id is only unique within a feed, so a stat line needs a composite key.
LINE_KEY = ("feed", "row_id")
LINE_COLUMNS = (*LINE_KEY, "player", "team", "opp", *PERIOD, "position")

# Sort order within a player's history. Players with the same name and resent lines can share a
# week, so the period needs tie-breakers.
HISTORY_ORDER = (*PERIOD, "team", "opp", *LINE_KEY)

SCHEDULE_CONTEXT = ("is_home", "days_rest")
FACT_COLUMNS = (*LINE_COLUMNS, *STATS)
PANEL_COLUMNS = (*LINE_COLUMNS, *SCHEDULE_CONTEXT, *STATS)

LABEL = "y"
IS_TEST = "is_test"
