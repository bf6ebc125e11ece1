"""Small raw tables for two leagues. All names and corrupted values are synthetic.

Besides common data quality issues, the tables cover cases that are rare in real feeds: a skewed
player name on a third of all stat lines, a team that plays itself, opponents from the other league,
infinite stats, archive rows filed under the wrong year, and corrections that change a line's season.
"""

from __future__ import annotations

import math
import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from formbook.markets import MARKETS
from formbook.schema import STATS

TEAMS = {1: ["AAA", "BBB", "CCC", "DDD"], 2: ["eee", "FFF ", "ÅÅÅ", "\U0001f3c8"]}
WEEKS = range(1, 7)
LAST_PLAYED = (2025, 4)
_EDGE_CASE_NAMES = [
    "",
    " Ash ",
    'Lee, "Ace"',
    "Zoe\u0308",
    "Zoë",
    "Kim\nsee note",
    None,
]
_EDGE_CASE_DATES = ["TBD", "13:00", "", None, "2023-11-31", "2023-9-1"]
_EDGE_CASE_STATS = [None, math.nan, math.inf, -math.inf, -3.5]
_DIRTY_NUMBERS = [
    "NA",
    "7d",
    "12,0",
    "",
    None,
    "1e999",
    " 12 ",
    "+3",
    ".5",
    "5.",
    "1.2e+01",
]

Rows = list[dict]


def write_league(output_dir: Path, **overrides: Rows) -> str:
    """Write the tables as Parquet, using ``overrides`` where given, and return the directory."""
    output_dir.mkdir(exist_ok=True)
    for name, rows in generate_league_tables().items():
        schema = pa.Table.from_pylist(rows).schema
        table = pa.Table.from_pylist(overrides.get(name, rows), schema)
        pq.write_table(table, output_dir / f"{name}.parquet")
    return str(output_dir)


def generate_league_tables() -> dict[str, Rows]:
    rng = random.Random(7)
    games = _generate_games(rng)
    lines = _generate_stat_lines(
        rng, [g for g in games if (g["season"], g["week"]) <= LAST_PLAYED]
    )
    current_lines = [line for line in lines if line["season"] >= 2021]
    tables = {
        "weekly_stats": current_lines,
        "weekly_archive": _generate_archive_rows(
            rng, [line for line in lines if line["season"] <= 2017]
        ),
        "box_scores": _generate_box_scores(
            rng, [line for line in lines if line["season"] in (2018, 2021)]
        ),
        "game_schedule": _generate_schedule(
            rng, [g for g in games if g["season"] >= 2018]
        ),
        "schedule_archive": [
            {
                name: game[name]
                for name in ("league_id", "season", "week", "home", "away")
            }
            | {
                "start_time": f"{game['kickoff']:%Y-%m-%d %H:%M:%S}",
                "game_time": "13:00",
            }
            for game in games
            if game["season"] <= 2017
        ],
        "stat_corrections": _generate_corrections(rng, current_lines),
        "prop_lines": _generate_prop_lines(
            rng, [g for g in games if g["season"] >= 2024]
        ),
        "part": [
            {"p_partkey": key, "p_brand": rng.choice(["x", "Y", None])}
            for key in range(6)
        ],
        "lineitem": [
            {
                "l_partkey": rng.choice([*range(8), None]),
                "l_suppkey": rng.choice([1, 1, 2, 3, None]),
                "l_quantity": _maybe_edge_case(
                    rng, float(rng.randrange(50)), _EDGE_CASE_STATS
                ),
                "l_shipdate": _maybe_edge_case(
                    rng, datetime(1996, 12, 1) + timedelta(day % 70), [None]
                ),
            }
            for day in range(300)
        ],
    }
    feeds = {"archive_player_ids": "weekly_archive", "box_player_ids": "box_scores"}
    return tables | {
        name: _generate_player_ids(rng, tables[feed]) for name, feed in feeds.items()
    }


def _maybe_edge_case(
    rng: random.Random, default, edge_cases: list, probability: float = 0.06
):
    return rng.choice(edge_cases) if rng.random() < probability else default


def _generate_games(rng: random.Random) -> Rows:
    games = []
    for season in (2014, 2015, 2016, 2017, 2018, 2021, 2022, 2023, 2024, 2025):
        for week in WEEKS:
            for league, teams in TEAMS.items():
                shuffled_teams = rng.sample(teams, len(teams))
                for home, away in (shuffled_teams[:2], shuffled_teams[2:]):
                    offset = timedelta(
                        weeks=week, days=rng.randrange(5), hours=rng.randrange(24)
                    )
                    game = {
                        "league_id": league,
                        "season": season,
                        "week": week,
                        "home": home,
                    }
                    games.append(
                        game
                        | {"away": away, "kickoff": datetime(season, 10, 1) + offset}
                    )
    return games


def _team_opponent_pairs(game: dict) -> list[tuple[str, str]]:
    return [(game["home"], game["away"]), (game["away"], game["home"])]


def _build_roster(team: str) -> list[tuple[str, str | None]]:
    return [(f"Passer of {team}", "QB"), (f"Catcher {len(team)}", "WR"), ("Team", None)]


def _generate_stat_lines(rng: random.Random, games: Rows) -> Rows:
    lines = []
    for game in games:
        for team, opponent in _team_opponent_pairs(game):
            for name, position in _build_roster(team):
                line = {
                    "league_id": game["league_id"],
                    "player_id": _maybe_edge_case(
                        rng, sum(map(ord, name + team)), [None, 1]
                    ),
                    "player_name": _maybe_edge_case(rng, name[:9], [None], 0.5),
                    "player_display_name": _maybe_edge_case(
                        rng, name, _EDGE_CASE_NAMES, 0.1
                    ),
                    "position": _maybe_edge_case(rng, position, ["", "FB"], 0.01),
                    "recent_team": _maybe_edge_case(rng, team, [None, team.lower()]),
                    "opponent_team": _maybe_edge_case(
                        rng, opponent, [None, "AAA", "eee"]
                    ),
                    "season": game["season"],
                    "week": game["week"],
                    "season_type": "REG",
                    **_generate_stats(rng, len(name)),
                    "note": _maybe_edge_case(rng, None, ["checked"]),
                    "loaded_at": game["kickoff"]
                    + timedelta(_maybe_edge_case(rng, 0.5, [-1.1, 9, 300])),
                }
                lines += [line] * _maybe_edge_case(rng, 1, [2, 3], 0.03)
    rng.shuffle(lines)
    return [{"row_id": row_id} | line for row_id, line in enumerate(lines, 1)]


def _generate_stats(rng: random.Random, scale: int) -> dict:
    return {
        stat: _maybe_edge_case(
            rng,
            float(rng.randrange(scale * (9 if "yards" in stat else 1))),
            _EDGE_CASE_STATS,
        )
        for stat in STATS
    }


def _generate_archive_rows(rng: random.Random, lines: Rows) -> Rows:
    rows = []
    for line in lines:
        year, week = line["season"], line["week"]
        edge_case_weeks = ["2.5", "PO", None, ""] if year == 2016 else [str(week)]
        rows.append(
            {
                "row_id": line["row_id"],
                "file_year": (
                    _maybe_edge_case(rng, year, [2015], 0.3) if year == 2014 else year
                ),
                "league_id": line["league_id"],
                "player": line["player_display_name"],
                "team": line["recent_team"],
                "opponent": line["opponent_team"],
                "season": rng.choice([str(year), f"{year}.0"]),
                "week": _maybe_edge_case(
                    rng,
                    rng.choice([f"0{week}", f" {week}", f"{week}e0"]),
                    edge_case_weeks,
                ),
                **{
                    s: _maybe_edge_case(rng, str(line[s]), _DIRTY_NUMBERS)
                    for s in STATS
                    if s != "targets"
                },
            }
        )
    return rows


def _generate_box_scores(rng: random.Random, lines: Rows) -> Rows:
    return [
        {
            "row_id": line["row_id"],
            "player_name": line["player_display_name"],
            "player": line["player_name"],
            "recent_team": rng.choice([None, line["recent_team"]]),
            "team": line["recent_team"],
            "season": line["season"],
            "week": line["week"],
            **{
                market.stat: rng.choice([None, rng.randrange(90)]) for market in MARKETS
            },
        }
        for line in lines
    ]


def _generate_schedule(rng: random.Random, games: Rows) -> Rows:
    rows = []
    for i, game in enumerate(games):
        date_format = rng.choice(["%Y-%m-%d", "%m/%d/%Y", " %Y-%m-%dT%H:%M "])
        row = {
            "game_id": f"game-{i // 2}",
            "league_id": game["league_id"],
            "season": game["season"],
            "week": _maybe_edge_case(rng, game["week"], [None], 0.02),
            "gameday": _maybe_edge_case(
                rng, game["kickoff"].strftime(date_format), _EDGE_CASE_DATES
            ),
            "game_date_time": game["kickoff"],
            "home_team": game["home"],
            "away_team": _maybe_edge_case(rng, game["away"], [None, game["home"]]),
        }
        rescheduled = row | {"gameday": f"{game['season']}-12-24"}
        rows += _maybe_edge_case(rng, [row], [[], [row, row], [row, rescheduled]], 0.12)
    return rows


def _generate_corrections(rng: random.Random, lines: Rows) -> Rows:
    lines_to_correct, rows = rng.sample(lines, 25), []
    for correction_id in range(1, 61):
        line = rng.choice(lines_to_correct)
        row = {
            "correction_id": correction_id,
            "issued_at": datetime(2026, 1, rng.randint(1, 3)),
            "withdrawn": rng.random() < 0.25,
            **{name: value for name, value in line.items() if name != "loaded_at"},
            **_generate_stats(rng, 9),
            "row_id": _maybe_edge_case(
                rng, line["row_id"], [90_001, 90_002, 90_003], 0.15
            ),
            "season": _maybe_edge_case(rng, line["season"], [2013, 2018, 2022], 0.15),
        }
        rows += [row] * _maybe_edge_case(rng, 1, [2], 0.2)
    rng.shuffle(rows)
    return rows


def _generate_prop_lines(rng: random.Random, games: Rows) -> Rows:
    rows = []
    for line_id in range(1, 401):
        game = rng.choice(games)
        team, opponent = rng.choice(_team_opponent_pairs(game))
        row = {
            "line_id": line_id,
            "posted_at": game["kickoff"] - timedelta(rng.choice([1, 1, 5, 13.5, 14])),
            "bookmaker": rng.choice(["north", "north", None]),
            "market": _maybe_edge_case(
                rng, rng.choice(MARKETS).name, ["PLAYER_PASS_YDS", None]
            ),
            "player": _maybe_edge_case(
                rng, rng.choice(_build_roster(team))[0], [None, "", "Newcomer"]
            ),
            "team": _maybe_edge_case(rng, team, [None]),
            "opp": _maybe_edge_case(rng, opponent, [None, "nobody"]),
            "season": game["season"],
            "week": game["week"],
            "line_value": _maybe_edge_case(
                rng, rng.randrange(30) / 2, [None, math.nan, math.inf, 9e3]
            ),
        }
        rows += [row] * _maybe_edge_case(rng, 1, [2], 0.1)
    rng.shuffle(rows)
    return rows


def _generate_player_ids(rng: random.Random, lines: Rows) -> Rows:
    """Generate one player ID per stat line, with some missing, null, duplicate or conflicting IDs."""
    return [
        {
            "row_id": line["row_id"],
            "player_id": _maybe_edge_case(rng, line["row_id"] % 9, [None, 99], 0.2),
        }
        for line in lines
        for _ in range(_maybe_edge_case(rng, 1, [0, 2], 0.3))
    ]
