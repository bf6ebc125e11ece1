"""DuckDB SQL equivalents of the queries in ``pricing``, assuming a season holdout is possible."""

from formbook.markets import MARKETS, Market
from formbook.queries.inputs_sql import (
    ORDER_BY_NEWEST_FIRST,
    format_each,
    finite_or_null,
)
from formbook.queries.panels_sql import days_between, days_rest_from_gap
from formbook.queries.tables_sql import FEATURES
from formbook.queries.training_sql import MODELS, MU, group_models_sql


def market_stat(suffix: str = "") -> str:
    """Return a CASE expression that selects the stat column for the row's ``market``."""
    cases = " ".join(
        f"WHEN '{market.name}' THEN {market.stat}{suffix}" for market in MARKETS
    )
    return f"CASE market {cases} END"


def _imputed_features_sql(market: Market) -> str:
    """Return SQL for the market's imputed feature vector, built from the ``described`` CTE."""
    market_specific_features = {*market.families["form"], *market.families["defense"]}

    def impute(feature: str) -> str:
        column = feature
        if feature in market_specific_features:
            column = feature.replace(market.stat, "stat").replace(
                "stat_allowed", "allowed"
            )
        return f"coalesce({column}, (SELECT median({market.shared_name(feature)}) FROM features), 0)"

    return f"[coalesce(is_home, 0), days_rest, {', '.join(map(impute, market.features[2:]))}]"


POSTED_LINES = f"""
fixtures AS (
    SELECT DISTINCT * REPLACE ({finite_or_null("line_value")} AS line_value) FROM prop_lines
    WHERE player IS NOT NULL AND market IN {tuple(market.name for market in MARKETS)}
)"""

_IS_EARLIER = "(past.season, past.week) < (fixtures.season, fixtures.week)"
_AUXILIARY_STATS = ("receptions", "targets", "carries")

# Requires a ``fixtures`` CTE with a ``line_id`` on every row.
_LINE_FEATURES_CTES = f"""
player_past AS (
    SELECT line_id, max(game_date) FILTER (age = 1) AS prev_date,
        {format_each("avg(stat) FILTER (age <= {0}) AS stat_l{0}", (3, 5, 8))},
        {format_each("avg({0}) FILTER (age <= 5) AS {0}_l5", _AUXILIARY_STATS)},
        avg(stat) FILTER (same_opp) AS h2h_mean_alltime
    FROM (
        SELECT line_id, past.*, {market_stat()} AS stat, past.opp = fixtures.opp AS same_opp,
            row_number() OVER (PARTITION BY line_id ORDER BY game_no DESC) AS age
        FROM fixtures JOIN panel AS past ON past.player = fixtures.player AND {_IS_EARLIER}
    )
    GROUP BY line_id
), defense_past AS (
    SELECT line_id, {format_each("avg(allowed) FILTER (age <= {0}) AS allowed_l{0}", (3, 5, 8))}
    FROM (
        SELECT line_id, {market_stat("_allowed")} AS allowed,
            row_number() OVER (PARTITION BY line_id ORDER BY past.season DESC, past.week DESC)
                AS age
        FROM fixtures JOIN defense_weeks AS past ON past.opp = fixtures.opp AND {_IS_EARLIER}
    )
    GROUP BY line_id
), described AS (
    SELECT *, {days_rest_from_gap(days_between("prev_date", "game_date"))} AS days_rest
    FROM fixtures LEFT JOIN games USING (season, week, team)
    LEFT JOIN player_past USING (line_id) LEFT JOIN defense_past USING (line_id)
)"""

_FORECAST_CTES = f"""{_LINE_FEATURES_CTES},
forecasts AS (
    SELECT inputs.*, {MU} AS mu, sigma
    FROM (
        SELECT *, CASE market {" ".join(f"WHEN '{m.name}' THEN {_imputed_features_sql(m)}" for m in MARKETS)}
            END AS x
        FROM described
    ) AS inputs
    JOIN models USING (market)
)"""


def _with_over_probability(forecasts_cte: str) -> str:
    """Add ``p_over`` using a Taylor series for the normal CDF; the clamp covers |z| > 3.5."""
    return f"""
    SELECT *, CASE WHEN line_value IS NOT NULL THEN least(0.999, greatest(0.001,
        0.5 + list_sum(list_transform(range(60), lambda k:
            z * (-z * z / 2) ** k / gamma(k + 1) / (2 * k + 1))) / sqrt(2 * pi()))) END AS p_over
    FROM (SELECT *, least(3.5, greatest(-3.5, (mu - line_value) / sigma)) AS z FROM {forecasts_cte})"""


PRICED = f"{MODELS}, {POSTED_LINES}, {_FORECAST_CTES}, priced AS ({_with_over_probability('forecasts')})"

LEAGUE_PRICES_SQL = f"""
WITH {MODELS}, {POSTED_LINES}, {_FORECAST_CTES}, leagues AS (
    SELECT season, team, min(league_id) AS league_id
    FROM (SELECT *, unnest([home_team, away_team]) AS team FROM game_schedule)
    GROUP BY ALL HAVING count(DISTINCT league_id) = 1
), chosen AS (
    SELECT line_id, market, player, league_id,
        CASE WHEN own.sigma IS NULL THEN 'pooled' ELSE 'league' END AS model_scope, line_value,
        coalesce({MU}, mu) AS mu, coalesce(own.sigma, forecasts.sigma) AS sigma
    FROM forecasts LEFT JOIN leagues USING (season, team)
    LEFT JOIN (FROM ({group_models_sql("league_id")}) WHERE sigma IS NOT NULL) AS own
        USING (market, league_id)
)
SELECT * EXCLUDE z FROM ({_with_over_probability("chosen")})
"""

LINE_FEATURES_SQL = f"""
WITH {FEATURES}, {POSTED_LINES}, {_LINE_FEATURES_CTES}
SELECT line_id, market, player, season, week, is_home, days_rest, stat_l3, stat_l5, stat_l8,
    receptions_l5, targets_l5, carries_l5, allowed_l3, allowed_l5, allowed_l8, h2h_mean_alltime
FROM described
"""

PRICED_LINES_SQL = f"""
WITH {PRICED} SELECT line_id, market, player, line_value, mu, sigma, p_over FROM priced
"""

LINE_BACKTEST_SQL = f"""
WITH {PRICED}, settled AS (
    SELECT market, bookmaker, line_value, mu, p_over, {market_stat()} AS actual
    FROM priced JOIN facts USING (player, team, season, week)
    WHERE p_over IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY line_id ORDER BY feed DESC, row_id DESC) = 1
)
SELECT market, bookmaker, count(*) AS n_settled, count(*) FILTER (actual = line_value) AS n_push,
    count(*) FILTER (actual > line_value) AS n_over,
    count(*) FILTER (least(actual, mu) > line_value OR greatest(actual, mu) < line_value)
        AS n_right,
    avg((p_over - (actual > line_value)::INT) ** 2) FILTER (actual <> line_value) AS brier
FROM settled GROUP BY market, bookmaker
"""

NEXT_WEEK_SQL = f"""
WITH {MODELS}, this_season AS (FROM panel WHERE season = (SELECT max(season) FROM panel)),
squads AS (
    SELECT player, team, season, (SELECT max(week) + 1 FROM this_season) AS coming_week
    FROM this_season WHERE player IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY player {ORDER_BY_NEWEST_FIRST}) = 1
), fixtures AS (
    SELECT *, market || ' ' || player AS line_id
    FROM (
        SELECT unnest({[market.name for market in MARKETS]}) AS market, player, team, rival AS opp,
            season, week
        FROM squads JOIN games USING (season, team) WHERE week = coming_week
    )
), {_FORECAST_CTES}
SELECT market, player, team, opp, season, week, mu, sigma FROM forecasts
"""
