"""DuckDB SQL equivalents of the ``training_steps`` queries for the receptions market."""

from formbook.markets import RECEPTIONS
from formbook.queries.inputs_sql import FACTS, format_each
from formbook.queries.tables_sql import (
    FEATURES,
    IS_RECENT,
    RECEPTIONS_TABLE_SQL,
    union_per_market,
)
from formbook.queries.training_sql import MODELS, MU, model_weights_sql

LABELS_SQL = f"WITH {FACTS} SELECT feed, row_id, receptions AS y FROM facts"

AUXILIARY_MEANS_SQL = f"WITH {FEATURES} SELECT feed, row_id, targets_l5 FROM features"

DEFENSE_TOTALS_SQL = f"""
WITH {FEATURES}
SELECT opp AS def_team, season, week, count(*) AS row_count, sum(receptions) AS receptions_allowed
FROM panel WHERE opp IS NOT NULL GROUP BY ALL
"""

DEFENSE_MEANS_SQL = f"""
WITH {FEATURES}
SELECT feed, row_id, opp, season, week, {", ".join(RECEPTIONS.families["defense"])} FROM features
"""

MATCHUP_MEANS_SQL = f"""
WITH {FEATURES} SELECT feed, row_id, player, opp, receptions_h2h AS h2h_mean_alltime FROM features
"""

KEYLESS_TABLE_SQL = f"SELECT * EXCLUDE (feed, row_id) FROM ({RECEPTIONS_TABLE_SQL})"

FILLED_MEANS_SQL = f"""
SELECT feed, row_id, {", ".join(RECEPTIONS.means)} FROM ({RECEPTIONS_TABLE_SQL})
"""

SEASON_ROW_COUNTS_SQL = (
    f"WITH {FACTS} SELECT season, count(*) AS row_count FROM facts GROUP BY season"
)

_COUNTS = """
    SELECT count(DISTINCT season) AS seasons, (SELECT count(*) FROM facts) AS fact_rows,
        (SELECT count(*) FROM panel) AS panel_rows, count(*) AS table_rows
    FROM features"""

BUILD_COUNTS_SQL = f"WITH {FEATURES} {union_per_market(lambda _: _COUNTS)}"

TRAINER_ROWS_SQL = f"""
SELECT * REPLACE (coalesce(is_home, 0) AS is_home), season >= max(season) OVER () - 1 AS is_test
FROM ({RECEPTIONS_TABLE_SQL})
"""

CLEAN_FEATURES_SQL = f"""
SELECT feed, row_id, {format_each("coalesce({0}, 0) AS {0}", RECEPTIONS.features)}
FROM ({RECEPTIONS_TABLE_SQL})
"""

SEASON_SPLIT_SQL = f"""
WITH {FEATURES}
SELECT feed, row_id, season, CASE WHEN {IS_RECENT} THEN 'test' ELSE 'train' END AS split
FROM features
"""

ALL_WEIGHTS_SQL = f"""
WITH {MODELS}
SELECT market, unnest(['intercept'] || features) AS term, unnest([intercept] || weights) AS weight
FROM models
"""

ALL_PREDICTIONS_SQL = f"""
WITH {MODELS}
SELECT feed, row_id, is_test, y, {MU} AS mu
FROM examples JOIN models USING (market) WHERE market = '{RECEPTIONS.name}'
"""

SPLIT_ERRORS_SQL = f"""
SELECT is_test, count(*) AS row_count, sqrt(avg((y - mu) ** 2)) AS rmse
FROM ({ALL_PREDICTIONS_SQL}) GROUP BY is_test
"""

FLOORED_SIGMAS_SQL = (
    f"WITH {MODELS} SELECT market, rmse, sigma_floor, sigma FROM models"
)

RECEPTIONS_WEIGHTS_SQL = model_weights_sql(RECEPTIONS)

MODEL_METADATA_SQL = f"""
WITH {MODELS} SELECT market, features, sigma, 'Ridge(alpha=2.0)' AS model, 'y' AS target FROM models
"""
