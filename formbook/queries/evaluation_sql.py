"""DuckDB SQL reference for the ``evaluation`` queries; assumes a season holdout is possible."""

from formbook.markets import MARKETS
from formbook.queries.training_sql import EXAMPLES, MODELS, MU, ridge

SIGMA_CALIBRATION_SQL = f"""
WITH {MODELS}
SELECT market, position, count(*) AS n_test, avg(y - mu) AS bias, sqrt(avg((y - mu) ** 2)) AS rmse,
    sigma, avg((abs(y - mu) <= sigma)::INT) AS within_one,
    avg((abs(y - mu) <= 2 * sigma)::INT) AS within_two
FROM predictions GROUP BY market, position, sigma
"""

WEEKLY_ERRORS_SQL = f"""
WITH {MODELS}
SELECT market, season, week, count(*) AS n_test, avg(y - mu) AS bias,
    sqrt(avg((y - mu) ** 2)) AS rmse, any_value(season_rmse) AS season_rmse,
    rmse > sigma AS above_sigma
FROM (
    SELECT *, sqrt(avg((y - mu) ** 2) OVER (PARTITION BY market, season ORDER BY week))
        AS season_rmse
    FROM predictions
)
GROUP BY market, season, week, sigma
"""

BASELINE_ERRORS_SQL = f"""
WITH {MODELS}
SELECT market, predictor, count(*) AS n_test, sqrt(avg((y - guess) ** 2)) AS rmse,
    avg(abs(y - guess)) AS mae
FROM (
    SELECT market, y, unnest(['ridge', 'train_mean', 'l3', 'l5', 'l8', 'h2h']) AS predictor,
        unnest([mu, train_mean, x[3], x[4], x[5], x[-1]]) AS guess
    FROM scored
    JOIN (SELECT market, avg(y) AS train_mean FROM examples WHERE NOT is_test GROUP BY market)
        USING (market)
)
GROUP BY market, predictor
"""

_FEATURE_VALUES_CTE = """
cells AS (
    SELECT market, feed, row_id, season, is_test, unnest(features || ['y']) AS feature,
        unnest(range(len(features) + 1)) AS ordinal, unnest(x || [y]) AS cell
    FROM examples JOIN markets USING (market)
)"""

FEATURE_DRIFT_SQL = f"""
WITH {EXAMPLES}, {_FEATURE_VALUES_CTE}, base AS (
    SELECT market, feature, avg(cell) AS level, stddev_pop(cell) AS spread
    FROM cells WHERE NOT is_test GROUP BY market, feature HAVING min(cell) < max(cell)
)
SELECT market, feature, season, avg(cell) AS mean_value, stddev_pop(cell) AS std_value,
    (mean_value - level) / spread AS shift
FROM cells LEFT JOIN base USING (market, feature)
GROUP BY market, feature, season, level, spread
"""

FEATURE_CORRELATIONS_SQL = f"""
WITH {EXAMPLES}, {_FEATURE_VALUES_CTE}
SELECT market, a.feature AS feature_a, b.feature AS feature_b,
    CASE WHEN min(a.cell) < max(a.cell) AND min(b.cell) < max(b.cell)
        THEN corr(a.cell, b.cell) END AS correlation
FROM cells AS a JOIN cells AS b USING (market, feed, row_id)
WHERE a.ordinal < b.ordinal
GROUP BY market, a.feature, b.feature
"""

_WALK_FORWARD_TRAIN_SQL = """
    SELECT struct_pack(market, season := tested) AS model, 2 AS alpha, x, y
    FROM examples JOIN (SELECT DISTINCT season AS tested FROM examples) ON season < tested"""

WALK_FORWARD_SQL = f"""
WITH {EXAMPLES}
SELECT market, season, n_train, count(*) AS n_test, sqrt(avg((y - {MU}) ** 2)) AS rmse,
    avg(abs(y - {MU})) AS mae
FROM examples JOIN ({ridge(_WALK_FORWARD_TRAIN_SQL)}) ON model = struct_pack(market, season)
GROUP BY market, season, n_train
"""

_ALPHA_SEARCH_TRAIN_SQL = """
    SELECT struct_pack(market, alpha) AS model, alpha, x, y
    FROM (
        SELECT *, unnest([2, 20, 200, 2000, 20000, 200000, 2000000]::BIGINT[]) AS alpha
        FROM examples WHERE season < (FROM validation_season)
    )"""

ALPHA_SEARCH_SQL = f"""
WITH {EXAMPLES}, validation_season AS (SELECT max(season) FROM examples WHERE NOT is_test)
SELECT *, row_number() OVER (PARTITION BY market ORDER BY valid_rmse, alpha) = 1 AS is_best
FROM (
    SELECT market, model.alpha, n_train, count(*) AS n_valid,
        sqrt(avg((y - {MU}) ** 2)) AS valid_rmse
    FROM examples JOIN ({ridge(_ALPHA_SEARCH_TRAIN_SQL)}) ON model.market = market
    WHERE season = (FROM validation_season)
    GROUP BY market, model.alpha, n_train
)
"""

_ABLATION_FEATURE_INDICES = ", ".join(
    f"('{market.name}', '{family}', "
    f"{[i for i, name in enumerate(market.features, 1) if name not in family_features]})"
    for market in MARKETS
    for family, family_features in market.families.items()
    if family_features
)

_ABLATION_TRAIN_SQL = """
    SELECT struct_pack(market, family) AS model, 2 AS alpha, x, y FROM ablated WHERE NOT is_test"""

FEATURE_ABLATION_SQL = f"""
WITH {MODELS}, families(market, family, kept) AS (VALUES {_ABLATION_FEATURE_INDICES}),
ablated AS (
    SELECT market, family, is_test, list_select(x, kept) AS x, y
    FROM examples JOIN families USING (market)
)
SELECT market, family, len(x)::INT AS n_features, sqrt(avg((y - {MU}) ** 2)) AS rmse, full_rmse
FROM ablated
JOIN ({ridge(_ABLATION_TRAIN_SQL)}) ON model = struct_pack(market, family)
JOIN (SELECT market, rmse AS full_rmse FROM models) USING (market)
WHERE is_test
GROUP BY market, family, n_features, full_rmse
"""
