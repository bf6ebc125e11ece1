"""DuckDB SQL equivalents of the ``training`` queries, assuming a season holdout is possible."""

from formbook.markets import MARKETS, RECEPTION_YARDS, Market
from formbook.queries.tables_sql import (
    FEATURES,
    IS_RECENT,
    union_per_market,
    training_table_sql,
)


def ridge(input_sql: str) -> str:
    """Return SQL that fits a ridge regression per model from rows of model, alpha, x and y.

    The result has the columns ``model``, ``weights``, ``intercept`` and ``n_train``. The centred
    normal equations are solved by Gauss-Jordan elimination, one pivot per recursive step.
    """
    return f"""
    WITH RECURSIVE cells AS (
        SELECT model, i, j, count(*) AS n, avg(v[j]) AS mean,
            covar_pop(v[i], v[j]) * n + CASE WHEN i = j THEN any_value(alpha) ELSE 0 END AS cell
        FROM (SELECT *, list_append(x, y) AS v FROM ({input_sql}))
        JOIN range(1, 13) AS down(i) ON i <= len(x)
        JOIN range(1, 13) AS across(j) ON j <= len(v)
        GROUP BY model, i, j
    ), systems AS (
        SELECT model, any_value(n) AS n, any_value(means) AS means, list(cells ORDER BY i) AS m
        FROM (
            SELECT model, i, n, list(mean ORDER BY j) AS means, list(cell ORDER BY j) AS cells
            FROM cells GROUP BY model, i, n
        )
        GROUP BY model
    ), eliminated AS (
        SELECT model, n, means, 1 AS k, m FROM systems
        UNION ALL
        SELECT model, n, means, k + 1, list_transform(m, lambda r, i: list_transform(r, lambda a, j:
            CASE WHEN i = k THEN a / m[k][k] ELSE a - r[k] * m[k][j] / m[k][k] END))
        FROM eliminated WHERE k <= len(m)
    )
    SELECT model, weights, means[-1] - list_dot_product(weights, means[:-2]) AS intercept,
        n AS n_train
    FROM (SELECT *, list_transform(m, lambda r: r[-1]) AS weights FROM eliminated WHERE k > len(m))
    """


def _examples_sql(market: Market) -> str:
    feature_exprs = ", ".join(f"coalesce({feature}, 0)" for feature in market.features)
    return f"""SELECT feed, row_id, player, position, league_id, season, week, y, [{feature_exprs}] AS x,
        {IS_RECENT} AS is_test FROM ({training_table_sql(market)})"""


_MARKET_ROWS = ", ".join(
    f"('{m.name}', {list(m.features)}, {m.sigma_floor}e0)" for m in MARKETS
)

MU = "(intercept + list_dot_product(weights, x))"

EXAMPLES = f"""{FEATURES},
markets(market, features, sigma_floor) AS (VALUES {_MARKET_ROWS}),
examples AS MATERIALIZED ({union_per_market(_examples_sql)})"""

MODELS = f"""{EXAMPLES},
fits AS ({ridge("SELECT market AS model, 2 AS alpha, x, y FROM examples WHERE NOT is_test")}),
scored AS (SELECT examples.*, {MU} AS mu FROM examples JOIN fits ON model = market WHERE is_test),
models AS MATERIALIZED (
    SELECT *, greatest(rmse, sigma_floor) AS sigma
    FROM (
        SELECT market, count(*) AS n_test, sqrt(avg((y - mu) ** 2)) AS rmse FROM scored GROUP BY ALL
    )
    JOIN markets USING (market) JOIN fits ON model = market
), predictions AS (
    SELECT market, feed, row_id, player, position, season, week, y, mu, sigma
    FROM scored JOIN models USING (market)
)"""

MODEL_SUMMARY_SQL = f"""
WITH {MODELS}
SELECT market, features, n_train, n_test, rmse, sigma, 'Ridge(alpha=2.0)' AS model, 'y' AS target
FROM models
"""


def model_weights_sql(market: Market) -> str:
    return f"""
    WITH {MODELS}
    SELECT unnest(['intercept'] || features) AS term,
        unnest(range(len(features) + 1))::INT AS ordinal,
        unnest([intercept] || weights) AS weight, sigma
    FROM models WHERE market = '{market.name}'
    """


RECEPTION_YARDS_WEIGHTS_SQL = model_weights_sql(RECEPTION_YARDS)

STORED_OUTPUTS_SQL = f"""
WITH {MODELS}
SELECT market, n_train + n_test AS table_rows, len(features)::INT AS n_features, intercept, sigma
FROM models
"""

HOLDOUT_PREDICTIONS_SQL = f"WITH {MODELS} FROM predictions"

REFITTED_WEIGHTS_SQL = f"""
WITH {MODELS}, refits AS ({ridge("SELECT market AS model, 2 AS alpha, x, y FROM examples")})
SELECT market, unnest(['intercept'] || features) AS term,
    unnest([refits.intercept] || refits.weights) AS weight,
    unnest([models.intercept] || models.weights) AS holdout_weight,
    refits.n_train AS row_count, sigma
FROM models JOIN refits USING (model)
"""


def group_models_sql(group_col: str) -> str:
    model_key = f"struct_pack(market, {group_col})"
    train_sql = (
        f"SELECT {model_key} AS model, 2 AS alpha, x, y FROM examples WHERE NOT is_test"
    )
    return f"""
    SELECT model.market, model.{group_col}, n_train, count(y) AS n_test, intercept, weights,
        sqrt(avg((y - {MU}) ** 2)) AS rmse, sqrt(avg((y - mu) ** 2)) AS pooled_rmse,
        CASE WHEN n_test > 0 THEN greatest(rmse, sigma_floor) END AS sigma
    FROM ({ridge(train_sql)})
    JOIN markets ON markets.market = model.market
    LEFT JOIN scored ON scored.market = model.market
        AND scored.{group_col} IS NOT DISTINCT FROM model.{group_col}
    GROUP BY model, n_train, intercept, weights, sigma_floor"""


POSITION_MODELS_SQL = f"""
WITH {MODELS} SELECT * EXCLUDE (intercept, weights) FROM ({group_models_sql("position")})
"""

LEAGUE_MODELS_SQL = f"""
WITH {MODELS}
SELECT market, league_id, n_train, n_test, intercept, weights[1] AS home_weight, rmse, sigma
FROM ({group_models_sql("league_id")})
"""
