"""DuckDB SQL stating what the feature, formula-forecast and evaluation jobs return.

Written over the raw tables (through the curated-fact CTE) with plain global
and per-series windows, independently of the Spark plans, for tests.
"""

from __future__ import annotations

from homestat.operators.features import MODEL_FEATURES, TRAINING_COLUMNS, WALKTHROUGH_COLUMNS
from homestat.plans.duckdb_sql import with_fact

_W = "PARTITION BY region, property_type ORDER BY month"
_LAGS = (1, 3, 6, 12)


def _lag_list(prefixes):
    source = {"price": "avg_price", "sales": "sales_volume", "inventory": "inventory"}
    return ",\n       ".join(
        f"lag({source[p]}, {k}) OVER ({_W}) AS {p}_lag_{k}" for k in _LAGS for p in prefixes
    )


_ROLLING = (
    f"CASE WHEN count(avg_price) OVER (w3) = 3 THEN avg(avg_price) OVER (w3) END AS price_rolling_3m, "
    f"CASE WHEN count(sales_volume) OVER (w3) = 3 THEN avg(sales_volume) OVER (w3) END AS sales_rolling_3m"
)

_BASE = (
    "region, property_type, month, avg_price, sales_volume, inventory, avg_rent, median_income, "
    "construction_permits, employment_growth, interest_rate, affordability_index, months_of_supply, "
    "rent_yield, price_growth_mom, demand_score"
)

ALL_FEATURES_CTE = f"""
, coded AS (
  SELECT fact.*,
         CAST(dense_rank() OVER (ORDER BY region) - 1 AS INTEGER) AS region_code,
         CAST(dense_rank() OVER (ORDER BY property_type) - 1 AS INTEGER) AS property_type_code
  FROM fact),
allf AS (
  SELECT {_BASE},
       {_lag_list(("price", "sales", "inventory"))},
       {_ROLLING.replace("(w3)", "w3")},
       CAST(month(month) AS INTEGER) AS month_num, CAST(year(month) AS INTEGER) AS year,
       region_code, property_type_code
  FROM coded
  WINDOW w3 AS ({_W} ROWS BETWEEN 2 PRECEDING AND CURRENT ROW))
"""


def _not_null(cols):
    return " AND ".join(f"{c} IS NOT NULL" for c in cols)


def _finite(cols):
    return " AND ".join(f"isfinite(CAST({c} AS DOUBLE))" for c in cols)


WALKTHROUGH_FEATURES_SQL = with_fact(
    ALL_FEATURES_CTE
    + f"SELECT {', '.join(WALKTHROUGH_COLUMNS)} FROM allf WHERE {_not_null(WALKTHROUGH_COLUMNS)}"
)

TRAINING_FEATURES_CTE = ALL_FEATURES_CTE + f""",
tf AS (SELECT {', '.join(TRAINING_COLUMNS)} FROM allf WHERE {_not_null(TRAINING_COLUMNS)}),
test AS (SELECT * FROM tf WHERE month >= DATE '2025-07-01' AND {_finite(MODEL_FEATURES)})
"""

TRAINING_FEATURES_SQL = with_fact(TRAINING_FEATURES_CTE + "SELECT * FROM tf")

PREVIEW_FEATURES_SQL = with_fact(
    ALL_FEATURES_CTE
    + f"SELECT {', '.join(WALKTHROUGH_COLUMNS)} FROM allf WHERE {_not_null(WALKTHROUGH_COLUMNS)} "
    "ORDER BY region, property_type, month LIMIT 5"
)

LAG_FEATURES_SQL = with_fact(
    f"""
SELECT region, property_type, month, {_lag_list(("price", "sales"))},
       {", ".join(f"lag(inventory, {k}) OVER ({_W}) AS inventory_lag_{k}" for k in _LAGS)}
FROM fact
"""
)

ROLLING_MEANS_SQL = with_fact(
    f"SELECT region, property_type, month, {_ROLLING.replace('(w3)', 'w3')} FROM fact "
    f"WINDOW w3 AS ({_W} ROWS BETWEEN 2 PRECEDING AND CURRENT ROW)"
)

CATEGORY_CODES_SQL = with_fact(
    """
SELECT 'region' AS column_name, region AS value, CAST(row_number() OVER (ORDER BY region) - 1 AS INTEGER) AS code
FROM (SELECT DISTINCT region FROM fact) r
UNION ALL
SELECT 'property_type', property_type, CAST(row_number() OVER (ORDER BY property_type) - 1 AS INTEGER)
FROM (SELECT DISTINCT property_type FROM fact) t
"""
)

TIME_SPLIT_SQL = with_fact(
    TRAINING_FEATURES_CTE
    + """
SELECT region, property_type, month, avg_price,
       CASE WHEN month <= DATE '2025-06-01' THEN 'train' ELSE 'test' END AS split
FROM tf WHERE month <= DATE '2025-06-01' OR month >= DATE '2025-07-01'
"""
)

FEATURE_MATRIX_SQL = with_fact(
    TRAINING_FEATURES_CTE
    + f"""
SELECT region, property_type, month,
       [{', '.join(f'CAST({c} AS DOUBLE)' for c in MODEL_FEATURES)}] AS features,
       avg_price AS label
FROM tf WHERE {_finite(MODEL_FEATURES)}
"""
)

_TREND = "price_rolling_3m * (1.0 + greatest(least(price_growth_mom, 0.05), -0.05))"

_BANDED = f"""
, banded AS (
  SELECT *, {_TREND} AS deepar_prediction,
         0.04 + abs(price_growth_mom) + 0.03 * (
           (rank() OVER (ORDER BY affordability_index) - 1
            + (count(*) OVER (PARTITION BY affordability_index) + 1) / 2.0)
           / count(affordability_index) OVER ()) AS uncertainty_factor
  FROM test)
"""

BASELINE_FORECAST_SQL = with_fact(
    TRAINING_FEATURES_CTE + "SELECT region, property_type, month, avg_price, price_lag_1 AS baseline_prediction FROM test"
)

TREND_FORECAST_SQL = with_fact(
    TRAINING_FEATURES_CTE + f"SELECT region, property_type, month, avg_price, {_TREND} AS deepar_prediction FROM test"
)

TREND_INTERVAL_SQL = with_fact(
    TRAINING_FEATURES_CTE
    + _BANDED
    + """
SELECT region, property_type, month, deepar_prediction, uncertainty_factor,
       deepar_prediction * (1.0 - uncertainty_factor) AS deepar_lower_bound,
       deepar_prediction * (1.0 + uncertainty_factor) AS deepar_upper_bound
FROM banded
"""
)

_LONG = f"""
, long AS (
  SELECT region, property_type, month, 'baseline_previous_month' AS model_name, avg_price AS y,
         CAST(price_lag_1 AS DOUBLE) AS p FROM test
  UNION ALL
  SELECT region, property_type, month, 'deepar_style_probabilistic', avg_price, {_TREND} FROM test),
terms AS (
  SELECT *, abs(y - p) AS ae, (y - p) * (y - p) AS se,
         CASE WHEN y <> 0 THEN abs((y - p) / y) WHEN y - p <> 0 THEN 'inf'::DOUBLE END AS ape
  FROM long)
"""

_ERRORS = """
SELECT model_name, AVG(ae) AS mae, sqrt(AVG(se)) AS rmse,
       CASE WHEN count(*) FILTER (WHERE ape IS NULL) = 0 THEN AVG(ape) * 100.0 END AS mape
FROM terms GROUP BY model_name
"""

MAE_SQL = with_fact(TRAINING_FEATURES_CTE + _LONG + f"SELECT model_name, mae FROM ({_ERRORS}) e")
RMSE_SQL = with_fact(TRAINING_FEATURES_CTE + _LONG + f"SELECT model_name, rmse FROM ({_ERRORS}) e")
MAPE_SQL = with_fact(TRAINING_FEATURES_CTE + _LONG + f"SELECT model_name, mape FROM ({_ERRORS}) e")
FORECAST_ERRORS_SQL = with_fact(
    TRAINING_FEATURES_CTE
    + _LONG
    + f"SELECT mae AS MAE, rmse AS RMSE, mape AS MAPE FROM ({_ERRORS}) e "
    "WHERE model_name = 'deepar_style_probabilistic'"
)

DIRECTIONAL_ACCURACY_SQL = with_fact(
    TRAINING_FEATURES_CTE
    + _LONG
    + """
, moves AS (
  SELECT model_name,
         CAST(sign(y - lag(y) OVER (PARTITION BY model_name ORDER BY region, property_type, month))
              = sign(p - lag(p) OVER (PARTITION BY model_name ORDER BY region, property_type, month)) AS INTEGER)
             AS all_match,
         CAST(sign(y - lag(y) OVER (PARTITION BY model_name, region, property_type ORDER BY month))
              = sign(p - lag(p) OVER (PARTITION BY model_name, region, property_type ORDER BY month)) AS INTEGER)
             AS series_match
  FROM long)
SELECT model_name,
       CASE WHEN count(all_match) > 0 THEN sum(all_match) / count(all_match) END AS directional_accuracy,
       CASE WHEN count(series_match) > 0 THEN sum(series_match) / count(series_match) END
           AS within_series_accuracy
FROM moves GROUP BY model_name
"""
)

SERIES_SCORECARD_SQL = with_fact(
    TRAINING_FEATURES_CTE
    + _LONG
    + """
, moves AS (
  SELECT *, CAST(sign(y - lag(y) OVER (PARTITION BY model_name, region, property_type ORDER BY month))
                 = sign(p - lag(p) OVER (PARTITION BY model_name, region, property_type ORDER BY month)) AS INTEGER)
                AS m
  FROM terms)
SELECT region, property_type, model_name, count(*) AS test_rows, AVG(ae) AS mae, sqrt(AVG(se)) AS rmse,
       CASE WHEN count(*) FILTER (WHERE ape IS NULL) = 0 THEN AVG(ape) * 100.0 END AS mape,
       CASE WHEN count(m) > 0 THEN sum(m) / count(m) END AS directional_accuracy
FROM moves GROUP BY region, property_type, model_name
"""
)

ARIMA_BASELINE_SQL = with_fact(
    """
, d AS (
  SELECT region, property_type, month, avg_price,
         lag(avg_price, 1) OVER (PARTITION BY region, property_type ORDER BY month) AS p1,
         lag(avg_price, 2) OVER (PARTITION BY region, property_type ORDER BY month) AS p2
  FROM fact),
pairs AS (
  SELECT region, property_type, month, avg_price - p1 AS dt, p1 - p2 AS dprev FROM d
  WHERE month <= DATE '2025-06-01' AND p2 IS NOT NULL),
coef AS (
  SELECT region, property_type,
         CASE WHEN count(*) >= 2 AND var_pop(dprev) > 0 THEN regr_intercept(dt, dprev) END AS c,
         CASE WHEN count(*) >= 2 AND var_pop(dprev) > 0 THEN regr_slope(dt, dprev) END AS phi
  FROM pairs GROUP BY region, property_type)
SELECT d.region, d.property_type, d.month, d.avg_price, p1 + c + phi * (p1 - p2) AS arima_prediction
FROM d LEFT JOIN coef USING (region, property_type)
WHERE d.month >= DATE '2025-07-01' AND p2 IS NOT NULL
"""
)
