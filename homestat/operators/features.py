"""Lag, rolling and calendar features per series, and category codes.

All per-series features come from one window specification (partition by
series, order by month), so Spark computes every lag and rolling mean with a
single exchange and sort. Lags count rows, not months: after a gap the
previous observation is used, and gaps are not filled.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from homestat.operators.kpis import series_window
from homestat.operators.ranking import distinct_codes
from homestat.schemas import KPI_COLUMNS, MARKET_COLUMNS, SERIES_KEY

LAGS = (1, 3, 6, 12)
ROLLING_ROWS = 3

FACT_FEATURE_BASE = MARKET_COLUMNS + KPI_COLUMNS

WALKTHROUGH_COLUMNS = (
    FACT_FEATURE_BASE
    + tuple(f"{name}_lag_{k}" for k in LAGS for name in ("price", "sales"))
    + ("price_rolling_3m", "sales_rolling_3m", "month_num", "year")
)

TRAINING_COLUMNS = (
    WALKTHROUGH_COLUMNS
    + tuple(f"inventory_lag_{k}" for k in LAGS)
    + ("region_code", "property_type_code")
)

# The 29 model inputs, in model order (avg_rent is not one of them).
MODEL_FEATURES = (
    "region_code", "property_type_code", "sales_volume", "inventory", "construction_permits",
    "employment_growth", "interest_rate", "median_income", "affordability_index", "months_of_supply",
    "rent_yield", "price_growth_mom", "demand_score",
    "price_lag_1", "price_lag_3", "price_lag_6", "price_lag_12",
    "sales_lag_1", "sales_lag_3", "sales_lag_6", "sales_lag_12",
    "inventory_lag_1", "inventory_lag_3", "inventory_lag_6", "inventory_lag_12",
    "price_rolling_3m", "sales_rolling_3m", "month_num", "year",
)

# What feature rows hold without the demand score and the category codes.
FORMULA_BASE = tuple(c for c in FACT_FEATURE_BASE if c != "demand_score")
FORMULA_FEATURES = tuple(c for c in MODEL_FEATURES if c not in ("demand_score", "region_code", "property_type_code"))

_LAGGED = {"price": "avg_price", "sales": "sales_volume", "inventory": "inventory"}


def lag_columns(prefixes: Sequence[str] = ("price", "sales"), lags: Sequence[int] = LAGS) -> dict[str, Column]:
    """``{prefix}_lag_{k}``: the value k rows earlier in the series."""
    w = series_window(SERIES_KEY)
    return {f"{p}_lag_{k}": F.lag(_LAGGED[p], k).over(w) for k in lags for p in prefixes}


def rolling_mean(column: str, rows: int = ROLLING_ROWS) -> Column:
    """Mean of this row and the ``rows - 1`` before it; null unless all exist and are non-null."""
    frame = series_window(SERIES_KEY).rowsBetween(-(rows - 1), 0)
    return F.when(F.count(column).over(frame) == rows, F.avg(column).over(frame))


def rolling_columns() -> dict[str, Column]:
    return {"price_rolling_3m": rolling_mean("avg_price"), "sales_rolling_3m": rolling_mean("sales_volume")}


def calendar_columns() -> dict[str, Column]:
    return {"month_num": F.month("month"), "year": F.year("month")}


def add_category_codes(df: DataFrame, columns: Sequence[str] = SERIES_KEY) -> DataFrame:
    """``{column}_code``: 0-based sorted position among the column's distinct values.

    Codes are assigned over all rows of ``df`` (before any row is dropped).
    The code tables are joined back; adaptive execution broadcasts them when
    they are small.
    """
    out = df
    for column in columns:
        codes = distinct_codes(df, column).withColumnRenamed("code", f"{column}_code")
        out = out.join(codes, column, "left")
    return out


def category_code_table(fact: DataFrame, columns: Sequence[str] = SERIES_KEY) -> DataFrame:
    """One row per (column_name, value) with its code."""
    tables = [
        distinct_codes(fact, column).select(
            F.lit(column).alias("column_name"), F.col(column).alias("value"), "code"
        )
        for column in columns
    ]
    out = tables[0]
    for t in tables[1:]:
        out = out.unionByName(t)
    return out


def feature_frame(fact: DataFrame, inventory_lags: bool, codes: bool) -> DataFrame:
    """All feature columns on every fact row (nothing dropped)."""
    prefixes = ("price", "sales", "inventory") if inventory_lags else ("price", "sales")
    base = fact.select(*FACT_FEATURE_BASE)
    if codes:
        base = add_category_codes(base)
    return base.withColumns({**lag_columns(prefixes), **rolling_columns(), **calendar_columns()})


def walkthrough_features(fact: DataFrame) -> DataFrame:
    """Fact plus 8 lags, 2 rolling means and calendar parts; incomplete rows dropped.

    Infinities are kept; any null in the 28 columns drops the row, which
    removes each series' first 12 rows.
    """
    frame = feature_frame(fact, inventory_lags=False, codes=False).select(*WALKTHROUGH_COLUMNS)
    return frame.dropna(how="any", subset=list(WALKTHROUGH_COLUMNS))


def training_features(fact: DataFrame) -> DataFrame:
    """Walkthrough features plus 4 inventory lags and category codes; incomplete rows dropped."""
    frame = feature_frame(fact, inventory_lags=True, codes=True).select(*TRAINING_COLUMNS)
    return frame.dropna(how="any", subset=list(TRAINING_COLUMNS))


def formula_features(rows: DataFrame) -> DataFrame:
    """The rows of ``training_features`` without demand score and category codes.

    A row with all other columns present has both, since the four demand
    inputs are among them; so the whole table need not be ranked to tell
    which rows are complete.
    """
    frame = rows.withColumns({**lag_columns(("price", "sales", "inventory")), **rolling_columns(), **calendar_columns()})
    columns = [c for c in TRAINING_COLUMNS if c in frame.columns]
    return frame.select(*columns).dropna(how="any", subset=columns)


def all_finite(columns: Sequence[str]) -> Column:
    """True when every column is finite (not null, not infinite)."""
    cond = F.lit(True)
    for c in columns:
        v = F.col(c).cast("double")
        cond = cond & v.isNotNull() & (F.abs(v) != float("inf"))
    return cond


def feature_matrix(features: DataFrame, feature_cols: Sequence[str] = MODEL_FEATURES) -> DataFrame:
    """Key, the model inputs as an ordered array of doubles, and the price label.

    Rows with an infinite feature are left out.
    """
    return features.where(all_finite(feature_cols)).select(
        "region", "property_type", "month",
        F.array(*[F.col(c).cast("double") for c in feature_cols]).alias("features"),
        F.col("avg_price").alias("label"),
    )
