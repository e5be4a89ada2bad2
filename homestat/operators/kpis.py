"""Market KPIs per series and month, and the whole-table demand score."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from homestat.functions import inverse, ratio
from homestat.operators.ranking import with_approx_percentile_ranks, with_percentile_ranks
from homestat.schemas import SERIES_KEY

# Demand-score weights: sales volume, employment growth, inverse months of
# supply and monthly price growth, each applied to a whole-table percentile rank.
DEMAND_WEIGHTS = (("pct_sales", 0.35), ("pct_employment", 0.25), ("pct_inverse_supply", 0.25), ("pct_growth", 0.15))


def series_window(keys: Sequence[str] = SERIES_KEY, order: str = "month"):
    """Rows of one (region, property_type) series in month order."""
    return Window.partitionBy(*keys).orderBy(order)


def row_kpis() -> dict[str, Column]:
    """Affordability index, months of supply and rent yield of a row."""
    return {
        "affordability_index": ratio("avg_price", "median_income"),
        "months_of_supply": ratio("inventory", "sales_volume"),
        "rent_yield": ratio(F.col("avg_rent") * 12, "avg_price"),
    }


def add_row_kpis(df: DataFrame) -> DataFrame:
    return df.withColumns(row_kpis())


def growth_over_previous_row(value: str, keys: Sequence[str] = SERIES_KEY) -> Column:
    """ratio(value, previous row's value) - 1, or 0 on a series' first row or when null.

    Lags count rows, not months: after a gap the previous observation is used.
    """
    previous = F.lag(value).over(series_window(keys))
    return F.coalesce(ratio(value, previous) - 1, F.lit(0.0))


def add_price_growth(df: DataFrame, keys: Sequence[str] = SERIES_KEY) -> DataFrame:
    """Monthly price growth, failing the job if a series repeats a month."""
    w = series_window(keys)
    repeated = F.lag("month").over(w) == F.col("month")
    growth = F.when(
        repeated,
        F.raise_error(F.lit("a (region, property_type, month) key repeats after the version rule")),
    ).otherwise(growth_over_previous_row("avg_price", keys))
    return df.withColumn("price_growth_mom", growth.cast("double"))


def demand_inputs() -> dict[str, Column]:
    """The four ranked demand inputs; 1/months_of_supply maps infinity to 0."""
    return {
        "pct_sales": F.col("sales_volume"),
        "pct_employment": F.col("employment_growth"),
        "pct_inverse_supply": inverse("months_of_supply"),
        "pct_growth": F.col("price_growth_mom"),
    }


def weighted_demand(weights: Sequence[tuple[str, float]] = DEMAND_WEIGHTS) -> Column:
    """Weighted sum of the rank columns; null when any rank is null."""
    total = None
    for name, weight in weights:
        term = F.lit(weight) * F.col(name)
        total = term if total is None else total + term
    return total


def with_demand_ranks(df: DataFrame, approximate: bool = False, **options) -> DataFrame:
    ranks: Mapping[str, Column] = demand_inputs()
    if approximate:
        return with_approx_percentile_ranks(df, ranks, **options)
    return with_percentile_ranks(df, ranks, **options)


def add_demand_score(df: DataFrame, approximate: bool = False, **options) -> DataFrame:
    """Demand score from four whole-table ranks; rank columns are dropped."""
    ranked = with_demand_ranks(df, approximate, **options)
    return ranked.withColumn("demand_score", weighted_demand()).drop(*[n for n, _ in DEMAND_WEIGHTS])


def market_kpis(df: DataFrame, approximate: bool = False) -> DataFrame:
    """The five KPI columns on one-row-per-key market rows."""
    return add_demand_score(add_price_growth(add_row_kpis(df)), approximate)
