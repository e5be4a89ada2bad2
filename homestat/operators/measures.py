"""Dashboard measures as aggregate Columns, evaluated at any grain.

Each measure is an aggregate expression, so a report is
``df.groupBy(*grain).agg(...)`` and Spark aggregates partially on the map
side. Market and forecast measures are aggregated separately to the same
grain before they are matched, so no row is counted twice.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Investment-score weights of demand, growth, yield, affordability and uncertainty.
INVESTMENT_WEIGHTS = (
    ("average_demand_score", 0.30),
    ("price_growth_mom", 0.20),
    ("rent_yield", 0.20),
    ("average_affordability_index", -0.10),
    ("forecast_uncertainty", -0.000001),
)


def average_price() -> Column:
    return F.avg("avg_price").alias("average_price")


def total_sales() -> Column:
    return F.sum("sales_volume").cast("bigint").alias("total_sales_volume")


def total_inventory() -> Column:
    return F.sum("inventory").cast("bigint").alias("total_inventory")


def months_of_supply() -> Column:
    """Ratio of sums (not a mean of row ratios); null when the sales sum is 0 or null."""
    return F.try_divide(F.sum("inventory").cast("double"), F.sum("sales_volume").cast("double")).alias(
        "months_of_supply"
    )


def rent_yield() -> Column:
    return F.avg("rent_yield").alias("rent_yield")


def affordability() -> Column:
    return F.avg("affordability_index").alias("average_affordability_index")


def demand_score() -> Column:
    """Mean of the stored score; filtering a group never re-ranks."""
    return F.avg("demand_score").alias("average_demand_score")


def price_growth() -> Column:
    """Mean growth, including the 0 stored on each series' first row."""
    return F.avg("price_growth_mom").alias("price_growth_mom")


def forecast_uncertainty() -> Column:
    """Mean band width over rows with both bounds; inverted bands count negative."""
    return F.avg(F.col("upper_bound") - F.col("lower_bound")).alias("forecast_uncertainty")


def market_measures() -> list[Column]:
    return [average_price(), total_sales(), total_inventory(), months_of_supply(), rent_yield(),
            affordability(), demand_score(), price_growth()]


def score_components() -> list[Column]:
    return [demand_score(), price_growth(), rent_yield(), affordability()]


def investment_score() -> Column:
    """Weighted score; a null term counts 0 and the score is null only if all are."""
    total = None
    for name, weight in INVESTMENT_WEIGHTS:
        term = F.lit(abs(weight)) * F.coalesce(F.col(name), F.lit(0.0))
        if total is None:
            total = term if weight > 0 else -term
        else:
            total = total + term if weight > 0 else total - term
    any_present = F.lit(False)
    for name, _ in INVESTMENT_WEIGHTS:
        any_present = any_present | F.col(name).isNotNull()
    return F.when(any_present, total).alias("investment_score")


def combine_at_grain(market: DataFrame, forecast: DataFrame, grain: Sequence[str],
                     market_aggs: Sequence[Column], null_safe: bool = False) -> DataFrame:
    """Aggregate each side to ``grain`` first, then full-outer match on the grain.

    With ``null_safe`` the grain columns match null to null (needed when a
    grain column such as province can be null).
    """
    left = market.groupBy(*grain).agg(*market_aggs)
    right = forecast.groupBy(*grain).agg(forecast_uncertainty())
    if not null_safe:
        return left.join(right, list(grain), "full")
    r = right.select(*[F.col(c).alias(f"_r_{c}") for c in grain], "forecast_uncertainty")
    cond = None
    for c in grain:
        eq = left[c].eqNullSafe(r[f"_r_{c}"])
        cond = eq if cond is None else cond & eq
    joined = left.join(r, cond, "full")
    return joined.select(
        *[F.coalesce(F.col(c), F.col(f"_r_{c}")).alias(c) for c in grain],
        *[c for c in left.columns if c not in grain],
        "forecast_uncertainty",
    )
