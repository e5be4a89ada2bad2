"""Price outlook: forecasts a year ahead with bands from past errors, and what forecasts would mean for buyers."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from homestat.functions import ratio
from homestat.operators.versions import latest_forecast_version
from homestat.plans.curated import market_rows
from homestat.plans.dashboard import market_forecast
from homestat.plans.duckdb_sql import _ratio, with_fact
from homestat.schemas import FACT_KEY, SERIES_KEY
from homestat.session import materialize

DEFAULT_CUTOFF = dt.date(2025, 6, 1)
HORIZON_MONTHS = 12
#: Earlier cutoffs, in months before the asked one, whose errors set the width of the bands.
PAST_CUTOFFS = (12, 18, 24)
#: The share of past errors on either side of the band.
BAND_TAILS = (0.10, 0.90)
#: The band where there are no past errors to go by.
PLAIN_BAND = (0.90, 1.10)
#: Yearly growth beyond this factor, up or down, is taken for a wrong figure.
PLAUSIBLE_GROWTH = 1.5


def _middle_of_last_three(known: str) -> Column:
    """The median price of the three latest of collected (month, price) pairs, so that one wrong figure does not count."""
    last = F.slice(F.reverse(F.array_sort(known)), 1, 3)
    prices = F.array_sort(F.transform(last, lambda k: k["avg_price"]))
    return F.get(prices, F.floor((F.size(prices) - 1) / 2).cast("int"))


def price_levels(rows: DataFrame, cutoffs: list[dt.date]) -> DataFrame:
    """Each active series' price level at each cutoff, and the middle yearly growth of all of them.

    Active means a row in the twelve months up to the cutoff; rows after it
    are not looked at. A series has one row for each date, so the collected
    pairs are bounded by the dates in sixteen months.
    """
    at = rows.select(*SERIES_KEY, "month", "avg_price", F.explode(F.array(*map(F.lit, cutoffs))).alias("cutoff"))
    ago = lambda months: F.col("month") > F.add_months("cutoff", -months)
    pair = F.struct("month", "avg_price")
    seen = at.where((F.col("month") <= F.col("cutoff")) & ago(16)).groupBy("cutoff", *SERIES_KEY).agg(
        F.collect_list(F.when(ago(12), pair)).alias("recent"),
        F.collect_list(F.when(~ago(12), pair)).alias("earlier"),
    )
    levels = seen.where(F.size("recent") > 0).select(
        "cutoff", *SERIES_KEY, _middle_of_last_three("recent").alias("level"), _middle_of_last_three("earlier").alias("before")
    )
    growth = F.when((F.col("before") > 0) & (F.col("level") > 0), F.col("level") / F.col("before"))
    plausible = growth.between(1 / PLAUSIBLE_GROWTH, PLAUSIBLE_GROWTH)
    # One row for each cutoff.
    market = levels.groupBy("cutoff").agg(F.percentile_approx(F.when(plausible, growth), 0.5).alias("growth"))
    return levels.join(F.broadcast(market), "cutoff").select("cutoff", *SERIES_KEY, "level", F.coalesce("growth", F.lit(1.0)).alias("growth"))


def months_ahead(levels: DataFrame, horizon: int) -> DataFrame:
    """One forecast for each series and each of the ``horizon`` calendar months after its cutoff."""
    ahead = levels.withColumn("ahead", F.explode(F.sequence(F.lit(1), F.lit(horizon))))
    # The level is the middle of three months, so it is a month old at the cutoff.
    price = F.col("level") * F.pow(F.col("growth"), (F.col("ahead") + 1) / 12)
    return ahead.select("cutoff", *SERIES_KEY, "ahead", F.add_months(F.trunc("cutoff", "month"), F.col("ahead")).alias("month"), price.alias("forecast_price"))


def year_ahead(rows: DataFrame, cutoff: dt.date = DEFAULT_CUTOFF, horizon: int = HORIZON_MONTHS) -> DataFrame:
    """Forecasts for every active series with 80% bands, from rows up to ``cutoff`` alone.

    A series' price level follows the middle growth of all series. The same
    forecast is made for earlier cutoffs; how far prices then came to lie from
    it, by months ahead, gives the band.
    """
    known = materialize(rows.where(F.col("month") <= F.lit(cutoff)).select(*FACT_KEY, "avg_price"), "known-prices")
    moments = known.sparkSession.range(1).select(*[F.add_months(F.lit(cutoff), -m) for m in (0, *PAST_CUTOFFS)]).first()
    forecasts = materialize(months_ahead(price_levels(known, [*moments]), horizon), "forecasts")
    past = forecasts.where(F.col("cutoff") < F.lit(cutoff)).join(known, list(FACT_KEY))
    off = F.when(F.col("forecast_price") != 0, F.col("avg_price") / F.col("forecast_price"))
    # One row for each month ahead.
    tails = past.groupBy("ahead").agg(F.percentile_approx(off, [*BAND_TAILS]).alias("tails"))
    current = forecasts.where(F.col("cutoff") == F.lit(cutoff)).join(F.broadcast(tails), "ahead", "left")
    ends = [F.col("forecast_price") * F.coalesce(F.get("tails", F.lit(i)), F.lit(PLAIN_BAND[i])) for i in (0, 1)]
    return current.select(
        *FACT_KEY, "forecast_price",
        F.least("forecast_price", *ends).alias("lower_bound"), F.greatest("forecast_price", *ends).alias("upper_bound"),
    )


def forecast_year_ahead(spark: SparkSession, data_dir: str, cutoff: dt.date = DEFAULT_CUTOFF) -> DataFrame:
    """Write the forecast table that the dashboard loads: twelve months after the cutoff, with bands."""
    return materialize(year_ahead(market_rows(spark, data_dir, ("avg_price",)), cutoff), "year-ahead")


RATE_RISES = (0, 1, 2, 3)
LOAN_MONTHS = 300


def monthly_payment(loan: Column, yearly_percent: Column, months: int = LOAN_MONTHS) -> Column:
    """The equal month-end payment that repays ``loan``; without interest it is an even share."""
    rate = yearly_percent / 1200
    return F.when(rate == 0, loan / months).otherwise(loan * rate / -F.expm1(-months * F.log1p(rate)))


def scenarios(forecasts: DataFrame, rows: DataFrame) -> DataFrame:
    """Price growth, rent yield and the cost of a loan at each forecast's low, expected and high price and at higher rates.

    All are relative to the latest row of the forecast's series. Forecasts
    without one, or not dated after it, are left out.
    """
    measures = ("month", "avg_price", "avg_rent", "median_income", "interest_rate")
    base = rows.groupBy(*SERIES_KEY).agg(F.max(F.struct(*measures)).alias("base"))
    ahead = forecasts.join(base, list(SERIES_KEY)).where(F.col("month") > F.col("base.month"))
    banded = F.col("lower_bound").isNotNull() & F.col("upper_bound").isNotNull()
    prices = {
        "low": F.when(banded, F.least("lower_bound", "upper_bound")),
        "expected": F.col("forecast_price"),
        "high": F.when(banded, F.greatest("lower_bound", "upper_bound")),
    }
    cases = F.array(*[F.struct(F.lit(name).alias("price_scenario"), price.alias("scenario_price")) for name, price in prices.items()])
    priced = ahead.select(*FACT_KEY, "base", F.inline(cases))
    each = priced.withColumn("rate_rise", F.explode(F.array(*map(F.lit, RATE_RISES))))
    price = F.col("scenario_price")
    payment = monthly_payment(price, F.col("base.interest_rate") + F.col("rate_rise"))
    return each.select(
        *FACT_KEY, "price_scenario", "rate_rise", "scenario_price",
        (ratio(price, F.col("base.avg_price")) - 1).alias("price_growth"),
        ratio(12 * F.col("base.avg_rent"), price).alias("rent_yield"),
        ratio(12 * payment, F.col("base.median_income")).alias("payment_to_income"),
    )


def forecast_scenarios(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each newest published forecast and a rise in interest rates would mean for the market."""
    rows = market_rows(spark, data_dir, ("avg_price", "avg_rent", "median_income", "interest_rate"))
    return scenarios(latest_forecast_version(market_forecast(spark, data_dir)), rows)


_PAYMENT_SQL = """CASE WHEN interest_rate + rate_rise = 0 THEN scenario_price / 300.0
    ELSE scenario_price * ((interest_rate + rate_rise) / 1200) / (1 - pow(1 + (interest_rate + rate_rise) / 1200, -300)) END"""

FORECAST_SCENARIOS_SQL = with_fact(f"""
, base AS (SELECT region, property_type, month AS base_month, avg_price, avg_rent, median_income, interest_rate FROM fact
           QUALIFY row_number() OVER (PARTITION BY region, property_type ORDER BY month DESC) = 1)
, bands AS (SELECT * FROM market_forecast
            QUALIFY row_number() OVER (PARTITION BY region, property_type, month ORDER BY created_at DESC, forecast_id DESC) = 1)
, priced AS (
    SELECT *, 'low' AS price_scenario, CASE WHEN lower_bound < upper_bound THEN lower_bound WHEN upper_bound <= lower_bound THEN upper_bound END AS scenario_price FROM bands
    UNION ALL SELECT *, 'expected', forecast_price FROM bands
    UNION ALL SELECT *, 'high', CASE WHEN lower_bound < upper_bound THEN upper_bound WHEN upper_bound <= lower_bound THEN lower_bound END FROM bands)
, joined AS (
    SELECT p.region, p.property_type, p.month, price_scenario, CAST(rate_rise AS INTEGER) AS rate_rise, scenario_price, avg_price, avg_rent, median_income, interest_rate
    FROM priced p JOIN base b ON p.region = b.region AND p.property_type = b.property_type AND p.month > b.base_month
    CROSS JOIN (SELECT unnest([0, 1, 2, 3]) AS rate_rise))
, paid AS (SELECT *, {_PAYMENT_SQL} AS payment FROM joined)
SELECT region, property_type, month, price_scenario, rate_rise, scenario_price,
       ({_ratio('scenario_price', 'avg_price')}) - 1 AS price_growth,
       {_ratio('12 * avg_rent', 'scenario_price')} AS rent_yield,
       {_ratio('12 * payment', 'median_income')} AS payment_to_income
FROM paid""")
