"""Dashboard measures, the measure roll-up, combined facts and dimension joins."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from homestat.operators import measures as ms
from homestat.operators.ranking import descending_rank
from homestat.plans.curated import curated_fact, market_rows
from homestat.plans.duckdb_sql import with_fact
from homestat.session import materialize, table_path
from homestat.sources import read_dwelling_types, read_market_areas, read_market_forecast

REGION_YEAR = ("region", "year")


def market_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_market_forecast(spark, table_path(data_dir, "market_forecast"))


def market_areas(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_market_areas(spark, table_path(data_dir, "market_areas"))


def dwelling_types(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_dwelling_types(spark, table_path(data_dir, "dwelling_types"))


def load_dimensions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both dimensions with declared schemas; returns the market areas.

    Reading ``dwelling_types`` checks its columns and types too, so a
    missing or mistyped column fails the load.
    """
    dwelling_types(spark, data_dir)
    return market_areas(spark, data_dir)


SCORE_INPUTS = ("demand_score", "price_growth_mom", "rent_yield", "affordability_index")


def _by_region_year(spark: SparkSession, data_dir: str, measure, *columns: str) -> DataFrame:
    """A measure per region and year, from the fact columns that it reads."""
    fact = (curated_fact if "demand_score" in columns else market_rows)(spark, data_dir, (*REGION_YEAR, *columns))
    return fact.groupBy(*REGION_YEAR).agg(measure)


def measure_average_price(spark: SparkSession, data_dir: str) -> DataFrame:
    return _by_region_year(spark, data_dir, ms.average_price(), "avg_price")


def measure_total_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return _by_region_year(spark, data_dir, ms.total_sales(), "sales_volume")


def measure_total_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    return _by_region_year(spark, data_dir, ms.total_inventory(), "inventory")


def measure_months_of_supply(spark: SparkSession, data_dir: str) -> DataFrame:
    return _by_region_year(spark, data_dir, ms.months_of_supply(), "inventory", "sales_volume")


def measure_rent_yield(spark: SparkSession, data_dir: str) -> DataFrame:
    return _by_region_year(spark, data_dir, ms.rent_yield(), "rent_yield")


def measure_affordability(spark: SparkSession, data_dir: str) -> DataFrame:
    return _by_region_year(spark, data_dir, ms.affordability(), "affordability_index")


def measure_demand_score(spark: SparkSession, data_dir: str) -> DataFrame:
    return _by_region_year(spark, data_dir, ms.demand_score(), "demand_score")


def measure_price_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    return _by_region_year(spark, data_dir, ms.price_growth(), "price_growth_mom")


def measure_forecast_uncertainty(spark: SparkSession, data_dir: str) -> DataFrame:
    forecast = market_forecast(spark, data_dir).withColumn("year", F.year("month"))
    return forecast.groupBy(*REGION_YEAR).agg(ms.forecast_uncertainty())


def measure_investment_score(spark: SparkSession, data_dir: str) -> DataFrame:
    fact = curated_fact(spark, data_dir, (*REGION_YEAR, *SCORE_INPUTS))
    forecast = market_forecast(spark, data_dir).withColumn("year", F.year("month"))
    combined = ms.combine_at_grain(fact, forecast, REGION_YEAR, ms.score_components())
    return combined.select(*REGION_YEAR, ms.investment_score())


def combine_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Market measures and forecast uncertainty per (region, month), each side aggregated first."""
    combined = ms.combine_at_grain(
        curated_fact(spark, data_dir, ("region", "month", *SCORE_INPUTS)), market_forecast(spark, data_dir), ("region", "month"),
        ms.score_components(),
    )
    return combined.select(
        "region", "month", "average_demand_score", "price_growth_mom", "rent_yield",
        "average_affordability_index", "forecast_uncertainty",
    )


def enrich_dimensions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every fact row once, with province, market tier and dwelling structure.

    The dwelling-type dimension is fixed (24 rows) and is broadcast; the
    market-area dimension grows with the data, so its join strategy is left
    to adaptive execution, which broadcasts it only while it is small.
    """
    fact = curated_fact(spark, data_dir)
    areas = market_areas(spark, data_dir).select("region", "province", "market_tier")
    types = dwelling_types(spark, data_dir).select("property_type", "structure")
    return fact.join(areas, "region", "left").join(F.broadcast(types), "property_type", "left").select(
        *fact.columns, "province", "market_tier", "structure"
    )


ROLLUP_COLUMNS = (
    "grain", "province", "region", "average_price", "total_sales_volume", "total_inventory",
    "months_of_supply", "rent_yield", "average_affordability_index", "average_demand_score",
    "price_growth_mom", "forecast_uncertainty", "investment_score",
)


def measure_rollup(fact: DataFrame, forecast: DataFrame, areas: DataFrame) -> DataFrame:
    """All ten measures at region, province and total level over all months.

    One ``rollup(province, region)`` per side gives the three levels with
    each subtotal computed from its own rows; ``grouping_id`` names the
    level. Unmatched regions have a null province and still count.
    """
    province = areas.select("region", "province")
    level = (
        F.when(F.grouping_id() == 0, F.lit("region"))
        .when(F.grouping_id() == 1, F.lit("province"))
        .otherwise(F.lit("total"))
    )
    market = (
        fact.join(province, "region", "left")
        .rollup("province", "region")
        .agg(*ms.market_measures(), level.alias("grain"))
    )
    bands = (
        forecast.join(province, "region", "left")
        .rollup("province", "region")
        .agg(ms.forecast_uncertainty(), level.alias("grain"))
    )
    b = bands.select(
        F.col("grain").alias("_g"), F.col("province").alias("_p"), F.col("region").alias("_r"), "forecast_uncertainty"
    )
    cond = (market["grain"] == b["_g"]) & market["province"].eqNullSafe(b["_p"]) & market["region"].eqNullSafe(b["_r"])
    joined = market.join(b, cond, "full").select(
        F.coalesce("grain", "_g").alias("grain"),
        F.coalesce("province", "_p").alias("province"),
        F.coalesce("region", "_r").alias("region"),
        *[c for c in market.columns if c not in ("grain", "province", "region")],
        "forecast_uncertainty",
    )
    return joined.withColumn("investment_score", ms.investment_score()).select(*ROLLUP_COLUMNS)


def dashboard_measure_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    fact = curated_fact(spark, data_dir, ("region", "avg_price", "sales_volume", "inventory", *SCORE_INPUTS))
    return measure_rollup(fact, market_forecast(spark, data_dir), market_areas(spark, data_dir))


def investment_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regions by all-time investment score, with components, tier and rank."""
    fact = curated_fact(spark, data_dir, ("region", *SCORE_INPUTS))
    combined = ms.combine_at_grain(fact, market_forecast(spark, data_dir), ("region",), ms.score_components())
    scored = combined.withColumn("investment_score", ms.investment_score())
    tiers = market_areas(spark, data_dir).select("region", "market_tier")
    # Written once: means can differ in their last bits when they are computed again, and ranks join on the score.
    scored = materialize(scored.join(tiers, "region", "left"), "region-scores")
    ranked = descending_rank(scored, "investment_score", "score_rank")
    return ranked.select(
        "region", "market_tier", "average_demand_score", "price_growth_mom", "rent_yield",
        "average_affordability_index", "forecast_uncertainty", "investment_score", "score_rank",
    )


_MEASURE_SQL = {
    "average_price": "AVG(avg_price)",
    "total_sales_volume": "CAST(SUM(sales_volume) AS BIGINT)",
    "total_inventory": "CAST(SUM(inventory) AS BIGINT)",
    "months_of_supply": "CASE WHEN SUM(sales_volume) = 0 THEN NULL "
    "ELSE CAST(SUM(inventory) AS DOUBLE) / CAST(SUM(sales_volume) AS DOUBLE) END",
    "rent_yield": "AVG(rent_yield)",
    "average_affordability_index": "AVG(affordability_index)",
    "average_demand_score": "AVG(demand_score)",
    "price_growth_mom": "AVG(price_growth_mom)",
}


def measure_by_region_year_sql(name: str) -> str:
    """A per (region, year) market measure in DuckDB SQL over the raw feed."""
    return with_fact(f"SELECT region, year, {_MEASURE_SQL[name]} AS {name} FROM fact GROUP BY region, year")


FORECAST_UNCERTAINTY_SQL = """
SELECT region, CAST(year(month) AS INTEGER) AS year, AVG(upper_bound - lower_bound) AS forecast_uncertainty
FROM market_forecast GROUP BY 1, 2
"""

_SCORE_SQL = """
CASE WHEN d IS NULL AND g IS NULL AND y IS NULL AND a IS NULL AND u IS NULL THEN NULL
     ELSE 0.30e0 * COALESCE(d, 0) + 0.20e0 * COALESCE(g, 0) + 0.20e0 * COALESCE(y, 0)
          - 0.10e0 * COALESCE(a, 0) - 0.000001e0 * COALESCE(u, 0) END
"""

INVESTMENT_SCORE_SQL = with_fact(
    f"""
, m AS (SELECT region, year, AVG(demand_score) d, AVG(price_growth_mom) g, AVG(rent_yield) y,
               AVG(affordability_index) a FROM fact GROUP BY 1, 2),
  f AS (SELECT region, CAST(year(month) AS INTEGER) AS year, AVG(upper_bound - lower_bound) u
        FROM market_forecast GROUP BY 1, 2)
SELECT COALESCE(m.region, f.region) AS region, COALESCE(m.year, f.year) AS year, {_SCORE_SQL} AS investment_score
FROM m FULL OUTER JOIN f ON m.region = f.region AND m.year = f.year
"""
)

COMBINE_FACTS_SQL = with_fact(
    """
, m AS (SELECT region, month, AVG(demand_score) AS average_demand_score, AVG(price_growth_mom) AS price_growth_mom,
               AVG(rent_yield) AS rent_yield, AVG(affordability_index) AS average_affordability_index
        FROM fact GROUP BY 1, 2),
  f AS (SELECT region, month, AVG(upper_bound - lower_bound) AS forecast_uncertainty FROM market_forecast GROUP BY 1, 2)
SELECT COALESCE(m.region, f.region) AS region, COALESCE(m.month, f.month) AS month, average_demand_score,
       price_growth_mom, rent_yield, average_affordability_index, forecast_uncertainty
FROM m FULL OUTER JOIN f ON m.region = f.region AND m.month = f.month
"""
)

ENRICH_DIMENSIONS_SQL = with_fact(
    """
SELECT fact.*, a.province, a.market_tier, t.structure
FROM fact LEFT JOIN market_areas a ON fact.region = a.region
          LEFT JOIN dwelling_types t ON fact.property_type = t.property_type
"""
)

INVESTMENT_MATRIX_SQL = with_fact(
    f"""
, m AS (SELECT region, AVG(demand_score) d, AVG(price_growth_mom) g, AVG(rent_yield) y, AVG(affordability_index) a
        FROM fact GROUP BY 1),
  f AS (SELECT region, AVG(upper_bound - lower_bound) u FROM market_forecast GROUP BY 1),
  s AS (SELECT COALESCE(m.region, f.region) AS region, d, g, y, a, u, {_SCORE_SQL} AS investment_score
        FROM m FULL OUTER JOIN f ON m.region = f.region)
SELECT s.region, ar.market_tier, d AS average_demand_score, g AS price_growth_mom, y AS rent_yield,
       a AS average_affordability_index, u AS forecast_uncertainty, investment_score,
       CASE WHEN investment_score IS NULL THEN NULL
            ELSE CAST(rank() OVER (ORDER BY investment_score DESC NULLS LAST) AS INTEGER) END AS score_rank
FROM s LEFT JOIN market_areas ar ON s.region = ar.region
"""
)

LOAD_DIMENSIONS_SQL = "SELECT area_id, region, province, market_tier FROM market_areas"

DASHBOARD_MEASURE_ROLLUP_SQL = with_fact(
    f"""
, fa AS (SELECT fact.*, a.province FROM fact LEFT JOIN market_areas a USING (region)),
m AS (
  SELECT CASE WHEN GROUPING(province, region) = 0 THEN 'region' WHEN GROUPING(province, region) = 1 THEN 'province'
              ELSE 'total' END AS grain,
         province, region,
         AVG(avg_price) AS average_price, CAST(SUM(sales_volume) AS BIGINT) AS total_sales_volume,
         CAST(SUM(inventory) AS BIGINT) AS total_inventory,
         CASE WHEN SUM(sales_volume) = 0 THEN NULL
              ELSE CAST(SUM(inventory) AS DOUBLE) / CAST(SUM(sales_volume) AS DOUBLE) END AS months_of_supply,
         AVG(rent_yield) AS rent_yield, AVG(affordability_index) AS average_affordability_index,
         AVG(demand_score) AS average_demand_score, AVG(price_growth_mom) AS price_growth_mom
  FROM fa GROUP BY ROLLUP (province, region)),
fb AS (SELECT f.*, a.province FROM market_forecast f LEFT JOIN market_areas a USING (region)),
b AS (
  SELECT CASE WHEN GROUPING(province, region) = 0 THEN 'region' WHEN GROUPING(province, region) = 1 THEN 'province'
              ELSE 'total' END AS grain,
         province, region, AVG(upper_bound - lower_bound) AS forecast_uncertainty
  FROM fb GROUP BY ROLLUP (province, region)),
j AS (
  SELECT COALESCE(m.grain, b.grain) AS grain, COALESCE(m.province, b.province) AS province,
         COALESCE(m.region, b.region) AS region, average_price, total_sales_volume, total_inventory,
         months_of_supply, rent_yield, average_affordability_index, average_demand_score, price_growth_mom,
         forecast_uncertainty,
         average_demand_score AS d, price_growth_mom AS g, rent_yield AS y, average_affordability_index AS a,
         forecast_uncertainty AS u
  FROM m FULL OUTER JOIN b ON m.grain = b.grain AND m.province IS NOT DISTINCT FROM b.province
                          AND m.region IS NOT DISTINCT FROM b.region)
SELECT grain, province, region, average_price, total_sales_volume, total_inventory, months_of_supply, rent_yield,
       average_affordability_index, average_demand_score, price_growth_mom, forecast_uncertainty,
       {_SCORE_SQL} AS investment_score
FROM j
"""
)
