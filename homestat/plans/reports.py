"""The market SQL reports, run by Spark SQL over the curated fact.

Each report is a Spark SQL text over ``{fact}``; ``run_report`` binds the
fact DataFrame to it without registering a global view. The matching
``*_SQL`` constants state the same reports in DuckDB SQL over the raw feed,
for tests.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from homestat.operators.kpis import growth_over_previous_row
from homestat.plans.curated import curated_fact, market_rows
from homestat.plans.duckdb_sql import with_fact

# Each series month's price beside the previous observed month's price.
PREVIOUS_PRICE_REPORT = """
SELECT region, property_type, month, avg_price,
       LAG(avg_price) OVER (PARTITION BY region, property_type ORDER BY month) AS previous_price
FROM {fact}
"""

# Total sales and mean employment growth per region and month.
REGIONAL_DEMAND_REPORT = """
SELECT region, month,
       CAST(SUM(sales_volume) AS BIGINT) AS total_sales_volume,
       AVG(employment_growth) AS avg_employment_growth
FROM {fact}
GROUP BY region, month
"""

# Months of supply as summed inventory over summed sales; null at zero sales.
SUPPLY_BY_MARKET_REPORT = """
SELECT region, property_type, month,
       TRY_DIVIDE(CAST(SUM(inventory) AS DOUBLE), CAST(SUM(sales_volume) AS DOUBLE)) AS months_of_supply
FROM {fact}
GROUP BY region, property_type, month
"""

# Regions by mean demand score, with mean rent yield and affordability.
TOP_REGIONS_REPORT = """
SELECT region,
       AVG(demand_score) AS avg_demand_score,
       AVG(rent_yield) AS avg_rent_yield,
       AVG(affordability_index) AS avg_affordability
FROM {fact}
GROUP BY region
ORDER BY avg_demand_score DESC NULLS LAST, region ASC
"""


def run_report(fact: DataFrame, report_sql: str) -> DataFrame:
    return fact.sparkSession.sql(report_sql, fact=fact)


def previous_price_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return run_report(market_rows(spark, data_dir, ("avg_price",)), PREVIOUS_PRICE_REPORT)


def regional_demand_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return run_report(market_rows(spark, data_dir, ("sales_volume", "employment_growth")), REGIONAL_DEMAND_REPORT)


def supply_by_market_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return run_report(market_rows(spark, data_dir, ("inventory", "sales_volume")), SUPPLY_BY_MARKET_REPORT)


def top_regions_by_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    return run_report(curated_fact(spark, data_dir, ("region", "demand_score", "rent_yield", "affordability_index")), TOP_REGIONS_REPORT)


def sales_growth(fact: DataFrame) -> DataFrame:
    """Month-over-month sales growth per series, by the price-growth rule."""
    return fact.select(
        "region", "property_type", "month", "sales_volume",
        growth_over_previous_row("sales_volume").alias("sales_growth_mom"),
    )


def demand_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales_growth(market_rows(spark, data_dir, ("sales_volume",)))


PREVIOUS_PRICE_SQL = with_fact(PREVIOUS_PRICE_REPORT.replace("{fact}", "fact"))
REGIONAL_DEMAND_SQL = with_fact(REGIONAL_DEMAND_REPORT.replace("{fact}", "fact"))
SUPPLY_BY_MARKET_SQL = with_fact(
    """
SELECT region, property_type, month,
       CASE WHEN SUM(sales_volume) = 0 THEN NULL
            ELSE CAST(SUM(inventory) AS DOUBLE) / CAST(SUM(sales_volume) AS DOUBLE) END AS months_of_supply
FROM fact GROUP BY region, property_type, month
"""
)
TOP_REGIONS_SQL = with_fact(TOP_REGIONS_REPORT.replace("{fact}", "fact"))
DEMAND_GROWTH_SQL = with_fact(
    """
SELECT region, property_type, month, sales_volume,
       COALESCE(CASE WHEN sales_volume IS NULL OR prev IS NULL THEN NULL
                     WHEN prev <> 0 THEN CAST(sales_volume AS DOUBLE) / CAST(prev AS DOUBLE)
                     WHEN sales_volume <> 0 THEN sign(sales_volume) * 'inf'::DOUBLE END - 1, 0)
           AS sales_growth_mom
FROM (SELECT *, lag(sales_volume) OVER (PARTITION BY region, property_type ORDER BY month) AS prev FROM fact) f
"""
)

