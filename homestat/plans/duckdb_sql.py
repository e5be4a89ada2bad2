"""Shared DuckDB SQL fragments used to state what the jobs compute.

The fragments are plain SQL over the raw tables registered as views under
their own names (``market_feed``, ``market_areas``, ``dwelling_types``,
``market_forecast``). They are written independently of the Spark plans
(global windows, QUALIFY) so tests can compare the two.
"""

from __future__ import annotations

from homestat.functions.text import MISSING_TOKENS, WHITESPACE_CHARS

_TOKENS = ", ".join("'" + t + "'" for t in MISSING_TOKENS)


def _missing(c: str) -> str:
    return f"CASE WHEN {c} IN ({_TOKENS}) THEN NULL ELSE {c} END"


def _ratio(a: str, b: str) -> str:
    return (
        f"CASE WHEN ({a}) IS NULL OR ({b}) IS NULL THEN NULL "
        f"WHEN ({b}) <> 0 THEN CAST({a} AS DOUBLE) / CAST({b} AS DOUBLE) "
        f"WHEN ({a}) <> 0 THEN sign({a}) * 'inf'::DOUBLE ELSE NULL END"
    )


def _pct(x: str) -> str:
    return (
        f"CASE WHEN {x} IS NULL THEN NULL ELSE "
        f"((rank() OVER (ORDER BY {x}) - 1) + (count(*) OVER (PARTITION BY {x}) + 1) / 2.0) "
        f"/ count({x}) OVER () END"
    )


WS = WHITESPACE_CHARS

TYPED_FEED_SQL = f"""
SELECT source_file, line_no, received_at,
       CAST({_missing('month')} AS DATE) AS month,
       trim({_missing('region')}, '{WS}') AS region,
       trim({_missing('property_type')}, '{WS}') AS property_type,
       CAST({_missing('avg_price')} AS DOUBLE) AS avg_price,
       CAST({_missing('sales_volume')} AS BIGINT) AS sales_volume,
       CAST({_missing('inventory')} AS BIGINT) AS inventory,
       CAST({_missing('avg_rent')} AS DOUBLE) AS avg_rent,
       CAST({_missing('median_income')} AS DOUBLE) AS median_income,
       CAST({_missing('construction_permits')} AS BIGINT) AS construction_permits,
       CAST({_missing('employment_growth')} AS DOUBLE) AS employment_growth,
       CAST({_missing('interest_rate')} AS DOUBLE) AS interest_rate,
       {_missing('notes')} AS notes
FROM market_feed
"""

CLEAN_FEED_SQL = f"""
SELECT * FROM ({TYPED_FEED_SQL}) typed
WHERE month IS NOT NULL AND region IS NOT NULL AND property_type IS NOT NULL AND avg_price IS NOT NULL
"""

LATEST_ROWS_SQL = f"""
SELECT * FROM ({CLEAN_FEED_SQL}) c
QUALIFY row_number() OVER (PARTITION BY region, property_type, month
                           ORDER BY received_at DESC, source_file DESC, line_no DESC) = 1
"""

_KPI_SQL = f"""
SELECT *,
       {_ratio('avg_price', 'median_income')} AS affordability_index,
       {_ratio('inventory', 'sales_volume')} AS months_of_supply,
       {_ratio('avg_rent * 12', 'avg_price')} AS rent_yield,
       COALESCE(({_ratio('avg_price', 'prev_price')}) - 1, 0) AS price_growth_mom
FROM (SELECT *, lag(avg_price) OVER (PARTITION BY region, property_type ORDER BY month) AS prev_price
      FROM ({LATEST_ROWS_SQL}) l) p
"""

_INVERSE_SUPPLY = (
    "CASE WHEN months_of_supply IS NULL THEN NULL WHEN months_of_supply = 0 THEN 'inf'::DOUBLE "
    "WHEN abs(months_of_supply) = 'inf'::DOUBLE THEN 0.0 ELSE 1.0 / months_of_supply END"
)

PERCENTILE_RANKS_SQL = f"""
SELECT *,
       {_pct('sales_volume')} AS pct_sales,
       {_pct('employment_growth')} AS pct_employment,
       {_pct('inverse_supply')} AS pct_inverse_supply,
       {_pct('price_growth_mom')} AS pct_growth
FROM (SELECT *, {_INVERSE_SUPPLY} AS inverse_supply FROM ({_KPI_SQL}) k) r
"""

CURATED_FACT_SQL = f"""
SELECT source_file, line_no, received_at, month, region, property_type, avg_price, sales_volume,
       inventory, avg_rent, median_income, construction_permits, employment_growth, interest_rate,
       notes, affordability_index, months_of_supply, rent_yield, price_growth_mom,
       0.35e0 * pct_sales + 0.25e0 * pct_employment + 0.25e0 * pct_inverse_supply + 0.15e0 * pct_growth
           AS demand_score,
       CAST(year(month) AS INTEGER) AS year
FROM ({PERCENTILE_RANKS_SQL}) ranked
"""


def with_fact(select_sql: str) -> str:
    """Prefix a query over ``fact`` with the curated fact as a CTE."""
    return f"WITH fact AS ({CURATED_FACT_SQL})\n{select_sql}"
