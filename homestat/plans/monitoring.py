"""Feed ingestion checks and monitoring reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from homestat.operators import quality as qa
from homestat.operators.cleaning import clean_feed, quarantine_rows, scan_feed
from homestat.operators.versions import latest_forecast_version as latest_bands
from homestat.plans.curated import curated_fact, market_rows, read_feed
from homestat.plans.dashboard import dwelling_types, market_areas, market_forecast
from homestat.plans.duckdb_sql import CLEAN_FEED_SQL, TYPED_FEED_SQL, with_fact
from homestat.session import work_dir


def feed_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return qa.profile(read_feed(spark, data_dir))


def scan_feed_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return scan_feed(read_feed(spark, data_dir))


def clean_feed_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_feed(read_feed(spark, data_dir))


def quarantine_incomplete_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the quarantined rows to their own table and read it back."""
    out = work_dir(spark, "quarantine") + "/market_feed_quarantine"
    quarantine_rows(read_feed(spark, data_dir)).write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def feed_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the six quality counts, write them as a table and read it back."""
    raw = read_feed(spark, data_dir)
    report = qa.quality_checks(raw, clean_feed(raw), market_areas(spark, data_dir), dwelling_types(spark, data_dir))
    out = work_dir(spark, "feed-quality") + "/feed_quality_report"
    report.coalesce(1).write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def restatement_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return qa.restatement_log(clean_feed(read_feed(spark, data_dir)))


def late_arrival_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return qa.late_arrivals(clean_feed(read_feed(spark, data_dir)))


def series_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    return qa.series_gaps(market_rows(spark, data_dir, ()))


def approx_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return qa.price_quantiles(market_rows(spark, data_dir, ("avg_price", "year")))


def approx_active_series(spark: SparkSession, data_dir: str) -> DataFrame:
    return qa.active_series(market_rows(spark, data_dir, ()))


def latest_forecast_version(spark: SparkSession, data_dir: str) -> DataFrame:
    return latest_bands(market_forecast(spark, data_dir))


def forecast_band_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest published bands checked against the actual prices of the fact."""
    from pyspark.sql import functions as F

    bands = latest_bands(market_forecast(spark, data_dir))
    actuals = market_rows(spark, data_dir, ("avg_price",))
    matched = bands.join(actuals, ["region", "property_type", "month"])
    covered = (
        F.col("lower_bound").isNotNull()
        & F.col("upper_bound").isNotNull()
        & (F.col("lower_bound") <= F.col("avg_price"))
        & (F.col("avg_price") <= F.col("upper_bound"))
    )
    return matched.groupBy("model_version").agg(
        F.count(F.lit(1)).alias("matched_rows"),
        F.avg(covered.cast("double")).alias("coverage"),
        F.avg(F.col("upper_bound") - F.col("lower_bound")).alias("mean_width"),
        F.avg(F.abs(F.col("avg_price") - F.col("forecast_price"))).alias("mae"),
    )



SCAN_CLEAN_FEED_SQL = CLEAN_FEED_SQL

LATEST_FORECAST_VERSION_SQL = """
SELECT * FROM market_forecast
QUALIFY row_number() OVER (PARTITION BY region, property_type, month ORDER BY created_at DESC, forecast_id DESC) = 1
"""

FORECAST_BAND_COVERAGE_SQL = with_fact(
    f"""
, b AS ({LATEST_FORECAST_VERSION_SQL})
SELECT model_version, COUNT(*) AS matched_rows,
       AVG(CASE WHEN lower_bound IS NOT NULL AND upper_bound IS NOT NULL
                 AND lower_bound <= avg_price AND avg_price <= upper_bound THEN 1.0 ELSE 0.0 END) AS coverage,
       AVG(upper_bound - lower_bound) AS mean_width,
       AVG(abs(avg_price - forecast_price)) AS mae
FROM b JOIN fact USING (region, property_type, month)
GROUP BY model_version
"""
)

SERIES_GAPS_SQL = with_fact(
    """
SELECT region, property_type, MIN(month) AS first_month, MAX(month) AS last_month, COUNT(*) AS row_count,
       CAST(date_diff('month', date_trunc('month', MIN(month)), date_trunc('month', MAX(month))) + 1
            - COUNT(DISTINCT date_trunc('month', month)) AS BIGINT) AS missing_months
FROM fact GROUP BY region, property_type
"""
)

LATE_ARRIVAL_SQL = f"""
SELECT CAST(date_trunc('month', month) AS DATE) AS calendar_month, COUNT(*) AS rows,
       COUNT(*) FILTER (WHERE date_diff('day', CAST(date_trunc('month', month) + INTERVAL 1 MONTH AS DATE),
                                        CAST(received_at AS DATE)) > 60) AS late_rows,
       CAST(MAX(date_diff('day', CAST(date_trunc('month', month) + INTERVAL 1 MONTH AS DATE),
                          CAST(received_at AS DATE))) AS INTEGER) AS max_delay_days
FROM ({CLEAN_FEED_SQL}) c GROUP BY 1
"""

RESTATEMENT_LOG_SQL = f"""
WITH c AS ({CLEAN_FEED_SQL}),
k AS (SELECT region, property_type, month, COUNT(DISTINCT received_at) AS versions,
             MIN(received_at) AS first_received_at, MAX(received_at) AS last_received_at
      FROM c GROUP BY 1, 2, 3 HAVING COUNT(DISTINCT received_at) >= 2),
f AS (SELECT region, property_type, month, avg_price AS first_price FROM c
      QUALIFY row_number() OVER (PARTITION BY region, property_type, month
                                 ORDER BY received_at, source_file, line_no) = 1),
l AS (SELECT region, property_type, month, avg_price AS last_price FROM c
      QUALIFY row_number() OVER (PARTITION BY region, property_type, month
                                 ORDER BY received_at DESC, source_file DESC, line_no DESC) = 1)
SELECT k.*, f.first_price, l.last_price FROM k JOIN f USING (region, property_type, month)
JOIN l USING (region, property_type, month)
"""


def _profile_sql() -> str:
    from homestat.functions.text import MISSING_TOKENS
    from homestat.schemas import FEED_COLUMNS

    tokens = ", ".join("'" + t + "'" for t in MISSING_TOKENS)
    parts = [
        f"SELECT '{c}' AS column_name, count(*) FILTER (WHERE {c} IS NULL OR CAST({c} AS VARCHAR) IN ({tokens})) "
        f"AS missing_count, count(*) AS row_count, 15 AS column_count FROM market_feed"
        for c in FEED_COLUMNS
    ]
    return "\nUNION ALL\n".join(parts)


FEED_PROFILE_SQL = _profile_sql()



def _scan_sql() -> str:
    from homestat.plans.duckdb_sql import TYPED_FEED_SQL, _missing

    text = TYPED_FEED_SQL.replace(f"CAST({_missing('month')} AS DATE) AS month", f"{_missing('month')} AS month")
    for key in ("region", "property_type"):
        start = text.index(f"trim({_missing(key)}")
        end = text.index(f"AS {key},", start)
        text = text[:start] + f"{_missing(key)} " + text[end:]
    return text


SCAN_FEED_SQL = _scan_sql()


QUARANTINE_SQL = """
SELECT source_file, line_no, received_at,
       list_filter([CASE WHEN month IS NULL THEN 'month' END, CASE WHEN region IS NULL THEN 'region' END,
                    CASE WHEN property_type IS NULL THEN 'property_type' END,
                    CASE WHEN avg_price IS NULL THEN 'avg_price' END], lambda x: x IS NOT NULL) AS missing_fields
FROM ({typed}) t
WHERE month IS NULL OR region IS NULL OR property_type IS NULL OR avg_price IS NULL
"""

QUARANTINE_INCOMPLETE_ROWS_SQL = QUARANTINE_SQL.format(typed=TYPED_FEED_SQL)

FEED_QUALITY_REPORT_SQL = f"""
WITH typed AS ({TYPED_FEED_SQL}),
c AS (SELECT * FROM typed WHERE month IS NOT NULL AND region IS NOT NULL AND property_type IS NOT NULL
                                AND avg_price IS NOT NULL),
checks AS (
  SELECT 'rows_read' AS check_name, (SELECT count(*) FROM market_feed) AS row_count
  UNION ALL SELECT 'repeated_rows', (SELECT count(*) FROM market_feed) - (SELECT count(*) FROM (SELECT DISTINCT * FROM market_feed) d)
  UNION ALL SELECT 'missing_required', (SELECT count(*) FROM typed) - (SELECT count(*) FROM c)
  UNION ALL SELECT 'restated_keys', (SELECT count(*) FROM (
      SELECT region, property_type, month FROM (
          SELECT DISTINCT region, property_type, month, avg_price, sales_volume, inventory, avg_rent, median_income,
                 construction_permits, employment_growth, interest_rate, notes FROM c) x
      GROUP BY 1, 2, 3 HAVING count(*) > 1) k)
  UNION ALL SELECT 'unknown_region', (SELECT count(*) FROM c WHERE region NOT IN (SELECT region FROM market_areas))
  UNION ALL SELECT 'unknown_property_type',
      (SELECT count(*) FROM c WHERE property_type NOT IN (SELECT property_type FROM dwelling_types)))
SELECT check_name, CAST(row_count AS BIGINT) AS row_count FROM checks
"""
