"""Training rows that hold only what had been received before their month began.

A restated or late figure was not known when a live forecast for the month was
made, so backtests on the newest figures flatter the model. Here each row looks
at the feed as it stood at the start of its month.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from homestat.operators.cleaning import clean_feed
from homestat.operators.versions import FEED_VERSION_ORDER, latest_per_key
from homestat.plans.curated import read_feed
from homestat.plans.duckdb_sql import CLEAN_FEED_SQL, with_fact
from homestat.schemas import FACT_KEY, SERIES_KEY
from homestat.session import materialize

LAGS = (1, 3, 6, 12)
FIGURES = {"price": "avg_price", "sales": "sales_volume", "inventory": "inventory"}


def known_then(clean: DataFrame) -> DataFrame:
    """One row per series and month: the price, and lagged figures as known when the month began.

    Each delivery is known from the first month that begins after both its own
    month and its arrival. A running list of a series' known deliveries, with
    one for each month they are about and become known, gives every row its
    view. A series has at most one list entry for each pair of those months,
    so a line delivered any number of times counts once.
    """
    columns = [*FACT_KEY, *FEED_VERSION_ORDER, *FIGURES.values()]
    rows = materialize(clean.select(*columns), "clean-rows")
    since = F.add_months(F.trunc(F.greatest("month", F.to_date("received_at")), "month"), 1)
    figures = F.struct("month", F.struct(*FEED_VERSION_ORDER).alias("version"), *FIGURES.values())
    deliveries = rows.groupBy(*SERIES_KEY, "month", since.alias("as_of")).agg(F.max(figures).alias("known"))
    labels = latest_per_key(rows).select(*FACT_KEY, F.trunc("month", "month").alias("as_of"), F.struct("avg_price").alias("label"))

    so_far = Window.partitionBy(*SERIES_KEY).orderBy("as_of").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    views = deliveries.unionByName(labels, allowMissingColumns=True).withColumn("_known", F.collect_list("known").over(so_far))
    newest_first = views.where("label IS NOT NULL").withColumn("_known", F.reverse(F.array_sort("_known")))
    # Of several versions of a month the newest stands first.
    once = F.filter("_known", lambda k, i: (i == 0) | (k["month"] != F.get(F.col("_known"), i - 1)["month"]))
    months = newest_first.withColumn("_known", F.slice(once, 1, max(LAGS)))
    lags = {f"{name}_lag_{k}": F.get("_known", F.lit(k - 1))[column] for k in LAGS for name, column in FIGURES.items()}
    return months.select(
        *FACT_KEY, F.col("label.avg_price").alias("avg_price"), F.get("_known", F.lit(0))["month"].alias("last_known_month"),
        *[value.alias(name) for name, value in lags.items()],
    )


def point_in_time_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the training table whose backtests match live forecasting."""
    return materialize(known_then(clean_feed(read_feed(spark, data_dir))), "point-in-time-features")


_LAGS_SQL = ", ".join(f"max({column}) FILTER (place = {k}) AS {name}_lag_{k}" for k in LAGS for name, column in FIGURES.items())

POINT_IN_TIME_SQL = with_fact(f"""
, known AS (
    SELECT f.region, f.property_type, f.month, c.month AS known_month, c.avg_price, c.sales_volume, c.inventory
    FROM fact f JOIN ({CLEAN_FEED_SQL}) c ON f.region = c.region AND f.property_type = c.property_type
     AND c.month < date_trunc('month', f.month) AND c.received_at < date_trunc('month', f.month)
    QUALIFY row_number() OVER (PARTITION BY f.region, f.property_type, f.month, c.month ORDER BY c.received_at DESC, c.source_file DESC, c.line_no DESC) = 1)
, placed AS (SELECT *, row_number() OVER (PARTITION BY region, property_type, month ORDER BY known_month DESC) AS place FROM known)
, lagged AS (SELECT region, property_type, month, max(known_month) AS last_known_month, {_LAGS_SQL} FROM placed GROUP BY ALL)
SELECT f.region, f.property_type, f.month, f.avg_price, l.* EXCLUDE (region, property_type, month)
FROM fact f LEFT JOIN lagged l ON f.region = l.region AND f.property_type = l.property_type AND f.month = l.month""")
