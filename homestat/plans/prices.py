"""Price jobs over the curated fact: outliers, a matched index, and what forecasts add to known prices."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from homestat.operators.kpis import series_window
from homestat.plans.curated import clean_rows_by_series, market_rows, market_rows_from_feed, read_feed
from homestat.plans.dashboard import market_areas, market_forecast
from homestat.schemas import FACT_KEY, SERIES_KEY
from homestat.session import materialize

#: How many rows before and after count as neighbours, how many there must be, and how far off a price may be.
NEIGHBOURS, LEAST_NEIGHBOURS, OUTLIER_FACTOR = 3, 3, 10.0


def price_outliers(rows: DataFrame) -> DataFrame:
    """Rows whose price is more than ten times, or less than a tenth of, the median of their neighbours in the series."""
    series = series_window()
    around = F.concat(
        F.collect_list("avg_price").over(series.rowsBetween(-NEIGHBOURS, -1)), F.collect_list("avg_price").over(series.rowsBetween(1, NEIGHBOURS))
    )
    near = rows.select(*FACT_KEY, "avg_price", F.sort_array(around).alias("_near")).where(F.size("_near") >= LEAST_NEIGHBOURS)
    middle = [F.get("_near", F.floor((F.size("_near") - i) / 2).cast("int")) for i in (1, 0)]
    judged = near.select(*FACT_KEY, "avg_price", ((middle[0] + middle[1]) / 2).alias("neighbour_median"))
    return judged.where((F.col("avg_price") > OUTLIER_FACTOR * F.col("neighbour_median")) | (F.col("avg_price") < F.col("neighbour_median") / OUTLIER_FACTOR))


def quarantine_price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Set aside rows with prices in wrong units or otherwise out of scale, in a table of their own."""
    return materialize(price_outliers(market_rows(spark, data_dir, ("avg_price",))), "price-outliers")


def matched_index(rows: DataFrame, areas: DataFrame) -> DataFrame:
    """Price index per province and calendar month over the series that have a price in both months.

    Each month's link is the geometric mean of the price ratios, so a changing
    mix of series does not move the index.
    """
    usable = rows.where((F.col("avg_price") > 0) & (F.col("avg_price") < float("inf")))
    monthly = usable.groupBy(*SERIES_KEY, F.trunc("month", "month").alias("calendar_month")).agg(F.max_by("avg_price", "month").alias("price"))
    series = series_window(order="calendar_month")
    follows = F.add_months(F.lag("calendar_month").over(series), 1) == F.col("calendar_month")
    change = F.when(follows, F.log(F.col("price") / F.lag("price").over(series)))
    changes = monthly.select("region", "calendar_month", change.alias("change")).join(areas.select("region", "province"), "region", "left")
    links = changes.groupBy("province", "calendar_month").agg(F.count("change").alias("matched_series"), F.coalesce(F.avg("change"), F.lit(0.0)).alias("link"))
    so_far = Window.partitionBy("province").orderBy("calendar_month").rowsBetween(Window.unboundedPreceding, 0)
    return links.select("province", "calendar_month", "matched_series", (F.lit(100.0) * F.exp(F.sum("link").over(so_far))).alias("price_index"))


def matched_price_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly price index per province that follows the same series over time."""
    return matched_index(market_rows(spark, data_dir, ("avg_price",)), market_areas(spark, data_dir))


def newest_known_price(forecasts: DataFrame, clean: DataFrame) -> DataFrame:
    """``forecast_id`` with the month and price of the newest earlier month that was known when it was published.

    A forecast meets the deliveries of its own series only, and deliveries
    dealt by series are not shuffled again. Lines of a month that arrived at
    the same time count as one, so repeated lines do not multiply the join.
    The deliveries of a series are numbered from old to new: the greatest
    number is found without sorting the pairs, and then looked up.
    """
    version = F.max(F.struct("source_file", "line_no", "avg_price"))["avg_price"].alias("known_price")
    known = clean.groupBy(*SERIES_KEY, F.col("month").alias("known_month"), "received_at").agg(version)
    numbered = known.withColumn("_number", F.row_number().over(Window.partitionBy(*SERIES_KEY).orderBy("known_month", "received_at")))
    published = forecasts.select("forecast_id", *SERIES_KEY, F.col("month").alias("target"), "created_at")
    earlier = (F.col("received_at") <= F.col("created_at")) & (F.col("known_month") < F.col("target"))
    newest = published.join(numbered, list(SERIES_KEY)).where(earlier).groupBy(*SERIES_KEY, "forecast_id").agg(F.max("_number").alias("_newest"))
    # An equality would be one more key to deal both sides by.
    same = F.col("_number").between(F.col("_newest"), F.col("_newest"))
    return newest.join(numbered, list(SERIES_KEY)).where(same).select("forecast_id", "known_month", "known_price")


def forecast_vs_known_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each published forecast beside the newest price known at the time and the actual price."""
    forecasts = market_forecast(spark, data_dir)
    feed = read_feed(spark, data_dir)
    known = newest_known_price(forecasts, clean_rows_by_series(feed, ("avg_price",)))
    actual = market_rows_from_feed(feed, ("avg_price",)).select(*FACT_KEY, F.col("avg_price").alias("actual_price"))
    joined = forecasts.join(known, "forecast_id", "left").join(actual, list(FACT_KEY), "left")
    return joined.select("forecast_id", *FACT_KEY, "model_version", "forecast_price", "known_month", "known_price", "actual_price")
