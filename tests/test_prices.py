"""Price jobs on small cases worked out by hand. All figures are made up."""

import datetime as dt

import pytest
from helpers import feed_rows

from homestat.operators.cleaning import clean_feed
from homestat.plans import prices


def month(n):
    return dt.date(2024, n, 1)


def test_outliers(spark):
    figures = [100.0, 110.0, 1.0, 105.0, 120.0, 5000.0]
    rows = spark.createDataFrame([("A", "Condo", month(i + 1), p) for i, p in enumerate(figures)] + [("B", "Condo", month(1), 1.0)],
                                 "region string, property_type string, month date, avg_price double")
    found = {r["month"].month: r["neighbour_median"] for r in prices.price_outliers(rows).collect()}
    # Neighbours of March: 100, 110, 105, 120, 5000. Of June: 1, 105, 120.
    assert found == {3: 110.0, 6: 105.0}


def test_matched_index(spark):
    rows = [("A", "Condo", month(1), 100.0), ("A", "Condo", month(2), 200.0), ("A", "House", month(2), 9.0), ("A", "Condo", month(4), 400.0),
            ("B", "Condo", month(1), 50.0), ("B", "Condo", month(2), 25.0), ("C", "Condo", month(1), 7.0), ("A", "Condo", dt.date(2024, 2, 15), 800.0)]
    areas = spark.createDataFrame([("A", "P"), ("B", "P")], "region string, province string")
    frame = spark.createDataFrame(rows, "region string, property_type string, month date, avg_price double")
    found = {(r["province"], r["calendar_month"].month): (r["matched_series"], r["price_index"]) for r in prices.matched_index(frame, areas).collect()}
    # February: 800 / 100 and 25 / 50 give a link of 2; April has no March to follow.
    assert found == {("P", 1): (0, 100.0), ("P", 2): (2, pytest.approx(200)), ("P", 4): (0, pytest.approx(200)), (None, 1): (0, 100.0)}


def test_newest_known_price(spark):
    at = dt.datetime(2024, 3, 10)
    clean = clean_feed(feed_rows(spark, [
        {"month": "2024-01-01", "avg_price": "1", "received_at": at - dt.timedelta(days=30)},
        {"month": "2024-02-01", "avg_price": "2", "received_at": at - dt.timedelta(days=5)},
        {"month": "2024-02-01", "avg_price": "3", "received_at": at + dt.timedelta(days=5)},
        {"month": "2024-03-01", "avg_price": "4", "received_at": at - dt.timedelta(days=1)},
    ]))
    forecasts = spark.createDataFrame(
        [(1, "Alpha", "Condo", month(3), at), (2, "Alpha", "Condo", month(4), at), (3, "Alpha", "Condo", month(1), at), (4, "Beta", "Condo", month(3), at),
         (5, "Alpha", "Condo", month(3), at + dt.timedelta(days=9))],
        "forecast_id long, region string, property_type string, month date, created_at timestamp_ntz")
    found = {r["forecast_id"]: (r["known_month"].month, r["known_price"]) for r in prices.newest_known_price(forecasts, clean).collect()}
    assert found == {1: (2, 2.0), 2: (3, 4.0), 5: (2, 3.0)}


def test_deliveries_dealt_by_series_are_not_shuffled_again(spark):
    # Made-up feed of one row; the plan is the same for any number.
    clean = clean_feed(feed_rows(spark, [{"month": "2024-01-01", "avg_price": "1"}])).repartition("region", "property_type")
    forecasts = spark.createDataFrame([(1, "Alpha", "Condo", month(3), dt.datetime(2024, 3, 10))],
                                      "forecast_id long, region string, property_type string, month date, created_at timestamp_ntz")
    plan = prices.newest_known_price(forecasts.hint("shuffle_merge"), clean)._jdf.queryExecution().executedPlan().toString()
    # The deliveries, with their prices and without, and the forecasts; none of the joined pairs is sorted by forecast.
    assert plan.count("Exchange hashpartitioning") == 3
    assert "forecast_id" not in "".join(line for line in plan.splitlines() if " Sort [" in line)
