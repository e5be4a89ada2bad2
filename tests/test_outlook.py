"""Year-ahead forecasts on made-up series."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from homestat.plans import outlook
from homestat.plans.curated import market_rows

CUTOFF = dt.date(2025, 6, 1)


def test_active_series_get_twelve_months_that_later_rows_do_not_change(spark):
    # A grows by 1% a month, B has one row, C's last row is too old, D's prices are 0.
    rows = [("A", dt.date(2020 + m // 12, m % 12 + 1, 1), 100 * 1.01**m) for m in range(66)]
    rows += [("B", dt.date(2025, 2, 15), 50.0), ("C", dt.date(2024, 6, 1), 70.0), ("D", dt.date(2025, 1, 1), 0.0)]
    schema = "region string, month date, avg_price double"
    found = []
    for later in ([], [("A", dt.date(2025, 7, 1), 1e9), ("E", dt.date(2025, 7, 1), 1.0)]):
        frame = spark.createDataFrame(rows + later, schema).withColumn("property_type", F.lit("Condo"))
        found.append(sorted(map(tuple, outlook.year_ahead(frame, CUTOFF).collect())))
    assert found[0] == found[1] and len(found[0]) == 36
    assert {r[0] for r in found[0]} == {"A", "B", "D"}
    assert all(r[4] <= r[3] <= r[5] for r in found[0])
    year_on = next(r for r in found[0] if r[0] == "A" and r[2] == dt.date(2026, 6, 1))
    assert year_on[3] == pytest.approx(100 * 1.01**77, rel=0.02)


def test_bands_hold_about_four_fifths_of_later_prices(spark, data_root):
    data_dir = f"{data_root}/sf0.01"
    bands = outlook.forecast_year_ahead(spark, data_dir)
    actual = market_rows(spark, data_dir, ("avg_price",))
    inside = F.col("avg_price").between(F.col("lower_bound"), F.col("upper_bound")).cast("double")
    off = F.abs(F.col("forecast_price") / F.col("avg_price") - 1)
    held, middle, n = bands.join(actual, ["region", "property_type", "month"]).agg(F.avg(inside), F.median(off), F.count("*")).first()
    assert n > 1000 and 0.6 <= held <= 0.95 and middle <= 0.05, (held, middle)


def test_monthly_payment(spark):
    rows = spark.createDataFrame([(300.0, 0.0), (1000.0, 12.0)], "loan double, rate double")
    paid = [r[0] for r in rows.select(outlook.monthly_payment(F.col("loan"), F.col("rate"))).collect()]
    assert paid == pytest.approx([1.0, 10 / (1 - 1.01**-300)])
