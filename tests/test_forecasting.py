import datetime as dt

import numpy as np
from pyspark.sql import functions as F

from helpers import approx
from homestat.config import ForecastConfig
from homestat.operators import forecasting as fc

D = dt.date


def _band_rows(spark):
    # Hand-derived band case; the tree prediction is supplied as input.
    rows = [("A", "Condo", D(2025, 7, 1), 112.0, 100.0, 0.10, 2.0, 110.0),
            ("B", "Condo", D(2025, 7, 1), 210.0, 200.0, -0.02, 4.0, 190.0)]
    return spark.createDataFrame(
        rows,
        "region string, property_type string, month date, avg_price double, price_rolling_3m double, "
        "price_growth_mom double, affordability_index double, xgb_prediction double",
    )


def test_weighted_blend_lies_between(spark):
    df = spark.createDataFrame([(1.0, 3.0), (5.0, 2.0)], "x double, y double")
    got = [r[0] for r in df.select(fc.weighted_blend(F.col("x"), F.col("y"), 0.55)).collect()]
    assert approx(got[0], 0.55 * 1 + 0.45 * 3) and 2.0 <= got[1] <= 5.0


def test_arima_matches_least_squares(spark):
    prices = [100, 103, 101, 106, 108, 107, 112, 115, 114, 119]
    months = [D(2025, 1 + i, 1) if i < 12 else None for i in range(len(prices))]
    rows = [("A", "Condo", m, float(p)) for m, p in zip(months, prices)]
    df = spark.createDataFrame(rows, "region string, property_type string, month date, avg_price double")
    cfg = ForecastConfig(train_end=D(2025, 6, 1), test_start=D(2025, 7, 1))
    out = {r.month: r.arima_prediction for r in fc.arima_forecast(df, cfg).collect()}
    d = np.diff(prices[:6])
    phi, c = np.polyfit(d[:-1], d[1:], 1)
    for i in range(6, 10):
        expected = prices[i - 1] + c + phi * (prices[i - 1] - prices[i - 2])
        assert approx(out[months[i]], expected, 1e-9)


def test_boosted_trees_laws(spark):
    import random

    random.seed(1)
    rows = []
    for s in range(6):
        for m in range(24):
            x = random.random()
            rows.append((f"R{s}", "Condo", D(2024 + m // 12, m % 12 + 1, 1), 1000 * x + 50 * s, x, float(s)))
    df = spark.createDataFrame(rows, "region string, property_type string, month date, avg_price double, "
                                     "f1 double, f2 double")
    cfg = ForecastConfig(train_end=D(2025, 6, 1), test_start=D(2025, 7, 1), num_trees=20)
    train, test = fc.split_rows(df, cfg, ("f1", "f2"))
    first = fc.score_boosted_trees(fc.fit_boosted_trees(train, cfg, ("f1", "f2")), test).orderBy("region", "month")
    second = fc.score_boosted_trees(fc.fit_boosted_trees(train, cfg, ("f1", "f2")), test).orderBy("region", "month")
    p1 = [r.xgb_prediction for r in first.collect()]
    assert p1 == [r.xgb_prediction for r in second.collect()]
    assert all(np.isfinite(p1))
    mean_train = train.agg(F.avg("avg_price")).collect()[0][0]
    stats = first.agg(F.avg(F.abs(F.col("avg_price") - F.col("xgb_prediction"))).alias("mae"),
                      F.avg(F.abs(F.col("avg_price") - F.lit(mean_train))).alias("mean_mae")).collect()[0]
    assert stats.mae < stats.mean_mae
