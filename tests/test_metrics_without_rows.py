"""Metrics when the feed has no months to test on."""

import datetime as dt

from helpers import feed_rows

from homestat.config import ForecastConfig
from homestat.plans import forecasts


def test_one_null_row_per_model(spark, scratch):
    # Made-up figures: one series of fifteen months.
    months = [dt.date(2022 + m // 12, m % 12 + 1, 1) for m in range(15)]
    feed_rows(spark, [{"month": str(m), "avg_price": str(100 + i)} for i, m in enumerate(months)]).write.parquet(scratch + "/market_feed.parquet")
    for metric in (forecasts.mae, forecasts.directional_accuracy):
        rows = metric(spark, scratch, ForecastConfig()).collect()
        assert {r["model_name"] for r in rows} == set(forecasts.FORMULA_MODELS) and len(rows) == 2
        assert all(value is None for r in rows for value in r[1:])
