import datetime as dt

from helpers import feed_rows
from homestat.operators.features import training_features, walkthrough_features
from homestat.plans.curated import curated_fact_from_feed


def _feed(spark):
    # One complete 14-month series and a 12-row series whose region sorts first (made-up figures).
    rows = []
    for i in range(14):
        month = dt.date(2024 + (i // 12), i % 12 + 1, 1)
        rows.append({"region": "Brook", "month": month.isoformat(), "avg_price": str(100 + i),
                     "sales_volume": str(10 + i), "inventory": str(50 + i)})
    for i in range(12):
        rows.append({"region": "Alder", "month": dt.date(2024, i + 1, 1).isoformat(), "avg_price": "300"})
    return feed_rows(spark, rows)


def test_warm_up_rows_and_lags(spark):
    fact = curated_fact_from_feed(_feed(spark))
    rows = training_features(fact).orderBy("month").collect()
    assert [r.month for r in rows] == [dt.date(2025, 1, 1), dt.date(2025, 2, 1)]
    first, second = rows
    assert (first.price_lag_1, first.price_lag_3, first.price_lag_6, first.price_lag_12) == (111, 109, 106, 100)
    assert (first.sales_lag_1, first.sales_lag_3, first.sales_lag_6, first.sales_lag_12) == (21, 19, 16, 10)
    assert (first.inventory_lag_1, first.inventory_lag_3, first.inventory_lag_6, first.inventory_lag_12) == (
        61, 59, 56, 50)
    assert (first.price_rolling_3m, first.sales_rolling_3m) == (111.0, 21.0)
    assert (second.price_lag_1, second.price_rolling_3m, second.sales_rolling_3m) == (112, 112.0, 22.0)
    assert {r.region_code for r in rows} == {1}
    assert (first.month_num, first.year) == (1, 2025)


def test_walkthrough_row_count_law(spark):
    fact = curated_fact_from_feed(_feed(spark))
    assert walkthrough_features(fact).count() == max(14 - 12, 0) + max(12 - 12, 0)
