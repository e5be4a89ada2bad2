"""A key holding a third of the feed and a value holding most rows stay exact."""

import datetime as dt

import pandas as pd

from helpers import approx, feed_rows
from homestat.operators.features import FORMULA_BASE, formula_features
from homestat.plans.curated import curated_fact_from_feed, market_rows_from_feed


def _brute_force_pct(values: pd.Series) -> pd.Series:
    out = []
    present = values.dropna()
    n = len(present)
    for v in values:
        if pd.isna(v):
            out.append(None)
        else:
            below = (present < v).sum()
            equal = (present == v).sum()
            out.append((below + (equal + 1) / 2) / n)
    return pd.Series(out, index=values.index, dtype="float64")


def test_hot_key_and_hot_value(spark):
    # Made-up feed: 60 series-months, plus 40 restated copies of one key.
    rows = []
    for s in range(3):
        for m in range(20):
            rows.append({"region": f"R{s}", "month": dt.date(2020 + m // 12, m % 12 + 1, 1).isoformat(),
                         "avg_price": str(100 + 7 * m + s), "sales_volume": "5" if m % 4 else str(m),
                         "source_file": "base.csv"})
    for i in range(40):
        rows.append({"region": "R0", "month": "2020-01-01", "avg_price": str(500 + i), "sales_volume": "5",
                     "source_file": f"restated-{i:03d}.csv",
                     "received_at": dt.datetime(2024, 7, 1) + dt.timedelta(days=i)})
    fact = curated_fact_from_feed(feed_rows(spark, rows)).toPandas()
    assert len(fact) == 60
    hot = fact[(fact.region == "R0") & (fact.month == dt.date(2020, 1, 1))].iloc[0]
    assert hot.avg_price == 539.0 and hot.source_file == "restated-039.csv"
    fact = fact.sort_values(["region", "property_type", "month"]).reset_index(drop=True)
    inverse = fact.months_of_supply.map(lambda x: None if pd.isna(x) else (float("inf") if x == 0 else 1 / x))
    expected = (0.35 * _brute_force_pct(fact.sales_volume.astype("float64"))
                + 0.25 * _brute_force_pct(fact.employment_growth)
                + 0.25 * _brute_force_pct(inverse.astype("float64"))
                + 0.15 * _brute_force_pct(fact.price_growth_mom))
    for got, want in zip(fact.demand_score, expected):
        assert approx(got, want, 1e-12)


def test_versions_growth_and_lags_share_one_shuffle(spark):
    # Made-up feed of one row; the plan is the same for any number.
    rows = formula_features(market_rows_from_feed(feed_rows(spark, [{"region": "R", "month": "2020-01-01", "avg_price": "1"}]), FORMULA_BASE))
    plan = rows._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 1


def test_scores_meet_rows_that_stay_dealt_by_series(spark):
    # Made-up feed of one row; the plan is the same for any number.
    fact = curated_fact_from_feed(feed_rows(spark, [{"region": "R", "month": "2020-01-01", "avg_price": "1", "sales_volume": "5"}]))
    fact = fact.hint("shuffle_merge")
    plan = fact._jdf.queryExecution().executedPlan().toString()
    # All four rank tables are small: rows are not shuffled to meet them, and only the scores are dealt by series.
    assert plan.count("Exchange hashpartitioning(_rank_value") == 0
    assert sum("Exchange hashpartitioning(region" in line for line in plan.splitlines()) <= 1


def test_each_month_keeps_its_own_score(spark):
    # Made-up feed: the score rises with sales; one month has none.
    rows = [{"region": "R", "month": f"2020-{m:02d}-01", "avg_price": "100", "sales_volume": None if m == 5 else str(m * m), "inventory": "10"} for m in range(1, 9)]
    fact = curated_fact_from_feed(feed_rows(spark, rows), columns=("region", "property_type", "month", "demand_score", "avg_rent"))
    scores = [r["demand_score"] for r in fact.orderBy("month").collect()]
    assert len(scores) == 8 and scores[4] is None
    present = [s for s in scores if s is not None]
    assert present == sorted(present) and len({*present}) == 7
