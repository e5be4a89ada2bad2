"""Approximate jobs against exact brute-force answers on the small tables."""

import os

import numpy as np
import pytest

from homestat.plans import curated, monitoring


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def data_dir(request):
    path = os.path.join(os.environ["TEST_DATA_DIR"], request.param)
    if not os.path.isdir(path):
        pytest.skip(f"{path} not present")
    return path


def test_price_quantiles_within_bound(spark, data_dir):
    fact = curated.market_rows(spark, data_dir).select("property_type", "year", "avg_price").toPandas()
    got = monitoring.approx_price_quantiles(spark, data_dir).toPandas()
    for r in got.itertuples():
        values = np.sort(fact[(fact.property_type == r.property_type) & (fact.year == r.year)].avg_price.to_numpy())
        n = len(values)
        assert r.rows == n
        for q, v in ((0.1, r.p10), (0.5, r.p50), (0.9, r.p90)):
            positions = np.nonzero(values == v)[0] + 1
            assert len(positions), (r, q)
            assert min(abs(positions / n - q)) <= 0.01 + 1 / n
        assert r.p10 <= r.p50 <= r.p90


def test_active_series_within_five_percent(spark, data_dir):
    fact = curated.market_rows(spark, data_dir).select("region", "property_type", "month").toPandas()
    fact["calendar_month"] = fact.month.map(lambda d: d.replace(day=1))
    exact = fact.drop_duplicates(["calendar_month", "region", "property_type"]).groupby("calendar_month").size()
    got = {r.calendar_month: r.active_series for r in monitoring.approx_active_series(spark, data_dir).collect()}
    assert set(got) == set(exact.index)
    for month, count in exact.items():
        assert abs(got[month] - count) <= 0.05 * count


def test_approx_demand_score_within_bound(spark, data_dir):
    exact = curated.demand_score(spark, data_dir).toPandas()
    approx = curated.approx_demand_score(spark, data_dir).toPandas()
    merged = exact.merge(approx, on=["region", "property_type", "month"], suffixes=("_e", "_a"))
    assert len(merged) == len(exact) == len(approx)
    assert (merged.demand_score_e.isna() == merged.demand_score_a.isna()).all()
    both = merged.dropna()
    assert (abs(both.demand_score_e - both.demand_score_a) <= 0.005).all()
