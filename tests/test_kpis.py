import datetime as dt

from pyspark.sql import functions as F

from helpers import approx, market_frame
from homestat.operators import measures as ms
from homestat.operators.kpis import add_demand_score, add_price_growth, add_row_kpis

D = dt.date


def _fact(spark):
    # Hand-derived case with ties, a gap, zero sales and zero inventory (all figures made up).
    rows = [
        ("A", "Condo", D(2024, 1, 1), 100.0, 10, 20, 1.0, 50.0, 1, 0.01, 4.0),
        ("A", "Condo", D(2024, 2, 1), 110.0, 20, 20, 1.0, 50.0, 1, 0.02, 4.0),
        ("A", "Condo", D(2024, 4, 1), 99.0, 20, 0, 1.0, 50.0, 1, 0.02, 4.0),
        ("B", "Condo", D(2024, 1, 1), 200.0, 0, 30, 2.0, 50.0, 1, 0.03, 4.0),
        ("B", "Condo", D(2024, 2, 1), 200.0, 0, 0, 2.0, 50.0, 1, None, 4.0),
    ]
    return add_demand_score(add_price_growth(add_row_kpis(market_frame(spark, rows))))


def test_kpis_by_hand(spark):
    got = {(r.region, r.month): r for r in _fact(spark).collect()}
    expected = {
        ("A", D(2024, 1, 1)): (2.0, 2.0, 0.12, 0.0, 0.4875),
        ("A", D(2024, 2, 1)): (2.2, 1.0, 0.109091, 0.1, 0.80875),
        ("A", D(2024, 4, 1)): (1.98, 0.0, 0.121212, -0.1, 0.75125),
        ("B", D(2024, 1, 1)): (4.0, float("inf"), 0.12, 0.0, 0.5075),
        ("B", D(2024, 2, 1)): (4.0, None, 0.12, 0.0, None),
    }
    for key, values in expected.items():
        r = got[key]
        actual = (r.affordability_index, r.months_of_supply, r.rent_yield, r.price_growth_mom, r.demand_score)
        assert all(approx(a, e) for a, e in zip(actual, values)), (key, actual)


def test_months_of_supply_measure_is_ratio_of_sums(spark):
    rows = _fact(spark).groupBy("region").agg(ms.months_of_supply()).collect()
    got = {r.region: r.months_of_supply for r in rows}
    assert approx(got["A"], 0.8) and got["B"] is None


def test_repeated_key_fails(spark):
    rows = [
        ("A", "Condo", D(2024, 1, 1), 100.0, 10, 20, 1.0, 50.0, 1, 0.01, 4.0),
        ("A", "Condo", D(2024, 1, 1), 101.0, 10, 20, 1.0, 50.0, 1, 0.01, 4.0),
    ]
    import pytest

    with pytest.raises(Exception, match="repeats"):
        add_price_growth(market_frame(spark, rows)).collect()
    assert F is not None
