from helpers import approx
from homestat.operators import measures as ms


def test_investment_score(spark):
    cols = "average_demand_score double, price_growth_mom double, rent_yield double, " \
           "average_affordability_index double, forecast_uncertainty double"
    df = spark.createDataFrame([(0.6, 0.01, 0.05, 8.0, 20000.0), (0.6, 0.01, 0.05, 8.0, None),
                                (None, None, None, None, None)], cols)
    got = [r[0] for r in df.select(ms.investment_score()).collect()]
    assert approx(got[0], -0.628) and approx(got[1], -0.608) and got[2] is None
