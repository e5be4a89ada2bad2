import random

from pyspark.sql import functions as F

from homestat.operators.ranking import (
    descending_rank,
    distinct_codes,
    percentile_rank_table,
    with_approx_percentile_ranks,
    with_percentile_ranks,
)


def _ranks(spark, values, buckets=None):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "id long, v double")
    out = with_percentile_ranks(df, {"pct": F.col("v")}, keys=["id"], num_buckets=buckets)
    return [r.pct for r in out.orderBy("id").collect()]


def test_ties_are_averaged(spark):
    assert _ranks(spark, [10.0, 20.0, 20.0, 30.0]) == [0.25, 0.625, 0.625, 1.0]


def test_nulls_and_infinities(spark):
    got = _ranks(spark, [float("inf"), None, 1.0, float("-inf")])
    assert got == [1.0, None, 2 / 3, 1 / 3]


def test_ranks_do_not_depend_on_bucket_count(spark):
    random.seed(7)
    values = [float(random.randint(0, 40)) for _ in range(500)] + [None] * 5
    one = _ranks(spark, values, buckets=1)
    many = _ranks(spark, values, buckets=13)
    assert one == many
    non_null = [v for v in one if v is not None]
    n = len(non_null)
    assert abs(sum(non_null) / n - (n + 1) / (2 * n)) < 1e-12
    assert all(0 < v <= 1 for v in non_null)


def test_grouped_rank_table(spark):
    df = spark.createDataFrame([(0, 1.0), (0, 2.0), (1, 5.0), (1, 5.0)], "g int, v double")
    got = {(r.g, r.v): r.pct for r in percentile_rank_table(df, "v", "g").collect()}
    assert got == {(0, 1.0): 0.5, (0, 2.0): 1.0, (1, 5.0): 0.75}


def test_approximate_ranks_within_bound(spark):
    random.seed(3)
    rows = [(i, float(random.choice([1, 2, 2, 3, 5, 8])) if i % 7 else random.random()) for i in range(4000)]
    rows += [(4000, None), (4001, float("inf"))]
    df = spark.createDataFrame(rows, "id long, v double")
    exact = with_percentile_ranks(df, {"e": F.col("v")}, keys=["id"])
    both = with_approx_percentile_ranks(exact, {"a": F.col("v")}).collect()
    for r in both:
        if r.e is None:
            assert r.a is None
        else:
            assert abs(r.a - r.e) <= 0.0021, (r.v, r.a, r.e)


def test_codes_and_descending_rank(spark):
    df = spark.createDataFrame([("b",), ("a",), ("",), ("b",), ("Z",)], "s string")
    got = {r.s: r.code for r in distinct_codes(df, "s").collect()}
    assert got == {"": 0, "Z": 1, "a": 2, "b": 3}
    scores = spark.createDataFrame([("r1", 3.0), ("r2", 5.0), ("r3", 3.0), ("r4", None)], "r string, s double")
    ranked = {r.r: r.rank for r in descending_rank(scores, "s").collect()}
    assert ranked == {"r1": 2, "r2": 1, "r3": 2, "r4": None}
