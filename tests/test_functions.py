import pytest
from pyspark.sql import functions as F

from homestat.functions import WHITESPACE_CHARS, clip, inverse, parse_number, ratio, strip_whitespace
from pyspark.sql import types as T


def test_whitespace_set_is_what_python_strips():
    expected = {chr(c) for c in range(0x110000) if chr(c).isspace()}
    assert set(WHITESPACE_CHARS) == expected


def test_strip_whitespace_matches_python(spark):
    samples = [" a b ", "\tCondo\n", " x　", " ", "  ", "x\x1c", "inner  space"]
    df = spark.createDataFrame([(s,) for s in samples], "s string")
    got = [r[0] for r in df.select(strip_whitespace("s")).collect()]
    assert got == [s.strip() for s in samples]
    # idempotent
    twice = [r[0] for r in df.select(strip_whitespace(strip_whitespace("s"))).collect()]
    assert twice == got


def test_ratio_rules(spark):
    df = spark.createDataFrame([(6.0, 3.0), (5.0, 0.0), (-5.0, 0.0), (0.0, 0.0), (None, 1.0), (1.0, None)],
                               "a double, b double")
    got = [r[0] for r in df.select(ratio("a", "b")).collect()]
    assert got == [2.0, float("inf"), float("-inf"), None, None, None]


def test_inverse_and_clip(spark):
    df = spark.createDataFrame([(0.0,), (float("inf"),), (4.0,), (None,)], "x double")
    assert [r[0] for r in df.select(inverse("x")).collect()] == [float("inf"), 0.0, 0.25, None]
    df = spark.createDataFrame([(0.1,), (-0.2,), (0.01,), (None,)], "x double")
    assert [r[0] for r in df.select(clip("x", -0.05, 0.05)).collect()] == [0.05, -0.05, 0.01, None]


def test_parse_number_fails_on_bad_text(spark):
    good = spark.createDataFrame([("12",), ("NA",)], "s string")
    assert [r[0] for r in good.select(parse_number("s", T.LongType(), "n")).collect()] == [12, None]
    # "twelve" is made-up bad input.
    bad = spark.createDataFrame([("12",), ("twelve",)], "s string")
    with pytest.raises(Exception, match="unparseable"):
        bad.select(parse_number("s", T.LongType(), "n")).collect()


def test_missing_tokens_become_null(spark):
    from homestat.functions import MISSING_TOKENS, missing_to_null

    df = spark.createDataFrame([(t,) for t in MISSING_TOKENS] + [("x",), (None,)], "s string")
    got = [r[0] for r in df.select(missing_to_null("s")).collect()]
    assert got == [None] * len(MISSING_TOKENS) + ["x", None]
    assert F is not None
