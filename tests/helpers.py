"""Shared helpers for the tests: small frames and tolerant comparisons."""

import datetime as dt
import math

from pyspark.sql import types as T

from homestat.schemas import RAW_FEED_SCHEMA


def feed_rows(spark, rows):
    """Raw feed rows from dicts; unspecified text columns are filled with plain values.

    All names and figures are made up for the tests.
    """
    defaults = {
        "source_file": "incoming/test/file-a.csv",
        "line_no": 2,
        "received_at": dt.datetime(2024, 6, 1, 12, 0, 0),
        "month": "2024-01-01",
        "region": "Alpha",
        "property_type": "Condo",
        "avg_price": "100",
        "sales_volume": "10",
        "inventory": "20",
        "avg_rent": "1",
        "median_income": "50",
        "construction_permits": "3",
        "employment_growth": "0.01",
        "interest_rate": "4.5",
        "notes": None,
    }
    data = []
    for i, r in enumerate(rows):
        row = dict(defaults)
        row["line_no"] = i + 2
        row.update(r)
        data.append(tuple(row[f.name] for f in RAW_FEED_SCHEMA.fields))
    return spark.createDataFrame(data, RAW_FEED_SCHEMA)


def approx(a, b, tol=1e-6):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) and (math.isinf(a) or math.isinf(b)):
        return a == b
    return abs(a - b) <= tol * max(1.0, abs(b))


def market_frame(spark, rows):
    """Typed one-row-per-key market rows (region, property_type, month as date, measures)."""
    schema = T.StructType(
        [
            T.StructField("region", T.StringType()),
            T.StructField("property_type", T.StringType()),
            T.StructField("month", T.DateType()),
            T.StructField("avg_price", T.DoubleType()),
            T.StructField("sales_volume", T.LongType()),
            T.StructField("inventory", T.LongType()),
            T.StructField("avg_rent", T.DoubleType()),
            T.StructField("median_income", T.DoubleType()),
            T.StructField("construction_permits", T.LongType()),
            T.StructField("employment_growth", T.DoubleType()),
            T.StructField("interest_rate", T.DoubleType()),
        ]
    )
    return spark.createDataFrame(rows, schema)
