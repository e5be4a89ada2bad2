import datetime as dt

import pytest
from pyspark.sql import functions as F

from homestat.operators import forecasting as fc
from homestat.sources import read_dwelling_types, read_market_areas
from homestat.sources.tables import SchemaMismatch


def test_columns_bind_by_name(spark, scratch):
    # Made-up dimension rows stored in a different column order.
    spark.createDataFrame([("Tier 1", "PV01", "Somewhere", 7)], "market_tier string, province string, region string, "
                          "area_id long").write.parquet(f"{scratch}/areas")
    row = read_market_areas(spark, f"{scratch}/areas").collect()[0]
    assert (row.area_id, row.region, row.province, row.market_tier) == (7, "Somewhere", "PV01", "Tier 1")


def test_missing_or_mistyped_column_fails(spark, scratch):
    spark.createDataFrame([("1", "Condo", "other")], "type_id string, property_type string, structure string") \
        .write.parquet(f"{scratch}/types_bad_type")
    with pytest.raises(SchemaMismatch, match="type_id"):
        read_dwelling_types(spark, f"{scratch}/types_bad_type")
    spark.createDataFrame([(1, "Condo")], "type_id long, property_type string").write.parquet(f"{scratch}/types_short")
    with pytest.raises(SchemaMismatch, match="structure"):
        read_dwelling_types(spark, f"{scratch}/types_short")


def test_empty_split_side_fails(spark):
    df = spark.createDataFrame([(dt.date(2024, 1, 1), 1.0)], "month date, avg_price double")
    train = df.where(F.col("month") <= F.lit(dt.date(2025, 6, 1)))
    test = df.where(F.col("month") >= F.lit(dt.date(2025, 7, 1)))
    with pytest.raises(fc.EmptySplit):
        fc.require_both_sides(train, test)
