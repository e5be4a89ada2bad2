"""Jobs on a feed without rows, and joins of rows that match nothing. All figures are made up."""

import datetime as dt

from helpers import feed_rows
from pyspark.sql import functions as F

from homestat.operators.ranking import with_percentile_ranks
from homestat.plans import curated, dashboard
from homestat.sources import read_feed_csv


def test_an_empty_fact_is_published_and_read(spark, scratch):
    feed_rows(spark, []).write.parquet(scratch + "/market_feed.parquet")
    published = curated.publish_curated_fact(spark, scratch)
    assert published.count() == 0 and published.columns == [*curated.CURATED_COLUMNS]
    stats = curated.publish_curated_fact_stats(spark, scratch).first()
    assert tuple(stats) == (0, 0, 0, 0)


def test_a_folder_without_deliveries_gives_no_rows(spark, scratch):
    feed_rows(spark, []).write.option("header", True).csv(scratch + "/none")
    assert read_feed_csv(spark, scratch + "/none").count() == 0


def test_unknown_regions_and_types_keep_their_rows(spark, scratch):
    feed_rows(spark, [{"region": "Alpha"}, {"region": "Nowhere"}, {"region": "Alpha", "property_type": "Castle"}]).write.parquet(scratch + "/market_feed.parquet")
    spark.createDataFrame([(1, "Alpha", "PV01", None), (2, "Beta", "PV02", "Tier 1")], "area_id long, region string, province string, market_tier string").write.parquet(
        scratch + "/market_areas.parquet")
    spark.createDataFrame([(1, "Condo", "multi-unit")], "type_id long, property_type string, structure string").write.parquet(scratch + "/dwelling_types.parquet")
    rows = {(r["region"], r["property_type"]): (r["province"], r["market_tier"], r["structure"]) for r in dashboard.enrich_dimensions(spark, scratch).collect()}
    assert rows == {("Alpha", "Condo"): ("PV01", None, "multi-unit"), ("Nowhere", "Condo"): (None, None, "multi-unit"), ("Alpha", "Castle"): ("PV01", None, None)}


def test_rows_without_a_value_are_spread_and_have_no_rank(spark):
    rows = spark.range(100).select(
        F.concat(F.lit("R"), "id").alias("region"), F.lit("Condo").alias("property_type"), F.lit(dt.date(2024, 1, 1)).alias("month"),
        F.when(F.col("id") >= 90, F.col("id")).alias("x"))
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold"), spark.conf.get("spark.sql.adaptive.enabled")
    try:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
        spark.conf.set("spark.sql.adaptive.enabled", False)
        ranked = with_percentile_ranks(rows, {"pct": F.col("x")})
        found = ranked.withColumn("task", F.spark_partition_id()).collect()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before[0])
        spark.conf.set("spark.sql.adaptive.enabled", before[1])
    assert {r["x"]: r["pct"] for r in found if r["x"]} == {90 + i: (i + 1) / 10 for i in range(10)}
    assert all(r["pct"] is None for r in found if r["x"] is None) and len({r["task"] for r in found if r["x"] is None}) > 3
