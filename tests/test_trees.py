"""Boosted-tree jobs with few trees."""

import datetime as dt
from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql import functions as F

from homestat.config import ForecastConfig
from homestat.operators import forecasting
from homestat.plans import forecasts
from homestat.schemas import FACT_KEY

FEW = ForecastConfig(num_trees=3)


def test_predictions_do_not_depend_on_shuffle_partitions(spark):
    # Made-up rows, more than MLlib takes whole when it picks split points.
    rows = spark.range(20_000).select(
        F.concat(F.lit("R"), F.col("id") % 400).alias("region"), F.lit("Condo").alias("property_type"),
        F.date_add(F.lit(dt.date(1900, 1, 1)), (F.col("id") / 400).cast("int")).alias("month"),
        (F.hash("id") % 1000).cast("double").alias("x"), (F.hash("id", F.lit(1)) % 1000 + F.hash("id") % 1000).cast("double").alias("avg_price"),
    )
    found, before = [], spark.conf.get("spark.sql.shuffle.partitions")
    try:
        for partitions in ("5", "13"):
            spark.conf.set("spark.sql.shuffle.partitions", partitions)
            dealt = rows.repartition(int(partitions), "x")
            model = forecasting.fit_boosted_trees(dealt, FEW, ["x"])
            scored = forecasting.score_boosted_trees(model, rows.where("month < date'1900-01-03'"))
            found.append({tuple(r[c] for c in FACT_KEY): r["xgb_prediction"] for r in scored.collect()})
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    shared = found[0].keys() & found[1].keys()
    assert len(shared) > 400 and all(found[0][k] == pytest.approx(found[1][k], rel=1e-9) for k in shared)


def test_trainer_tables_and_ensemble(spark, data_root):
    rows = forecasts.train_evaluate_forecasts(spark, f"{data_root}/sf0.001", FEW).collect()
    assert rows and len({r["prediction_created_at"] for r in rows}) == 1
    for r in rows:
        assert r["ensemble_prediction"] == pytest.approx(0.6 * r["xgb_prediction"] + 0.4 * r["deepar_prediction"])
        assert r["ensemble_lower_bound"] <= r["ensemble_upper_bound"]


def test_a_model_does_not_depend_on_how_its_rows_are_dealt(spark):
    # Made-up rows whose price follows one input in steps and the other not at all.
    rows = spark.range(30_000).select(
        F.concat(F.lit("R"), F.col("id")).alias("region"), F.lit("Condo").alias("property_type"), F.lit(dt.date(2020, 1, 1)).alias("month"),
        (F.hash("id") % 500).cast("double").alias("x"))
    rows = rows.withColumn("avg_price", F.when(F.col("x") > 100, 900.0).when(F.col("x") > -200, 500.0).otherwise(100.0) + F.hash("region") % 7)
    rows = rows.withColumn("noise", (F.hash("region", "x") % 100).cast("double"))
    models = [forecasting.fit_boosted_trees(rows.repartition(n, "noise"), replace(ForecastConfig(num_trees=25), training_rows_per_partition=size), ["x", "noise"])
              for n, size in ((3, 50_000), (7, 4_000))]
    assert models[0] == models[1] and len(models[0].trees) == 25
    assert models[0].trees[0].inputs[0] == 0
    # 25 steps of 5% leave 0.95^25 = 28% of each row's distance from the mean.
    errors = [m.transform(rows).agg(F.avg(F.abs(F.col("xgb_prediction") - F.col("avg_price")))).first()[0] for m in models]
    assert errors[0] == errors[1] == pytest.approx(0.28 * 330, rel=0.15)
