"""Saved models, backtest folds and metrics on made-up rows."""

import datetime as dt
import os
from dataclasses import replace

import pytest
from helpers import feed_rows
from pyspark.sql import functions as F

from homestat.config import ForecastConfig
from homestat.operators.features import feature_frame
from homestat.plans import forecasts
from homestat.plans.curated import curated_fact_from_feed
from homestat.session import checkpoint_dir, materialize

FEW = ForecastConfig(num_trees=3)


def training_rows(spark, shift=0.0):
    return spark.range(60).select(
        F.lit("A").alias("region"), F.lit("Condo").alias("property_type"), F.date_add(F.lit(dt.date(2020, 1, 1)), F.col("id").cast("int")).alias("month"),
        (F.col("id") % 7).cast("double").alias("x"), (F.col("id") % 7 * 10 + shift).cast("double").alias("avg_price"))


def test_rows_after_a_cutoff_do_not_reach_its_model(spark):
    months = [dt.date(2023 + m // 12, m % 12 + 1, 1) for m in range(26)]
    rows = [{"region": region, "month": str(m), "avg_price": str(100 * k + i)} for k, region in enumerate("ABC", 1) for i, m in enumerate(months)]
    cutoff = dt.date(2024, 9, 1)
    cards = []
    for factor in (1, 50):
        changed = [r | {"avg_price": str(int(r["avg_price"]) * factor)} if r["month"] > "2024-12-01" else r for r in rows]
        clean = feature_frame(curated_fact_from_feed(feed_rows(spark, changed)), inventory_lags=True, codes=True)
        past = materialize(forecasts.past_only_features(clean), "past")
        cards.append({tuple(r) for r in forecasts.walk_forward(past, [cutoff, dt.date(2030, 1, 1)], 3, FEW).collect()})
    assert cards[0] == cards[1] and len(cards[0]) == 4
    assert {(r[0], r[2]) for r in cards[0]} == {(cutoff, 9), (dt.date(2030, 1, 1), 0)}
    # The series rise by 1 a month, so the previous price is off by 1.
    assert next(r for r in cards[0] if r[0] == cutoff and r[1] == forecasts.BASELINE)[3] == 1.0


def test_errors_are_measured_without_ranking_the_table(spark, data_root):
    folder = checkpoint_dir(spark).removeprefix("file:")
    tables = lambda: {n for n in os.listdir(folder) if "rank" in n or "training-features" in n}
    before = tables()
    assert forecasts.mae(spark, f"{data_root}/sf0.001").count() == 2
    assert tables() == before


def test_metrics_table(spark):
    predictions = [("A", "Condo", dt.date(2025, 7, 1), 100.0, 90.0, 100.0, 120.0, 110.0, 95.0, 105.0),
                   ("A", "Condo", dt.date(2025, 8, 1), 200.0, 100.0, 210.0, 190.0, 190.0, 201.0, 221.0)]
    names = "region string, property_type string, month date, avg_price double, baseline_prediction double, xgb_prediction double, " \
            "deepar_prediction double, ensemble_prediction double, ensemble_lower_bound double, ensemble_upper_bound double"
    rows = [tuple(r)[1:] for r in forecasts.metrics_table(spark.createDataFrame(predictions, names)).collect()]
    assert rows[0] == (55.0, pytest.approx(71.0634), 30.0, 1.0, None, None)
    assert rows[1][:3] == (5.0, pytest.approx(7.0711), 2.5) and rows[4] == (None, None, None, None, 0.5, 15.0)
