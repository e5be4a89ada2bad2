"""Feature, forecast and evaluation jobs over the curated fact.

Every function taking ``(spark, data_dir)`` reads the market tables from
``data_dir`` and returns a DataFrame. Jobs that fit the boosted trees write
the trainer's feature table to the shared work area first, so fitting and
scoring read it instead of recomputing the fact. A fitted model is saved, and
later jobs with the same training rows and settings load it. Jobs that use
formula forecasts alone compute neither demand ranks nor category codes.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from homestat.config import ForecastConfig
from homestat.operators import evaluation as ev
from homestat.operators import features as fe
from homestat.operators import forecasting as fc
from homestat.operators.kpis import series_window
from homestat.plans.curated import curated_fact, market_rows, publish_fact, read_feed, read_published_fact
from homestat.plans.model_store import forecast_model
from homestat.schemas import FACT_KEY, METRICS_SCHEMA, PREDICTIONS_SCHEMA, SERIES_KEY
from homestat.session import materialize, work_dir
from homestat.sources.csv_sets import read_csv_table, write_csv_set

BASELINE = "baseline_previous_month"
TREE = "xgboost_style_gradient_boosting"
TREND = "deepar_style_probabilistic"
ENSEMBLE = "weighted_ensemble"

FORMULA_MODELS = {BASELINE: "baseline_prediction", TREND: "deepar_prediction"}
ALL_MODELS = {
    BASELINE: "baseline_prediction",
    TREE: "xgb_prediction",
    TREND: "deepar_prediction",
    ENSEMBLE: "ensemble_prediction",
}

PREDICTIONS_TABLE = "fact_market_forecast_predictions"
METRICS_TABLE = "model_evaluation_metrics"


# ---------------------------------------------------------------- features


def lag_features(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = market_rows(spark, data_dir, ("avg_price", "sales_volume", "inventory"))
    order = [f"{p}_lag_{k}" for k in fe.LAGS for p in ("price", "sales")] + [f"inventory_lag_{k}" for k in fe.LAGS]
    lags = fe.lag_columns(("price", "sales", "inventory"))
    return rows.select(*FACT_KEY, *[lags[name].alias(name) for name in order])


def rolling_means(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = market_rows(spark, data_dir, ("avg_price", "sales_volume"))
    return rows.select(*FACT_KEY, *[c.alias(n) for n, c in fe.rolling_columns().items()])


def category_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    return fe.category_code_table(market_rows(spark, data_dir, ()))


def walkthrough_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The walkthrough feature table, written to the shared work area and read back."""
    return materialize(fe.walkthrough_features(curated_fact(spark, data_dir, fe.FACT_FEATURE_BASE)), "walkthrough-features")


def training_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The trainer's feature table, written to the shared work area and read back."""
    return materialize(fe.training_features(curated_fact(spark, data_dir, fe.FACT_FEATURE_BASE)), "training-features")


def preview_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """First five walkthrough feature rows in series and month order (a top-k report)."""
    features = fe.walkthrough_features(curated_fact(spark, data_dir, fe.FACT_FEATURE_BASE))
    return features.orderBy(*FACT_KEY).limit(5)


def time_split(spark: SparkSession, data_dir: str, cfg: ForecastConfig = ForecastConfig()) -> DataFrame:
    labelled = materialize(fc.labelled_split(_formula_features(spark, data_dir), cfg), "time-split")
    fc.require_both_sides(labelled.where(F.col("split") == "train"), labelled.where(F.col("split") == "test"))
    return labelled


def feature_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return fe.feature_matrix(fe.training_features(curated_fact(spark, data_dir, fe.FACT_FEATURE_BASE)))


# ---------------------------------------------------------------- forecasts


def _split(spark: SparkSession, data_dir: str, cfg: ForecastConfig) -> tuple[DataFrame, DataFrame]:
    return fc.split_rows(training_feature_table(spark, data_dir), cfg)


def _formula_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return fe.formula_features(market_rows(spark, data_dir, fe.FORMULA_BASE))


def _formula_test_rows(spark: SparkSession, data_dir: str, cfg: ForecastConfig) -> DataFrame:
    """The trainer's test rows, with what the formula forecasts need."""
    _, test = fc.split_rows(_formula_features(spark, data_dir), cfg, fe.FORMULA_FEATURES)
    return test


def formula_forecasts(test: DataFrame, cfg: ForecastConfig = ForecastConfig()) -> DataFrame:
    """Test rows with the baseline and the trend forecast with its band."""
    with_baseline = test.withColumn("baseline_prediction", fc.baseline_prediction())
    return fc.add_trend_band(with_baseline, cfg)


def tree_forecasts(train: DataFrame, test: DataFrame, cfg: ForecastConfig = ForecastConfig(),
                   model_folder: str | None = None) -> DataFrame:
    """Formula forecasts plus the boosted trees and the ensemble with its band."""
    scored = fc.score_boosted_trees(forecast_model(train, cfg, folder=model_folder), formula_forecasts(test, cfg))
    return scored.withColumn("ensemble_prediction", fc.ensemble_prediction(cfg)).withColumns(
        fc.ensemble_bounds(cfg)
    )


def baseline_forecast(spark: SparkSession, data_dir: str, cfg: ForecastConfig = ForecastConfig()) -> DataFrame:
    test = _formula_test_rows(spark, data_dir, cfg)
    return test.select(*FACT_KEY, "avg_price", fc.baseline_prediction().alias("baseline_prediction"))


def trend_forecast(spark: SparkSession, data_dir: str, cfg: ForecastConfig = ForecastConfig()) -> DataFrame:
    test = _formula_test_rows(spark, data_dir, cfg)
    return test.select(*FACT_KEY, "avg_price", fc.trend_prediction(cfg).alias("deepar_prediction"))


def trend_interval(spark: SparkSession, data_dir: str, cfg: ForecastConfig = ForecastConfig()) -> DataFrame:
    inputs = _formula_test_rows(spark, data_dir, cfg).select(
        *FACT_KEY, "price_rolling_3m", "price_growth_mom", "affordability_index"
    )
    return fc.add_trend_band(materialize(inputs, "trend-inputs"), cfg).select(
        *FACT_KEY, "deepar_prediction", "uncertainty_factor", "deepar_lower_bound", "deepar_upper_bound"
    )


def _tree_frame(spark: SparkSession, data_dir: str, cfg: ForecastConfig) -> DataFrame:
    train, test = _split(spark, data_dir, cfg)
    fc.require_both_sides(train, test)
    return tree_forecasts(train, test, cfg)


def boosted_tree_forecast(spark: SparkSession, data_dir: str, cfg: ForecastConfig = ForecastConfig()) -> DataFrame:
    train, test = _split(spark, data_dir, cfg)
    fc.require_both_sides(train, test)
    return fc.score_boosted_trees(forecast_model(train, cfg), test).select(*FACT_KEY, "avg_price", "xgb_prediction")


def ensemble_forecast(spark: SparkSession, data_dir: str, cfg: ForecastConfig = ForecastConfig()) -> DataFrame:
    return _tree_frame(spark, data_dir, cfg).select(
        *FACT_KEY, "avg_price", "xgb_prediction", "deepar_prediction", "ensemble_prediction"
    )


def ensemble_interval(spark: SparkSession, data_dir: str, cfg: ForecastConfig = ForecastConfig()) -> DataFrame:
    frame = _tree_frame(spark, data_dir, cfg)
    return frame.select(
        *FACT_KEY, "avg_price", "ensemble_lower_bound", "ensemble_upper_bound",
        (F.col("ensemble_upper_bound") - F.col("ensemble_lower_bound")).alias("interval_width"),
    )


def weighted_blend(spark: SparkSession, data_dir: str, cfg: ForecastConfig = ForecastConfig()) -> DataFrame:
    frame = _tree_frame(spark, data_dir, cfg)
    blend = fc.weighted_blend(F.col("xgb_prediction"), F.col("deepar_prediction"), cfg.blend_tree_weight)
    return frame.select(*FACT_KEY, "avg_price", blend.alias("blend_prediction"))


def arima_baseline(spark: SparkSession, data_dir: str, cfg: ForecastConfig = ForecastConfig()) -> DataFrame:
    return fc.arima_forecast(market_rows(spark, data_dir, ("avg_price",)), cfg)


# ---------------------------------------------------------------- evaluation


def _formula_long(spark: SparkSession, data_dir: str, cfg: ForecastConfig) -> DataFrame:
    predictions = {"baseline_prediction": fc.baseline_prediction(), "deepar_prediction": fc.trend_prediction(cfg)}
    test = _formula_test_rows(spark, data_dir, cfg).withColumns(predictions)
    return ev.long_predictions(test, FORMULA_MODELS)


def _per_model(metrics: DataFrame) -> DataFrame:
    """One row for each formula model, null where there are no test rows."""
    models = metrics.sparkSession.createDataFrame([(name,) for name in FORMULA_MODELS], "model_name string")
    return models.join(metrics, "model_name", "left")


def mae(spark: SparkSession, data_dir: str, cfg: ForecastConfig = ForecastConfig()) -> DataFrame:
    return _per_model(ev.error_metrics(_formula_long(spark, data_dir, cfg)).select("model_name", "mae"))


def rmse(spark: SparkSession, data_dir: str, cfg: ForecastConfig = ForecastConfig()) -> DataFrame:
    return _per_model(ev.error_metrics(_formula_long(spark, data_dir, cfg)).select("model_name", "rmse"))


def mape(spark: SparkSession, data_dir: str, cfg: ForecastConfig = ForecastConfig()) -> DataFrame:
    return _per_model(ev.error_metrics(_formula_long(spark, data_dir, cfg)).select("model_name", "mape"))


def directional_accuracy(spark: SparkSession, data_dir: str, cfg: ForecastConfig = ForecastConfig()) -> DataFrame:
    return _per_model(ev.directional_accuracy(materialize(_formula_long(spark, data_dir, cfg), "forecasts")))


def forecast_errors(spark: SparkSession, data_dir: str, cfg: ForecastConfig = ForecastConfig()) -> DataFrame:
    """Unrounded MAE, RMSE and MAPE of the trend forecast, one row."""
    long = _formula_long(spark, data_dir, cfg)
    errors = long.where(F.col("model_name") == TREND).withColumns(ev._error_terms()).agg(*ev.error_aggregates())
    return errors.select(F.col("mae").alias("MAE"), F.col("rmse").alias("RMSE"), F.col("mape").alias("MAPE"))


def series_scorecard(spark: SparkSession, data_dir: str, cfg: ForecastConfig = ForecastConfig()) -> DataFrame:
    return ev.series_scorecard(materialize(_formula_long(spark, data_dir, cfg), "forecasts"))


def model_scorecard(spark: SparkSession, data_dir: str, cfg: ForecastConfig = ForecastConfig()) -> DataFrame:
    long = ev.long_predictions(_tree_frame(spark, data_dir, cfg), ALL_MODELS)
    return ev.scorecard(materialize(long, "forecasts"))


def interval_metrics(spark: SparkSession, data_dir: str, cfg: ForecastConfig = ForecastConfig()) -> DataFrame:
    return ev.interval_metrics(_tree_frame(spark, data_dir, cfg))


def metrics_table(predictions: DataFrame) -> DataFrame:
    """Four scorecard rows and one interval row, in a fixed model order."""
    card = ev.scorecard(ev.long_predictions(predictions, ALL_MODELS))
    band = ev.interval_metrics(predictions)
    order = {name: i for i, name in enumerate([BASELINE, TREE, TREND, ENSEMBLE, "ensemble_prediction_interval"])}
    rank = F.create_map(*[x for name, i in order.items() for x in (F.lit(name), F.lit(i))])
    stacked = card.unionByName(band, allowMissingColumns=True)
    return stacked.orderBy(rank[F.col("model_name")]).select(*METRICS_SCHEMA.fieldNames())


def forecasts_and_metrics(fact: DataFrame, cfg: ForecastConfig = ForecastConfig(), run_time: dt.datetime | None = None,
                          model_folder: str | None = None) -> dict[str, DataFrame]:
    """Both result tables of the trainer: every test row's four forecasts with bands, and their five-row evaluation.

    Rows with an infinite feature are left out of fitting and scoring. Fails
    when either side of the split is empty. ``run_time`` (UTC) is stamped on
    every prediction; it defaults to the current time, taken once.
    """
    stamp = run_time or dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    features = materialize(fe.training_features(fact), "training-features")
    train, test = fc.split_rows(features, cfg)
    fc.require_both_sides(train, test)
    frame = tree_forecasts(train, test, cfg, model_folder).withColumns({
        "model_version": F.lit(cfg.model_version),
        "prediction_created_at": F.lit(stamp.strftime("%Y-%m-%dT%H:%M:%S.%f") + "Z").cast("timestamp"),
    })
    predictions = materialize(frame.select(*PREDICTIONS_SCHEMA.fieldNames()), "predictions")
    return {PREDICTIONS_TABLE: predictions, METRICS_TABLE: metrics_table(predictions)}


def train_and_evaluate(spark: SparkSession, fact: DataFrame, folder: str, cfg: ForecastConfig = ForecastConfig(),
                       run_time: dt.datetime | None = None, model_folder: str | None = None) -> tuple[DataFrame, DataFrame]:
    """The trainer: features, split, forecasts, evaluation, and both result tables as one set of CSV files.

    The tables in ``folder`` change together: a run that stops half-way leaves the former pair in force.
    """
    write_csv_set(spark, folder, forecasts_and_metrics(fact, cfg, run_time, model_folder))
    return read_results(spark, folder)


def read_results(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    """Predictions and metrics of the newest finished run in ``folder``."""
    return (read_csv_table(spark, folder, PREDICTIONS_TABLE, PREDICTIONS_SCHEMA),
            read_csv_table(spark, folder, METRICS_TABLE, METRICS_SCHEMA))


def train_evaluate_forecasts(spark: SparkSession, data_dir: str, cfg: ForecastConfig = ForecastConfig(),
                             run_time: dt.datetime | None = None) -> DataFrame:
    """Publish the fact, read it back, train, evaluate and write both output tables."""
    base = work_dir(spark, "forecast-run")
    publish_fact(spark, read_feed(spark, data_dir), f"{base}/fact_market_monthly")
    fact = read_published_fact(spark, f"{base}/fact_market_monthly")
    predictions, _ = train_and_evaluate(spark, fact, f"{base}/results", cfg, run_time)
    return predictions


# ---------------------------------------------------------------- leak-free variants

SAME_MONTH_MEASURES = (
    "sales_volume", "inventory", "construction_permits", "employment_growth", "interest_rate",
    "median_income", "affordability_index", "months_of_supply", "rent_yield", "price_growth_mom",
    "price_rolling_3m", "sales_rolling_3m",
)

PAST_ONLY_FEATURES = (
    "region_code", "property_type_code", "month_num", "year",
    *[f"prev_{c}" for c in SAME_MONTH_MEASURES],
    "price_lag_1", "price_lag_3", "price_lag_6", "price_lag_12",
    "sales_lag_1", "sales_lag_3", "sales_lag_6", "sales_lag_12",
    "inventory_lag_1", "inventory_lag_3", "inventory_lag_6", "inventory_lag_12",
)


def past_only_features(features: DataFrame) -> DataFrame:
    """Features known before each target month.

    Every same-month measurement (and the rolling means, which include the
    current price) is replaced by its value one row earlier in the series;
    the demand score, ranked over all months, is left out. Lags already look
    back. Requires the trainer's feature table (codes, lags, rolling means).
    """
    w = series_window(SERIES_KEY)
    return features.withColumns({f"prev_{c}": F.lag(c, 1).over(w) for c in SAME_MONTH_MEASURES})


def boosted_tree_forecast_past_only(spark: SparkSession, data_dir: str,
                                    cfg: ForecastConfig = ForecastConfig()) -> DataFrame:
    """Boosted-tree forecasts whose inputs hold only values known before the target month."""
    fact = curated_fact(spark, data_dir, fe.FACT_FEATURE_BASE)
    features = fe.feature_frame(fact, inventory_lags=True, codes=True)
    past = materialize(past_only_features(features), "past-only-features")
    train, test = fc.split_rows(past, cfg, PAST_ONLY_FEATURES)
    fc.require_both_sides(train, test)
    scored = fc.score_boosted_trees(forecast_model(train, cfg, PAST_ONLY_FEATURES), test)
    return scored.select(*FACT_KEY, "avg_price", "xgb_prediction")


DEFAULT_CUTOFFS = (dt.date(2024, 12, 1), dt.date(2025, 3, 1), dt.date(2025, 6, 1))


SCORES = "cutoff date, model_name string, test_rows long, MAE double, RMSE double, MAPE double, directional_accuracy double"


def fold_scorecard(past: DataFrame, cutoff: dt.date, horizon_months: int, cfg: ForecastConfig) -> DataFrame:
    """Fit on months up to ``cutoff``, score the next ``horizon_months`` months.

    A cutoff without training or test rows has null scores.
    """
    usable = past.where(fe.all_finite(PAST_ONLY_FEATURES))
    train = usable.where(F.col("month") <= F.lit(cutoff))
    test = usable.where((F.col("month") > F.lit(cutoff)) & (F.col("month") <= F.add_months(F.lit(cutoff), horizon_months)))
    rows = test.count()
    if not rows or not train.limit(1).count():
        return past.sparkSession.createDataFrame([(cutoff, name, rows, None, None, None, None) for name in (BASELINE, TREE)], SCORES)
    scored = fc.score_boosted_trees(forecast_model(train, cfg, PAST_ONLY_FEATURES), test)
    long = ev.long_predictions(scored.withColumn("baseline_prediction", fc.baseline_prediction()),
                               {BASELINE: "baseline_prediction", TREE: "xgb_prediction"})
    card = ev.scorecard(materialize(long, "fold-forecasts"))
    return card.select(F.lit(cutoff).alias("cutoff"), "model_name", F.lit(rows).cast("long").alias("test_rows"),
                       "MAE", "RMSE", "MAPE", "directional_accuracy")


def walk_forward(past: DataFrame, cutoffs: Sequence[dt.date], horizon_months: int, cfg: ForecastConfig) -> DataFrame:
    """One scorecard for each cutoff.

    Fitting trees means many short Spark jobs, so the folds are fitted at the
    same time from separate threads and share the executors.
    """
    with ThreadPoolExecutor(cfg.parallel_fits) as threads:
        cards = [*threads.map(lambda cutoff: fold_scorecard(past, cutoff, horizon_months, cfg), cutoffs)]
    return reduce(DataFrame.unionByName, cards)


def walk_forward_backtest(spark: SparkSession, data_dir: str, cfg: ForecastConfig = ForecastConfig(),
                          cutoffs: Sequence[dt.date] = DEFAULT_CUTOFFS, horizon_months: int = 3) -> DataFrame:
    """Scorecards of the leak-free tree and the baseline at several cutoffs."""
    fact = curated_fact(spark, data_dir, fe.FACT_FEATURE_BASE)
    features = fe.feature_frame(fact, inventory_lags=True, codes=True)
    past = materialize(past_only_features(features), "past-only-features")
    return walk_forward(past, cutoffs, horizon_months, cfg)
