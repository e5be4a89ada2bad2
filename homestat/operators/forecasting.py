"""Price forecasts: previous observation, trend, boosted trees, ensembles, ARIMA.

The formula forecasts are column arithmetic on the feature rows. The boosted
trees are one model fitted across all series (``boosting``). The ARIMA(1,1,0) model
is fitted per series with grouped least-squares aggregates (no per-series
Python).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from homestat.config import ForecastConfig
from homestat.functions import clip
from homestat.operators.boosting import BoostedTrees, fit
from homestat.operators.features import MODEL_FEATURES, all_finite
from homestat.operators.kpis import series_window
from homestat.operators.ranking import with_percentile_ranks
from homestat.schemas import FACT_KEY, SERIES_KEY


class EmptySplit(ValueError):
    """The train or the test side of a time split has no rows."""


def split_rows(features: DataFrame, cfg: ForecastConfig = ForecastConfig(),
               feature_cols: Sequence[str] = MODEL_FEATURES) -> tuple[DataFrame, DataFrame]:
    """Train (month <= train_end) and test (month >= test_start) rows whose
    model features are all finite. Rows between the two dates are in neither."""
    usable = features.where(all_finite(feature_cols))
    train = usable.where(F.col("month") <= F.lit(cfg.train_end))
    test = usable.where(F.col("month") >= F.lit(cfg.test_start))
    return train, test


def labelled_split(features: DataFrame, cfg: ForecastConfig = ForecastConfig()) -> DataFrame:
    """Key, avg_price and ``split`` ('train' or 'test'); rows in neither are dropped."""
    split = (
        F.when(F.col("month") <= F.lit(cfg.train_end), F.lit("train"))
        .when(F.col("month") >= F.lit(cfg.test_start), F.lit("test"))
    )
    return features.select(*FACT_KEY, "avg_price", split.alias("split")).where(F.col("split").isNotNull())


def require_both_sides(train: DataFrame, test: DataFrame) -> None:
    """Fail when either side is empty (two cheap ``limit(1)`` probes)."""
    if not train.limit(1).count():
        raise EmptySplit("the training side of the split is empty")
    if not test.limit(1).count():
        raise EmptySplit("the test side of the split is empty")


def baseline_prediction() -> Column:
    """The series' previous observed price, however many months back."""
    return F.col("price_lag_1")


def trend_prediction(cfg: ForecastConfig = ForecastConfig()) -> Column:
    """Three-row rolling price scaled by monthly growth limited to +-growth_limit."""
    g = clip("price_growth_mom", -cfg.growth_limit, cfg.growth_limit)
    return F.col("price_rolling_3m") * (F.lit(1.0) + g)


def add_trend_band(test: DataFrame, cfg: ForecastConfig = ForecastConfig()) -> DataFrame:
    """Trend forecast with its heuristic band.

    u = 0.04 + |growth| + 0.03 * r, with r the tie-averaged percentile rank of
    the affordability index among the rows of ``test`` only; the bounds are
    the forecast times (1 - u) and (1 + u), never clamped.
    """
    ranked = with_percentile_ranks(
        test, {"_affordability_rank": F.col("affordability_index")}, keys=FACT_KEY
    )
    u = F.lit(0.04) + F.abs(F.coalesce(F.col("price_growth_mom"), F.lit(0.0))) + F.lit(0.03) * F.col(
        "_affordability_rank"
    )
    return (
        ranked.withColumn("deepar_prediction", trend_prediction(cfg))
        .withColumn("uncertainty_factor", u)
        .withColumn("deepar_lower_bound", F.col("deepar_prediction") * (F.lit(1.0) - F.col("uncertainty_factor")))
        .withColumn("deepar_upper_bound", F.col("deepar_prediction") * (F.lit(1.0) + F.col("uncertainty_factor")))
        .drop("_affordability_rank")
    )


def ensemble_prediction(cfg: ForecastConfig = ForecastConfig()) -> Column:
    """tree_weight * tree + trend_weight * trend; weights are not normalised."""
    return F.lit(cfg.tree_weight) * F.col("xgb_prediction") + F.lit(cfg.trend_weight) * F.col("deepar_prediction")


def ensemble_bounds(cfg: ForecastConfig = ForecastConfig()) -> dict[str, Column]:
    """Tree prediction blended with each trend bound (band 0.40 times as wide)."""
    tree = F.lit(cfg.tree_weight) * F.col("xgb_prediction")
    return {
        "ensemble_lower_bound": tree + F.lit(cfg.trend_weight) * F.col("deepar_lower_bound"),
        "ensemble_upper_bound": tree + F.lit(cfg.trend_weight) * F.col("deepar_upper_bound"),
    }


def weighted_blend(tree: Column, trend: Column, tree_weight: float = 0.55) -> Column:
    """Convex blend a * tree + (1 - a) * trend."""
    return F.lit(tree_weight) * tree + F.lit(1.0 - tree_weight) * trend


def fit_boosted_trees(train: DataFrame, cfg: ForecastConfig = ForecastConfig(),
                      feature_cols: Sequence[str] = MODEL_FEATURES, label: str = "avg_price") -> BoostedTrees:
    """One gradient-boosted regression tree model across all series.

    Squared loss, ``cfg.num_trees`` trees of depth ``cfg.max_depth``, all rows
    and all features for every tree. The model depends on the rows and the
    settings, not on partitions.
    """
    return fit(train, feature_cols, label, FACT_KEY, cfg)


def score_boosted_trees(model: BoostedTrees, rows: DataFrame) -> DataFrame:
    """Add ``xgb_prediction`` to ``rows`` (all their columns kept)."""
    return model.transform(rows)


def arima_coefficients(rows: DataFrame, cfg: ForecastConfig = ForecastConfig()) -> DataFrame:
    """Per-series intercept c and slope phi of d_t on d_(t-1) over training months.

    d_t = price_t - price_(t-1) in row order. A pair is used when rows t, t-1
    and t-2 all fall on or before ``train_end``. Null when a series has
    fewer than two pairs or d_(t-1) is constant.
    """
    w = series_window(SERIES_KEY)
    d = F.col("avg_price") - F.lag("avg_price", 1).over(w)
    pairs = rows.select(*SERIES_KEY, "month", d.alias("_d")).withColumn("_d_prev", F.lag("_d", 1).over(w))
    usable = pairs.where(
        (F.col("month") <= F.lit(cfg.train_end)) & F.col("_d").isNotNull() & F.col("_d_prev").isNotNull()
    )
    fitted = usable.groupBy(*SERIES_KEY).agg(
        F.count(F.lit(1)).alias("_pairs"),
        F.var_pop("_d_prev").alias("_var"),
        F.regr_intercept("_d", "_d_prev").alias("_c"),
        F.regr_slope("_d", "_d_prev").alias("_phi"),
    )
    ok = (F.col("_pairs") >= 2) & (F.col("_var") > 0)
    return fitted.select(
        *SERIES_KEY, F.when(ok, F.col("_c")).alias("arima_c"), F.when(ok, F.col("_phi")).alias("arima_phi")
    )


def arima_forecast(rows: DataFrame, cfg: ForecastConfig = ForecastConfig()) -> DataFrame:
    """One-step-ahead ARIMA(1,1,0)-with-drift forecasts for test months.

    prediction = p_(t-1) + c + phi * (p_(t-1) - p_(t-2)), from actual earlier
    prices, for rows on or after ``test_start`` with two earlier rows.
    """
    w = series_window(SERIES_KEY)
    lagged = rows.select(
        *FACT_KEY,
        "avg_price",
        F.lag("avg_price", 1).over(w).alias("_p1"),
        F.lag("avg_price", 2).over(w).alias("_p2"),
    ).where((F.col("month") >= F.lit(cfg.test_start)) & F.col("_p2").isNotNull())
    coef = arima_coefficients(rows, cfg)
    joined = lagged.join(coef, list(SERIES_KEY), "left")
    prediction = F.col("_p1") + F.col("arima_c") + F.col("arima_phi") * (F.col("_p1") - F.col("_p2"))
    return joined.select(*FACT_KEY, "avg_price", prediction.alias("arima_prediction"))
