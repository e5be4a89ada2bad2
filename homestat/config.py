"""Run settings of the forecasting jobs."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass


@dataclass(frozen=True)
class ForecastConfig:
    """Split dates, model settings and blend weights.

    ``learning_rate`` is the shrinkage applied to each tree's fit of the
    residual; the first tree corrects the mean of the labels.

    ``training_rows_per_partition`` is the least number of training rows worth
    a task of their own. Growing one tree takes several short jobs, so small
    partitions cost more than they gain.
    ``parallel_fits`` is the number of models that a backtest fits at once.
    """

    train_end: dt.date = dt.date(2025, 6, 1)
    test_start: dt.date = dt.date(2025, 7, 1)
    model_version: str = "real_estate_forecast_ensemble_v1"
    tree_weight: float = 0.60
    trend_weight: float = 0.40
    blend_tree_weight: float = 0.55
    num_trees: int = 250
    max_depth: int = 3
    learning_rate: float = 0.05
    max_bins: int = 128
    seed: int = 42
    training_rows_per_partition: int = 50_000
    parallel_fits: int = 3
    growth_limit: float = 0.05
