"""Version rules for restated rows: keep the newest delivery of each key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from homestat.schemas import FACT_KEY

# Newest first: latest received_at, then greatest source_file, then line_no.
FEED_VERSION_ORDER = ("received_at", "source_file", "line_no")


def latest_per_key(
    df: DataFrame,
    keys: Sequence[str] = FACT_KEY,
    order: Sequence[str] = FEED_VERSION_ORDER,
) -> DataFrame:
    """One row per key: the row with the greatest ``order`` tuple.

    Implemented as ``max(struct(order..., payload...))`` grouped by key, so
    Spark aggregates partially on the map side before the shuffle. A key
    delivered thousands of times (a hot key) is reduced to one row per input
    partition before it is exchanged, instead of landing whole in one task
    as a window over the key would. Rows equal in all ``order`` columns must
    be copies, which holds for (source_file, line_no) in the feed.
    """
    payload = [c for c in df.columns if c not in keys and c not in order]
    best = F.max(F.struct(*[F.col(c) for c in order], *[F.col(c) for c in payload])).alias("_best")
    picked = df.groupBy(*keys).agg(best)
    return picked.select(*[F.col(c) if c in keys else F.col(f"_best.{c}").alias(c) for c in df.columns])


def earliest_per_key(
    df: DataFrame,
    keys: Sequence[str] = FACT_KEY,
    order: Sequence[str] = FEED_VERSION_ORDER,
) -> DataFrame:
    """One row per key: the row with the smallest ``order`` tuple."""
    payload = [c for c in df.columns if c not in keys and c not in order]
    best = F.min(F.struct(*[F.col(c) for c in order], *[F.col(c) for c in payload])).alias("_best")
    picked = df.groupBy(*keys).agg(best)
    return picked.select(*[F.col(c) if c in keys else F.col(f"_best.{c}").alias(c) for c in df.columns])


def latest_forecast_version(forecasts: DataFrame) -> DataFrame:
    """Newest published band per (region, property_type, month).

    Latest created_at wins; ties go to the greatest forecast_id. Keys compare
    exactly. Uses the same partially aggregated max-struct plan.
    """
    return latest_per_key(forecasts, FACT_KEY, ("created_at", "forecast_id"))
