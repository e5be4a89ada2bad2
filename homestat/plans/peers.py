"""Peers for regional benchmarking: the regions whose KPI profiles are most alike."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from homestat.operators.ranking import with_percentile_ranks
from homestat.plans.curated import curated_fact
from homestat.plans.duckdb_sql import with_fact
from homestat.session import materialize

PROFILE = ("affordability_index", "months_of_supply", "rent_yield", "price_growth_mom", "demand_score")
PEERS = 10
#: Regions that one task compares with as many others.
PART_REGIONS = 8_192
_ROWS = 256


def profile_ranks(fact: DataFrame) -> DataFrame:
    """``region`` and ``ranks``: the places of its median KPIs among those of all regions, ties averaged.

    Of an even number of values the lower middle one counts. A region has at
    most one row for each dwelling type and date, so its values fit one task.
    Regions that lack a median are left out.
    """
    medians = [F.expr(f"percentile_disc(0.5) WITHIN GROUP (ORDER BY {c})").alias(c) for c in PROFILE]
    profiles = materialize(fact.groupBy("region").agg(*medians).dropna(), "profiles")
    regions = profiles.count()
    ranked = with_percentile_ranks(profiles, {f"_{c}": F.col(c) for c in PROFILE}, keys=["region"])
    # A share of all regions back to a place, which is a multiple of a half.
    return ranked.select("region", F.array(*[F.round(F.col(f"_{c}") * regions * 2) / 2 for c in PROFILE]).alias("ranks"))


def nearest_rows(asking: np.ndarray, others: np.ndarray, same: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each row of ``asking``, the ``count`` nearest of ``others`` by squared distance; the first of equal ones.

    ``same`` is the place among the others of each row itself, or -1. Returns
    the rows, the places of what they found, and the distances.
    """
    found = []
    for first in range(0, len(asking), _ROWS):
        rows = asking[first: first + _ROWS]
        distances = sum((rows[:, d, None] - others[:, d]) ** 2 for d in range(rows.shape[1]))
        own = same[first: first + _ROWS]
        distances[np.flatnonzero(own >= 0), own[own >= 0]] = np.inf
        enough = np.partition(distances, count - 1, axis=1)[:, count - 1, None] if len(others) > count else np.inf
        row, place = np.nonzero((distances <= enough) & (distances < np.inf))
        order = np.lexsort((place, distances[row, place], row))
        row, place = row[order], place[order]
        nearest = np.arange(len(row)) - np.searchsorted(row, row) < count
        found.append((first + row[nearest], place[nearest], distances[row[nearest], place[nearest]]))
    return tuple(map(np.concatenate, zip(*found, strict=True)))


def nearest_regions(profiles: DataFrame, count: int = PEERS) -> DataFrame:
    """Each region's nearest others by profile.

    Regions are dealt to parts of bounded size, and every part is compared
    with every other in a task of its own, which returns the nearest alone.
    """
    rows = materialize(profiles, "profile-ranks")
    parts = 1 + rows.count() // PART_REGIONS
    dealt = rows.withColumns({"part": F.pmod(F.xxhash64("region"), F.lit(parts)), "other": F.explode(F.sequence(F.lit(0), F.lit(parts - 1)).cast("array<long>"))})
    asking = dealt.select(F.col("part").alias("a"), F.col("other").alias("b"), F.lit(True).alias("asks"), "region", "ranks")
    asked = dealt.select(F.col("other").alias("a"), F.col("part").alias("b"), F.lit(False).alias("asks"), "region", "ranks")

    def compare(table: pa.Table) -> pa.Table:
        names = np.array(table["region"].to_pylist(), dtype=object)
        ranks = np.array(table["ranks"].to_pylist(), dtype=np.float64)
        asks = table["asks"].to_numpy()
        order = np.argsort(names[~asks])  # by code point
        others, theirs = names[~asks][order], ranks[~asks][order]
        places = {name: i for i, name in enumerate(others)}
        same = np.array([places.get(name, -1) for name in names[asks]], dtype=np.int64)
        if not len(others) or not len(same):
            return pa.table({"region": pa.array([], pa.string()), "peer_region": pa.array([], pa.string()), "distance": pa.array([], pa.float64())})
        row, place, distance = nearest_rows(ranks[asks], theirs, same, count)
        return pa.table({"region": pa.array(names[asks][row], pa.string()), "peer_region": pa.array(others[place], pa.string()), "distance": distance})

    found = asking.unionByName(asked).groupBy("a", "b").applyInArrow(compare, "region string, peer_region string, distance double")
    nearest = Window.partitionBy("region").orderBy("distance", "peer_region")
    return found.withColumn("peer_rank", F.row_number().over(nearest)).where(F.col("peer_rank") <= count).select("region", "peer_rank", "peer_region", "distance")


def comparable_markets(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every region the ten regions most like it by affordability, supply, yield, growth and demand."""
    return nearest_regions(profile_ranks(curated_fact(spark, data_dir, ("region", *PROFILE))))


_RANKS_SQL = ", ".join(f"rank() OVER (ORDER BY {c}) + (count(*) OVER (PARTITION BY {c}) - 1) / 2.0 AS {c}" for c in PROFILE)

COMPARABLE_MARKETS_SQL = with_fact(f"""
, medians AS (SELECT region, {", ".join(f"quantile_disc({c}, 0.5) AS {c}" for c in PROFILE)} FROM fact GROUP BY region)
, ranked AS (SELECT region, {_RANKS_SQL} FROM medians WHERE {" AND ".join(f"{c} IS NOT NULL" for c in PROFILE)})
, pairs AS (SELECT a.region, b.region AS peer_region, CAST({" + ".join(f"(a.{c} - b.{c}) ** 2" for c in PROFILE)} AS DOUBLE) AS distance
            FROM ranked a JOIN ranked b ON a.region <> b.region)
SELECT region, CAST(row_number() OVER (PARTITION BY region ORDER BY distance, peer_region) AS INTEGER) AS peer_rank, peer_region, distance FROM pairs
QUALIFY row_number() OVER (PARTITION BY region ORDER BY distance, peer_region) <= 10""")
