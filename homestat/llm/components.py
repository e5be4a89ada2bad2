"""Connected components of a table of links, in rounds of joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from homestat.session import materialize


def connected_components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """``id`` and ``component``, its smallest reachable id, for every id that has a link to another.

    Alternates two steps until nothing changes: each id passes its smallest
    neighbour on to its larger neighbours, then to its smaller ones. The number
    of rounds grows with the logarithm of the longest path. Each round is a
    written table, so a lost executor repeats one round at most.
    """
    pairs = links.where(F.col(a) != F.col(b)).select(F.greatest(a, b).alias("id"), F.least(a, b).alias("component")).distinct()
    pairs = materialize(pairs, "links")
    before = None
    while True:
        after = tuple(pairs.agg(F.count("*"), F.sum(F.xxhash64("id", "component").cast("decimal(38,0)"))).first())
        if after == before or not after[0]:
            return pairs
        before = after
        both = pairs.union(pairs.select("component", "id")).toDF("at", "next")
        least = both.groupBy("at").agg(F.least(F.min("next"), F.col("at")).alias("least"))
        larger = both.where("next > at").join(least, "at").select(F.col("next").alias("id"), F.col("least").alias("component")).distinct()
        least = larger.groupBy("id").agg(F.min("component").alias("least"))
        moved = larger.join(least, "id")
        moved = moved.select(F.col("component").alias("id"), "least").where("id != least").union(least)
        pairs = materialize(moved.distinct().toDF("id", "component"), "links")
