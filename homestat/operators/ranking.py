"""Whole-table percentile ranks without a single-partition window.

The rank of a value is ``(rows below + (rows equal + 1) / 2) / non-null rows``
over the whole table: ties get the average of their positions, null input
gives null and infinities rank beyond all finite values. Spark's
``percent_rank`` and ``cume_dist`` use other formulas, and an unpartitioned
window would move every row into one task.

Exact ranks (``with_percentile_ranks``):

1. count rows per distinct value (partially aggregated, so a value that
   holds a third of the table is one row after the map side);
2. range-partition the distinct values; each range partition is a bucket;
3. a tiny table of bucket totals (one row per bucket) gives every bucket's
   offset; it is broadcast, with its size bounded by the bucket count;
4. a running sum inside each bucket plus the offset gives rows below;
5. the value -> rank table is joined back on the value. It is broadcast when
   it is small (few distinct values); otherwise adaptive execution splits the
   skewed partitions of a sort-merge join.

Approximate ranks (``with_approx_percentile_ranks``) replace steps 1-5 by one
quantile sketch per column and a map-only lookup, within a stated bound.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from homestat.schemas import FACT_KEY
from homestat.session import materialize

#: Rank tables of up to so many distinct values, a few megabytes, are broadcast.
BROADCAST_VALUES = 100_000


def _num_buckets(df: DataFrame, num_buckets: int | None) -> int:
    if num_buckets:
        return num_buckets
    return max(1, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")))


def ordered_positions(
    counts: DataFrame,
    order_cols: Sequence[str],
    count_col: str = "_cnt",
    group_cols: Sequence[str] = (),
    num_buckets: int | None = None,
) -> DataFrame:
    """Add ``_below`` (rows ordered before this one in its group) and ``_n``.

    ``counts`` holds one row per distinct (group, order value) with its row
    count. The rows are range-partitioned on the order; each range partition
    is a bucket whose offset comes from a table of bucket totals (at most
    ``num_buckets`` + groups rows, broadcast); a running sum inside the
    bucket completes the position. No step moves all rows to one task. The
    distinct-value table is written once to the shared work area (an eager
    job), so its bucket ids are fixed before they are used.
    """
    groups = list(group_cols)
    order = list(order_cols)
    # The bucket of a row is the range partition it lands in. The bounds come
    # from sampling, which need not repeat exactly if the plan were evaluated
    # twice, so the bucketed table is written once and both consumers (bucket
    # totals and running sums) read the same bucket ids.
    ranged = materialize(
        counts.repartitionByRange(_num_buckets(counts, num_buckets), *groups, *order).withColumn(
            "_bucket", F.spark_partition_id()
        ),
        "rank-buckets",
    )
    totals = ranged.groupBy(*groups, "_bucket").agg(F.sum(count_col).alias("_bucket_rows"))
    by_bucket = Window.partitionBy(*groups).orderBy("_bucket")
    offsets = totals.select(
        *groups,
        "_bucket",
        F.coalesce(
            F.sum("_bucket_rows").over(by_bucket.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
        ).alias("_offset"),
        F.sum("_bucket_rows").over(Window.partitionBy(*groups)).alias("_n"),
    )
    within = Window.partitionBy(*groups, "_bucket").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    local = ranged.withColumn("_below_in_bucket", F.coalesce(F.sum(count_col).over(within), F.lit(0)))
    return (
        local.join(F.broadcast(offsets), [*groups, "_bucket"])
        .withColumn("_below", F.col("_offset") + F.col("_below_in_bucket"))
        .drop("_bucket", "_offset", "_below_in_bucket")
    )


def distinct_codes(df: DataFrame, column: str, num_buckets: int | None = None) -> DataFrame:
    """(value, code): 0-based position of each distinct value in sorted order.

    Strings sort by code point (Spark compares UTF-8 bytes).
    """
    distinct = df.select(column).where(F.col(column).isNotNull()).distinct().withColumn("_cnt", F.lit(1))
    positions = ordered_positions(distinct, [column], "_cnt", (), num_buckets)
    return positions.select(column, F.col("_below").cast("int").alias("code"))


def percentile_rank_table(
    values: DataFrame, value_col: str = "v", group_col: str | None = None, num_buckets: int | None = None
) -> DataFrame:
    """Distinct non-null values with their tie-averaged rank ``pct``.

    With ``group_col`` the ranks are taken separately within each group (used
    to rank several stacked columns in one pass). Rows are first counted per
    distinct value (partially aggregated on the map side), so a value held by
    a large share of the table is a single row from then on.
    """
    groups = [group_col] if group_col else []
    counts = (
        values.where(F.col(value_col).isNotNull())
        .groupBy(*groups, value_col)
        .agg(F.count(F.lit(1)).alias("_cnt"))
    )
    positions = ordered_positions(counts, [value_col], "_cnt", groups, num_buckets)
    return positions.select(
        *groups,
        value_col,
        ((F.col("_below") + (F.col("_cnt") + 1) / 2) / F.col("_n")).alias("pct"),
    )


def descending_rank(df: DataFrame, value_col: str, out_col: str = "rank", num_buckets: int | None = None) -> DataFrame:
    """Add ``1 + rows with a strictly greater non-null value``; null for null values."""
    counts = df.where(F.col(value_col).isNotNull()).groupBy(value_col).agg(F.count(F.lit(1)).alias("_cnt"))
    positions = ordered_positions(counts, [value_col], "_cnt", (), num_buckets)
    ranks = positions.select(
        F.col(value_col).alias("_rank_value"),
        (F.col("_n") - F.col("_below") - F.col("_cnt") + 1).cast("int").alias(out_col),
    )
    return df.join(ranks, df[value_col] == ranks["_rank_value"], "left").drop("_rank_value")


def with_percentile_ranks(
    df: DataFrame,
    ranks: Mapping[str, Column],
    keys: Sequence[str] = FACT_KEY,
    num_buckets: int | None = None,
) -> DataFrame:
    """Add one exact whole-table percentile-rank column per entry of ``ranks``.

    ``ranks`` maps the output column name to the expression being ranked
    (cast to double; NaN must already be null). All expressions are stacked
    into (column, value) rows and ranked in one pass; each column's
    value -> rank table is then joined to ``df`` on the value. A table of few
    distinct values (a count or a rounded rate) is broadcast, so ``df`` is not
    shuffled for it; a large table gets a sort-merge join whose skewed
    partitions are split. These joins come first, while rows are narrow.
    ``keys`` spread the rows that have no value to look up.
    """
    names = list(ranks)
    stacked = df.select(
        F.inline(
            F.array(
                *[
                    F.struct(F.lit(i).alias("_m"), ranks[name].cast("double").alias("_v"))
                    for i, name in enumerate(names)
                ]
            )
        )
    )
    table = percentile_rank_table(stacked, "_v", "_m", num_buckets)
    distinct = {r["_m"]: r["count"] for r in table.groupBy("_m").count().collect()}
    out = df
    for i, name in sorted(enumerate(names), key=lambda n: distinct.get(n[0], 0) <= BROADCAST_VALUES):
        value = f"_rank_value_{i}"
        part = f"_rank_part_{i}"
        lookup = table.where(F.col("_m") == i).select(
            F.col("_v").alias(f"_rank_key_{i}"), F.col("_m").alias(f"_rank_column_{i}"), F.col("pct").alias(name)
        )
        out = out.withColumn(value, ranks[name].cast("double"))
        lookup = F.broadcast(lookup) if distinct.get(i, 0) <= BROADCAST_VALUES else lookup
        # Rows without a value match nothing; their key's hash spreads them over the join's partitions.
        out = out.withColumn(part, F.when(F.col(value).isNull(), F.hash(*keys)).otherwise(F.lit(i)))
        match = (out[value] == lookup[f"_rank_key_{i}"]) & (out[part] == lookup[f"_rank_column_{i}"])
        out = out.join(lookup, match, "left").drop(value, part, f"_rank_key_{i}", f"_rank_column_{i}")
    return out.select(*[c for c in df.columns if c not in ranks], *names)


def rank_sketch(df: DataFrame, ranks: Mapping[str, Column], grid: int = 500, accuracy: int = 10000) -> dict:
    """Quantile sketches of each ranked expression, collected to the driver.

    Returns ``{name: (n, [q_0, ..., q_grid])}`` where ``q_j`` approximates the
    smallest value whose cumulative share reaches ``j / grid``. The result is
    bounded by ``grid`` values per column, whatever the table size.
    """
    probs = [j / grid for j in range(grid + 1)]
    aggs = []
    for name, expr in ranks.items():
        v = expr.cast("double")
        aggs.append(F.count(v).alias(f"{name}__n"))
        aggs.append(F.percentile_approx(v, probs, accuracy).alias(f"{name}__q"))
    row = df.agg(*aggs).collect()[0]
    return {name: (row[f"{name}__n"], row[f"{name}__q"] or []) for name in ranks}


def _lookup_tables(n: int, grid_values: list[float], grid: int):
    """Distinct grid values with the estimated rank of a value equal to them,
    and the estimated rank of a value strictly above them (and below the next)."""
    distinct: list[float] = []
    first: list[int] = []
    last: list[int] = []
    for j, q in enumerate(grid_values):
        if distinct and distinct[-1] == q:
            last[-1] = j
        else:
            distinct.append(q)
            first.append(j)
            last.append(j)
    half_n = 0.5 / n if n else 0.0
    at = []
    above = []
    for i in range(len(distinct)):
        below_share = max(first[i] - 0.5, 0.0) / grid
        upto_share = min(last[i] + 0.5, grid) / grid
        at.append(min((below_share + upto_share) / 2 + half_n, 1.0))
        above.append(min((last[i] + 0.5) / grid + half_n, 1.0))
    return distinct, at, above


def with_approx_percentile_ranks(
    df: DataFrame, ranks: Mapping[str, Column], grid: int = 500, accuracy: int = 10000
) -> DataFrame:
    """Add approximate whole-table percentile ranks, each within about 1/grid.

    A sketch per column (partially aggregated, no shuffle of rows) gives the
    values at ``grid + 1`` evenly spaced cumulative shares. A value equal to a
    grid value gets the midpoint of the shares that value spans; a value
    between two grid values lies within one grid step. Each estimated share
    is off by at most half a grid step plus the sketch's rank error
    ``1 / accuracy``, and a value between grid points holds less than one
    grid step of rows, so with ``grid = 500`` and ``accuracy = 10000`` every
    rank is within 0.0021 of the exact tie-averaged rank. The lookup is a binary search
    (``Bucketizer``) plus array indexing: a map-only pass, no join.
    """
    from pyspark.ml.feature import Bucketizer

    sketches = rank_sketch(df, ranks, grid, accuracy)
    out = df
    for i, (name, expr) in enumerate(ranks.items()):
        n, grid_values = sketches[name]
        value = f"_approx_value_{i}"
        out = out.withColumn(value, expr.cast("double"))
        if not n:
            out = out.withColumn(name, F.lit(None).cast("double")).drop(value)
            continue
        distinct, at, above = _lookup_tables(n, grid_values, grid)
        inf = float("inf")
        splits = [-inf] + [v for v in distinct if abs(v) != inf] + [inf]
        bucket = f"_approx_bucket_{i}"
        out = Bucketizer(splits=splits, inputCol=value, outputCol=bucket, handleInvalid="keep").transform(out)
        # Bucket b holds splits[b] <= v < splits[b + 1]; map it to the index of
        # the largest distinct grid value <= v (or -1 below the grid).
        has_neg_inf = bool(distinct) and distinct[0] == -inf
        has_pos_inf = bool(distinct) and distinct[-1] == inf
        idx = F.col(bucket).cast("int") - F.lit(0 if has_neg_inf else 1)
        at_arr = F.array(*[F.lit(float(x)) for x in at])
        above_arr = F.array(*[F.lit(float(x)) for x in above])
        grid_arr = F.array(*[F.lit(float(x)) for x in distinct])
        v = F.col(value)
        rank = (
            F.when(v.isNull(), F.lit(None).cast("double"))
            .when((v == inf) & F.lit(has_pos_inf), F.element_at(at_arr, len(distinct)))
            .when(v == inf, F.lit(1.0))
            .when(idx < 0, F.lit(min(0.5 / n, 1.0)))
            .when(v == F.element_at(grid_arr, idx + 1), F.element_at(at_arr, idx + 1))
            .otherwise(F.element_at(above_arr, idx + 1))
        )
        out = out.withColumn(name, rank).drop(value, bucket)
    return out
