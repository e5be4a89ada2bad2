"""Feed profiling and data-quality checks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from homestat.functions import missing_to_null
from homestat.operators.cleaning import _nulled, required_present
from homestat.schemas import FACT_KEY, FEED_COLUMNS, LINEAGE_COLUMNS


def profile(raw: DataFrame) -> DataFrame:
    """One row per column: missing cells, rows and columns; rejects nothing.

    Every column is compared as text, so a missing-value token counts as
    missing in any column. One aggregate pass computes all counts.
    """
    columns = raw.columns
    counts = raw.agg(
        F.count(F.lit(1)).alias("_rows"),
        *[F.count_if(missing_to_null(F.col(c).cast("string")).isNull()).alias(f"_m{i}") for i, c in enumerate(columns)],
    )
    stacked = counts.select(
        "_rows",
        F.inline(
            F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"_m{i}").alias("missing_count"))
                      for i, c in enumerate(columns)])
        ),
    )
    return stacked.select(
        "column_name", "missing_count", F.col("_rows").alias("row_count"), F.lit(len(columns)).alias("column_count")
    )


def restated_keys(clean: DataFrame) -> DataFrame:
    """Keys with more than one distinct cleaned row (lineage columns ignored).

    A key has several distinct rows exactly when the smallest and largest
    row differ, so one partially aggregated min/max pass answers it.
    """
    values = F.struct(*[F.col(c) for c in FEED_COLUMNS if c not in LINEAGE_COLUMNS and c not in FACT_KEY])
    per_key = clean.groupBy(*FACT_KEY).agg(F.min(values).alias("_lo"), F.max(values).alias("_hi"))
    return per_key.where(~F.col("_lo").eqNullSafe(F.col("_hi"))).select(*FACT_KEY)


def quality_checks(raw: DataFrame, clean: DataFrame, areas: DataFrame, types: DataFrame) -> DataFrame:
    """Six counts: rows read, repeated lines, incomplete rows, restated keys,
    rows with an unknown region and rows with an unknown property type.

    Repeated lines are counted by (source_file, line_no), which the feed
    guarantees identify identical lines. The dwelling-type dimension is
    fixed and small, so it is broadcast; the area dimension grows with the
    data and its join is left to adaptive execution.
    """
    nulled = _nulled(raw)
    totals = nulled.agg(
        F.count(F.lit(1)).alias("rows_read"),
        F.count_if(~required_present()).alias("missing_required"),
    )
    distinct_lines = raw.select("source_file", "line_no").distinct().agg(F.count(F.lit(1)).alias("_distinct"))
    restated = restated_keys(clean).agg(F.count(F.lit(1)).alias("restated_keys"))
    unknown_region = clean.join(areas.select("region"), "region", "left_anti").agg(
        F.count(F.lit(1)).alias("unknown_region")
    )
    unknown_type = clean.join(F.broadcast(types.select("property_type")), "property_type", "left_anti").agg(
        F.count(F.lit(1)).alias("unknown_property_type")
    )
    one = (
        totals.crossJoin(distinct_lines)
        .crossJoin(restated)
        .crossJoin(unknown_region)
        .crossJoin(unknown_type)
        .withColumn("repeated_rows", F.col("rows_read") - F.col("_distinct"))
    )
    names = ["rows_read", "repeated_rows", "missing_required", "restated_keys", "unknown_region",
             "unknown_property_type"]
    return one.select(
        F.inline(F.array(*[F.struct(F.lit(n).alias("check_name"), F.col(n).cast("bigint").alias("row_count"))
                           for n in names]))
    )


def restatement_log(clean: DataFrame) -> DataFrame:
    """Keys delivered in two or more versions (distinct received_at), with
    first and latest arrival times and prices.

    Two grouped passes, both partially aggregated: per (key, received_at)
    and then per key, so a key with very many copies never lands whole in
    one task.
    """
    per_version = clean.groupBy(*FACT_KEY, "received_at").agg(
        F.min(F.struct("source_file", "line_no", "avg_price")).alias("_first"),
        F.max(F.struct("source_file", "line_no", "avg_price")).alias("_last"),
    )
    per_key = per_version.groupBy(*FACT_KEY).agg(
        F.count(F.lit(1)).alias("versions"),
        F.min("received_at").alias("first_received_at"),
        F.max("received_at").alias("last_received_at"),
        F.min(F.struct("received_at", "_first")).alias("_f"),
        F.max(F.struct("received_at", "_last")).alias("_l"),
    )
    return per_key.where(F.col("versions") >= 2).select(
        *FACT_KEY, "versions", "first_received_at", "last_received_at",
        F.col("_f._first.avg_price").alias("first_price"), F.col("_l._last.avg_price").alias("last_price"),
    )


def late_arrivals(clean: DataFrame, lag_days: int = 60) -> DataFrame:
    """Per calendar month: rows, rows later than ``lag_days`` and the longest delay.

    The delay is counted in whole days from the first day of the following
    month to the arrival date.
    """
    calendar_month = F.trunc("month", "month")
    delay = F.datediff(F.to_date("received_at"), F.add_months(calendar_month, 1))
    rows = clean.select(calendar_month.alias("calendar_month"), delay.alias("_delay"))
    return rows.groupBy("calendar_month").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("_delay") > lag_days).alias("late_rows"),
        F.max("_delay").cast("int").alias("max_delay_days"),
    )


def series_gaps(fact: DataFrame) -> DataFrame:
    """Per series: first and last month, rows, and calendar months missing between.

    The distinct calendar months of a series are bounded by the calendar,
    so collecting them per series stays small whatever the row count.
    """
    per = fact.groupBy("region", "property_type").agg(
        F.min("month").alias("first_month"),
        F.max("month").alias("last_month"),
        F.count(F.lit(1)).alias("row_count"),
        F.size(F.collect_set(F.trunc("month", "month"))).alias("_months"),
    )
    span = F.months_between(F.trunc("last_month", "month"), F.trunc("first_month", "month")).cast("bigint") + 1
    return per.select(
        "region", "property_type", "first_month", "last_month", "row_count",
        (span - F.col("_months")).cast("bigint").alias("missing_months"),
    )


def price_quantiles(fact: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate 10th, 50th and 90th price percentiles per (property_type, year).

    A mergeable quantile sketch per group; rank error at most 1/accuracy of
    the group's rows.
    """
    rows = fact.where(F.col("avg_price").isNotNull())
    q = F.percentile_approx("avg_price", [0.1, 0.5, 0.9], accuracy)
    per = rows.groupBy("property_type", "year").agg(F.count(F.lit(1)).alias("rows"), q.alias("_q"))
    return per.select(
        "property_type", "year", "rows",
        F.col("_q")[0].alias("p10"), F.col("_q")[1].alias("p50"), F.col("_q")[2].alias("p90"),
    )


def active_series(fact: DataFrame, relative_error: float = 0.01) -> DataFrame:
    """Approximate count of distinct series with a row in each calendar month (HyperLogLog++)."""
    return fact.groupBy(F.trunc("month", "month").alias("calendar_month")).agg(
        F.approx_count_distinct(F.struct("region", "property_type"), relative_error).alias("active_series")
    )
