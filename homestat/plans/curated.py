"""The curated monthly market fact: cleaned, one row per key, with KPIs.

Published as a Parquet table partitioned by year and overwritten whole on
each run: the demand score ranks every row against the whole table, so a new
month can change past scores and the table cannot be appended to.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from homestat.operators.cleaning import clean_feed, required_present, typed_feed
from homestat.operators.kpis import add_demand_score, add_price_growth, row_kpis, with_demand_ranks
from homestat.operators.versions import FEED_VERSION_ORDER, latest_per_key
from homestat.plans.duckdb_sql import CURATED_FACT_SQL, PERCENTILE_RANKS_SQL, with_fact
from homestat.schemas import CURATED_SCHEMA, FACT_KEY, FEED_COLUMNS, KPI_COLUMNS, SERIES_KEY
from homestat.session import materialize, table_path, work_dir
from homestat.sources import read_raw_feed

CURATED_COLUMNS = FEED_COLUMNS + KPI_COLUMNS + ("year",)


# The feed columns that each derived column is computed from.
DERIVED_FROM = {
    "affordability_index": ("avg_price", "median_income"),
    "months_of_supply": ("inventory", "sales_volume"),
    "rent_yield": ("avg_rent", "avg_price"),
    "price_growth_mom": ("avg_price",),
    "demand_score": ("sales_volume", "employment_growth", "inventory", "avg_price"),
    "year": (),
}
MARKET_ROW_COLUMNS = tuple(c for c in CURATED_COLUMNS if c != "demand_score")


def clean_rows_by_series(raw: DataFrame, columns: Sequence[str] = FEED_COLUMNS) -> DataFrame:
    """All cleaned deliveries, dealt by series: their key, version and ``columns``."""
    needed = {*FACT_KEY, *FEED_VERSION_ORDER, *columns}
    return clean_feed(raw).select(*[c for c in FEED_COLUMNS if c in needed]).repartition(*SERIES_KEY)


def latest_clean_rows(raw: DataFrame, columns: Sequence[str] = FEED_COLUMNS) -> DataFrame:
    """Cleaned feed rows, newest delivery per (region, property_type, month).

    Only the key, the version and ``columns`` are read and shuffled. Rows are
    dealt by series, so picking the newest delivery and every later step over
    a series share one shuffle and one sort.
    """
    return latest_per_key(clean_rows_by_series(raw, columns))


def market_rows_from_feed(raw: DataFrame, columns: Sequence[str] = MARKET_ROW_COLUMNS) -> DataFrame:
    """One row per key with ``columns``: feed columns, row KPIs, price growth and year."""
    inputs = [i for c in columns for i in DERIVED_FROM.get(c, (c,))]
    rows = latest_clean_rows(raw, inputs)
    kpis = {name: kpi for name, kpi in row_kpis().items() if name in columns}
    rows = rows.withColumns(kpis) if kpis else rows
    rows = add_price_growth(rows) if "price_growth_mom" in columns else rows
    return rows.withColumn("year", F.year("month")).select(*dict.fromkeys([*FACT_KEY, *columns]))


def curated_fact_from_feed(raw: DataFrame, approximate: bool = False, columns: Sequence[str] = CURATED_COLUMNS) -> DataFrame:
    """Raw feed rows -> curated fact (15 cleaned columns, 5 KPIs, year), or some of its columns.

    The de-duplicated rows feed both the ranks and the output, so they are
    written once to the shared work area rather than recomputed from the feed
    per branch. Ranks are taken on the key and the four inputs alone. The other
    columns are joined to the finished scores of their series. They stay dealt
    by series throughout, also for the lags and rolling means that follow. Row
    KPIs are computed on reading: ratios take more space than their terms.
    """
    inputs = ("sales_volume", "employment_growth", "months_of_supply", "price_growth_mom")
    others = [c for c in columns if c != "demand_score"]
    kpis = {name: kpi for name, kpi in row_kpis().items() if name in {*others, *inputs}}
    stored = [i for c in (*others, *inputs) for i in (DERIVED_FROM[c] if c in kpis else (c,))]
    rows = materialize(market_rows_from_feed(raw, stored), "market-rows", SERIES_KEY).withColumns(kpis)
    scores = add_demand_score(rows.select(*FACT_KEY, *inputs), approximate)
    if {*others} <= {*scores.columns}:
        return scores.select(*columns)
    by_month = F.map_from_entries(F.collect_list(F.struct("month", "demand_score"))).alias("_scores")
    scored = rows.select(*dict.fromkeys([*FACT_KEY, *others])).join(scores.groupBy(*SERIES_KEY).agg(by_month), list(SERIES_KEY))
    return scored.withColumn("demand_score", F.try_element_at("_scores", "month")).select(*columns)


def market_rows(spark: SparkSession, data_dir: str, columns: Sequence[str] = MARKET_ROW_COLUMNS) -> DataFrame:
    """Fact rows without the demand score, for jobs that do not need it."""
    return market_rows_from_feed(read_feed(spark, data_dir), columns)


def read_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_raw_feed(spark, table_path(data_dir, "market_feed"))


def curated_fact(spark: SparkSession, data_dir: str, columns: Sequence[str] = CURATED_COLUMNS) -> DataFrame:
    """The curated fact, or some of its columns, computed from the data folder's market feed."""
    return curated_fact_from_feed(read_feed(spark, data_dir), columns=columns)


def publish_fact(spark: SparkSession, raw: DataFrame, out_path: str) -> dict:
    """Write the curated fact to ``out_path`` (partitioned by year, overwritten).

    Returns and stores beside the table the rows read, dropped by cleaning,
    collapsed by the version rule and written. The read and dropped counts
    come from one aggregate over the feed; the written count from the
    Parquet footers of the new table.
    """
    fact = curated_fact_from_feed(raw)
    fact.write.mode("overwrite").option("compression", "zstd").partitionBy("year").parquet(out_path)
    typed = typed_feed(raw)
    counts = typed.agg(
        F.count(F.lit(1)).alias("read"),
        F.count_if(~required_present(typed)).alias("dropped"),
    ).collect()[0]
    written = read_published_fact(spark, out_path).count()
    stats = {
        "rows_read": counts["read"],
        "rows_dropped": counts["dropped"],
        "rows_superseded": counts["read"] - counts["dropped"] - written,
        "rows_written": written,
    }
    spark.createDataFrame([stats]).coalesce(1).write.mode("overwrite").json(out_path.rstrip("/") + "_run_stats")
    return stats


def read_published_fact(spark: SparkSession, path: str) -> DataFrame:
    """The published table, read with its declared schema: an empty table has no file to infer one from."""
    return spark.read.schema(CURATED_SCHEMA).parquet(path).select(*CURATED_COLUMNS)


def publish_curated_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the fact to a new folder under the shared work area and read it back."""
    out = work_dir(spark, "curated-fact") + "/fact_market_monthly"
    publish_fact(spark, read_feed(spark, data_dir), out)
    return read_published_fact(spark, out)


def publish_curated_fact_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the fact and return the counts that the run records: rows read, dropped, superseded and written."""
    out = work_dir(spark, "curated-fact") + "/fact_market_monthly"
    stats = publish_fact(spark, read_feed(spark, data_dir), out)
    names = ("rows_read", "rows_dropped", "rows_superseded", "rows_written")
    return spark.createDataFrame([tuple(stats[n] for n in names)], ", ".join(f"{n} long" for n in names))


def percentile_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole-table tie-averaged ranks of the four demand inputs per fact row."""
    inputs = ("sales_volume", "employment_growth", "months_of_supply", "price_growth_mom")
    rows = materialize(market_rows(spark, data_dir, inputs), "market-rows")
    ranked = with_demand_ranks(rows)
    return ranked.select(
        "region", "property_type", "month", "pct_sales", "pct_employment", "pct_inverse_supply", "pct_growth"
    )


def demand_score(spark: SparkSession, data_dir: str) -> DataFrame:
    return curated_fact(spark, data_dir, (*FACT_KEY, "demand_score"))


def approx_demand_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Demand score from sketched ranks, each within 0.0021 of the exact rank (score within 0.0021)."""
    return curated_fact_from_feed(read_feed(spark, data_dir), approximate=True, columns=(*FACT_KEY, "demand_score"))


PUBLISH_CURATED_FACT_SQL = CURATED_FACT_SQL

PERCENTILE_RANK_SQL = f"""
SELECT region, property_type, month, pct_sales, pct_employment, pct_inverse_supply, pct_growth
FROM ({PERCENTILE_RANKS_SQL}) r
"""

DEMAND_SCORE_SQL = with_fact("SELECT region, property_type, month, demand_score FROM fact")
