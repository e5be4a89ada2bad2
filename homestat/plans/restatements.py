"""Merge restated feed rows into a cleaned, one-row-per-key table.

The table is a folder with data folders, one per merge and month, and a list
of those that count. A merge reads only the months that the incoming rows
touch, keeps the newest version of each key, writes these months to new
folders and then a new list. Readers take the newest list that was written
whole, so a merge that stops half-way changes nothing and can be repeated. A
key is replaced only by a strictly newer version, so merging twice is the same
as merging once. Older folders stay until the table's owner removes them.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from homestat.operators.cleaning import clean_feed
from homestat.operators.versions import FEED_VERSION_ORDER, latest_per_key
from homestat.plans.curated import read_feed
from homestat.plans.duckdb_sql import LATEST_ROWS_SQL
from homestat.schemas import FACT_KEY, FEED_COLUMNS, typed_feed_schema
from homestat.session import materialize, path_exists, work_dir

DEFAULT_CUTOFF = dt.datetime(2026, 1, 1)


LIST_SCHEMA = "data_month string, folder string"


def _newest_list(spark: SparkSession, table: str) -> tuple[int, DataFrame]:
    """Number and rows of the newest whole list of data folders; number 0 and no rows for a new table."""
    lists = spark._jvm.org.apache.hadoop.fs.Path(f"{table}/lists")
    files = lists.getFileSystem(spark._jsc.hadoopConfiguration())
    numbers = [int(f.getPath().getName()) for f in files.listStatus(lists)] if files.exists(lists) else []
    whole = [n for n in numbers if path_exists(spark, f"{table}/lists/{n}/_SUCCESS")]
    if not whole:
        return max(numbers, default=0), spark.createDataFrame([], LIST_SCHEMA)
    # Half-written lists keep their numbers, so the next one never writes over them.
    return max(numbers), spark.read.schema(LIST_SCHEMA).json(f"{table}/lists/{max(whole)}")


def _read_folders(spark: SparkSession, folders: list[str]) -> DataFrame:
    schema = typed_feed_schema()
    return spark.read.schema(schema).parquet(*folders) if folders else spark.createDataFrame([], schema)


def upsert_table(spark: SparkSession, table: str, incoming_clean: DataFrame) -> dict:
    """Upsert cleaned rows into the table in the folder ``table``.

    Returns ``{"inserted": n, "replaced": m}``: keys new to the table and keys
    whose stored row was older than the incoming one.
    """
    number, listed = _newest_list(spark, table)
    folders = {r["data_month"]: r["folder"] for r in listed.collect()}  # one for each month of data
    incoming = materialize(latest_per_key(incoming_clean.select(*FEED_COLUMNS)), "incoming")
    data_month = F.date_format("month", "yyyy-MM")
    touched = [r[0] for r in incoming.select(data_month).distinct().collect()]
    if not touched:
        return {"inserted": 0, "replaced": 0}
    current = _read_folders(spark, [folders[m] for m in touched if m in folders])
    # Months that are new to the table have nothing to be compared or merged with.
    known = data_month.isin([m for m in touched if m in folders])
    new, incoming = incoming.where(~known), incoming.where(known)
    version = F.struct(*[F.col(c) for c in FEED_VERSION_ORDER])
    compare = current.select(*FACT_KEY, version.alias("_old")).join(incoming.select(*FACT_KEY, version.alias("_new")), list(FACT_KEY), "right")
    counts = compare.agg(F.count_if(F.col("_old").isNull()).alias("inserted"), F.count_if(F.col("_new") > F.col("_old")).alias("replaced")).first()

    data = f"{table}/data/{uuid.uuid4().hex}"
    merged = latest_per_key(current.unionByName(incoming), FACT_KEY, FEED_VERSION_ORDER).unionByName(new)
    # Rows are brought together by month first, so that not every task writes a file for every month.
    by_month = merged.withColumn("data_month", data_month).hint("rebalance", "data_month")
    by_month.write.option("compression", "zstd").partitionBy("data_month").parquet(data)
    folders.update({m: f"{data}/data_month={m}" for m in touched})
    spark.createDataFrame(sorted(folders.items()), LIST_SCHEMA).coalesce(1).write.json(f"{table}/lists/{number + 1}")
    return {"inserted": counts["inserted"] + new.count(), "replaced": counts["replaced"]}


def read_clean_table(spark: SparkSession, table: str) -> DataFrame:
    return _read_folders(spark, [r["folder"] for r in _newest_list(spark, table)[1].collect()]).select(*FEED_COLUMNS)


def upsert_restatements(spark: SparkSession, data_dir: str, cutoff: dt.datetime = DEFAULT_CUTOFF) -> DataFrame:
    """Build the table from rows received before ``cutoff``, then merge the rest in.

    The merge counts are written beside the table.
    """
    clean = clean_feed(read_feed(spark, data_dir))
    table = work_dir(spark, "upsert") + "/market_clean_latest"
    at = F.lit(cutoff.strftime("%Y-%m-%d %H:%M:%S")).cast("timestamp_ntz")
    before = clean.where(F.col("received_at") < at)
    after = clean.where(F.col("received_at") >= at)
    upsert_table(spark, table, before)
    stats = upsert_table(spark, table, after)
    spark.createDataFrame([stats]).coalesce(1).write.mode("overwrite").json(table + "_merge_stats")
    return read_clean_table(spark, table)




# The merged table equals the newest cleaned version of every key (DuckDB SQL over the raw feed).
UPSERT_RESTATEMENTS_SQL = f"""
SELECT source_file, line_no, received_at, month, region, property_type, avg_price, sales_volume, inventory,
       avg_rent, median_income, construction_permits, employment_growth, interest_rate, notes
FROM ({LATEST_ROWS_SQL}) l
"""
