"""Stream the feed into the curated table, and count arrivals per day.

Both jobs use ``foreachBatch`` with a checkpoint location in the shared
checkpoint folder. Each micro-batch writes only idempotent results: the
curated table is upserted by key with the newest-version rule, and
per-batch outputs (quarantine rows, arrival counts) overwrite the folder of
their own batch id. A batch that is replayed after a failure or restart
therefore changes nothing, and the final tables equal a batch run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from homestat.operators.cleaning import clean_feed, quarantine_rows
from homestat.plans.duckdb_sql import LATEST_ROWS_SQL as _LATEST
from homestat.plans.restatements import read_clean_table, upsert_table
from homestat.schemas import RAW_FEED_SCHEMA
from homestat.session import is_file, table_path, work_dir


def feed_stream(spark: SparkSession, feed_path: str, files_per_batch: int | None = None) -> DataFrame:
    """The raw feed as a stream of files, oldest first.

    ``feed_path`` is a folder of Parquet files; a single Parquet file is
    streamed by matching its own name inside its folder.
    """
    reader = spark.readStream.schema(RAW_FEED_SCHEMA).option("latestFirst", False)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    if is_file(spark, feed_path):
        folder, name = feed_path.rstrip("/").rsplit("/", 1)
        return reader.option("basePath", folder).parquet(f"{folder}/{name[:-1]}[{name[-1]}]")
    return reader.parquet(feed_path)


def _run(stream: DataFrame, checkpoint: str, handler, trigger_once: bool = True):
    query = stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint)
    query = query.trigger(availableNow=True) if trigger_once else query
    return query.start()


def curated_stream_handler(spark: SparkSession, curated_path: str, quarantine_path: str):
    """foreachBatch function: quarantine incomplete rows, upsert the rest by key."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        quarantine_rows(batch).write.mode("overwrite").parquet(f"{quarantine_path}/batch_id={batch_id}")
        upsert_table(spark, curated_path, clean_feed(batch))

    return handle


def stream_to_curated(spark: SparkSession, feed_path: str, out_dir: str, files_per_batch: int | None = None) -> str:
    """Run the feed stream until all available files are processed; returns the table path.

    Restarting with the same ``out_dir`` resumes from the checkpoint.
    """
    curated = f"{out_dir}/market_clean_latest"
    handler = curated_stream_handler(spark, curated, f"{out_dir}/quarantine")
    query = _run(feed_stream(spark, feed_path, files_per_batch), f"{out_dir}/_checkpoint_curated", handler)
    query.awaitTermination()
    return curated


def stream_feed_to_curated(spark: SparkSession, data_dir: str) -> DataFrame:
    out = work_dir(spark, "feed-stream")
    curated = stream_to_curated(spark, table_path(data_dir, "market_feed"), out)
    return read_clean_table(spark, curated)


def arrival_count_handler(counts_path: str):
    """foreachBatch function: per-batch line counts per (arrival day, file)."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        partial = batch.groupBy(F.to_date("received_at").alias("arrival_date"), "source_file").agg(
            F.count(F.lit(1)).alias("lines")
        )
        partial.write.mode("overwrite").parquet(f"{counts_path}/batch_id={batch_id}")

    return handle


def arrival_counts(spark: SparkSession, counts_path: str) -> DataFrame:
    """Merge the per-batch partial counts into lines and files per arrival day."""
    partial = spark.read.parquet(counts_path)
    per_file = partial.groupBy("arrival_date", "source_file").agg(F.sum("lines").alias("lines"))
    return per_file.groupBy("arrival_date").agg(
        F.sum("lines").cast("bigint").alias("line_count"), F.count(F.lit(1)).alias("file_count")
    )


def stream_arrivals(spark: SparkSession, feed_path: str, out_dir: str, files_per_batch: int | None = None) -> str:
    counts = f"{out_dir}/arrival_counts"
    query = _run(
        feed_stream(spark, feed_path, files_per_batch), f"{out_dir}/_checkpoint_arrivals", arrival_count_handler(counts)
    )
    query.awaitTermination()
    return counts


def stream_arrival_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    out = work_dir(spark, "arrival-stream")
    counts = stream_arrivals(spark, table_path(data_dir, "market_feed"), out)
    return arrival_counts(spark, counts)


# DuckDB SQL of the final results, over the raw feed, for tests.

STREAM_FEED_TO_CURATED_SQL = f"""
SELECT source_file, line_no, received_at, month, region, property_type, avg_price, sales_volume, inventory,
       avg_rent, median_income, construction_permits, employment_growth, interest_rate, notes
FROM ({_LATEST}) l
"""

STREAM_ARRIVAL_COUNTS_SQL = """
SELECT CAST(received_at AS DATE) AS arrival_date, count(*) AS line_count, count(DISTINCT source_file) AS file_count
FROM market_feed GROUP BY 1
"""
