import datetime as dt

from pyspark.sql import functions as F

from helpers import feed_rows
from homestat.operators.cleaning import clean_feed
from homestat.operators.versions import latest_per_key
from homestat.plans.restatements import read_clean_table, upsert_table
from homestat.streaming.feed_stream import arrival_counts, stream_arrivals, stream_to_curated

T0 = dt.datetime(2024, 3, 1, 9, 0, 0)


def _restated_feed(spark):
    # Made-up deliveries: a key restated twice, a repeated line, a late row and an incomplete row.
    rows = [
        {"source_file": "f1.csv", "received_at": T0, "month": "2024-01-01", "avg_price": "100"},
        {"source_file": "f1.csv", "received_at": T0, "month": "2024-02-01", "avg_price": "200"},
        {"source_file": "f2.csv", "received_at": T0 + dt.timedelta(days=30), "month": "2024-01-01", "avg_price": "101"},
        {"source_file": "f3.csv", "received_at": T0 + dt.timedelta(days=60), "month": "2024-01-01", "avg_price": "102"},
        {"source_file": "f3.csv", "received_at": T0 + dt.timedelta(days=60), "month": "2023-06-01", "avg_price": "90"},
        {"source_file": "f3.csv", "received_at": T0 + dt.timedelta(days=60), "month": "2024-03-01", "avg_price": None},
    ]
    raw = feed_rows(spark, rows)
    return raw.unionByName(raw.limit(1))


def _as_set(df):
    return {tuple(r) for r in df.orderBy("region", "property_type", "month").collect()}


def test_upsert_equals_latest_whatever_the_cutoff(spark, scratch):
    clean = clean_feed(_restated_feed(spark))
    expected = _as_set(latest_per_key(clean))
    # Three keys in all; before the second cutoff there are two, of which one is restated later.
    cases = [(T0, {"inserted": 3, "replaced": 0}), (T0 + dt.timedelta(days=45), {"inserted": 1, "replaced": 1}),
             (T0 + dt.timedelta(days=365), {"inserted": 0, "replaced": 0})]
    for i, (cutoff, counts) in enumerate(cases):
        path = f"{scratch}/t{i}"
        upsert_table(spark, path, clean.where(F.col("received_at") < F.lit(cutoff)))
        stats = upsert_table(spark, path, clean.where(F.col("received_at") >= F.lit(cutoff)))
        assert _as_set(read_clean_table(spark, path)) == expected
        again = upsert_table(spark, path, clean.where(F.col("received_at") >= F.lit(cutoff)))
        assert again == {"inserted": 0, "replaced": 0}
        assert _as_set(read_clean_table(spark, path)) == expected
        assert stats == counts


def test_stream_with_restart_equals_batch(spark, scratch):
    raw = _restated_feed(spark)
    feed_dir = f"{scratch}/feed"
    # One file per delivery, so the stream sees several micro-batches.
    for i, name in enumerate(["f1.csv", "f2.csv", "f3.csv"]):
        raw.where(F.col("source_file") == name).coalesce(1).write.parquet(f"{feed_dir}/part{i}")
    files = f"{feed_dir}/*"
    batch = _as_set(latest_per_key(clean_feed(raw)))
    out = f"{scratch}/stream"
    flat = f"{scratch}/flat"
    spark.read.parquet(files).write.parquet(flat)
    stream_to_curated(spark, flat, out, files_per_batch=1)
    first = _as_set(read_clean_table(spark, f"{out}/market_clean_latest"))
    stream_to_curated(spark, flat, out, files_per_batch=1)
    assert first == _as_set(read_clean_table(spark, f"{out}/market_clean_latest")) == batch
    quarantined = spark.read.parquet(f"{out}/quarantine").count()
    assert quarantined == 1


def test_arrival_counts_stream(spark, scratch):
    raw = _restated_feed(spark)
    flat = f"{scratch}/flat"
    raw.repartition(3).write.parquet(flat)
    counts = stream_arrivals(spark, flat, f"{scratch}/out", files_per_batch=1)
    got = {r.arrival_date: (r.line_count, r.file_count) for r in arrival_counts(spark, counts).collect()}
    assert got == {dt.date(2024, 3, 1): (3, 1), dt.date(2024, 3, 31): (1, 1), dt.date(2024, 4, 30): (3, 1)}
    stream_arrivals(spark, flat, f"{scratch}/out", files_per_batch=1)
    assert {r.arrival_date: (r.line_count, r.file_count) for r in arrival_counts(spark, counts).collect()} == got
