"""Merges that stop, repeat, or meet a broken table."""

import datetime as dt

import pytest
from helpers import feed_rows

from homestat.operators.cleaning import clean_feed
from homestat.plans import restatements
from homestat.plans.restatements import read_clean_table, upsert_table

T0 = dt.datetime(2024, 3, 1)


def rows(spark, *figures):
    # Made-up deliveries: (days after the first, month, price).
    return clean_feed(feed_rows(spark, [{"received_at": T0 + dt.timedelta(days=d), "month": m, "avg_price": p} for d, m, p in figures]))


def prices(spark, table):
    return {str(r["month"]): r["avg_price"] for r in read_clean_table(spark, table).collect()}


def test_counts_of_inserted_and_replaced_keys(spark, scratch):
    table = scratch + "/t"
    assert upsert_table(spark, table, rows(spark, (0, "2024-01-01", "1"), (0, "2024-02-01", "2"))) == {"inserted": 2, "replaced": 0}
    assert upsert_table(spark, table, rows(spark, (5, "2024-01-01", "3"), (5, "2024-03-01", "4"))) == {"inserted": 1, "replaced": 1}
    assert upsert_table(spark, table, rows(spark, (1, "2024-01-01", "9"))) == {"inserted": 0, "replaced": 0}
    assert prices(spark, table) == {"2024-01-01": 3.0, "2024-02-01": 2.0, "2024-03-01": 4.0}


def test_a_merge_that_stopped_before_its_list_was_whole_changes_nothing(spark, scratch):
    table = scratch + "/t"
    upsert_table(spark, table, rows(spark, (0, "2024-01-01", "1")))
    spark.createDataFrame([("2024-01", table + "/nowhere")], "data_month string, folder string").write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", "false"
    ).json(table + "/lists/2")
    assert prices(spark, table) == {"2024-01-01": 1.0}
    upsert_table(spark, table, rows(spark, (2, "2024-01-01", "5")))
    assert prices(spark, table) == {"2024-01-01": 5.0}


def test_an_unreadable_table_is_not_replaced(spark, scratch):
    table = scratch + "/t"
    upsert_table(spark, table, rows(spark, (0, "2024-01-01", "1")))
    spark.createDataFrame([("2024-01", table + "/missing")], "data_month string, folder string").write.json(table + "/lists/2")
    with pytest.raises(Exception, match="missing"):
        upsert_table(spark, table, rows(spark, (2, "2024-01-01", "5")))


def test_only_months_that_the_table_holds_are_merged(spark, scratch, monkeypatch):
    merged, pick = [], restatements.latest_per_key
    monkeypatch.setattr(restatements, "latest_per_key", lambda df, *a: merged.append(df.count()) or pick(df, *a))
    upsert_table(spark, scratch + "/t", rows(spark, (0, "2024-01-01", "1"), (0, "2024-02-01", "2")))
    upsert_table(spark, scratch + "/t", rows(spark, (5, "2024-02-01", "3"), (5, "2024-03-01", "4")))
    assert merged == [2, 0, 2, 2]  # each time the incoming rows, then those of known months
    assert prices(spark, scratch + "/t") == {"2024-01-01": 1.0, "2024-02-01": 3.0, "2024-03-01": 4.0}
