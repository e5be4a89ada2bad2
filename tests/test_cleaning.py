import datetime as dt

import pytest

from helpers import feed_rows
from homestat.operators.cleaning import clean_feed, quarantine_rows, scan_feed
from homestat.operators.quality import profile


def _case(spark):
    # Hand-built rows: blanks, tabs, a day-15 month and missing required fields.
    return feed_rows(
        spark,
        [
            {"month": "2024-01-01", "region": " A ", "property_type": "Condo\t", "avg_price": "100"},
            {"month": "2024-02-15", "region": "A", "property_type": "Condo", "avg_price": "110"},
            {"month": "2024-03-01", "region": "  ", "property_type": "Condo", "avg_price": "120"},
            {"month": None, "region": "A", "property_type": "Condo", "avg_price": "130"},
            {"month": "2024-04-01", "region": None, "property_type": "Condo", "avg_price": "140"},
            {"month": "2024-05-01", "region": "A", "property_type": "Condo", "avg_price": "NA"},
        ],
    )


def test_clean_keeps_trims_and_drops(spark):
    rows = clean_feed(_case(spark)).orderBy("avg_price").collect()
    assert [(r.region, r.property_type, r.month, r.avg_price) for r in rows] == [
        ("A", "Condo", dt.date(2024, 1, 1), 100.0),
        ("A", "Condo", dt.date(2024, 2, 15), 110.0),
        ("", "Condo", dt.date(2024, 3, 1), 120.0),
    ]


def test_quarantine_accounts_for_the_rest(spark):
    raw = _case(spark)
    q = quarantine_rows(raw).orderBy("line_no").collect()
    assert [r.missing_fields for r in q] == [["month"], ["region"], ["avg_price"]]
    assert clean_feed(raw).count() + len(q) == raw.count()


def test_bad_month_fails(spark):
    raw = feed_rows(spark, [{"month": "junk"}])
    with pytest.raises(Exception, match="unparseable month"):
        clean_feed(raw).collect()


def test_scan_keeps_text_and_types_numbers(spark):
    raw = feed_rows(spark, [{"region": " A ", "sales_volume": "N/A", "avg_price": "1.5"}])
    r = scan_feed(raw).collect()[0]
    assert r.region == " A " and r.sales_volume is None and r.avg_price == 1.5 and r.month == "2024-01-01"


def test_profile_counts_missing_cells(spark):
    raw = _case(spark)
    got = {r.column_name: (r.missing_count, r.row_count, r.column_count) for r in profile(raw).collect()}
    assert got["month"] == (1, 6, 15)
    assert got["region"] == (1, 6, 15)
    assert got["property_type"] == (0, 6, 15)
    assert got["avg_price"] == (1, 6, 15)
    assert got["notes"] == (6, 6, 15)
