"""Delivered CSV files. All cells are made up."""

import datetime as dt

import pytest

from homestat.operators.cleaning import clean_feed
from homestat.sources.tables import read_feed_csv

HEADER = "source_file,line_no,received_at,month,region,property_type,avg_price,sales_volume,inventory,avg_rent,median_income,construction_permits,employment_growth,interest_rate,notes\n"


def write(folder, name, text):
    with open(f"{folder}/{name}", "w", encoding="utf-8") as f:
        f.write(text)


def line(number, month, price="100", notes=""):
    return f'f.csv,{number},2024-03-01 09:00:00,{month}," Alpha ",Condo,{price},10,20,1,50,3,0.01,4.5,{notes}\n'


def test_date_formats_and_quoted_line_breaks(spark, scratch):
    write(scratch, "a.csv", HEADER + line(2, "2024-01-15", notes='"two\nlines, ""quoted"""') + line(3, "NA"))
    write(scratch, "b.csv", HEADER + line(2, "02/01/2024"))
    rows = clean_feed(read_feed_csv(spark, scratch)).orderBy("month").collect()
    assert [(r["month"], r["region"], r["notes"]) for r in rows] == [(dt.date(2024, 1, 15), "Alpha", 'two\nlines, "quoted"'), (dt.date(2024, 2, 1), "Alpha", None)]


@pytest.mark.parametrize("cells", [{"month": "2024-01-01 junk"}, {"month": "2024"}, {"month": "2024-01-01", "price": "12d"},
                                   {"month": "2024-01-01", "price": "0x1p3"}, {"month": "2024-01-01", "price": "1e400"}])
def test_text_that_does_not_parse_fails(spark, scratch, cells):
    write(scratch, "a.csv", HEADER + line(2, **cells))
    with pytest.raises(Exception, match="unparseable"):
        clean_feed(read_feed_csv(spark, scratch)).collect()
