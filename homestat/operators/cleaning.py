"""Typing and cleaning of raw feed rows.

All steps are narrow (no shuffle): projections and filters that Spark fuses
into the scan's code-generated stage. The work is staged: missing tokens are
replaced by null first, the required-field filter is decided on that text,
and only then are cells parsed, once each. (Filtering on parsed columns
would make Catalyst push the filter below the parse and evaluate every parse
twice.) Unparseable text fails the job, so "text present" and "parsed value
present" agree on every row that survives.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from homestat.functions import parse_date, parse_number
from homestat.functions.text import missing_to_null_sql, parse_sql, strip_whitespace_sql
from homestat.schemas import FEED_COLUMNS, LINEAGE_COLUMNS, REQUIRED_COLUMNS, typed_feed_schema

_DATA_COLUMNS = tuple(c for c in FEED_COLUMNS if c not in LINEAGE_COLUMNS)
_TYPES = {f.name: f.dataType for f in typed_feed_schema().fields}


def _nulled(raw: DataFrame) -> DataFrame:
    """Raw rows with missing-value tokens replaced by null; nothing else changed."""
    return raw.selectExpr(*LINEAGE_COLUMNS, *[missing_to_null_sql(c) for c in _DATA_COLUMNS])


def _parsed(nulled: DataFrame, parse_month: bool, trim_keys: bool) -> DataFrame:
    exprs = []
    for c in _DATA_COLUMNS:
        if c in ("region", "property_type"):
            exprs.append(strip_whitespace_sql(c) if trim_keys else f"`{c}`")
        elif c == "notes" or (c == "month" and not parse_month):
            exprs.append(f"`{c}`")
        elif c == "month":
            exprs.append(parse_sql(c, "DATE"))
        else:
            exprs.append(parse_sql(c, _TYPES[c].simpleString().upper()))
    return nulled.selectExpr(*LINEAGE_COLUMNS, *exprs)


def required_present(df: DataFrame | None = None) -> Column:
    """True when month, region, property_type and avg_price are all present."""
    cond = F.lit(True)
    for name in REQUIRED_COLUMNS:
        cond = cond & F.col(name).isNotNull()
    return cond


def scan_feed(raw: DataFrame) -> DataFrame:
    """Type the raw feed: missing tokens to null, numbers parsed, text untouched.

    One row per input row; month, region, property_type and notes stay text.
    """
    return _parsed(_nulled(raw), parse_month=False, trim_keys=False)


def typed_feed(raw: DataFrame) -> DataFrame:
    """Every raw row typed and cleaned (keys trimmed, month parsed), nothing dropped."""
    return _parsed(_nulled(raw), parse_month=True, trim_keys=True)


def clean_feed(raw: DataFrame) -> DataFrame:
    """Cleaned feed rows: typed, keys trimmed, rows missing a required field dropped.

    Repeated lines and restated keys are all kept; case is not folded. A
    white-space-only key becomes the empty string and is kept.
    """
    return _parsed(_nulled(raw).where(required_present()), parse_month=True, trim_keys=True)


def quarantine_rows(raw: DataFrame) -> DataFrame:
    """The rows ``clean_feed`` drops, with the names of the required fields they lack.

    The required fields are still parsed, so a quarantined row with an
    unparseable month or price fails the job as ``clean_feed`` would.
    """
    nulled = _nulled(raw).where(~required_present())
    present = {
        "month": parse_date("month", nulled=True).isNotNull(),
        "region": F.col("region").isNotNull(),
        "property_type": F.col("property_type").isNotNull(),
        "avg_price": parse_number("avg_price", T.DoubleType(), "avg_price", nulled=True).isNotNull(),
    }
    missing = F.array_compact(F.array(*[F.when(~present[name], F.lit(name)) for name in REQUIRED_COLUMNS]))
    return nulled.select("source_file", "line_no", "received_at", missing.alias("missing_fields"))
