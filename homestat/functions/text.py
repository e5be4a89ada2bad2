"""Text handling for the raw feed: missing tokens, trimming and parsing.

All functions return JVM-side Column expressions, so they stay inside
whole-stage code generation; no Python runs per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Cell values that mean "missing" in a delivered feed file (besides null).
MISSING_TOKENS = (
    "", "NA", "N/A", "n/a", "NaN", "nan", "-nan", "null", "NULL", "None", "#N/A", "<NA>", "1.#IND",
)

# Every character that Unicode treats as white space, plus the information
# separators 0x1C-0x1F: the set Python's str.strip() removes.
WHITESPACE_CHARS = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f\x20\x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


# What counts as a whole number, a number and a date (with or without a time of day).
# Spark's casts also take "12d", "0x1p3", "2024" and "2024-01-01 junk".
INTEGER_PATTERN = r"^\s*[+-]?[0-9]+\s*$"
NUMBER_PATTERN = r"^\s*[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?\s*$"
DATE_PATTERN = r"^\s*[0-9]{4}-[0-9]{2}-[0-9]{2}([T ][0-9]{2}:[0-9]{2}(:[0-9]{2}([.][0-9]+)?)?)?\s*$"


def _pattern(sql_type: str) -> str:
    return {"DATE": DATE_PATTERN, "DOUBLE": NUMBER_PATTERN, "FLOAT": NUMBER_PATTERN}.get(sql_type, INTEGER_PATTERN)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def missing_to_null(c: Column | str) -> Column:
    """Null when the text is null or one of the missing-value tokens."""
    c = _col(c)
    return F.when(~c.isin(*MISSING_TOKENS), c)


def strip_whitespace(c: Column | str) -> Column:
    """Remove outer Unicode white space; inner text and case are kept.

    Spark's ``trim`` removes only spaces, so the full character set is passed
    to ``btrim``. An all-blank value becomes the empty string.
    """
    return F.btrim(_col(c), F.lit(WHITESPACE_CHARS))


def parse_number(text: Column | str, data_type: T.DataType, name: str, nulled: bool = False) -> Column:
    """Parse missing-aware numeric text; fail the job on unparseable text.

    ``try_cast`` plus ``raise_error`` behaves the same with ANSI mode on or
    off, so the job never silently turns bad text into null. ``nulled`` says
    the missing tokens were already replaced by null.
    """
    value = _col(text) if nulled else missing_to_null(text)
    parsed = F.when(value.rlike(_pattern(data_type.simpleString().upper())), value.try_cast(data_type))
    if isinstance(data_type, (T.DoubleType, T.FloatType)):
        parsed = F.when(F.abs(parsed) < float("inf"), parsed)
    return F.when(
        value.isNotNull() & parsed.isNull(),
        F.raise_error(F.concat(F.lit(f"unparseable {name}: "), value)),
    ).otherwise(parsed)


def parse_date(text: Column | str, name: str = "month", nulled: bool = False) -> Column:
    """Parse missing-aware ISO date text, keeping the day; fail on bad text.

    Accepts ``yyyy-MM-dd``; a time of day after it is discarded.
    """
    value = _col(text) if nulled else missing_to_null(text)
    parsed = F.when(value.rlike(DATE_PATTERN), value.try_cast(T.DateType()))
    return F.when(
        value.isNotNull() & parsed.isNull(),
        F.raise_error(F.concat(F.lit(f"unparseable {name}: "), value)),
    ).otherwise(parsed)


# SQL-text forms of the same rules. A projection over many columns is built
# with one ``selectExpr`` call instead of hundreds of Column constructions.


def sql_string(text: str) -> str:
    """A Spark SQL string literal for ``text``; unusual characters become \\u escapes."""
    safe = set("abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789 -#/<>.:_")
    return "'" + "".join(ch if ch in safe else "\\u%04x" % ord(ch) for ch in text) + "'"


MISSING_TOKENS_SQL = "(" + ", ".join(sql_string(t) for t in MISSING_TOKENS) + ")"
WHITESPACE_SQL = sql_string(WHITESPACE_CHARS)


def missing_to_null_sql(name: str) -> str:
    return f"CASE WHEN `{name}` IN {MISSING_TOKENS_SQL} THEN NULL ELSE `{name}` END AS `{name}`"


def strip_whitespace_sql(name: str) -> str:
    return f"btrim(`{name}`, {WHITESPACE_SQL}) AS `{name}`"


def parse_sql(name: str, sql_type: str) -> str:
    """Parse already-nulled text into ``sql_type``; unparseable text fails the job."""
    cast = f"try_cast(`{name}` AS {sql_type})"
    valid = f"`{name}` RLIKE r'{_pattern(sql_type)}'"
    if sql_type == "DOUBLE":
        valid += f" AND abs({cast}) < double('inf')"
    message = f"concat('unparseable {name}: ', `{name}`)"
    parsed = f"coalesce(CASE WHEN {valid} THEN {cast} END, raise_error({message}))"
    return f"CASE WHEN `{name}` IS NOT NULL THEN {parsed} END AS `{name}`"
