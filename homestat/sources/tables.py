"""Readers with declared schemas.

Columns are bound by name, never by position, and a missing or mistyped
column fails at once (on the driver, from the file footers) rather than
turning into nulls downstream. Only the declared columns are selected, so
Parquet column pruning applies.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from homestat.schemas import (
    DWELLING_TYPES_SCHEMA,
    MARKET_AREAS_SCHEMA,
    MARKET_FORECAST_SCHEMA,
    RAW_FEED_SCHEMA,
)


class SchemaMismatch(ValueError):
    """A table lacks a declared column or stores it with another type."""


def read_with_schema(spark: SparkSession, path: str, schema: T.StructType, fmt: str = "parquet") -> DataFrame:
    """Read ``path`` and bind the declared columns by name, checking types."""
    df = spark.read.format(fmt).load(path)
    actual = {f.name: f.dataType for f in df.schema.fields}
    problems = []
    for field in schema.fields:
        if field.name not in actual:
            problems.append(f"missing column {field.name}")
        elif actual[field.name] != field.dataType:
            problems.append(
                f"column {field.name} is {actual[field.name].simpleString()}, expected {field.dataType.simpleString()}"
            )
    if problems:
        raise SchemaMismatch(f"{path}: " + "; ".join(problems))
    return df.select(*[F.col(f.name) for f in schema.fields])


def read_raw_feed(spark: SparkSession, path: str) -> DataFrame:
    """The market feed as delivered: lineage columns typed, data columns text."""
    return read_with_schema(spark, path, RAW_FEED_SCHEMA)


def read_feed_csv(spark: SparkSession, path: str) -> DataFrame:
    """Delivered feed CSV files below a folder as raw text rows, with months in ISO form.

    The first header names the columns, and a file whose header differs fails
    the job rather than shifting its cells. Quoted fields may contain doubled
    quotes and line breaks. Files write months as YYYY-MM-DD or as MM/DD/YYYY;
    the two cannot be mistaken for each other, so no file needs a setting. A
    folder without lines gives no rows.
    """
    if not spark.read.schema("line string").option("recursiveFileLookup", True).text(path).limit(1).count():
        return spark.createDataFrame([], RAW_FEED_SCHEMA)
    quoted = {"header": True, "escape": '"', "multiLine": True, "mode": "FAILFAST"}
    names = spark.read.options(**quoted, recursiveFileLookup=True).csv(path).columns
    missing = [f.name for f in RAW_FEED_SCHEMA.fields if f.name not in names]
    if missing:
        raise SchemaMismatch(f"{path}: missing columns {missing}")
    schema = T.StructType([T.StructField(name, T.StringType()) for name in names])
    df = spark.read.options(**quoted, enforceSchema=False, recursiveFileLookup=True).schema(schema).csv(path)
    iso = F.regexp_replace("month", r"^(\d{2})/(\d{2})/(\d{4})$", "$3-$1-$2")
    return df.withColumn("month", iso).select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in RAW_FEED_SCHEMA.fields])


def read_market_areas(spark: SparkSession, path: str) -> DataFrame:
    return read_with_schema(spark, path, MARKET_AREAS_SCHEMA)


def read_dwelling_types(spark: SparkSession, path: str) -> DataFrame:
    return read_with_schema(spark, path, DWELLING_TYPES_SCHEMA)


def read_market_forecast(spark: SparkSession, path: str) -> DataFrame:
    return read_with_schema(spark, path, MARKET_FORECAST_SCHEMA)
