"""Declared schemas and column groups of the market tables."""

from __future__ import annotations

from pyspark.sql import types as T

SERIES_KEY = ("region", "property_type")
FACT_KEY = ("region", "property_type", "month")

# Columns that identify where a feed line came from.
LINEAGE_COLUMNS = ("source_file", "line_no", "received_at")

COUNT_COLUMNS = ("sales_volume", "inventory", "construction_permits")
DOUBLE_COLUMNS = ("avg_price", "avg_rent", "median_income", "employment_growth", "interest_rate")

# The feed's 15 columns in delivery order.
FEED_COLUMNS = (
    "source_file", "line_no", "received_at", "month", "region", "property_type",
    "avg_price", "sales_volume", "inventory", "avg_rent", "median_income",
    "construction_permits", "employment_growth", "interest_rate", "notes",
)

# The eleven market columns that the KPI and feature steps use.
MARKET_COLUMNS = (
    "region", "property_type", "month", "avg_price", "sales_volume", "inventory",
    "avg_rent", "median_income", "construction_permits", "employment_growth", "interest_rate",
)

KPI_COLUMNS = ("affordability_index", "months_of_supply", "rent_yield", "price_growth_mom", "demand_score")

REQUIRED_COLUMNS = ("month", "region", "property_type", "avg_price")

# Raw feed as delivered: every data column is text.
RAW_FEED_SCHEMA = T.StructType(
    [
        T.StructField("source_file", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("received_at", T.TimestampNTZType()),
    ]
    + [T.StructField(c, T.StringType()) for c in FEED_COLUMNS[3:]]
)

_TYPED = {c: T.LongType() for c in COUNT_COLUMNS}
_TYPED.update({c: T.DoubleType() for c in DOUBLE_COLUMNS})


def typed_feed_schema(month_type: T.DataType = T.DateType()) -> T.StructType:
    """Schema of the feed after numbers (and optionally the month) are parsed."""
    fields = []
    for f in RAW_FEED_SCHEMA.fields:
        if f.name in _TYPED:
            fields.append(T.StructField(f.name, _TYPED[f.name]))
        elif f.name == "month":
            fields.append(T.StructField("month", month_type))
        else:
            fields.append(f)
    return T.StructType(fields)


MARKET_AREAS_SCHEMA = T.StructType(
    [
        T.StructField("area_id", T.LongType()),
        T.StructField("region", T.StringType()),
        T.StructField("province", T.StringType()),
        T.StructField("market_tier", T.StringType()),
    ]
)

DWELLING_TYPES_SCHEMA = T.StructType(
    [
        T.StructField("type_id", T.LongType()),
        T.StructField("property_type", T.StringType()),
        T.StructField("structure", T.StringType()),
    ]
)

MARKET_FORECAST_SCHEMA = T.StructType(
    [
        T.StructField("forecast_id", T.LongType()),
        T.StructField("region", T.StringType()),
        T.StructField("property_type", T.StringType()),
        T.StructField("month", T.DateType()),
        T.StructField("forecast_price", T.DoubleType()),
        T.StructField("lower_bound", T.DoubleType()),
        T.StructField("upper_bound", T.DoubleType()),
        T.StructField("model_version", T.StringType()),
        T.StructField("created_at", T.TimestampNTZType()),
    ]
)

PREDICTIONS_SCHEMA = T.StructType(
    [
        T.StructField("region", T.StringType()),
        T.StructField("property_type", T.StringType()),
        T.StructField("month", T.DateType()),
        T.StructField("avg_price", T.DoubleType()),
        T.StructField("baseline_prediction", T.DoubleType()),
        T.StructField("xgb_prediction", T.DoubleType()),
        T.StructField("deepar_prediction", T.DoubleType()),
        T.StructField("deepar_lower_bound", T.DoubleType()),
        T.StructField("deepar_upper_bound", T.DoubleType()),
        T.StructField("ensemble_prediction", T.DoubleType()),
        T.StructField("ensemble_lower_bound", T.DoubleType()),
        T.StructField("ensemble_upper_bound", T.DoubleType()),
        T.StructField("model_version", T.StringType()),
        T.StructField("prediction_created_at", T.TimestampType()),
    ]
)

METRICS_SCHEMA = T.StructType(
    [T.StructField("model_name", T.StringType())]
    + [
        T.StructField(name, T.DoubleType())
        for name in ("MAE", "RMSE", "MAPE", "directional_accuracy", "prediction_interval_coverage", "average_interval_width")
    ]
)

# The curated fact as published: cleaned feed columns, KPIs and the year.
CURATED_SCHEMA = T.StructType(
    typed_feed_schema().fields
    + [T.StructField(name, T.DoubleType()) for name in KPI_COLUMNS]
    + [T.StructField("year", T.IntegerType())]
)
