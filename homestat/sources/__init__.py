"""Readers for the market tables, each with a declared schema bound by name."""

from homestat.sources.tables import (
    read_dwelling_types,
    read_feed_csv,
    read_market_areas,
    read_market_forecast,
    read_raw_feed,
    read_with_schema,
)

__all__ = [
    "read_dwelling_types",
    "read_feed_csv",
    "read_market_areas",
    "read_market_forecast",
    "read_raw_feed",
    "read_with_schema",
]
