"""Structured Streaming ingestion of the market feed."""
