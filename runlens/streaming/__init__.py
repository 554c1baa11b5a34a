"""Structured Streaming ingest and continuously maintained aggregates."""
