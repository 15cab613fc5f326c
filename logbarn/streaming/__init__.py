"""Structured Streaming ingest and the reports maintained from it."""
