"""Structured Streaming versions of the ingest and of two running aggregates."""
