"""Structured Streaming versions of the hourly tables, deduplication and NULL audits."""
