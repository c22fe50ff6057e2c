"""Readers, checked loads, Parquet publishing, commit markers and reference checks."""
