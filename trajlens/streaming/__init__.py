"""Structured Streaming ingestion of the GPS trace and batch merges of phone-log readings."""
