"""Structured Streaming versions of the complaint ingest and counts."""
