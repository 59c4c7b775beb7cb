"""Structured Streaming ingestion of regional workbooks."""
