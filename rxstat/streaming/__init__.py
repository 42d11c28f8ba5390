"""Structured Streaming jobs over landed files: running staging and the daily ingest."""
