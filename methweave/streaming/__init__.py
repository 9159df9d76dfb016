"""Structured Streaming jobs for file ingestion and the change feed of updated calls."""
