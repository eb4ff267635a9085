"""Structured Streaming jobs: live listing updates, feed ingestion, notification dedupe."""
