"""Structured Streaming jobs: bronze ingest and incrementally maintained tables."""
