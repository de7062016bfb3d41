"""Structured Streaming jobs: two-sink ingest, split router, dedup, windowed metrics."""
