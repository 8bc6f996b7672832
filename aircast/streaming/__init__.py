"""Structured Streaming jobs: incremental (available-now) and timed ingest, live counts."""
