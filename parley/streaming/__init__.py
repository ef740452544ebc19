"""Structured Streaming jobs: feed ingest, monthly counts and scoring."""
