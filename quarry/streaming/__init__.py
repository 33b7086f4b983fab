"""Structured Streaming jobs: feed ingest, running word counts, rankings, sketches."""
