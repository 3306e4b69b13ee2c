"""Structured Streaming jobs: continuous ingest, running counts, windows."""
