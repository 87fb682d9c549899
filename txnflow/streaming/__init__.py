"""Structured Streaming jobs: ingest, running counts, lookup answers and publishing."""
