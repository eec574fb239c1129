"""Structured Streaming jobs: incremental file ingest and per-delivery restatement."""
