"""Continuous versions of the ingest and reconciliation jobs (Structured Streaming)."""
