"""Structured Streaming versions of the order ingest, funnel, delay and dedup jobs."""
