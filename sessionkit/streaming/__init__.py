"""Structured Streaming jobs: session KPIs, counts, ingest and the keyed upsert."""
