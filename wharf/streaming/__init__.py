"""Structured Streaming jobs: exactly-once incremental file ingest and distinct records over a stream."""
