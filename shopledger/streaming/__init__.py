"""Structured Streaming variants of the ingest and report jobs."""
