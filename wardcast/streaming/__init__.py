"""Structured Streaming forms of the nightly arrival count and forecast backfill."""
