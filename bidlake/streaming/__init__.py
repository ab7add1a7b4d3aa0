"""Structured Streaming forms of the filter job and the half-hourly bins."""
