"""Incremental (Structured Streaming) versions of the cleaning, metrics and scoring jobs."""
