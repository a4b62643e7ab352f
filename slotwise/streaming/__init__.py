"""Structured Streaming forms of the log-driven jobs."""
