"""Restartable running aggregates with Structured Streaming."""
