"""Structured Streaming jobs that update tables as fares, log rows and responses arrive."""
