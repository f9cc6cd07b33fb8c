"""Batch jobs that combine operators and write their output tables. Each is safe to rerun."""
