"""Joins and window functions that handle skewed keys."""
