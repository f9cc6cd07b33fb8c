"""Fare analytics implemented as DataFrame transformations."""
