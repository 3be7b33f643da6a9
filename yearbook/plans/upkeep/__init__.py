"""Incremental updates and revision tracking for stored tables."""
