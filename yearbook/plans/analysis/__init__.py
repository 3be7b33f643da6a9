"""Demographic analyses over the latest revision of each feed."""
