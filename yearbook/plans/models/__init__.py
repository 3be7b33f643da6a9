"""Trend, clustering and prediction models, fitted using aggregations over the full dataset."""
