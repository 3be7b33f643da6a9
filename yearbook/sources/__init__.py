"""Readers and writers for input feeds, web pages, CSV files, published tables and databases."""
