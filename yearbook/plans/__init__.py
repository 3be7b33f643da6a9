"""Batch jobs, organized by topic.

Each module contains DataFrame transformations and ``@job`` entry points that read a directory of
input tables. An adjacent ``.sql`` file provides a DuckDB reference query that the tests compare
results against; see `yearbook.statements`.
"""
