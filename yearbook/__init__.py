"""Yearbook: Spark ETL from raw country-year feeds to a star-schema warehouse.

The packages are layered, from lowest to highest:

- ``functions``: column expressions for names, numbers, HTML tables and CSV text.
- ``sources``: readers and writers for feeds, pages, CSV files, published tables and databases.
- ``operators``: domain-independent DataFrame operators.
- ``plans`` and ``streaming``: the jobs, each callable as ``job(spark, data_dir)``.
"""

__version__ = "0.1.0"
