"""Data quality reports on missing, duplicate, misspelled or implausible input data."""
