"""Crawl the population site and extract a snapshot and a history for each country."""
