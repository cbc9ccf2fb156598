"""Readers and writers for the feed, landing zone files, the Parquet store and relational databases."""
