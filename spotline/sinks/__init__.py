"""Stored tables: partitioned Parquet targets with date replacement and append."""
