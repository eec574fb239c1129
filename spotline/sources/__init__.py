"""Readers: named Parquet tables and partner CSV deliveries."""
