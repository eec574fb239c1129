"""Runnable jobs: each takes (spark, tables_dir), reads the named tables there and returns a DataFrame."""
