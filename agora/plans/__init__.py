"""Whole jobs: each takes ``(spark, data_dir)`` and returns a DataFrame.

``data_dir`` holds the tables as ``<name>.parquet``.  Jobs read only what they
need; Catalyst prunes columns and pushes filters into the scans.
"""
