"""Readers for Parquet datasets, landing folders, CSV reports and workbooks."""
