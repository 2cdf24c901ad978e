"""Predefined queries. Each takes ``(spark, data_dir)`` and returns a DataFrame.

``data_dir`` contains the input datasets as ``<name>.parquet`` and is treated as read-only: queries
that write use their own copy in shared scratch space. Each ``*_sql`` module defines the expected
results of the corresponding query module in plain DuckDB SQL, as an executable specification.
"""
