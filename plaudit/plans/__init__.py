"""Predefined reports over a data directory, each a function taking ``(spark, data_dir)``.

The companion ``*_sql`` modules define equivalent DuckDB queries; the tests compare the results.
"""
