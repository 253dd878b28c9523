"""Approval and sentiment analytics for large-scale store review datasets, built on plain PySpark."""

__version__ = "0.1.0"
