"""Marketplace sales analytics on Spark: builds a sales mart and reports from raw exports."""

__version__ = "0.2.0"
