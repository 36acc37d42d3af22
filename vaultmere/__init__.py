"""Governed bronze, silver and gold tables for banking data, built with plain PySpark."""

__version__ = "0.1.0"
