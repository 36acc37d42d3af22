"""Batch jobs, grouped by domain.

In each package, `jobs.py` contains the entry points, which take a SparkSession and a `Source`,
usually the extracts directory. The other modules contain the transformations, which take and
return DataFrames.
"""
