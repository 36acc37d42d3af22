"""Trends, rollups, approximate aggregates and samples for analysts. No output contains PII."""
