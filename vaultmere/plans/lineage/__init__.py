"""Table and column lineage: dependency and impact analysis."""
