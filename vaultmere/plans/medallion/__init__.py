"""The medallion pipeline: source extracts to bronze, silver and gold tables."""
