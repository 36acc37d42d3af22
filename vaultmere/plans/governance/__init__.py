"""Data access governance: column masks, row filters, classification tags, grants and groups."""
