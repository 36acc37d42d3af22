"""Incremental updates to stored tables from the transaction feed and the account CDC feed."""
