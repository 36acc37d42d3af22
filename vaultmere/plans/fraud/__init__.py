"""Fraud rule evaluation and detection of patterns that span multiple transactions."""
