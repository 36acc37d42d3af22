"""Audit reports on the platform activity and entitlements of staff and service accounts."""
