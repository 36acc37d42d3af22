"""Default settings shared across jobs."""

from datetime import UTC, datetime

CATALOG = "corebank"
"""Name of the bank's own catalog in the tag, grant, audit and lineage extracts."""

RUN_TIME = datetime(2025, 7, 1, tzinfo=UTC)
"""Default logical run time. Jobs never read the system clock, so reruns are
deterministic."""
