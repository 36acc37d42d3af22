"""Helpers for flattening, filtering and deduplicating audit log events."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lower

# Catalog service name, action names and status codes as they appear in the audit log.
CATALOG_SERVICE = "unityCatalog"
READ_TABLE = "getTable"
GRANT = "grantPrivilege"
REVOKE = "revokePrivilege"
OK, DENIED = 200, 403


def object_name() -> Column:
    """Return the name of the event's target object, exactly as logged."""
    return col("request_params")["full_name_arg"]


def flatten(audit_log: DataFrame) -> DataFrame:
    """Extract `user_email`, `object_name` and `status_code` into top-level columns.

    Emails and object names are lowercased because they are user-entered and vary in case.
    """
    return audit_log.withColumns(
        {
            "user_email": lower("user_identity.email"),
            "object_name": lower(object_name()),
            "status_code": col("response.status_code"),
        }
    )


def is_catalog_action(*actions: str) -> Column:
    """Return a predicate matching catalog service events with one of the given actions."""
    return (col("service_name") == CATALOG_SERVICE) & col("action_name").isin(*actions)


def has_status(*codes: int) -> Column:
    """Return a predicate matching flattened events with one of the given status codes."""
    return col("status_code").isin(*codes)


def deduplicate_events(events: DataFrame, *columns: Column | str) -> DataFrame:
    """Select `event_id`, `event_time` and the given columns, dropping duplicate deliveries."""
    return events.select("event_id", "event_time", *columns).distinct()


def table_reads(audit_log: DataFrame) -> DataFrame:
    """Return successful reads with non-null `user_email` and `table_full_name`, with duplicates."""
    reads = flatten(audit_log).filter(is_catalog_action(READ_TABLE) & has_status(OK))
    table_name = col("object_name").alias("table_full_name")
    return reads.select("event_id", "event_time", "user_email", table_name).dropna()
