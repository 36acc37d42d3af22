"""User activity and table usage reports."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    desc,
    isnotnull,
    when,
)

from vaultmere.functions.utc import utc_month
from vaultmere.operators.joins import skew_join
from vaultmere.operators.sessions import sessionize
from vaultmere.plans.audit import events
from vaultmere.plans.audit.events import DENIED, OK, READ_TABLE, has_status
from vaultmere.plans.governance.scopes import table_full_name
from vaultmere.plans.lineage.dependencies import last_writes


def recent_events(audit_log: DataFrame, catalog: str, limit: int = 100) -> DataFrame:
    """Return the latest catalog service events for objects whose name starts with `catalog`."""
    is_catalog_event = col("service_name") == events.CATALOG_SERVICE
    return (
        audit_log.filter(is_catalog_event & events.object_name().startswith(catalog))
        .orderBy(desc("event_time"), desc("event_id"))
        .select(
            "event_time",
            col("user_identity.email").alias("user_email"),
            "action_name",
            events.object_name().alias("object_name"),
        )
        .limit(limit)
    )


def user_sessions(
    audit_log: DataFrame, gap: timedelta = timedelta(minutes=30)
) -> DataFrame:
    """Sessionize each user's events, starting a new session after more than `gap` of inactivity."""
    user_events = events.flatten(audit_log).filter(isnotnull("user_email"))
    sessions = sessionize(
        events.deduplicate_events(
            user_events, "user_email", "object_name", "status_code"
        ),
        "user_email",
        "event_time",
        gap,
        distinct="object_name",
        totals={
            "event_count": count("*"),
            "denied_count": count_if(has_status(DENIED)),
        },
    )
    return sessions.select(
        "user_email",
        col("started_at").alias("session_start"),
        col("ended_at").alias("session_end"),
        "event_count",
        col("distinct_count").alias("object_count"),
        "denied_count",
    )


def pii_access(audit_log: DataFrame, pii_tables: DataFrame) -> DataFrame:
    """Count successful and denied reads of PII tables per user, table and UTC month."""
    is_read_attempt = events.is_catalog_action(READ_TABLE) & has_status(OK, DENIED)
    attempts = events.flatten(audit_log).filter(is_read_attempt)
    attempts = attempts.withColumnRenamed("object_name", "table_full_name")
    pii_attempts = skew_join(attempts, pii_tables, "table_full_name")
    return (
        events.deduplicate_events(
            pii_attempts, "user_email", "table_full_name", "status_code"
        )
        .groupBy(
            "user_email",
            "table_full_name",
            utc_month("event_time").alias("access_month"),
        )
        .agg(
            count_if(has_status(OK)).alias("read_count"),
            count_if(has_status(DENIED)).alias("denied_count"),
            F.min("event_time").alias("first_at"),
            F.max("event_time").alias("last_at"),
        )
    )


def usage_per_table(
    catalog_columns: DataFrame,
    audit_log: DataFrame,
    lineage: DataFrame,
    since: datetime,
) -> DataFrame:
    """Return each existing table's read statistics, last write and usage status from `since` on."""
    read_stats = (
        events.table_reads(audit_log)
        .distinct()
        .groupBy("table_full_name")
        .agg(
            count("*").alias("read_count"),
            count_distinct("user_email").alias("reader_count"),
            F.max("event_time").alias("last_read_at"),
        )
    )
    status = (
        when(col("last_read_at") >= since, "read")
        .when(col("last_written_at") >= since, "written_only")
        .otherwise("idle")
    )
    return (
        catalog_columns.select(table_full_name())
        .distinct()
        .join(read_stats, "table_full_name", "left")
        .join(last_writes(lineage), "table_full_name", "left")
        .fillna(0, ["read_count", "reader_count"])
        .withColumn("usage_status", status)
    )
