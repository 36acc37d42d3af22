"""Entry points for the audit reports."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from vaultmere.plans.audit import activity, entitlements
from vaultmere.plans.governance.tags import pii_tables
from vaultmere.settings import CATALOG, RUN_TIME
from vaultmere.sources.extracts import Source, read_extract

IDLE_PERIOD = timedelta(days=90)


def audit_recent(
    spark: SparkSession, source: Source, catalog: str = CATALOG
) -> DataFrame:
    """Report the 100 latest catalog service events for the bank's objects, newest first."""
    return activity.recent_events(read_extract(spark, source, "audit_log"), catalog)


def audit_sessions(spark: SparkSession, source: Source) -> DataFrame:
    """Sessionize each user's events with a 30-minute inactivity timeout."""
    return activity.user_sessions(read_extract(spark, source, "audit_log"))


def pii_access_report(spark: SparkSession, source: Source) -> DataFrame:
    """Report successful and denied reads of PII tables per user and month."""
    tables = pii_tables(read_extract(spark, source, "catalog_tags"))
    return activity.pii_access(read_extract(spark, source, "audit_log"), tables)


def table_usage(
    spark: SparkSession, source: Source, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Classify tables as read, written only or idle in the last 90 days, to find ones to retire."""
    return activity.usage_per_table(
        read_extract(spark, source, "catalog_columns"),
        read_extract(spark, source, "audit_log"),
        read_extract(spark, source, "table_lineage"),
        since=run_time - IDLE_PERIOD,
    )


def unused_grants(
    spark: SparkSession, source: Source, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Find read grants that have been unused for 90 days and could be revoked."""
    return entitlements.find_unused_grants(
        read_extract(spark, source, "catalog_grants"),
        read_extract(spark, source, "group_members"),
        read_extract(spark, source, "audit_log"),
        since=run_time - IDLE_PERIOD,
    )


def reads_without_grant(spark: SparkSession, source: Source) -> DataFrame:
    """Find successful table reads that are not covered by any current grant."""
    return entitlements.find_reads_without_grants(
        read_extract(spark, source, "catalog_grants"),
        read_extract(spark, source, "group_members"),
        read_extract(spark, source, "audit_log"),
    )


def grant_history(spark: SparkSession, source: Source) -> DataFrame:
    """Reconstruct the validity periods of each principal's privileges from the audit log."""
    return entitlements.privilege_periods(read_extract(spark, source, "audit_log"))
