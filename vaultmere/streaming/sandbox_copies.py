"""Detect PII table reads followed shortly by a sandbox copy by the same user."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, explode, isnotnull, lower, unix_micros

from vaultmere.functions.utc import to_micros, time_bucket_start
from vaultmere.operators.joins import many_to_many_join, matching
from vaultmere.plans.audit.events import table_reads
from vaultmere.plans.lineage.dependencies import SOURCE, TARGET
from vaultmere.sources.scratch import materialize
from vaultmere.sources.warehouse import Table, Warehouse, collect_dates

SANDBOX_CATALOG = "sandbox"
COPY_WINDOW = timedelta(minutes=30)

ACTIONS = Table(
    "streams",
    "pii_reads_and_copies",
    "Every read and every sandbox copy of a table with personal data, once.",
    key=("event_id", "record_id"),
    time_column="event_time",
    period="day",
)
ALERTS = Table(
    "governance",
    "pii_copy_alerts",
    "Reads of personal data that were copied to the sandbox within half an hour.",
    key=("event_id", "record_id"),
)

_JOIN_KEYS = ["user_email", "table_full_name"]


def union_reads_and_copies(audit_log: DataFrame, lineage: DataFrame) -> DataFrame:
    """Union table reads (identified by `event_id`) with sandbox copies (by `record_id`)."""
    copies = lineage.filter(col("target_table_catalog") == SANDBOX_CATALOG).select(
        "record_id",
        "event_time",
        lower("created_by").alias("user_email"),
        col(SOURCE).alias("table_full_name"),
        TARGET,
    )
    return table_reads(audit_log).unionByName(copies, allowMissingColumns=True)


def raise_alerts(
    warehouse: Warehouse, pii_tables: DataFrame, actions: DataFrame
) -> None:
    """Store the batch's actions on PII tables and append alerts for new read/copy pairs."""
    new_actions = materialize(
        matching(actions, pii_tables, "table_full_name").distinct()
    )
    warehouse.append_missing(ACTIONS, new_actions)
    stored_actions = warehouse.read(
        ACTIONS, days=collect_dates(new_actions, "event_time", COPY_WINDOW)
    )
    alerts = (
        _join_reads_to_copies(new_actions, stored_actions)
        .union(_join_reads_to_copies(stored_actions, new_actions))
        .distinct()
    )
    warehouse.append_missing(ALERTS, alerts)


def _join_reads_to_copies(
    read_candidates: DataFrame, copy_candidates: DataFrame
) -> DataFrame:
    """Range join reads to copies on 30-minute buckets to avoid row explosion for busy users."""
    event_bucket = time_bucket_start(unix_micros("event_time"), COPY_WINDOW)
    candidate_buckets = explode(
        array(event_bucket, event_bucket + to_micros(COPY_WINDOW))
    )
    reads = read_candidates.filter(isnotnull("event_id")).select(
        *_JOIN_KEYS,
        candidate_buckets.alias("_slice"),
        "event_id",
        col("event_time").alias("read_at"),
    )
    copies = copy_candidates.filter(isnotnull("record_id")).select(
        *_JOIN_KEYS,
        event_bucket.alias("_slice"),
        "record_id",
        TARGET,
        col("event_time").alias("copied_at"),
    )
    delay_micros = unix_micros("copied_at") - unix_micros("read_at")
    return (
        many_to_many_join(reads, copies, [*_JOIN_KEYS, "_slice"])
        .filter(delay_micros.between(0, to_micros(COPY_WINDOW)))
        .select(*ALERTS.key, *_JOIN_KEYS, TARGET, "read_at", "copied_at")
    )
