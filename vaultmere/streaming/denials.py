"""Incremental detection of per-user bursts of denied requests in the audit log stream."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnotnull

from vaultmere.functions.utc import utc_date
from vaultmere.operators.joins import skew_join
from vaultmere.operators.sessions import sessionize
from vaultmere.plans.audit import events
from vaultmere.sources.scratch import materialize
from vaultmere.sources.warehouse import Table, Warehouse

MAX_GAP = timedelta(minutes=5)
MIN_BURST_SIZE = 5

DENIALS = Table(
    "streams",
    "denials",
    "Every denied request, once.",
    key=("event_id",),
    time_column="event_time",
    period="day",
)
BURSTS = Table(
    "governance",
    "denial_bursts",
    "Runs of at least five denials of one user, at most five minutes apart.",
    key=("user_email", "burst_start"),
)


def filter_denied_requests(audit_log: DataFrame) -> DataFrame:
    """Return denied requests with a non-null user email, including duplicate deliveries."""
    is_denial = events.has_status(events.DENIED) & isnotnull("user_email")
    denials = events.flatten(audit_log).filter(is_denial)
    return denials.select("event_id", "event_time", "user_email", "object_name")


def update_bursts(warehouse: Warehouse, denials: DataFrame) -> None:
    """Append new denials and recompute each user's bursts from the earliest one affected.

    A late denial can merge two bursts or shift a burst's start, so stored bursts are replaced.
    """
    denials = materialize(denials.distinct())
    warehouse.append_missing(DENIALS, denials)

    # Sessions too small to be stored as bursts start at most this long before a denial joining them.
    lookback = (MIN_BURST_SIZE - 1) * MAX_GAP
    start_times = denials.select(
        "user_email", (col("event_time") - lookback).alias("since")
    )
    stale_keys = None
    if warehouse.exists(BURSTS):
        stored_bursts = skew_join(
            warehouse.read(BURSTS), _earliest_start_per_user(start_times), "user_email"
        )
        stale_keys = stored_bursts.filter("burst_end >= since").select(*BURSTS.key)
        start_times = start_times.union(stale_keys)

    (first_day,) = start_times.agg(utc_date(F.min("since"))).first()
    days = [day for day in warehouse.periods(DENIALS) if first_day and day >= first_day]
    recent_denials = warehouse.read(DENIALS, periods=days)
    affected_denials = skew_join(
        recent_denials, _earliest_start_per_user(start_times), "user_email"
    ).filter("event_time >= since")
    warehouse.upsert(BURSTS, _detect_bursts(affected_denials), replacing=stale_keys)


def _earliest_start_per_user(start_times: DataFrame) -> DataFrame:
    return start_times.groupBy("user_email").agg(F.min("since").alias("since"))


def _detect_bursts(denials: DataFrame) -> DataFrame:
    aggregations = {"denied_count": count("*")}
    sessions = sessionize(
        denials,
        "user_email",
        "event_time",
        MAX_GAP,
        distinct="object_name",
        totals=aggregations,
    )
    return sessions.filter(col("denied_count") >= MIN_BURST_SIZE).select(
        "user_email",
        col("started_at").alias("burst_start"),
        col("ended_at").alias("burst_end"),
        "denied_count",
        col("distinct_count").alias("object_count"),
    )
