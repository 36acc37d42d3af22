"""Micro-batch handlers for the transaction streams."""

from dataclasses import replace
from datetime import datetime, timedelta
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    explode,
    lit,
    timestamp_micros,
    unix_micros,
)

from vaultmere.functions.utc import time_bucket_start
from vaultmere.operators.dedupe import drop_sparse_duplicates
from vaultmere.operators.joins import prefiltered
from vaultmere.plans.medallion import gold, silver
from vaultmere.session import run_concurrently
from vaultmere.sources.warehouse import Table, Warehouse, collect_dates

SLIDE_DURATION = timedelta(minutes=5)
"""Slide interval. Windows start at every multiple of this duration and are twice as long."""

MIN_BURST_SIZE = 5

# Both tables retain duplicates, so have no key. Reusing the batch job's tables would double rows.
ALERTS = Table(
    "streams", "stream_fraud_alerts", "Arriving flagged transactions, with owners."
)
REJECTED = Table(
    "streams", "transactions_quarantine", "Arriving rows that break a silver rule."
)

STREAM_SILVER = replace(
    silver.TRANSACTIONS.table, layer="streams", name="stream_silver_transactions"
)
"""Streaming target to use when the batch job populates the warehouse's silver table."""

PANES = Table(
    "streams",
    "transaction_panes",
    "What each batch added to each account's five-minute totals.",
    time_column="pane_start",
    period="day",
)
BURSTS = Table(
    "streams",
    "velocity_windows",
    "Ten-minute windows with at least five transactions on one account.",
    key=("account_id", "window_start"),
    time_column="window_start",
)


def append_to_silver(
    warehouse: Warehouse, target: Table, run_time: datetime, raw: DataFrame, label: str
) -> None:
    """Append valid rows to `target`, skipping exact duplicates, and quarantine invalid rows."""
    entity = silver.build_transactions_entity(silver.get_stored_fraud_rule(warehouse))
    valid_rows = entity.accepted(drop_sparse_duplicates(raw, [entity.key]), run_time)
    write_valid = partial(
        warehouse.append_missing, target, valid_rows, on=silver.TRANSACTION_COLUMNS
    )
    write_rejected = partial(warehouse.append, REJECTED, entity.rejected(raw), label)
    run_concurrently(warehouse.spark, [write_valid, write_rejected])


def update_bursts(warehouse: Warehouse, transactions: DataFrame, label: str) -> None:
    """Append the batch's pane aggregates and upsert affected windows that qualify as bursts.

    Each window spans two adjacent panes. Counts only increase, so bursts never need retracting.
    """
    pane_start = timestamp_micros(
        time_bucket_start(unix_micros("txn_timestamp"), SLIDE_DURATION)
    )
    panes = transactions.groupBy("account_id", pane_start.alias("pane_start")).agg(
        *gold.activity_totals(), lit(label).alias("batch")
    )
    new_panes = warehouse.append(PANES, panes, label)

    is_current_batch = col("batch") == label
    existing_panes = warehouse.read(
        PANES, days=collect_dates(new_panes, "pane_start", SLIDE_DURATION)
    ).filter(~is_current_batch)
    windows = (
        new_panes.union(prefiltered(existing_panes, new_panes, "account_id"))
        .withColumn(
            "window_start",
            explode(array("pane_start", col("pane_start") - SLIDE_DURATION)),
        )
        .groupBy(*BURSTS.key)
        .agg(*gold.combined_totals(), bool_or(is_current_batch).alias("_has_grown"))
    )
    updated_bursts = windows.filter(
        col("_has_grown") & (col("txn_count") >= MIN_BURST_SIZE)
    )
    warehouse.upsert(BURSTS, updated_bursts.drop("_has_grown"))
