"""Merge the source's account CDC feed into silver and gold.

Each stored account records the change that last upserted or deleted it. Only newer changes are
applied, so the merge is idempotent and independent of arrival order and batching.
"""

from datetime import datetime
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, explode, isnull, lit, struct

from vaultmere.operators.combine import apply_upsert, with_defaults
from vaultmere.operators.constraints import find_violations
from vaultmere.operators.dedupe import latest_per_key
from vaultmere.plans.incremental.activity import Activity
from vaultmere.plans.incremental.refresh import GoldRefresh
from vaultmere.plans.medallion import gold, silver
from vaultmere.session import run_concurrently, small_tasks
from vaultmere.sources.extracts import Source
from vaultmere.sources.scratch import materialize
from vaultmere.sources.warehouse import DELETED, Table, Warehouse

TARGET = silver.ACCOUNTS.table
BRONZE_CHANGES = Table(
    "bronze", "account_changes", "Every account change received, once.", ("change_id",)
)
QUARANTINE = Table(
    "silver",
    "account_changes_quarantine",
    "Changes that break a silver rule.",
    ("change_id",),
)

ATTRIBUTES = ("customer_id", "account_type", "open_date", "status", "branch_country")


def is_delete() -> Column:
    """Return a predicate matching deletes. All other changes are full-row upserts."""
    return col("op") == "D"


def filter_valid_changes(changes: DataFrame) -> DataFrame:
    """Return all deletes, plus the upserts that pass silver validation."""
    return changes.filter(is_delete() | silver.ACCOUNTS.is_valid())


def read_merged_accounts(warehouse: Warehouse) -> DataFrame:
    """Read the non-deleted accounts with their `last_change_id`, which is null if never changed."""
    non_deleted = _read_with_tombstones(warehouse).filter(~col(DELETED))
    return non_deleted.select("account_id", *ATTRIBUTES, "last_change_id")


def merge_changes(
    warehouse: Warehouse, source: Source, changes: DataFrame, run_time: datetime
) -> None:
    """Apply changes to silver and to any existing gold tables.

    Changes that reference an erased customer or account are skipped.
    """
    with small_tasks(warehouse.read(TARGET), changes):
        _merge(warehouse, source, changes, run_time)


def _merge(
    warehouse: Warehouse, source: Source, changes: DataFrame, run_time: datetime
) -> None:
    stored_accounts = _read_with_tombstones(warehouse)
    changes = warehouse.without_erased(changes)
    latest_changes = materialize(
        latest_per_key(
            filter_valid_changes(changes), TARGET.key, ["changed_at", "change_id"]
        )
    ).withColumnRenamed("change_id", "last_change_id")

    sequence_key = struct("changed_at", "last_change_id")
    previous_state = stored_accounts.join(
        latest_changes, "account_id", "left_semi"
    ).select(
        "account_id",
        col("customer_id").alias("_former_owner"),
        sequence_key.alias("_applied"),
    )
    newer_changes = (
        latest_changes.join(previous_state, "account_id", "left")
        .filter(isnull("_applied") | (sequence_key > col("_applied")))
        .withColumn(DELETED, is_delete())
    )
    metadata_columns = ("changed_at", "last_change_id", DELETED, "_former_owner")
    pending_changes = silver.ACCOUNTS.conformed(
        newer_changes, run_time, *metadata_columns
    )

    if any(map(warehouse.exists, gold.TABLES)):
        pending_changes = materialize(pending_changes)
        merged_accounts = apply_upsert(
            stored_accounts, pending_changes, TARGET.key
        ).filter(~col(DELETED))
        customers = silver.CUSTOMERS.current(warehouse, source, run_time)
        activity = Activity.current(warehouse, source, run_time)
        _refresh_gold(
            GoldRefresh(warehouse, customers, merged_accounts),
            pending_changes,
            activity,
        )
    invalid_changes = find_violations(
        changes.filter(~is_delete()), silver.ACCOUNTS.rules(run_time)
    )
    quarantine = partial(
        warehouse.append_missing, QUARANTINE, invalid_changes.distinct()
    )
    upsert = partial(warehouse.upsert, TARGET, pending_changes.drop("_former_owner"))
    run_concurrently(warehouse.spark, [quarantine, upsert])


def _read_with_tombstones(warehouse: Warehouse) -> DataFrame:
    null = lit(None)
    defaults = {
        "changed_at": null.cast("timestamp"),
        "last_change_id": null.cast("bigint"),
    }
    return with_defaults(warehouse.read(TARGET, with_deleted=True), defaults)


def _refresh_gold(
    refresh: GoldRefresh, pending_changes: DataFrame, activity: Activity
) -> None:
    """Recompute changed accounts' summaries and alerts, and their old and new owners' rollups."""
    account_ids = pending_changes.select("account_id")
    customer_ids = pending_changes.select(
        explode(array("_former_owner", "customer_id")).alias("customer_id")
    )

    def refresh_summary() -> None:
        refresh.summary(
            refresh.warehouse.read(gold.MONTHLY_SUMMARY).join(
                account_ids, "account_id", "left_semi"
            ),
            activity.months.join(account_ids, "account_id", "left_semi"),
        )

    refresh.stored_ones(
        rollups=partial(refresh.rollups, customer_ids, activity.months),
        summary=refresh_summary,
        alerts=partial(refresh.alerts, account_ids, activity.flagged),
    )
