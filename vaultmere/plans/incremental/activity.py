"""Two compact intermediate tables holding all the transaction data that gold needs.

They are built once after a load and updated incrementally on each merge, so later batches can
recompute rollups and apply account ownership changes without a full scan of the transactions.
"""

from datetime import datetime
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vaultmere.functions.utc import utc_month
from vaultmere.plans.medallion import gold, silver
from vaultmere.session import run_concurrently, small_tasks
from vaultmere.sources.extracts import Source
from vaultmere.sources.warehouse import Table, Warehouse

ACCOUNT_MONTHS = Table(
    "silver",
    "account_months",
    "Transaction totals per account id and UTC month.",
    key=("account_id", "txn_month"),
)
FLAGGED_TRANSACTIONS = Table(
    "silver",
    "flagged_transactions",
    "The transactions that are flagged.",
    ("transaction_id",),
)

_VERSION_SETTING = "version_of_account_activity"


class Activity(NamedTuple):
    """The `account_totals` per `txn_month`, and the flagged transactions."""

    months: DataFrame
    flagged: DataFrame

    @classmethod
    def of(cls, transactions: DataFrame) -> "Activity":
        """Compute the activity from the given silver transactions."""
        month = utc_month("txn_timestamp").alias("txn_month")
        flagged = transactions.filter("is_flagged").drop(
            *silver.TRANSACTIONS.table.internal
        )
        return cls(gold.account_totals(transactions, month), flagged)

    @classmethod
    def current(
        cls, warehouse: Warehouse, source: Source, run_time: datetime
    ) -> "Activity":
        """Return the stored activity, rebuilding it if missing or stale.

        If the warehouse has no transactions table, compute it from the source instead.
        """
        derived = cls.of(silver.TRANSACTIONS.current(warehouse, source, run_time))
        if not warehouse.exists(silver.TRANSACTIONS.table):
            return derived
        if not is_up_to_date(warehouse):
            derived.store(warehouse)
            record_version(warehouse)
        return cls(warehouse.read(ACCOUNT_MONTHS), warehouse.read(FLAGGED_TRANSACTIONS))

    def store(self, warehouse: Warehouse) -> "Activity":
        """Overwrite the activity tables and return the stored copies.

        They are not considered up to date until `record_version` is called.
        """
        with small_tasks(self.months):
            stored = warehouse.replace_all(
                {ACCOUNT_MONTHS: self.months, FLAGGED_TRANSACTIONS: self.flagged}
            )
        return Activity(stored[ACCOUNT_MONTHS], stored[FLAGGED_TRANSACTIONS])


def is_up_to_date(warehouse: Warehouse) -> bool:
    """Return whether the stored activity matches the current version of silver transactions."""
    return warehouse.setting(_VERSION_SETTING) == warehouse.version(
        silver.TRANSACTIONS.table
    )


def refresh_after_merge(
    warehouse: Warehouse,
    changes: DataFrame,
    affected_groups: DataFrame,
    monthly_totals: DataFrame,
) -> None:
    """Upsert the affected totals and flagged transactions after merging `changes` into silver."""
    upserts = [
        (ACCOUNT_MONTHS, monthly_totals, affected_groups),
        (FLAGGED_TRANSACTIONS, Activity.of(changes).flagged, changes),
    ]
    run_concurrently(
        warehouse.spark, [partial(warehouse.upsert, *upsert) for upsert in upserts]
    )
    record_version(warehouse)


def roll_up_months(monthly_totals: DataFrame) -> DataFrame:
    """Aggregate rows of `Activity.months` into overall `account_totals`."""
    last_txn_at = F.max("last_txn_at").alias("last_txn_at")
    return monthly_totals.groupBy("account_id").agg(
        *gold.combined_totals(), last_txn_at
    )


def record_version(warehouse: Warehouse) -> None:
    """Mark the stored activity as up to date with the current version of silver transactions."""
    warehouse.remember(_VERSION_SETTING, warehouse.version(silver.TRANSACTIONS.table))
