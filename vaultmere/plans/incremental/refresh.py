"""Incrementally refresh only the gold rows affected by a merge into silver.

A merge refreshes gold first and writes silver last. If it fails in between, its changes are still
pending, and the next run recomputes the same rows.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, struct

from vaultmere.operators.combine import with_defaults
from vaultmere.operators.joins import matching, prefiltered, skew_join
from vaultmere.plans.incremental.activity import roll_up_months
from vaultmere.plans.medallion import gold
from vaultmere.session import run_concurrently
from vaultmere.sources.scratch import materialize
from vaultmere.sources.warehouse import Warehouse


@dataclass(frozen=True)
class GoldRefresh:
    """Upserts into the stored gold tables using the post-merge customers and accounts."""

    warehouse: Warehouse
    customers: DataFrame
    accounts: DataFrame

    def stored_ones(
        self, rollups: Callable, summary: Callable, alerts: Callable
    ) -> None:
        """Run the refresh callbacks concurrently, skipping gold tables that do not exist."""
        refreshes = zip(gold.TABLES, (rollups, summary, alerts))
        run_concurrently(
            self.warehouse.spark,
            [refresh for table, refresh in refreshes if self.warehouse.exists(table)],
        )

    def rollups(self, customer_ids: DataFrame, monthly_totals: DataFrame) -> None:
        """Recompute and upsert the given customers' rollups from `Activity.months` totals."""
        customer_ids = customer_ids.select("customer_id").distinct()
        accounts = self.accounts.select("account_id", "customer_id", "status")
        customer_accounts = materialize(
            skew_join(accounts, customer_ids, "customer_id", "left_semi")
        )
        updates = gold.rollups_from_totals(
            self.customers.join(customer_ids, "customer_id", "left_semi"),
            customer_accounts,
            roll_up_months(
                prefiltered(monthly_totals, customer_accounts, "account_id")
            ),
        )
        self.warehouse.upsert(gold.CUSTOMER_360, updates)

    def summary(self, stale_groups: DataFrame, monthly_totals: DataFrame) -> None:
        """Replace the stale account-month groups with summary rows built from `monthly_totals`.

        `touched` defaults to true if `monthly_totals` does not have that column.
        """
        monthly_totals = with_defaults(monthly_totals, {"touched": lit(True)})
        updates = gold.summary_from_totals(self.accounts, monthly_totals, "touched")
        self.warehouse.upsert(gold.MONTHLY_SUMMARY, updates, replacing=stale_groups)

    def alerts(self, affected_ids: DataFrame, transactions: DataFrame) -> None:
        """Recompute the alerts for the given account or transaction ids from `transactions`."""
        join_keys = affected_ids.columns
        flagged = matching(transactions.filter("is_flagged"), affected_ids, join_keys)
        stale_alerts = matching(
            self.warehouse.read(gold.FRAUD_ALERTS), affected_ids, join_keys
        )
        updates = gold.fraud_alerts(self.customers, self.accounts, flagged)
        self.warehouse.upsert(gold.FRAUD_ALERTS, updates, replacing=stale_alerts)


def read_refreshed_summary(warehouse: Warehouse) -> DataFrame:
    """Read the stored monthly summary; `touched` marks the groups rewritten by a merge."""
    return with_defaults(warehouse.read(gold.MONTHLY_SUMMARY), {"touched": lit(False)})


def rollup_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return each customer's rollups in `after`, flagged `changed` if they differ from `before`."""
    rollups = struct(*gold.ROLLUP_COLUMNS)
    previous_rollups = before.select("customer_id", rollups.alias("_earlier"))
    has_changed = ~rollups.eqNullSafe(col("_earlier"))
    joined = after.join(previous_rollups, "customer_id", "left")
    return joined.select(
        "customer_id", *gold.ROLLUP_COLUMNS, has_changed.alias("changed")
    )
