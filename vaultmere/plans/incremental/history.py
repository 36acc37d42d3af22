"""Point-in-time account history derived from the CDC feed."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnotnull, isnull, lit, struct, when

from vaultmere.operators.dedupe import latest_per_key
from vaultmere.operators.joins import skew_join
from vaultmere.operators.timeline import Timeline
from vaultmere.plans.incremental.accounts import (
    ATTRIBUTES,
    is_delete,
    filter_valid_changes,
)
from vaultmere.plans.medallion.silver import ACTIVE, deduplicate_transactions
from vaultmere.sources.scratch import materialize_if_needed
from vaultmere.sources.warehouse import Table

ACCOUNT_HISTORY = Table(
    "silver", "account_history", "Account versions and when each was valid."
)


def build_account_history(changes: DataFrame) -> DataFrame:
    """Build SCD Type 2 history: one row per account version, valid until superseded or deleted.

    No-op changes do not create a new version.
    """
    timeline = Timeline(["account_id"], "changed_at").fitted_to(changes)
    states = _latest_change_per_timestamp(changes).withColumn("_deleted", is_delete())
    state_transitions = timeline.changes_of(states, "_deleted", *ATTRIBUTES)
    return (
        timeline.with_next(state_transitions, "changed_at")
        .filter(~col("_deleted"))
        .select(
            "account_id",
            *ATTRIBUTES,
            "change_id",
            col("changed_at").alias("valid_from"),
            col("next.changed_at").alias("valid_to"),
            isnull("next").alias("is_current"),
        )
    )


def find_inactive_account_transactions(
    transactions: DataFrame, accounts: DataFrame, changes: DataFrame
) -> DataFrame:
    """Return deduplicated transactions made while their account was dormant, closed or deleted.

    An account's silver status applies until its first change. The as-of join unions changes with
    transactions and forward-fills the status. Unlike a range join, this scales linearly for
    accounts with many of both. Accounts that were never inactive are filtered out first.
    """
    status = when(is_delete(), "DELETED").otherwise(col("status")).alias("status")
    status_changes = _latest_change_per_timestamp(changes).select(
        "account_id",
        col("changed_at").alias("txn_timestamp"),
        struct(status, "change_id").alias("change"),
    )
    ever_inactive = (
        accounts.select("account_id", "status", col("status").alias("first_status"))
        .union(filter_valid_changes(changes).select("account_id", status, lit(None)))
        .filter(col("status") != ACTIVE)
        .groupBy("account_id")
        .agg(F.max("first_status").alias("first_status"))
    )
    columns = ["transaction_id", "account_id", "txn_timestamp", "amount"]
    deduplicated = deduplicate_transactions(transactions, through="amount").select(
        *columns
    )
    candidates = skew_join(
        deduplicated,
        materialize_if_needed(ever_inactive),
        "account_id",
        keys_like=transactions,
    )

    # Changes have a null transaction id, so they sort before transactions with the same timestamp.
    timeline = Timeline(["account_id"], "txn_timestamp", ["transaction_id"]).fitted_to(
        transactions
    )
    events = candidates.unionByName(status_changes, allowMissingColumns=True)
    status_at_time = coalesce("change.status", "first_status")
    return (
        timeline.fill_forward(events, "change")
        .filter(isnotnull("transaction_id") & (status_at_time != ACTIVE))
        .select(*columns, status_at_time.alias("status_at_time"), "change.change_id")
    )


def _latest_change_per_timestamp(changes: DataFrame) -> DataFrame:
    return latest_per_key(
        filter_valid_changes(changes), ["account_id", "changed_at"], ["change_id"]
    )
