"""Merge new, late and corrected transactions from the batch feed into silver and gold.

Only the monthly partitions that gain or lose rows are rewritten. Each merged row stores its feed
`line_id`, so merges are idempotent and an older line never overwrites a newer one.
"""

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, isnotnull, isnull, lit, struct, when

from vaultmere.functions.fraud_rule import FraudRule
from vaultmere.functions.money import AMOUNT_TYPE
from vaultmere.functions.utc import utc_month
from vaultmere.operators.combine import union_all, union_with_labels, with_defaults
from vaultmere.operators.dedupe import latest_per_key, find_duplicate_keys
from vaultmere.operators.joins import (
    matching,
    matching_few,
    skew_join,
    without,
    without_few,
)
from vaultmere.plans.incremental import activity
from vaultmere.plans.incremental.activity import Activity
from vaultmere.plans.incremental.refresh import GoldRefresh
from vaultmere.plans.medallion import gold, silver
from vaultmere.session import run_concurrently, small_tasks
from vaultmere.sources.extracts import Source
from vaultmere.sources.feed import extract_account_id, parse_lines
from vaultmere.sources.scratch import (
    materialize,
    materialize_with_count,
    materialize_if_needed,
)
from vaultmere.sources.warehouse import Table, Warehouse, collect_dates

TARGET = silver.TRANSACTIONS.table
REJECTED = Table(
    "silver",
    "feed_quarantine",
    "Feed lines that were not merged, with reasons.",
    ("line_id",),
)

_LATEST_BY = ("line_id", "txn_timestamp")


def latest_valid_lines(lines: DataFrame) -> DataFrame:
    """Return the parsed values and `line_id` of the latest valid feed line per transaction id."""
    valid = parse_lines(lines).filter(silver.TRANSACTIONS.is_valid())
    transactions = valid.select(*silver.TRANSACTION_COLUMNS, "line_id")
    return latest_per_key(transactions, TARGET.key, ["line_id"])


def read_merged_transactions(warehouse: Warehouse) -> DataFrame:
    """Read the stored transactions with the `line_id` and `outcome` of each row's last merge."""
    defaults = {"line_id": lit(None).cast("bigint"), "outcome": lit("kept")}
    return with_defaults(warehouse.read(TARGET), defaults)


def ensure_target(warehouse: Warehouse, source: Source, run_time: datetime) -> None:
    """Create the target table from the deduplicated source transactions if it does not exist."""
    if not warehouse.exists(TARGET):
        deduplicated = silver.read_deduplicated_transactions(warehouse.spark, source)
        warehouse.replace(TARGET, silver.TRANSACTIONS.conformed(deduplicated, run_time))
        silver.mark_ids_unique(warehouse)


def merge_feed(
    warehouse: Warehouse, source: Source, lines: DataFrame, run_time: datetime
) -> None:
    """Upsert the feed into silver and refresh any existing gold tables.

    After the merge, each transaction id has one row, flagged using the warehouse's stored fraud
    rule. Lines that reference an erased account are skipped.
    """
    lines = warehouse.without_erased(
        lines.withColumn("account_id", extract_account_id())
    )
    lines = lines.drop("account_id")
    quarantine = partial(warehouse.append_missing, REJECTED, _rejected_lines(lines))
    merge = partial(_merge, warehouse, source, lines, run_time)
    with small_tasks(warehouse.read(TARGET), lines):
        run_concurrently(warehouse.spark, [quarantine, merge])
    silver.mark_ids_unique(warehouse)


def _merge(
    warehouse: Warehouse, source: Source, lines: DataFrame, run_time: datetime
) -> None:
    """Apply pending feed lines and deduplicate transaction ids in a single rewrite."""
    stored = read_merged_transactions(warehouse)
    duplicate_count = 0
    if not silver.has_unique_ids(warehouse):
        duplicate_ids = find_duplicate_keys(stored, TARGET.key)
        duplicates, duplicate_count = materialize_with_count(
            matching_few(stored, duplicate_ids, TARGET.key)
        )

    entity = silver.build_transactions_entity(silver.get_stored_fraud_rule(warehouse))
    pending = _pending_changes(
        materialize(latest_valid_lines(lines)), stored, has_copies=duplicate_count > 0
    )
    upserts = entity.conformed(pending, run_time, "line_id", "outcome", "_former")
    upserts, upsert_count = materialize_with_count(upserts)
    changes = upserts.drop("_former")
    replaced = upserts.filter(isnotnull("_former")).select("_former.*")
    affected_keys = [
        _account_month_keys(changes, touched=True),
        _account_month_keys(replaced, touched=True),
    ]
    if duplicate_count:
        deduplicated = without(
            latest_per_key(duplicates, TARGET.key, _LATEST_BY), changes, TARGET.key
        )
        changes = changes.unionByName(
            materialize(deduplicated), allowMissingColumns=True
        )
        affected_keys.append(_account_month_keys(duplicates, touched=False))
    if upsert_count or duplicate_count:
        groups = union_all(affected_keys).groupBy(*gold.MONTHLY_SUMMARY.key)
        groups = materialize(groups.agg(bool_or("touched").alias("touched")))
        _apply(warehouse, source, run_time, changes, groups)


def _pending_changes(
    incoming: DataFrame, stored: DataFrame, has_copies: bool
) -> DataFrame:
    """Return the unapplied lines, each with its `outcome` and the `_former` row it replaces."""
    tracked_columns = ("account_id", *_LATEST_BY)
    existing = matching_few(
        stored.select(*TARGET.key, *tracked_columns), incoming, TARGET.key
    )
    if has_copies:
        existing = latest_per_key(existing, TARGET.key, _LATEST_BY)
    existing = existing.select(*TARGET.key, struct(*tracked_columns).alias("_former"))
    applied_line_id = col("_former.line_id")
    return (
        incoming.join(existing, [*TARGET.key], "left")
        .filter(applied_line_id.isNull() | (col("line_id") > applied_line_id))
        .withColumn("outcome", when(isnull("_former"), "inserted").otherwise("updated"))
    )


def _account_month_keys(df: DataFrame, touched: bool) -> DataFrame:
    month = utc_month("txn_timestamp").alias("txn_month")
    return df.select("account_id", month, lit(touched).alias("touched"))


def _rejected_lines(lines: DataFrame) -> DataFrame:
    rejected = silver.TRANSACTIONS.rejected(
        parse_lines(lines).filter(isnotnull("well_formed"))
    )
    reasons = when(col("well_formed"), col("reasons")).otherwise("malformed_line")
    account_id = extract_account_id().alias("account_id")
    return rejected.select(
        "line_id", "file_name", "raw_line", account_id, reasons.alias("reasons")
    )


def _apply(
    warehouse: Warehouse,
    source: Source,
    run_time: datetime,
    changes: DataFrame,
    groups: DataFrame,
) -> None:
    """Upsert `changes` and refresh the affected customer rollups, monthly summaries and alerts.

    `groups` holds the affected account-month keys; `touched` marks those changed by the feed.
    """
    periods = collect_dates(groups, "txn_month")
    group_key = [*gold.MONTHLY_SUMMARY.key]
    if not any(map(warehouse.exists, gold.TABLES)):
        warehouse.upsert(TARGET, changes, periods=periods)
        return

    # Read only the affected partitions, unless the rollups lack up-to-date aggregates for the rest.
    is_activity_current = activity.is_up_to_date(warehouse)
    needs_full_scan = not is_activity_current and warehouse.exists(gold.CUSTOMER_360)
    retained = without_few(warehouse.read(TARGET, periods=periods), changes, TARGET.key)
    unchanged = retained
    if needs_full_scan and (other_periods := {*warehouse.periods(TARGET)} - {*periods}):
        unchanged = retained.unionByName(warehouse.read(TARGET, periods=other_periods))
    merged_activity = Activity.of(
        unchanged.unionByName(changes, allowMissingColumns=True)
    )
    merged_activity = (
        merged_activity.store(warehouse) if needs_full_scan else merged_activity
    )
    months_with_touched = materialize(merged_activity.months.join(groups, group_key))
    updated_months = months_with_touched.drop("touched")
    customers = silver.CUSTOMERS.current(warehouse, source, run_time)
    accounts = silver.ACCOUNTS.current(warehouse, source, run_time)
    refresh = GoldRefresh(warehouse, customers, accounts)

    def refresh_rollups() -> None:
        all_months = merged_activity.months
        if is_activity_current:
            stored_months = Activity.current(warehouse, source, run_time).months
            all_months = stored_months.join(groups, group_key, "anti").unionByName(
                updated_months
            )
        customer_ids = refresh.accounts.join(groups, "account_id", "left_semi").select(
            "customer_id"
        )
        refresh.rollups(materialize_if_needed(customer_ids), all_months)

    refresh_summary = partial(refresh.summary, groups, months_with_touched)
    refresh_alerts = partial(refresh.alerts, changes.select(*TARGET.key), changes)
    refresh.stored_ones(refresh_rollups, refresh_summary, refresh_alerts)
    warehouse.upsert(TARGET, changes, periods=periods, kept=retained)
    if is_activity_current:
        activity.refresh_after_merge(warehouse, changes, groups, updated_months)
    elif needs_full_scan:
        activity.record_version(warehouse)


def alert_changes(
    customers: DataFrame,
    accounts: DataFrame,
    transactions: DataFrame,
    lines: DataFrame,
    fraud_rule: FraudRule,
) -> DataFrame:
    """Return the alerts that merging the feed would raise, withdraw or change.

    Only transactions present in the feed can change, so no others are deduplicated or joined.
    """
    incoming = materialize(latest_valid_lines(lines)).drop("line_id")
    existing = silver.deduplicate_transactions(
        materialize_if_needed(matching(transactions, incoming, TARGET.key))
    )
    versions = union_with_labels(
        "side", {"old": existing.select(*incoming.columns), "new": incoming}
    )
    flagged = materialize_if_needed(
        versions.withColumns(fraud_rule.flags()).filter("is_flagged")
    )
    alerts = skew_join(flagged, gold.account_owners(customers, accounts), "account_id")

    alert = struct(
        "customer_id",
        col("amount").cast(AMOUNT_TYPE).alias("amount"),
        col("flagged_reason").alias("reason"),
    )
    sides = ("old", "new")
    change_type = when(isnull("old"), "new").when(isnull("new"), "withdrawn")
    return (
        alerts.groupBy("transaction_id")
        .agg(*(F.max(when(col("side") == side, alert)).alias(side) for side in sides))
        .filter(~col("old").eqNullSafe(col("new")))
        .select(
            "transaction_id",
            change_type.otherwise("changed").alias("change_type"),
            *(
                col(f"{side}.{field}").alias(f"{side}_{field}")
                for field in ("customer_id", "amount", "reason")
                for side in sides
            ),
        )
    )
