"""Entry points for the incremental jobs.

Merges operate on the existing tables under `output_dir`, such as those written by the batch job.
Required tables that are missing are first built from the source extracts. Every gold table in
the warehouse stays identical to a full rebuild from the merged silver tables.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from vaultmere.plans.incremental import (
    accounts,
    feed_files,
    history,
    refresh,
    transactions,
)
from vaultmere.plans.medallion import batch, gold, silver
from vaultmere.plans.quality import checks
from vaultmere.session import small_tasks
from vaultmere.settings import RUN_TIME
from vaultmere.sources.extracts import Source, read_extract
from vaultmere.sources.warehouse import Warehouse


def medallion_incremental_run(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Process both feeds from bronze to gold, run DQ checks and return before/after metrics."""
    warehouse = Warehouse(spark, output_dir)
    batch.ensure_built(warehouse, source, run_time)
    metrics_before = batch.summary_metrics(warehouse, "value_before")

    lines = read_extract(spark, source, "transaction_feed")
    changes = read_extract(spark, source, "account_changes")
    feed_files.ingest_lines(warehouse, lines)
    warehouse.append_missing(accounts.BRONZE_CHANGES, changes.distinct())
    transactions.merge_feed(warehouse, source, lines, run_time)
    accounts.merge_changes(warehouse, source, changes, run_time)
    warehouse.replace(
        checks.DQ_RESULTS, checks.run_checks(*silver.stored(warehouse), run_time)
    )
    return metrics_before.join(
        batch.summary_metrics(warehouse, "value_after"), ["table_name", "measure"]
    )


def transaction_feed_ingest(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Ingest new batch file lines as typed rows and quarantine the malformed ones."""
    warehouse = Warehouse(spark, output_dir)
    feed_files.ingest_lines(warehouse, read_extract(spark, source, "transaction_feed"))
    return feed_files.read_ingested_lines(warehouse)


def feed_control_totals(spark: SparkSession, source: Source) -> DataFrame:
    """Reconcile each batch file's record count and total amount against its trailer."""
    return feed_files.reconcile_control_totals(
        read_extract(spark, source, "transaction_feed")
    )


def feed_resent_files(spark: SparkSession, source: Source) -> DataFrame:
    """Find batch files resent under a new name; they pass reconciliation but revert corrections."""
    return feed_files.find_duplicate_files(
        read_extract(spark, source, "transaction_feed")
    )


def transactions_upsert(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Merge the batch feed into the stored silver transactions, and return the merged table."""
    warehouse = Warehouse(spark, output_dir)
    transactions.ensure_target(warehouse, source, run_time)
    lines = read_extract(spark, source, "transaction_feed")
    transactions.merge_feed(warehouse, source, lines, run_time)
    return transactions.read_merged_transactions(warehouse).drop(
        "_ingested_at", "line_id"
    )


def monthly_summary_refresh(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Merge the batch feed, refreshing only the affected groups of the monthly summary."""
    warehouse = Warehouse(spark, output_dir)
    silver.ensure_stored(warehouse, source, run_time, [silver.ACCOUNTS])
    transactions.ensure_target(warehouse, source, run_time)
    inputs = warehouse.read(accounts.TARGET), warehouse.read(transactions.TARGET)
    with small_tasks(*inputs):
        warehouse.ensure({gold.MONTHLY_SUMMARY: lambda: gold.monthly_summary(*inputs)})
    lines = read_extract(spark, source, "transaction_feed")
    transactions.merge_feed(warehouse, source, lines, run_time)
    return refresh.read_refreshed_summary(warehouse)


def fraud_alerts_diff(
    spark: SparkSession, source: Source, run_time: datetime = RUN_TIME
) -> DataFrame:
    """List the alerts that the batch feed raises, withdraws or changes, for investigators."""
    lines = read_extract(spark, source, "transaction_feed")
    fraud_rule = silver.get_source_fraud_rule(spark, source)
    return transactions.alert_changes(
        *silver.read_all(spark, source, run_time), lines, fraud_rule
    )


def accounts_cdc_merge(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Apply the CDC feed's inserts, updates and deletes to the stored silver accounts."""
    warehouse = Warehouse(spark, output_dir)
    silver.ensure_stored(warehouse, source, run_time, [silver.ACCOUNTS])
    changes = read_extract(spark, source, "account_changes")
    accounts.merge_changes(warehouse, source, changes, run_time)
    return accounts.read_merged_accounts(warehouse)


def customer_360_refresh(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Apply the account CDC feed, refreshing only the affected customers' rollups."""
    warehouse = Warehouse(spark, output_dir)
    silver.ensure_stored(
        warehouse, source, run_time, [silver.CUSTOMERS, silver.ACCOUNTS]
    )
    inputs = (entity.current(warehouse, source, run_time) for entity in silver.ENTITIES)
    warehouse.ensure({gold.CUSTOMER_360: lambda: gold.customer_360(*inputs)})
    rollups_before = warehouse.read(gold.CUSTOMER_360)
    changes = read_extract(spark, source, "account_changes")
    accounts.merge_changes(warehouse, source, changes, run_time)
    return refresh.rollup_changes(rollups_before, warehouse.read(gold.CUSTOMER_360))


def fraud_alerts_refresh(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Merge both feeds, refreshing alerts only for the affected accounts and transactions."""
    warehouse = Warehouse(spark, output_dir)
    transactions.ensure_target(warehouse, source, run_time)
    silver.ensure_stored(warehouse, source, run_time)
    inputs = silver.stored(warehouse)
    with small_tasks(*inputs):
        warehouse.ensure({gold.FRAUD_ALERTS: lambda: gold.fraud_alerts(*inputs)})
    changes = read_extract(spark, source, "account_changes")
    accounts.merge_changes(warehouse, source, changes, run_time)
    lines = read_extract(spark, source, "transaction_feed")
    transactions.merge_feed(warehouse, source, lines, run_time)
    return warehouse.read(gold.FRAUD_ALERTS)


def account_history(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Write each account's versions and validity periods (SCD Type 2) for auditing."""
    versions = history.build_account_history(
        read_extract(spark, source, "account_changes")
    )
    return Warehouse(spark, output_dir).replace(history.ACCOUNT_HISTORY, versions)


def inactive_account_transactions(spark: SparkSession, source: Source) -> DataFrame:
    """Find transactions made while their account was dormant, closed or deleted."""
    return history.find_inactive_account_transactions(
        silver.TRANSACTIONS.read(spark, source),
        silver.ACCOUNTS.read(spark, source),
        read_extract(spark, source, "account_changes"),
    )
