"""Entry points for the streaming jobs.

When rerun with the same `output_dir`, a job resumes from its checkpoint and reads only new files.
Each job returns its target table once the stream terminates.
"""

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from vaultmere.plans.governance.tags import pii_tables
from vaultmere.plans.incremental import accounts
from vaultmere.plans.medallion import gold, silver
from vaultmere.session import small_tasks
from vaultmere.settings import RUN_TIME
from vaultmere.sources.extracts import Source, read_extract
from vaultmere.sources.scratch import materialize
from vaultmere.sources.warehouse import Table, Warehouse
from vaultmere.streaming import denials, sandbox_copies, transactions
from vaultmere.streaming.runner import AVAILABLE_NOW, Schedule


def stream_silver_transactions(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    run_time: datetime = RUN_TIME,
    schedule: Schedule = AVAILABLE_NOW,
    target: Table = silver.TRANSACTIONS.table,
) -> DataFrame:
    """Validate, flag and append incoming transactions to silver, dropping exact duplicates."""
    warehouse = Warehouse(spark, output_dir)
    raw_stream = schedule.read(spark, source, "transactions_raw")
    process_batch = partial(transactions.append_to_silver, warehouse, target, run_time)
    return schedule.run(raw_stream, warehouse, target, process_batch).drop(
        "_ingested_at"
    )


def stream_fraud_alerts(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    run_time: datetime = RUN_TIME,
    schedule: Schedule = AVAILABLE_NOW,
) -> DataFrame:
    """Alert on flagged transactions, using a customer and account snapshot taken at startup."""
    warehouse = Warehouse(spark, output_dir)
    customers = silver.CUSTOMERS.read(spark, source, run_time)
    context = materialize(
        gold.alert_context(customers, silver.ACCOUNTS.read(spark, source))
    )

    def process_batch(batch: DataFrame, label: str) -> None:
        warehouse.append(
            transactions.ALERTS, gold.alerts_from_context(context, batch), label
        )

    flagged_stream = _read_valid_transactions(warehouse, source, schedule).filter(
        "is_flagged"
    )
    return schedule.run(flagged_stream, warehouse, transactions.ALERTS, process_batch)


def stream_monthly_summary(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    schedule: Schedule = AVAILABLE_NOW,
) -> DataFrame:
    """Incrementally update the monthly summary, regardless of how late transactions arrive.

    The state store holds one row per account and month, and each batch upserts the changed rows.
    """
    warehouse = Warehouse(spark, output_dir)
    account_types = silver.ACCOUNTS.read(spark, source).select(
        "account_id", "account_type"
    )
    account_types = materialize(account_types)

    def process_batch(changed_totals: DataFrame, _: str) -> None:
        warehouse.upsert(
            gold.MONTHLY_SUMMARY,
            gold.summary_from_totals(account_types, changed_totals),
        )

    totals_stream = gold.monthly_totals(
        _read_valid_transactions(warehouse, source, schedule)
    )
    return schedule.run(
        totals_stream,
        warehouse,
        gold.MONTHLY_SUMMARY,
        process_batch,
        output_mode="update",
    )


def stream_account_changes(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    run_time: datetime = RUN_TIME,
    schedule: Schedule = AVAILABLE_NOW,
) -> DataFrame:
    """Merge a CDC feed into silver accounts, handling out-of-order and duplicate changes."""
    warehouse = Warehouse(spark, output_dir)
    silver.ensure_stored(warehouse, source, run_time, [silver.ACCOUNTS])

    def process_batch(changes: DataFrame, _: str) -> None:
        accounts.merge_changes(warehouse, source, changes, run_time)

    change_stream = schedule.read(spark, source, "account_changes")
    schedule.run(change_stream, warehouse, accounts.TARGET, process_batch)
    return accounts.read_merged_accounts(warehouse)


def stream_velocity_windows(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    schedule: Schedule = AVAILABLE_NOW,
) -> DataFrame:
    """Detect sliding ten-minute windows with five or more transactions on one account."""
    warehouse = Warehouse(spark, output_dir)
    transaction_stream = _read_valid_transactions(warehouse, source, schedule).select(
        "account_id", "txn_timestamp", "amount", "is_flagged"
    )
    process_batch = partial(transactions.update_bursts, warehouse)
    # Most windows contain a single transaction, so aggregation barely reduces the row count.
    with small_tasks(silver.TRANSACTIONS.read_raw(spark, source)):
        return schedule.run(
            transaction_stream, warehouse, transactions.BURSTS, process_batch
        )


def stream_denied_access(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    schedule: Schedule = AVAILABLE_NOW,
) -> DataFrame:
    """Detect per-user bursts of denied requests in the audit log."""
    warehouse = Warehouse(spark, output_dir)

    def process_batch(batch: DataFrame, _: str) -> None:
        denials.update_bursts(warehouse, batch)

    denial_stream = denials.filter_denied_requests(
        schedule.read(spark, source, "audit_log")
    )
    return schedule.run(denial_stream, warehouse, denials.BURSTS, process_batch)


def stream_pii_copy_alerts(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    schedule: Schedule = AVAILABLE_NOW,
) -> DataFrame:
    """Alert when a user reads a PII table and copies it to the sandbox within 30 minutes."""
    warehouse = Warehouse(spark, output_dir)
    pii_table_names = materialize(
        pii_tables(read_extract(spark, source, "catalog_tags"))
    )

    def process_batch(actions: DataFrame, _: str) -> None:
        sandbox_copies.raise_alerts(warehouse, pii_table_names, actions)

    action_stream = sandbox_copies.union_reads_and_copies(
        schedule.read(spark, source, "audit_log"),
        schedule.read(spark, source, "table_lineage"),
    )
    return schedule.run(action_stream, warehouse, sandbox_copies.ALERTS, process_batch)


def _read_valid_transactions(
    warehouse: Warehouse, source: Source, schedule: Schedule
) -> DataFrame:
    entity = silver.build_transactions_entity(silver.get_stored_fraud_rule(warehouse))
    return entity.accepted(schedule.read(warehouse.spark, source, "transactions_raw"))
