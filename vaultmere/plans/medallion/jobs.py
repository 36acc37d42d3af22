"""Entry points that build the bronze, silver and gold tables, individually or end to end.

Each job overwrites its tables under `output_dir` and reads its result back from them.
"""

from contextlib import suppress
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from vaultmere.operators.combine import union_all
from vaultmere.plans.medallion import bronze, gold, silver
from vaultmere.plans.medallion.batch import STAGES, BatchJob, table_inventory
from vaultmere.plans.medallion.dictionary import build_data_dictionary
from vaultmere.settings import RUN_TIME
from vaultmere.sources.extracts import Source
from vaultmere.sources.warehouse import Table, Warehouse


def medallion_full_run(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Run the full batch job and list the data tables with their row counts and total amounts."""
    warehouse = Warehouse(spark, output_dir)
    run = BatchJob(warehouse, source, run_time).run()
    return table_inventory(warehouse, run).drop("finished_in_run")


class _InjectedFailure(RuntimeError):
    """A failure injected to test restart recovery."""


class _FailingWarehouse(Warehouse):
    """A warehouse that fails in the middle of the gold stage."""

    def replace(self, table: Table, rows: DataFrame) -> DataFrame:
        if table == gold.FRAUD_ALERTS:
            raise _InjectedFailure(f"restart drill: stopped before {table.full_name}")
        return super().replace(table, rows)


def medallion_restart(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Test recovery by injecting a failure in the gold stage, then resuming the batch job.

    The two runs share state only through the output folder. The result lists the data tables
    and the run that completed each.
    """
    failing_warehouse = _FailingWarehouse(spark, output_dir)
    with suppress(_InjectedFailure):
        BatchJob(failing_warehouse, source, run_time).run()

    warehouse = Warehouse(spark, failing_warehouse.folder.location)
    return table_inventory(
        warehouse, BatchJob(warehouse, source, run_time).run(resume=True)
    )


def warehouse_data_dictionary(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Run the stages individually and list the resulting columns, comments, tags and masks."""
    warehouse = Warehouse(spark, output_dir)
    for stage in STAGES[: STAGES.index("reports")]:
        stage_warehouse = Warehouse(spark, warehouse.folder.location)
        BatchJob(stage_warehouse, source, run_time, catalog_extracts=False).run([stage])
    return build_data_dictionary(warehouse)


def bronze_ingest(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Set up the layers, ingest the three raw extracts, and count the nulls per column."""
    warehouse = Warehouse(spark, output_dir)
    warehouse.set_up()
    ingested = bronze.ingest(warehouse, source)
    return union_all(
        bronze.count_nulls_per_column(table.name, df) for table, df in ingested.items()
    )


def silver_customers(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Build the customer master from each customer's latest record, quarantining invalid rows."""
    return _load(silver.CUSTOMERS, Warehouse(spark, output_dir), source, run_time)


def silver_accounts(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Build the account master from each account's latest record, quarantining invalid rows."""
    return _load(silver.ACCOUNTS, Warehouse(spark, output_dir), source, run_time)


def silver_transactions(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Load transactions with fraud flags, keeping duplicates and quarantining invalid rows."""
    return _load(silver.TRANSACTIONS, Warehouse(spark, output_dir), source, run_time)


def transactions_deduplicated(spark: SparkSession, source: Source) -> DataFrame:
    """Return the latest valid row per transaction id, with its row count before deduplication."""
    return silver.read_deduplicated_transactions(spark, source)


def customer_360(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Build the gold table of customer profiles with their account and transaction totals."""
    profiles = gold.customer_360(*silver.read_all(spark, source, run_time))
    return Warehouse(spark, output_dir).replace(gold.CUSTOMER_360, profiles)


def monthly_transaction_summary(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Build the gold table of transaction volume and value per account and month."""
    accounts = silver.ACCOUNTS.read(spark, source)
    summary = gold.monthly_summary(accounts, silver.TRANSACTIONS.read(spark, source))
    return Warehouse(spark, output_dir).replace(gold.MONTHLY_SUMMARY, summary)


def fraud_alerts(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Build the gold table of flagged transactions with the customer's name and risk segment."""
    alerts = gold.fraud_alerts(*silver.read_all(spark, source, run_time))
    return Warehouse(spark, output_dir).replace(gold.FRAUD_ALERTS, alerts)


def _load(
    entity: silver.Entity, warehouse: Warehouse, source: Source, run_time: datetime
) -> DataFrame:
    raw = entity.read_raw(warehouse.spark, source)
    return silver.load(warehouse, {entity: raw}, run_time)[entity.table]
