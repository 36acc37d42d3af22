"""Entry points for the data quality jobs."""

import logging
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc

from vaultmere.operators.combine import union_with_labels
from vaultmere.plans.medallion import silver
from vaultmere.plans.quality import checks, gate, integrity, profile, trends
from vaultmere.session import small_tasks
from vaultmere.settings import RUN_TIME
from vaultmere.sources.extracts import Source
from vaultmere.sources.scratch import materialize
from vaultmere.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


def dq_results(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Run the nine standard data quality checks on the silver layer and write the results."""
    results = checks.run_checks(*silver.read_all(spark, source, run_time), run_time)
    stored_results = Warehouse(spark, output_dir).replace(checks.DQ_RESULTS, results)
    return stored_results.orderBy(desc("status"), "check_name")


def silver_quarantine(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Quarantine the full rows that fail silver validation and return their keys and reasons."""
    quarantine_dfs = Warehouse(spark, output_dir).replace_all(
        {
            entity.quarantine: entity.rejected(entity.read_raw(spark, source), run_time)
            for entity in silver.ENTITIES
        }
    )
    return union_with_labels(
        "table_name",
        {
            entity.table.name: quarantine_dfs[entity.quarantine].select(
                col(entity.key).alias("row_key"), "reasons"
            )
            for entity in silver.ENTITIES
        },
    )


def constraint_gate(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Validate every declared constraint and publish silver only if all enforced ones pass.

    If `blocks_load` is true in any row, silver is unchanged and downstream stages must be skipped.
    """
    raw_dfs = {entity: entity.read_raw(spark, source) for entity in silver.ENTITIES}
    result = gate.strict_load(Warehouse(spark, output_dir), raw_dfs, run_time)
    if result.blocking:
        log.warning(
            "skip later stages: silver load blocked by %s", ", ".join(result.blocking)
        )
    return result.report


def duplicate_keys(spark: SparkSession, source: Source) -> DataFrame:
    """Find duplicate keys in the extracts, distinguishing exact duplicates from conflicts."""
    return union_with_labels(
        "table_name",
        {
            entity.raw_table.name: integrity.find_duplicate_keys(
                entity.read_raw(spark, source), entity.key
            )
            for entity in silver.ENTITIES
        },
    )


def orphan_records(
    spark: SparkSession, source: Source, run_time: datetime = RUN_TIME
) -> DataFrame:
    """List orphaned foreign keys in silver and whether each parent exists in the raw extract."""

    def find_orphans(child: silver.Entity) -> DataFrame:
        raw_parent_df = child.parent.read_raw(spark, source)
        parent_df = child.parent.read(spark, source, run_time)
        child_df = child.read(spark, source, run_time)
        return integrity.find_orphan_keys(
            child_df, parent_df, raw_parent_df, child.parent.key
        )

    children = (entity for entity in silver.ENTITIES if entity.parent)
    return union_with_labels(
        "child_table", {child.table.name: find_orphans(child) for child in children}
    )


def layer_reconciliation(
    spark: SparkSession, source: Source, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Reconcile raw transaction counts and amounts across layers, by month."""
    return integrity.reconcile_transactions(
        silver.TRANSACTIONS.read_raw(spark, source),
        silver.ACCOUNTS.read(spark, source),
        silver.CUSTOMERS.read(spark, source, run_time),
    )


def column_profile(spark: SparkSession, source: Source) -> DataFrame:
    """Profile nulls, cardinality, skew and padding for every column of the three main extracts."""
    extracts = {
        entity.raw_table.name: entity.read_raw(spark, source)
        for entity in silver.ENTITIES
    }
    with small_tasks(*extracts.values()):
        profiles = {name: profile.profile_columns(df) for name, df in extracts.items()}
        return materialize(union_with_labels("table_name", profiles))


def pii_format_checks(
    spark: SparkSession, source: Source, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Find malformed customer identifiers, including those too short to be masked."""
    return profile.find_malformed_identifiers(
        silver.CUSTOMERS.read(spark, source, run_time)
    )


def dq_daily_trend(spark: SparkSession, source: Source) -> DataFrame:
    """Compute daily transaction quality metrics to detect missing days and volume drops."""
    return trends.compute_daily_quality(silver.TRANSACTIONS.read_raw(spark, source))


def transaction_drift(spark: SparkSession, source: Source) -> DataFrame:
    """Measure month-over-month distribution drift in channel, transaction type and country."""
    return trends.compute_monthly_drift(silver.TRANSACTIONS.read(spark, source))
