"""Erase former customers after their retention period expires, and verify the erasure.

Erased IDs are recorded first. Every later warehouse write filters out rows that reference them, so
a load or merge cannot reinsert them, and the next run completes an interrupted erasure.
"""

import logging
from collections.abc import Iterable, Mapping
from datetime import datetime, timedelta
from functools import partial

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_and,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    isnull,
    lit,
    struct,
    when,
    zeroifnull,
)

from vaultmere.operators.combine import union_all
from vaultmere.operators.joins import matching, skew_join, without
from vaultmere.plans.medallion import silver
from vaultmere.plans.privacy.exports import id_tokens
from vaultmere.session import run_concurrently
from vaultmere.sources.warehouse import (
    DELETED,
    ERASED_IDS,
    ERASURE_LOG,
    Table,
    Warehouse,
)

log = logging.getLogger(__name__)

RETENTION = timedelta(days=90)
VERIFICATION = Table(
    "governance",
    "erasure_verification",
    "Rows and traces of erased customers in each table.",
)


def find_due_for_erasure(
    customers: DataFrame, accounts: DataFrame, transactions: DataFrame, cutoff: datetime
) -> DataFrame:
    """Return record counts for customers with all accounts closed and inactive since `cutoff`."""
    account_activity = transactions.groupBy("account_id").agg(
        count("*").alias("txn_count"), F.max("txn_timestamp").alias("last_txn_at")
    )
    customer_activity = (
        accounts.join(account_activity, "account_id", "left")
        .groupBy("customer_id")
        .agg(
            count("*").alias("accounts_removed"),
            zeroifnull(F.sum("txn_count")).alias("transactions_removed"),
            F.max("last_txn_at").alias("last_txn_at"),
            bool_and(col("status") == silver.CLOSED).alias("_all_closed"),
        )
    )
    is_inactive = isnull("last_txn_at") | (col("last_txn_at") < cutoff)
    due_df = customer_activity.filter(col("_all_closed") & is_inactive).drop(
        "_all_closed"
    )
    return due_df.join(customers.select("customer_id"), "customer_id")


def record_due_erasures(
    warehouse: Warehouse, run_time: datetime, retention: timedelta = RETENTION
) -> DataFrame:
    """Log customers due for erasure, record their IDs, and return the entries for `run_time`."""
    customers, accounts, transactions = silver.stored(warehouse)
    due_df = find_due_for_erasure(
        customers, accounts, transactions, run_time - retention
    )
    due_df = warehouse.without_erased(due_df).withColumn("purged_at", lit(run_time))
    warehouse.append_missing(ERASURE_LOG, due_df)
    erasures = (
        warehouse.read(ERASURE_LOG)
        .filter(col("purged_at") == run_time)
        .drop("purged_at")
    )
    erased_ids = matching(accounts, erasures, "customer_id").select(*ERASED_IDS.key)
    warehouse.append_missing(ERASED_IDS, erased_ids)
    return erasures


def purge_erased_records(
    warehouse: Warehouse,
    tables: Iterable[Table],
    secret: str | None = None,
    cached_stats: Mapping[Table, Row] | None = None,
) -> None:
    """Rewrite tables to drop rows that reference an erased ID or, given `secret`, its token.

    For tables with a time column, only the affected month or day partitions are rewritten.
    SQL views are updated immediately. Superseded directories written by this run are deleted.
    This run does not own directories from earlier runs, so it only logs a warning for those.

    `cached_stats` holds the `census` statistics of tables that are unchanged since
    `search_for_traces` scanned them. These tables are not rescanned.
    """

    def purge_table(table: Table) -> None:
        stats = (cached_stats or {}).get(table) or _census(
            warehouse, table, secret
        ).first()
        if periods := stats.periods:
            df = warehouse.read(table, periods=periods)
            warehouse.replace_periods(
                table, _drop_erased_tokens(warehouse, df, secret), periods
            )
        elif stats.traces:
            # Keep tombstones so that a late-arriving change cannot reinsert a deleted key.
            df = warehouse.read(table, with_deleted=stats.markers > 0)
            warehouse.replace(table, _drop_erased_tokens(warehouse, df, secret))
        warehouse.remove_own_superseded(table)
        for folder in warehouse.superseded(table):
            log.warning(
                "erased rows may remain on disk until this folder is removed: %s",
                folder,
            )

    if not warehouse.read(ERASED_IDS).isEmpty():
        data_tables = (
            table for table in tables if table not in (ERASED_IDS, ERASURE_LOG)
        )
        target_tables = (
            table for table in data_tables if _has_id_columns(warehouse, table)
        )
        run_concurrently(
            warehouse.spark, [partial(purge_table, table) for table in target_tables]
        )


def search_for_traces(
    warehouse: Warehouse,
    tables: Mapping[tuple[str, str], Table],
    secret: str,
    moment: str,
) -> DataFrame:
    """Count total rows and rows referencing erased customers, per `layer` and `table_name`.

    Returns `rows_<moment>`, `traces_<moment>` and a `census` struct for `purge_erased_records`.
    """
    return union_all(
        _census(warehouse, table, secret)
        .select(lit(layer), lit(name), "rows", "traces", struct("*"))
        .toDF("layer", "table_name", f"rows_{moment}", f"traces_{moment}", "census")
        for (layer, name), table in tables.items()
    )


def _has_id_columns(warehouse: Warehouse, table: Table) -> bool:
    return not {*ERASED_IDS.key, "customer_token"}.isdisjoint(
        warehouse.read(table).columns
    )


def _token_columns(rows: DataFrame, secret: str | None) -> dict[str, Column]:
    return id_tokens(secret) if "customer_token" in rows.columns else {}


def _drop_erased_tokens(
    warehouse: Warehouse, rows: DataFrame, secret: str | None
) -> DataFrame:
    for name, token in _token_columns(rows, secret).items():
        rows = without(rows, warehouse.read(ERASED_IDS).select(token.alias(name)), name)
    return rows


def _census(warehouse: Warehouse, table: Table, secret: str | None) -> DataFrame:
    """Count live rows, rows to purge and tombstones, and list affected partitions, in one scan."""
    flagged_df = _with_trace_flag(
        warehouse, warehouse.read(table, with_deleted=True), secret
    )
    has_erased_id = col("_is_trace")
    is_tombstone = col(DELETED)
    return flagged_df.agg(
        count_if(~is_tombstone).alias("rows"),
        count_if(has_erased_id & ~is_tombstone).alias("traces"),
        _collect_affected_partitions(table, has_erased_id).alias("periods"),
        count_if(is_tombstone).alias("markers"),
    )


def _collect_affected_partitions(table: Table, has_erased_id: Column) -> Column:
    if not table.time_column:
        return array().cast("array<date>")
    # The set stays small: at most one entry per calendar day or month.
    return collect_set(when(has_erased_id, table.period_of_rows()))


def _with_trace_flag(
    warehouse: Warehouse, rows: DataFrame, secret: str | None
) -> DataFrame:
    """Add `_is_trace` to flag rows with an erased ID or its token, preserving the row count."""
    flagged_df = rows.withColumn("_is_trace", lit(False))
    if not warehouse.exists(ERASED_IDS):
        return flagged_df
    erased_ids = warehouse.read(ERASED_IDS)
    id_columns = {name: col(name) for name in ERASED_IDS.key if name in rows.columns}
    for name, expr in (id_columns | _token_columns(rows, secret)).items():
        erased_keys = (
            erased_ids.select(expr.alias(name))
            .distinct()
            .withColumn("_erased", lit(True))
        )
        flagged_df = skew_join(flagged_df, erased_keys, name, "left", keys_like=rows)
        flagged_df = flagged_df.withColumn(
            "_is_trace", coalesce("_erased", "_is_trace")
        )
        flagged_df = flagged_df.drop("_erased")
    return flagged_df
