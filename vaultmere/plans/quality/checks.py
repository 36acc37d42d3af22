"""Standard data quality checks for the silver layer."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if, isnull, lit, when

from vaultmere.functions.money import percent
from vaultmere.operators.combine import union_all
from vaultmere.operators.constraints import count_with_orphans, duplicate_row_count
from vaultmere.sources.warehouse import Table

DQ_RESULTS = Table(
    "governance", "dq_results", "Outcome of the latest checks on the silver layer."
)

_ROW_COUNT_CHECKS = [
    "customers_row_count",
    "accounts_row_count",
    "transactions_row_count",
]
_INFO_CHECKS = ["flagged_transaction_pct"]


def run_checks(
    customers: DataFrame,
    accounts: DataFrame,
    transactions: DataFrame,
    run_time: datetime,
) -> DataFrame:
    """Return one row per check with its metric and PASS, FAIL or INFO. Failures do not raise.

    Row counts must be positive and violation counts must be zero. Each table's metrics come
    from a single aggregation, so transactions are scanned only once.
    """
    customer_metrics = customers.agg(
        count("*").alias("customers_row_count"),
        duplicate_row_count("customer_id").alias("customers_duplicate_ids"),
        count_if(isnull("email")).alias("null_email_customers"),
    )
    account_metrics = count_with_orphans(accounts, customers, "customer_id").select(
        col("row_count").alias("accounts_row_count"),
        col("orphan_count").alias("orphan_accounts_missing_customer"),
    )
    transaction_metrics = count_with_orphans(
        transactions,
        accounts,
        "account_id",
        count_if(col("amount") <= 0).alias("non_positive"),
        count_if("is_flagged").alias("flagged"),
    ).select(
        col("row_count").alias("transactions_row_count"),
        col("orphan_count").alias("orphan_transactions_missing_account"),
        col("non_positive").alias("non_positive_amount_transactions"),
        percent(col("flagged"), col("row_count")).alias("flagged_transaction_pct"),
    )
    metrics = union_all(
        df.unpivot([], None, "check_name", "metric_value")
        for df in (customer_metrics, account_metrics, transaction_metrics)
    )

    name = col("check_name")
    value = col("metric_value")
    passes = when(name.isin(_ROW_COUNT_CHECKS), value > 0).otherwise(value == 0)
    status = (
        when(name.isin(_INFO_CHECKS), "INFO").when(passes, "PASS").otherwise("FAIL")
    )
    checked_at = lit(run_time).alias("checked_at")
    return metrics.select(
        name, value.cast("decimal(27,2)"), status.alias("status"), checked_at
    )
