"""The gold layer: rollups and alerts built from the silver tables.

Transactions are aggregated before joining, so high-volume accounts do not skew the join.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if

from vaultmere.functions import money
from vaultmere.functions.utc import utc_month
from vaultmere.operators.joins import skew_join
from vaultmere.plans.medallion.silver import ACTIVE
from vaultmere.sources.scratch import materialize_if_needed
from vaultmere.sources.warehouse import Table

CUSTOMER_360 = Table(
    "gold",
    "customer_360",
    "Profile and activity totals per customer. Stored in the clear; read through its policy.",
    key=("customer_id",),
)
MONTHLY_SUMMARY = Table(
    "gold",
    "monthly_transaction_summary",
    "Number and value of transactions per account and UTC month. No personal data.",
    key=("account_id", "txn_month"),
    time_column="txn_month",
    internal=("touched",),
)
FRAUD_ALERTS = Table(
    "gold",
    "fraud_alerts",
    "Flagged transactions and whose they are. A repeated transaction is a repeated alert.",
    key=("transaction_id", "account_id"),
)
TABLES = (CUSTOMER_360, MONTHLY_SUMMARY, FRAUD_ALERTS)

PROFILE_COLUMNS = (
    "customer_id",
    "first_name",
    "last_name",
    "email",
    "phone",
    "ssn",
    "dob",
    "city",
    "state",
    "country",
    "risk_segment",
)
ROLLUP_COLUMNS = (
    "account_count",
    "active_account_count",
    "total_txn_count",
    "total_txn_amount",
    "flagged_txn_count",
    "last_txn_at",
)
_ALERT_DETAIL_COLUMNS = (
    "txn_timestamp",
    "amount",
    "currency",
    "merchant",
    "channel",
    "country",
    "flagged_reason",
)


def build_all(
    customers: DataFrame, accounts: DataFrame, transactions: DataFrame
) -> dict[Table, DataFrame]:
    """Build a DataFrame for each gold table. Both rollups share one scan of the transactions."""
    txn_month = utc_month("txn_timestamp").alias("txn_month")
    per_month = materialize_if_needed(account_totals(transactions, txn_month))
    last_txn_at = F.max("last_txn_at").alias("last_txn_at")
    per_account = per_month.groupBy("account_id").agg(*combined_totals(), last_txn_at)
    return {
        CUSTOMER_360: rollups_from_totals(customers, accounts, per_account),
        MONTHLY_SUMMARY: summary_from_totals(accounts, per_month),
        FRAUD_ALERTS: fraud_alerts(customers, accounts, transactions),
    }


def activity_totals() -> list[Column]:
    """Return the `txn_count`, `total_amount` and `flagged_txn_count` transaction aggregates."""
    return [
        count("*").alias("txn_count"),
        money.total("amount").alias("total_amount"),
        count_if("is_flagged").alias("flagged_txn_count"),
    ]


def combined_totals() -> list[Column]:
    """Return the aggregate expressions that roll up `activity_totals` results."""
    return [
        F.sum("txn_count").alias("txn_count"),
        money.total("total_amount").alias("total_amount"),
        F.sum("flagged_txn_count").alias("flagged_txn_count"),
    ]


def customer_360(
    customers: DataFrame, accounts: DataFrame, transactions: DataFrame
) -> DataFrame:
    """Return each customer's profile and activity totals, even without accounts or transactions."""
    return rollups_from_totals(customers, accounts, account_totals(transactions))


def account_totals(transactions: DataFrame, *extra_keys: Column) -> DataFrame:
    """Compute `activity_totals` and `last_txn_at` per account, including unknown accounts."""
    last_txn_at = F.max("txn_timestamp").alias("last_txn_at")
    return transactions.groupBy("account_id", *extra_keys).agg(
        *activity_totals(), last_txn_at
    )


def rollups_from_totals(
    customers: DataFrame, accounts: DataFrame, per_account: DataFrame
) -> DataFrame:
    """Build `customer_360` from precomputed `account_totals`, which must cover `accounts`."""
    per_customer = (
        accounts.join(per_account, "account_id", "left")
        .groupBy("customer_id")
        .agg(
            count("*").alias("account_count"),
            count_if(col("status") == ACTIVE).alias("active_account_count"),
            F.sum("txn_count").alias("total_txn_count"),
            money.total("total_amount").alias("total_txn_amount"),
            F.sum("flagged_txn_count").alias("flagged_txn_count"),
            F.max("last_txn_at").alias("last_txn_at"),
        )
    )
    count_columns = [name for name in ROLLUP_COLUMNS if name.endswith("_count")]
    profiles = customers.select(*PROFILE_COLUMNS)
    return profiles.join(per_customer, "customer_id", "left").fillna(0, count_columns)


def monthly_totals(transactions: DataFrame) -> DataFrame:
    """Compute `activity_totals` per account and UTC month, including unknown accounts.

    Also supports streaming DataFrames.
    """
    txn_month = utc_month("txn_timestamp").alias("txn_month")
    return transactions.groupBy("account_id", txn_month).agg(*activity_totals())


def summary_from_totals(
    accounts: DataFrame, totals: DataFrame, *extra_columns: str
) -> DataFrame:
    """Build the monthly summary of known accounts from `monthly_totals`, with `extra_columns`."""
    return totals.join(
        accounts.select("account_id", "account_type"), "account_id"
    ).select(
        "account_id",
        "account_type",
        "txn_month",
        "txn_count",
        "total_amount",
        money.mean("total_amount", "txn_count").alias("avg_amount"),
        "flagged_txn_count",
        *extra_columns,
    )


def monthly_summary(accounts: DataFrame, transactions: DataFrame) -> DataFrame:
    """Summarize volume and value for each known account and UTC month with transactions."""
    return summary_from_totals(accounts, monthly_totals(transactions))


def account_owners(
    customers: DataFrame, accounts: DataFrame, *extra_columns: str
) -> DataFrame:
    """Join accounts to known customers, returning both ids and `extra_columns` from either side."""
    output_columns = ("account_id", "customer_id", *extra_columns)
    accounts, customers = (
        df.select([name for name in df.columns if name in output_columns])
        for df in (accounts, customers)
    )
    return skew_join(accounts, customers, "customer_id").select(*output_columns)


def alert_context(customers: DataFrame, accounts: DataFrame) -> DataFrame:
    """Return the account owner attributes used to enrich alerts."""
    return account_owners(
        customers, accounts, "first_name", "last_name", "risk_segment"
    )


def alerts_from_context(context: DataFrame, transactions: DataFrame) -> DataFrame:
    """Return one alert per flagged transaction whose account is in the `alert_context`."""
    flagged = transactions.filter("is_flagged")
    flagged = materialize_if_needed(
        flagged.select("transaction_id", "account_id", *_ALERT_DETAIL_COLUMNS)
    )
    alerts = skew_join(flagged, context, "account_id")
    return alerts.select("transaction_id", *context.columns, *_ALERT_DETAIL_COLUMNS)


def fraud_alerts(
    customers: DataFrame, accounts: DataFrame, transactions: DataFrame
) -> DataFrame:
    """Return one alert per flagged transaction with a matching account and customer."""
    return alerts_from_context(alert_context(customers, accounts), transactions)
