"""Customer data exports, each limited to the data its purpose requires."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    date_format,
    sort_array,
    struct,
    year,
)

from vaultmere.functions.tokens import tokenize_identifier
from vaultmere.functions.utc import utc_date
from vaultmere.operators.joins import skew_join
from vaultmere.plans.medallion import gold, silver
from vaultmere.sources.synthetic import made_up_account, made_up_payment, made_up_person
from vaultmere.sources.warehouse import Table

PSEUDONYMIZED = Table(
    "exports", "pseudonymized_export", "Transactions with tokens in place of ids."
)
TEST_CUSTOMERS = Table(
    "exports", "customers_test_copy", "Real customer ids with made-up people."
)
TEST_ACCOUNTS = Table(
    "exports", "accounts_test_copy", "Real account ids with made-up details."
)
TEST_TRANSACTIONS = Table(
    "exports", "transactions_test_copy", "Real transaction ids with made-up payments."
)
DOSSIERS = Table(
    "exports",
    "customer_dossier_export",
    "One unmasked JSON line per customer.",
    file_format="json",
)


def id_tokens(secret: str) -> dict[str, Column]:
    """Return the `customer_token` and `account_token` expressions that tokenize a row's ids."""
    kinds = ("customer", "account")
    return {
        f"{kind}_token": tokenize_identifier(col(f"{kind}_id"), kind, secret)
        for kind in kinds
    }


def pseudonymize(
    customers: DataFrame, accounts: DataFrame, transactions: DataFrame, secret: str
) -> DataFrame:
    """Return known customers' deduplicated transactions, with tokenized ids and generalized PII.

    Tokens are computed per account, before the join, rather than for every transaction.
    """
    owners = gold.account_owners(
        customers, accounts, "dob", "state", "risk_segment"
    ).select(
        "account_id",
        *(value.alias(name) for name, value in id_tokens(secret).items()),
        year("dob").alias("birth_year"),
        "state",
        "risk_segment",
    )
    latest_df = silver.deduplicate_transactions(transactions).withColumn(
        "txn_date", utc_date("txn_timestamp")
    )
    return skew_join(latest_df, owners, "account_id", keys_like=transactions).select(
        "transaction_id",
        *owners.columns[1:],
        "txn_date",
        "amount",
        "channel",
        "is_flagged",
    )


def with_synthetic_pii(customers: DataFrame, run_time: datetime) -> DataFrame:
    """Replace PII with synthetic values, keeping customer ids, countries and risk segments."""
    *pii_cols, created_at = (
        value.alias(name) for name, value in made_up_person(run_time).items()
    )
    return customers.select(
        "customer_id", *pii_cols, "country", "risk_segment", created_at
    )


def with_synthetic_account_details(accounts: DataFrame) -> DataFrame:
    """Keep account and customer ids, and replace all other columns with synthetic values."""
    return accounts.select("account_id", "customer_id").withColumns(made_up_account())


def with_synthetic_payments(transactions: DataFrame, run_time: datetime) -> DataFrame:
    """Keep transaction and account ids, and replace all other columns with synthetic values."""
    keys_df = transactions.select("transaction_id", "account_id")
    return keys_df.withColumns(made_up_payment(run_time))


def build_dossiers(
    customers: DataFrame, accounts: DataFrame, transactions: DataFrame
) -> DataFrame:
    """Build one nested record per customer with their PII, accounts and monthly account totals.

    Each record is a single row, so its size grows with the customer's account count. It does not
    grow with transaction volume, because transactions are aggregated by month first.
    """
    month_struct = struct(
        date_format(utc_date("txn_month"), "yyyy-MM").alias("txn_month"),
        "txn_count",
        "total_amount",
    )
    account_months = (
        gold.monthly_totals(transactions)
        .groupBy("account_id")
        .agg(_collect_sorted(month_struct, "months"))
    )
    account_struct = struct(
        "account_id", "account_type", "status", _coalesce_to_empty_array("months")
    )
    customer_accounts = (
        accounts.join(account_months, "account_id", "left")
        .groupBy("customer_id")
        .agg(_collect_sorted(account_struct, "accounts"))
    )
    return customers.join(customer_accounts, "customer_id", "left").select(
        "customer_id",
        "first_name",
        "last_name",
        "email",
        "ssn",
        "dob",
        _coalesce_to_empty_array("accounts"),
    )


def _collect_sorted(item: Column, name: str) -> Column:
    return sort_array(collect_list(item)).alias(name)


def _coalesce_to_empty_array(name: str) -> Column:
    return coalesce(name, array()).alias(name)
