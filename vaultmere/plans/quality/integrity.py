"""Key uniqueness and referential integrity checks, and bronze-to-gold reconciliation."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, concat_ws, count, isnull, lit, when

from vaultmere.functions import money
from vaultmere.functions.utc import utc_month
from vaultmere.operators.joins import matching, skew_join
from vaultmere.plans.medallion import silver
from vaultmere.sources.scratch import materialize_if_needed


def find_duplicate_keys(raw_df: DataFrame, key: str) -> DataFrame:
    """Return each duplicate key with its row count, distinct row count and differing columns."""

    def has_conflict(column: str) -> Column:
        is_partly_null = count(column).between(1, count("*") - 1)
        return is_partly_null | (F.min(column) != F.max(column))

    duplicate_keys = materialize_if_needed(
        raw_df.groupBy(key).count().filter("count > 1").select(key)
    )
    versions = matching(raw_df, duplicate_keys, key).groupBy(*raw_df.columns).count()
    conflicts = (
        when(has_conflict(column), column) for column in raw_df.columns if column != key
    )
    return versions.groupBy(col(key).alias("key_value")).agg(
        F.sum("count").alias("row_count"),
        count("*").alias("version_count"),
        concat_ws(",", *conflicts).alias("differing_columns"),
    )


def find_orphan_keys(
    child: DataFrame, parent: DataFrame, raw_parent: DataFrame, key: str
) -> DataFrame:
    """Return each orphaned foreign key and whether its parent was `rejected` or is `absent`."""
    amount = (
        col("amount")
        if "amount" in child.columns
        else lit(None).cast(money.AMOUNT_TYPE)
    )
    raw_parent_keys = (
        raw_parent.select(key).distinct().withColumn("cause", lit("rejected"))
    )
    return (
        child.groupBy(key)
        .agg(
            count("*").alias("orphan_count"), money.total(amount).alias("amount_total")
        )
        .join(parent.select(key, lit(True).alias("_has_parent")), key, "left")
        .filter(isnull("_has_parent"))
        .join(raw_parent_keys, key, "left")
        .fillna({"cause": "absent"})
        .select(col(key).alias("missing_key"), "orphan_count", "amount_total", "cause")
    )


def reconcile_transactions(
    raw_df: DataFrame, accounts: DataFrame, customers: DataFrame
) -> DataFrame:
    """Aggregate raw transaction counts and amounts by month and bronze-to-gold outcome (`fate`)."""
    is_valid = silver.TRANSACTIONS.is_valid()
    rejection_reason = when(isnull("transaction_id"), "null_key").when(
        ~is_valid, "rejected"
    )
    account_totals = raw_df.groupBy(
        utc_month("txn_timestamp").alias("txn_month"),
        rejection_reason.alias("fate"),
        "account_id",
    ).agg(count("*").alias("row_count"), F.sum("amount").alias("amount_total"))

    customer_lookup = customers.select(
        "customer_id", lit("complete").alias("account_fate")
    )
    account_outcomes = skew_join(
        accounts, customer_lookup, "customer_id", "left"
    ).select(
        "account_id", coalesce("account_fate", lit("no_customer")).alias("account_fate")
    )
    return (
        account_totals.join(account_outcomes, "account_id", "left")
        .groupBy(
            "txn_month",
            coalesce("fate", "account_fate", lit("no_account")).alias("fate"),
        )
        .agg(
            F.sum("row_count").alias("row_count"),
            F.sum("amount_total").cast(money.RAW_TOTAL_TYPE).alias("amount_total"),
        )
    )
