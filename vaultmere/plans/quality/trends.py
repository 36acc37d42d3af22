"""Data quality trends and distribution drift for transactions."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    col,
    count_distinct,
    count_if,
    date_add,
    explode,
    greatest,
    isnotnull,
    least,
    lit,
    log,
    posexplode,
    sequence,
    when,
)

from vaultmere.functions.fraud_rule import STANDARD_RULE
from vaultmere.functions.money import percent
from vaultmere.functions.utc import utc_date, utc_midnight, utc_month_date
from vaultmere.plans.medallion import silver
from vaultmere.sources.scratch import materialize

DRIFT_FEATURES = ["channel", "txn_type", "country"]


def compute_daily_quality(raw_df: DataFrame, baseline_days: int = 7) -> DataFrame:
    """Return volume, violation counts and flagged percentage per UTC day, including empty days.

    `volume_ratio` is a day's row count divided by the mean over the preceding `baseline_days`.
    """
    is_valid = silver.TRANSACTIONS.is_valid()
    valid_id = when(is_valid, col("transaction_id")).alias("valid_id")
    is_flagged = is_valid & STANDARD_RULE.flags()["is_flagged"]
    daily_counts = materialize(
        raw_df.filter(isnotnull("txn_timestamp"))
        .groupBy(utc_date("txn_timestamp").alias("txn_date"))
        .agg(
            F.count("*").alias("row_count"),
            F.count(valid_id).alias("valid_count"),
            count_distinct(valid_id).alias("id_count"),
            count_if(is_flagged).alias("flagged_count"),
        )
    )

    days = sequence(F.min("txn_date"), F.max("txn_date"))
    date_spine = (
        daily_counts.agg(days.alias("days"))
        .select(posexplode("days"))
        .toDF("day", "txn_date")
    )
    following_days = sequence(
        date_add("txn_date", 1), date_add("txn_date", baseline_days)
    )
    baselines = (
        daily_counts.withColumn("txn_date", explode(following_days))
        .groupBy("txn_date")
        .agg((F.sum("row_count") / baseline_days).alias("baseline"))
    )

    row_count = col("row_count")
    valid_count = col("valid_count")
    return (
        date_spine.join(daily_counts, "txn_date", "left")
        .fillna(0)
        .join(baselines, "txn_date", "left")
        .select(
            "txn_date",
            row_count,
            (row_count - valid_count).alias("invalid_count"),
            (valid_count - col("id_count")).alias("duplicate_count"),
            percent(col("flagged_count"), valid_count).alias("flagged_pct"),
            when(col("day") >= baseline_days, row_count / col("baseline")).alias(
                "volume_ratio"
            ),
        )
    )


def compute_monthly_drift(transactions: DataFrame) -> DataFrame:
    """Compute each feature's population stability index (PSI) against the previous month.

    Add-one smoothing is applied to both months, so that no category has a proportion of zero.
    """
    counts = (
        transactions.groupBy(
            utc_month_date("txn_timestamp").alias("month"), *DRIFT_FEATURES
        )
        .count()
        .unpivot(["month", "count"], DRIFT_FEATURES, "feature", "category")
    )
    # Each count contributes to `now` for its own month and to `before` for the next month.
    month_offset = col("ahead")
    count = col("count")
    paired_counts = (
        counts.withColumn("ahead", explode(lit([0, 1])))
        .groupBy("feature", add_months("month", "ahead").alias("month"), "category")
        .agg(
            (F.sum(count * (1 - month_offset)) + 1).alias("now"),
            (F.sum(count * month_offset) + 1).alias("before"),
        )
    )

    # Each month's proportions sum to one, so the monthly totals cancel out of the log term.
    log_ratio = log(col("now") / col("before"))
    current_term, previous_term = (
        F.sum(col(c) * log_ratio) / F.sum(c) for c in ("now", "before")
    )
    return (
        paired_counts.groupBy("feature", utc_midnight("month").alias("txn_month"))
        .agg(
            F.count("*").alias("category_count"),
            greatest(current_term - previous_term, lit(0.0)).alias("psi"),
            (least(F.sum("now"), F.sum("before")) > F.count("*")).alias(
                "_both_have_rows"
            ),
        )
        .filter("_both_have_rows")
        .drop("_both_have_rows")
    )
