"""Discover undeclared PII in free text and in combinations of quasi-identifiers."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    count_if,
    inline,
    lit,
    pmod,
    struct,
    when,
    year,
)

from vaultmere.functions.pii import PII_KINDS
from vaultmere.operators.joins import skew_join
from vaultmere.sources.scratch import materialize
from vaultmere.sources.warehouse import Table

REDACTED_COMMANDS = Table(
    "governance",
    "redacted_commands",
    "Logged commands without personal data; safe to share.",
)


def scan_text_columns(df: DataFrame) -> DataFrame:
    """Count the values containing each kind of PII per string column, in a single scan."""
    findings = [
        struct(
            lit(column).alias("column_name"),
            lit(kind.name).alias("kind"),
            count(column).alias("value_count"),
            count_if(kind.occurs_in(col(column))).alias("match_count"),
        )
        for column, data_type in df.dtypes
        if data_type == "string"
        for kind in PII_KINDS
    ]
    return df.agg(array(*findings).alias("findings")).select(inline("findings"))


def redact_commands(audit_log: DataFrame) -> DataFrame:
    """Deduplicate logged commands, redact their PII and count the redactions of each kind."""
    command = col("request_params")["command_text"]
    commands = (
        audit_log.select("event_id", command.alias("redacted_text")).dropna().distinct()
    )
    text = col("redacted_text")
    for kind in PII_KINDS:
        commands = commands.withColumns(
            {
                "redacted_text": kind.redact(text),
                f"{kind.name}_count": kind.count_in(text),
            }
        )
    return commands


def compute_anonymity_groups(
    customers: DataFrame, min_group_size: int = 5
) -> DataFrame:
    """Count customers and distinct risk segments per birth decade, state and city.

    `safe_level` is the finest geographic level that satisfies k-anonymity for k = `min_group_size`.
    """
    birth_decade = (year("dob") - pmod(year("dob"), 10)).alias("birth_decade")
    city_counts = materialize(
        customers.groupBy(struct(birth_decade, "state").alias("region"), "city").agg(
            count("*").alias("customer_count"),
            count_distinct("risk_segment").alias("risk_segment_count"),
        )
    )
    state_counts = city_counts.groupBy("region").agg(
        F.sum("customer_count").alias("state_customer_count")
    )
    safe_level = (
        when(col("customer_count") >= min_group_size, "city")
        .when(col("state_customer_count") >= min_group_size, "state")
        .otherwise("none")
    )
    groups = skew_join(city_counts, state_counts, "region")
    return groups.select("region.*", "*", safe_level.alias("safe_level")).drop("region")
