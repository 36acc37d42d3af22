"""Column profiling that does not expose the underlying values."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    isnotnull,
    length,
    posexplode,
    unix_micros,
    when,
)

from vaultmere.functions.masks import VISIBLE_CHARACTERS
from vaultmere.sources.literals import literal_table

# Regex that each customer identifier must match in full.
IDENTIFIER_FORMATS = {
    "email": r"[^@ ]+@[^@ ]+",
    "phone": r"\+1-\d{3}-\d{3}-\d{4}",
    "ssn": r"\d{9}",
    "zip": r"\d{5}",
}


def profile_columns(df: DataFrame) -> DataFrame:
    """Return row, null, exact distinct, top-value and padded-value counts for each column.

    A single scan computes value frequencies for all columns; every statistic derives from them.
    """
    string_values = array(*(_cast_to_string(name, dtype) for name, dtype in df.dtypes))
    value, count = col("value"), col("count")
    statistics = (
        df.select(posexplode(string_values).alias("position", "value"))
        .groupBy("position", "value")
        .count()
        .groupBy("position")
        .agg(
            F.sum(count).alias("row_count"),
            F.sum(when(value.isNull(), count)).alias("null_count"),
            F.count(value).alias("distinct_count"),
            F.max(when(value.isNotNull(), count)).alias("top_value_count"),
            F.sum(when(value.startswith(" ") | value.endswith(" "), count)).alias(
                "padded_count"
            ),
            F.max(length(value)).alias("max_length"),
        )
    )

    column_metadata = [
        (i, name, dtype == "string") for i, (name, dtype) in enumerate(df.dtypes)
    ]
    schema = "position int, column_name string, is_text boolean"
    count_columns = ["row_count", "null_count", "distinct_count", "top_value_count"]
    return (
        literal_table(df.sparkSession, column_metadata, schema)
        .join(statistics, "position", "left")
        .fillna(0, [*count_columns, "padded_count"])
        .select(
            "column_name",
            *count_columns,
            when(col("is_text"), col("padded_count")).alias("padded_count"),
            when(col("is_text"), col("max_length")).alias("max_length"),
        )
    )


def _cast_to_string(column: str, dtype: str) -> Column:
    # Compare timestamps as epoch microseconds: local time strings are ambiguous when DST ends.
    return (unix_micros(column) if dtype == "timestamp" else col(column)).cast("string")


def find_malformed_identifiers(customers: DataFrame) -> DataFrame:
    """Report each malformed email, phone, SSN or ZIP, and whether masking leaves it all visible."""
    lengths_if_malformed = [
        when(~col(field).rlike(rf"\A{pattern}\z"), length(field)).alias(field)
        for field, pattern in IDENTIFIER_FORMATS.items()
    ]
    is_too_short = col("value_length").between(1, VISIBLE_CHARACTERS)
    return (
        customers.select("customer_id", *lengths_if_malformed)
        .unpivot("customer_id", None, "field_name", "value_length")
        .filter(isnotnull("value_length"))
        .withColumn(
            "mask_reveals_all", col("field_name").isin("ssn", "phone") & is_too_short
        )
    )
