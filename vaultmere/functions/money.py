"""Exact decimal arithmetic for monetary amounts and percentages."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import try_divide

AMOUNT_TYPE = "decimal(12,2)"
TOTAL_TYPE = "decimal(23,2)"
GRAND_TOTAL_TYPE = "decimal(33,2)"
RAW_TOTAL_TYPE = "decimal(25,2)"


def total(amount: Column | str) -> Column:
    """Sum amounts or subtotals, returning null if there are no non-null values."""
    return F.sum(amount).cast(TOTAL_TYPE)


def mean(total_amount: Column | str, count: Column | str) -> Column:
    """Divide a total by its count, rounding half up to the nearest cent.

    Spark's `avg` keeps only six decimal places, so it can be off by a cent for large groups.
    """
    return try_divide(total_amount, count).cast("decimal(13,2)")


def percent(numerator: Column, denominator: Column) -> Column:
    """Return a ratio of counts as a two-decimal percentage, or null if `denominator` is zero."""
    return try_divide(numerator.cast("decimal(20,0)") * 100, denominator).cast(
        "decimal(5,2)"
    )
