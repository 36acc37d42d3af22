"""Table constraints, validated against the data because Parquet does not enforce them."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    count_distinct,
    count_if,
    isnotnull,
    isnull,
    lit,
    when,
    zeroifnull,
)
from pyspark.sql.types import StructType


@dataclass(frozen=True)
class Rule:
    """A named row-level constraint. The `holds` predicate never evaluates to null."""

    name: str
    holds: Column


def not_null(*columns: str) -> list[Rule]:
    """Build one NOT NULL rule per column, named `null_<column>`."""
    return [Rule(f"null_{column}", isnotnull(column)) for column in columns]


def check(name: str, column: str, condition: Callable[[Column], Column]) -> Rule:
    """Build a CHECK rule on one column. As in SQL, null values pass."""
    value = col(column)
    return Rule(name, value.isNull() | condition(value))


def all_rules_pass(rules: Sequence[Rule]) -> Column:
    """Return a predicate for rows that pass every rule, suitable for Parquet filter pushdown."""
    return reduce(and_, (rule.holds for rule in rules))


def failed_rule_names(rules: Sequence[Rule]) -> Column:
    """Return the sorted, comma-separated names of the rules that a row violates."""
    sorted_rules = sorted(rules, key=lambda rule: rule.name)
    return concat_ws(",", *(when(~rule.holds, rule.name) for rule in sorted_rules))


def find_violations(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Return the rows that violate any rule, with an added `reasons` column."""
    return df.filter(~all_rules_pass(rules)).withColumn(
        "reasons", failed_rule_names(rules)
    )


def violation_counts(rules: Sequence[Rule]) -> list[Column]:
    """Return one aggregate per rule that counts its violations, aliased to the rule name."""
    return [count_if(~rule.holds).alias(rule.name) for rule in rules]


def duplicate_row_count(key: str) -> Column:
    """Return an aggregate that counts rows in excess of one per primary key value."""
    return count("*") - count_distinct(key)


def count_with_orphans(
    child: DataFrame, parent: DataFrame, key: str, *counts: Column
) -> DataFrame:
    """Summarize `child` in one scan as a single row of `row_count`, `orphan_count` and `counts`.

    An orphan has a non-null foreign key with no match in `parent`. Rows are aggregated per key
    before the join, so a parent with many children does not cause skew.
    """
    key_counts = child.groupBy(key).agg(count("*").alias("row_count"), *counts)
    parent_keys = parent.select(key).distinct().withColumn("_found", lit(True))
    is_orphan = isnotnull(key) & isnull("_found")
    return (
        key_counts.join(parent_keys, key, "left")
        .withColumn("orphan_count", when(is_orphan, col("row_count")))
        .agg(
            *(
                zeroifnull(F.sum(c)).alias(c)
                for c in [*key_counts.columns[1:], "orphan_count"]
            )
        )
    )


def conform_to_schema(df: DataFrame, schema: str, *extra_cols: str) -> DataFrame:
    """Select and cast the columns of a DDL schema in schema order, followed by `extra_cols`."""
    fields = StructType.fromDDL(schema)
    casts = (
        f"CAST({field.name} AS {field.dataType.simpleString()})" for field in fields
    )
    return df.selectExpr(*casts, *extra_cols)
