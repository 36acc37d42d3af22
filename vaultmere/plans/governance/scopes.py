"""Match tags and grants on a catalog, schema or table to the objects it contains.

A scope is a struct of name parts starting at the catalog, with nulls below the object's level.
Exploding each object into its few enclosing scopes turns a containment check into an equi-join.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, concat_ws, get, lit, posexplode, struct

LEVELS = ["catalog", "schema", "table", "column"]
TABLE_NAME_PARTS = ("catalog_name", "schema_name", "table_name")
COLUMN_NAME_PARTS = (*TABLE_NAME_PARTS, "column_name")


def scope(*name_parts: Column | str) -> Column:
    """Build a scope struct with one field per name part."""
    columns = (col(part) if isinstance(part, str) else part for part in name_parts)
    return struct(*(column.alias(level) for column, level in zip(columns, LEVELS)))


def with_enclosing_scopes(objects: DataFrame, *name_parts: Column | str) -> DataFrame:
    """Explode each object into its own `scope` and its ancestors'; `depth` is 0 for the catalog."""
    null_part = lit(None).cast("string")
    scopes = [
        scope(*name_parts[:prefix_len], *[null_part] * (len(name_parts) - prefix_len))
        for prefix_len in range(1, len(name_parts) + 1)
    ]
    return objects.select("*", posexplode(array(*scopes)).alias("depth", "scope"))


def level_name(depth: Column | str) -> Column:
    """Map a scope depth to `catalog`, `schema`, `table` or `column`."""
    return get(lit(LEVELS), depth)


def table_full_name() -> Column:
    """Build the fully qualified `catalog.schema.table` name from the three name columns."""
    return concat_ws(".", *TABLE_NAME_PARTS).alias("table_full_name")
