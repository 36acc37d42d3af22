"""Convert small Python collections, such as a policy, to DataFrames and map literals."""

import json
from collections.abc import Iterable, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import from_json, lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def literal_table(
    spark: SparkSession, rows: Iterable[Sequence], schema_ddl: str
) -> DataFrame:
    """Return the rows as a DataFrame of known size that can be read without a Python worker."""
    schema = StructType.fromDDL(schema_ddl)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def literal_map(entries: Mapping[str, object], value_type: str) -> Column:
    """Return the entries as a constant map column."""
    return from_json(lit(json.dumps(entries)), f"map<string, {value_type}>")
