"""Detect masking gaps using column-level lineage."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat_ws, isnull, lit, struct, when

from vaultmere.operators.graph import nearest_sources
from vaultmere.operators.joins import skew_join

_NAME_PARTS = ("table_full_name", "column_name")


def find_masking_gaps(column_lineage: DataFrame, columns: DataFrame) -> DataFrame:
    """Return one row per column and missing upstream mask, with the nearest source of that mask."""
    endpoint_columns = [
        f"{side}_{name}" for side in ("source", "target") for name in _NAME_PARTS
    ]
    edges = column_lineage.dropna(subset=endpoint_columns).select(
        _column_ref(*endpoint_columns[:2]), _column_ref(*endpoint_columns[2:])
    )
    table_name = concat_ws(".", "catalog_name", "schema_name", "table_name")
    column_masks = columns.select(
        _column_ref(table_name, "column_name").alias("node"), "mask_name"
    )
    downstream = nearest_sources(edges.toDF("src", "dst"), column_masks.dropna())

    gap = when(isnull("is_known"), "uncatalogued").when(isnull("mask_name"), "unmasked")
    return (
        skew_join(
            downstream, column_masks.withColumn("is_known", lit(True)), "node", "left"
        )
        .filter(~col("kind").eqNullSafe(col("mask_name")))
        .select(
            "node.*",
            col("kind").alias("lost_mask"),
            col("source.table_full_name").alias("source_table"),
            col("source.column_name").alias("source_column"),
            col("hops").alias("hop_count"),
            col("mask_name").alias("current_mask"),
            gap.otherwise("other_mask").alias("gap"),
        )
    )


def _column_ref(*name_parts: Column | str) -> Column:
    return struct(*name_parts).cast(
        "struct<table_full_name: string, column_name: string>"
    )
