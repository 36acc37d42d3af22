"""Queries over the table dependency graph built from lineage records."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    isnotnull,
    lit,
    min_by,
    struct,
    unix_micros,
)

from vaultmere.operators import graph
from vaultmere.operators.joins import skew_join
from vaultmere.sources.scratch import materialize, materialize_if_needed

SOURCE = "source_table_full_name"
TARGET = "target_table_full_name"


def dependency_edges(lineage: DataFrame) -> DataFrame:
    """Return the distinct (`src`, `dst`) edges in the lineage history, excluding self-loops."""
    return graph.simplify_edges(lineage.select(SOURCE, TARGET).toDF("src", "dst"))


def recent_writes(lineage: DataFrame, catalog: str, limit: int = 200) -> DataFrame:
    """Return the latest lineage records whose target is in `catalog`."""
    return (
        lineage.filter(col("target_table_catalog") == catalog)
        .orderBy(desc("event_time"), desc("record_id"))
        .select(SOURCE, TARGET, "source_type", "target_type", "event_time")
        .limit(limit)
    )


def last_writes(lineage: DataFrame) -> DataFrame:
    """Return `table_full_name` and `last_written_at` for each table with a recorded write."""
    writes = lineage.filter(isnotnull(TARGET)).groupBy(
        col(TARGET).alias("table_full_name")
    )
    return writes.agg(F.max("event_time").alias("last_written_at"))


def find_stale_tables(lineage: DataFrame) -> DataFrame:
    """Find tables whose last write is older than that of a direct upstream source."""
    edges = graph.with_endpoint_values(
        materialize_if_needed(dependency_edges(lineage)), last_writes(lineage)
    )
    edges = edges.toDF("src", "dst", "source_written_at", "last_written_at")
    newest_first = struct(-unix_micros("source_written_at"), "src")
    return (
        edges.filter(col("source_written_at") > col("last_written_at"))
        .groupBy(col("dst").alias("table_full_name"), "last_written_at")
        .agg(
            count("*").alias("newer_source_count"),
            min_by("src", newest_first).alias("newest_source"),
            F.max("source_written_at").alias("source_written_at"),
        )
    )


def downstream_pairs(lineage: DataFrame) -> DataFrame:
    """Return every upstream-downstream table pair with its shortest path length."""
    paths = graph.shortest_paths(dependency_edges(lineage))
    return paths.toDF("upstream_table", "downstream_table", "hop_count")


def pii_exposure(lineage: DataFrame, pii_tables: DataFrame) -> DataFrame:
    """Return the tables downstream of PII, with their PII source count and nearest source."""
    return (
        graph.shortest_paths(dependency_edges(lineage), sources=pii_tables)
        .groupBy(col("dst").alias("table_full_name"))
        .agg(
            count("*").alias("pii_source_count"),
            min_by("src", struct("hops", "src")).alias("nearest_source"),
            F.min("hops").alias("hop_count"),
        )
        .join(pii_tables.withColumn("is_tagged", lit(True)), "table_full_name", "left")
        .fillna({"is_tagged": False})
    )


def build_order(lineage: DataFrame) -> DataFrame:
    """Assign each table a build unit and level, so that every unit follows its dependencies.

    Tables in a dependency cycle (a strongly connected component) form one unit, named after the
    table that sorts first.
    """
    edges = materialize(dependency_edges(lineage))
    tables = materialize(
        graph.distinct_nodes(edges)
        .join(graph.strongly_connected_components(edges), "node", "left")
        .select("node", coalesce("component", "node").alias("unit"))
    )
    unit_edges = graph.with_endpoint_values(edges, tables).select("of_src", "of_dst")
    levels = graph.longest_path_depths(unit_edges.toDF("src", "dst"))
    units = (
        tables.groupBy("unit")
        .agg(F.min("node").alias("unit_name"), count("*").alias("unit_size"))
        .join(levels.toDF("unit", "build_level"), "unit", "left")
        .fillna({"build_level": 0})
    )
    return skew_join(tables.toDF("table_full_name", "unit"), units, "unit").drop("unit")
