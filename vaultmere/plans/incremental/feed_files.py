"""Ingest the source system's batch files and check each file for completeness."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    conv,
    count,
    count_if,
    isnotnull,
    isnull,
    lit,
    max_by,
    min_by,
    sha2,
    substring,
    when,
    zeroifnull,
)

from vaultmere.functions.money import RAW_TOTAL_TYPE
from vaultmere.operators.joins import skew_join
from vaultmere.session import run_concurrently
from vaultmere.sources.feed import (
    DETAIL_LAYOUT,
    is_control_line,
    extract_account_id,
    parse_lines,
)
from vaultmere.sources.scratch import materialize_if_needed
from vaultmere.sources.warehouse import Table, Warehouse

BRONZE_FEED = Table(
    "bronze", "transaction_feed", "Well-formed batch file lines, typed.", ("line_id",)
)
MALFORMED = Table(
    "bronze",
    "transaction_feed_quarantine",
    "Batch file lines that fit no layout.",
    ("line_id",),
)


def ingest_lines(warehouse: Warehouse, lines: DataFrame) -> None:
    """Append new well-formed lines to bronze and new malformed lines to the quarantine table."""
    parsed = parse_lines(lines)
    metadata_columns = ["line_id", "file_name", "received_at"]
    account_id = extract_account_id().alias("account_id")
    lines_by_table = {
        BRONZE_FEED: parsed.filter("well_formed").select(
            *metadata_columns, *DETAIL_LAYOUT
        ),
        MALFORMED: parsed.filter("NOT well_formed").select(
            *metadata_columns, "raw_line", account_id
        ),
    }
    appends = (
        partial(warehouse.append_missing, table, df)
        for table, df in lines_by_table.items()
    )
    run_concurrently(warehouse.spark, appends)


def read_ingested_lines(warehouse: Warehouse) -> DataFrame:
    """Read all ingested and quarantined lines, with parsed values for the well-formed ones."""
    well_formed = warehouse.read(BRONZE_FEED).withColumn("well_formed", lit(True))
    malformed = (
        warehouse.read(MALFORMED)
        .drop("account_id")
        .withColumn("well_formed", lit(False))
    )
    lines = well_formed.unionByName(malformed, allowMissingColumns=True)
    return lines.select("line_id", "file_name", "well_formed", *DETAIL_LAYOUT)


def reconcile_control_totals(lines: DataFrame) -> DataFrame:
    """Reconcile each file's detail count and amount total against its last trailer record."""
    trailer_line_id = when(isnotnull("trailer_count"), col("line_id"))
    file_totals = (
        parse_lines(lines)
        .groupBy("file_name")
        .agg(
            count_if("well_formed").alias("detail_count"),
            count_if(~col("well_formed")).alias("malformed_count"),
            zeroifnull(F.sum("amount")).cast(RAW_TOTAL_TYPE).alias("amount_total"),
            max_by("trailer_count", trailer_line_id).alias("trailer_count"),
            max_by("trailer_total", trailer_line_id).alias("trailer_total"),
        )
    )
    is_balanced = (
        (col("detail_count") == col("trailer_count"))
        & (col("amount_total") == col("trailer_total"))
        & (col("malformed_count") == 0)
    )
    status = when(isnull("trailer_count"), "NO_TRAILER").when(is_balanced, "BALANCED")
    return file_totals.withColumn("status", status.otherwise("MISMATCH"))


def find_duplicate_files(lines: DataFrame) -> DataFrame:
    """Return files with exactly the same records as an earlier file, ignoring record order.

    A file's fingerprint sums the leading 120 bits of each record's SHA-256 hash. The sums can be
    partially aggregated per partition, which avoids shuffling a whole file to one executor.
    """
    digest = sha2("raw_line", 256)
    hash_parts = (
        conv(substring(digest, start, 15), 16, 10).cast("decimal(28,0)")
        for start in (1, 16)
    )
    file_fingerprints = materialize_if_needed(
        lines.filter(~is_control_line())
        .groupBy("file_name")
        .agg(
            count("*").alias("record_count"),
            F.min("received_at").alias("received_at"),
            F.min("line_id").alias("_first_line"),
            array(*map(F.sum, hash_parts)).alias("_fingerprint"),
        )
    )
    original_files = file_fingerprints.groupBy("_fingerprint").agg(
        min_by("file_name", "_first_line").alias("original_file_name")
    )
    return (
        skew_join(file_fingerprints, original_files, "_fingerprint")
        .filter("file_name != original_file_name")
        .select("file_name", "original_file_name", "record_count", "received_at")
    )
