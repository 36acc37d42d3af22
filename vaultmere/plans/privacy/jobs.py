"""Entry points for the privacy jobs."""

import os
import secrets
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat, lit

from vaultmere.operators.combine import union_with_labels
from vaultmere.plans.governance import tags
from vaultmere.plans.medallion import batch, gold, silver
from vaultmere.plans.privacy import discovery, exports, retention
from vaultmere.session import run_concurrently
from vaultmere.settings import CATALOG, RUN_TIME
from vaultmere.sources.extracts import LoadedSource, Source, extracts_dir, read_extract
from vaultmere.sources.scratch import materialize
from vaultmere.sources.warehouse import ERASED_IDS, Warehouse
from vaultmere.streaming import jobs as streams
from vaultmere.streaming.transactions import ALERTS, STREAM_SILVER

SECRET_VARIABLE = "VAULTMERE_TOKEN_SECRET"


class MissingSecretError(ValueError):
    """Raised when tokenization is requested without a secret."""


def pii_discovery_scan(
    spark: SparkSession, source: Source, catalog: str = CATALOG
) -> DataFrame:
    """Scan all string columns of the main extracts for emails, phone numbers and SSNs.

    `is_tagged` indicates whether the corresponding silver column is tagged as PII.
    """
    scans = {
        entity.raw_table.name: discovery.scan_text_columns(
            entity.read_raw(spark, source)
        )
        for entity in silver.ENTITIES
    }
    tagged_columns = (
        tags.pii_columns(read_extract(spark, source, "catalog_tags"))
        .filter((col("catalog_name") == catalog) & (col("schema_name") == "silver"))
        .select(concat("table_name", lit("_raw")), "column_name", lit(True))
        .toDF("table_name", "column_name", "is_tagged")
    )
    findings = union_with_labels("table_name", scans).join(
        tagged_columns, ["table_name", "column_name"], "left"
    )
    return findings.fillna({"is_tagged": False})


def audit_text_redaction(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Redact PII that staff pasted into audit log commands and write the result."""
    redacted = discovery.redact_commands(read_extract(spark, source, "audit_log"))
    return Warehouse(spark, output_dir).replace(discovery.REDACTED_COMMANDS, redacted)


def reidentification_risk(
    spark: SparkSession, source: Source, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Measure k-anonymity by birth decade and location, quasi-identifiers that are not masked."""
    return discovery.compute_anonymity_groups(
        silver.CUSTOMERS.read(spark, source, run_time)
    )


def pseudonymized_export(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    run_time: datetime = RUN_TIME,
    secret: str | None = None,
) -> DataFrame:
    """Export transactions for analysts, with customer and account IDs tokenized deterministically.

    The secret comes from the argument or from `VAULTMERE_TOKEN_SECRET`. It has no default,
    because anyone who knows it can reverse tokens by brute-forcing the IDs.
    """
    export_df = exports.pseudonymize(
        *silver.read_all(spark, source, run_time), _require_secret(secret)
    )
    return Warehouse(spark, output_dir).replace(exports.PSEUDONYMIZED, export_df)


def customers_test_copy(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Write a test copy of the customer master with real keys and deterministic synthetic PII."""
    synthetic_df = exports.with_synthetic_pii(
        silver.CUSTOMERS.read(spark, source, run_time), run_time
    )
    return Warehouse(spark, output_dir).replace(exports.TEST_CUSTOMERS, synthetic_df)


def accounts_test_copy(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Write test accounts with real keys and owners and deterministic synthetic details."""
    synthetic_df = exports.with_synthetic_account_details(
        silver.ACCOUNTS.read(spark, source)
    )
    return Warehouse(spark, output_dir).replace(exports.TEST_ACCOUNTS, synthetic_df)


def transactions_test_copy(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Write synthetic payments with real keys, so that load tests reproduce production skew."""
    synthetic_df = exports.with_synthetic_payments(
        silver.TRANSACTIONS.read(spark, source), run_time
    )
    return Warehouse(spark, output_dir).replace(exports.TEST_TRANSACTIONS, synthetic_df)


def customer_dossier_export(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Export all data on each customer as one unmasked JSON line, for subject access requests."""
    dossiers = exports.build_dossiers(*silver.read_all(spark, source, run_time))
    return Warehouse(spark, output_dir).replace(exports.DOSSIERS, dossiers)


def retention_purge(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Erase and log customers whose accounts are all closed and have been inactive for 90 days.

    Silver and gold tables missing from `output_dir` are first built from the source extracts.
    """
    warehouse = Warehouse(spark, output_dir)
    silver.ensure_stored(warehouse, source, run_time)
    gold_dfs = gold.build_all(*silver.stored(warehouse))
    warehouse.replace_all(
        {t: df for t, df in gold_dfs.items() if not warehouse.exists(t)}
    )
    erasures = retention.record_due_erasures(warehouse, run_time)
    tables = [
        table for table in warehouse.tables() if table.layer in ("silver", "gold")
    ]
    retention.purge_erased_records(warehouse, tables)
    return erasures


def erasure_verification(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    run_time: datetime = RUN_TIME,
    secret: str | None = None,
) -> DataFrame:
    """Erase due customers from every table, reload, and count their records before and after.

    Tables missing from `output_dir` are built first. The secret must match the one used for the
    pseudonymized export there; a temporary warehouse defaults to a random secret.
    """
    warehouse = Warehouse(spark, output_dir)
    secret = _require_secret(secret if output_dir else secret or secrets.token_hex())
    is_fresh_build = batch.ensure_built(
        warehouse, source, run_time
    ) and not warehouse.exists(ERASED_IDS)
    builder_source = source
    if is_fresh_build and not isinstance(source, LoadedSource):
        # Reuse silver: it holds exactly what streams and exports would derive from the extracts.
        builder_source = LoadedSource(extracts_dir(source), warehouse.folder.location)
    builders = {
        STREAM_SILVER: partial(
            streams.stream_silver_transactions, target=STREAM_SILVER
        ),
        ALERTS: streams.stream_fraud_alerts,
        exports.DOSSIERS: customer_dossier_export,
        exports.PSEUDONYMIZED: partial(pseudonymized_export, secret=secret),
    }
    builder_args = spark, builder_source, warehouse.folder.location, run_time
    pending_builders = (
        build for table, build in builders.items() if not warehouse.exists(table)
    )
    run_concurrently(
        spark, [partial(build, *builder_args) for build in pending_builders]
    )

    medallion_tables = (
        t for layer in ("bronze", "silver", "gold") for t in batch.DATA_TABLES[layer]
    )
    tables = {(table.layer, table.name): table for table in medallion_tables}
    tables |= {
        ("quarantine", entity.table.name): entity.quarantine
        for entity in silver.ENTITIES
    }
    tables |= {(table.layer.removesuffix("s"), table.name): table for table in builders}
    scan_tables = partial(retention.search_for_traces, warehouse, tables, secret)

    retention.record_due_erasures(warehouse, run_time)
    before_df = materialize(scan_tables("before"))
    # Collects only one row per table.
    stats_by_table = {
        tables[row.layer, row.table_name]: row.census for row in before_df.collect()
    }
    retention.purge_erased_records(
        warehouse, warehouse.tables(), secret, stats_by_table
    )
    if unpurged := scan_tables("left").drop("census").filter("traces_left > 0").first():
        raise RuntimeError(
            f"erased customers remain in {unpurged.layer} table {unpurged.table_name}"
        )
    batch.BatchJob(warehouse, source, run_time).run()
    report = before_df.join(scan_tables("after"), ["layer", "table_name"]).drop(
        "census"
    )
    return warehouse.replace(retention.VERIFICATION, report)


def _require_secret(secret: str | None) -> str:
    if not (secret := secret or os.environ.get(SECRET_VARIABLE)):
        raise MissingSecretError(f"pass a secret or set {SECRET_VARIABLE}")
    return secret
