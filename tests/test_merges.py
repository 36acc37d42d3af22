"""Merges into stored tables are idempotent and recover from partial failures."""

from decimal import Decimal

import pytest

from tests.helpers import (
    account,
    assert_matches_sql,
    collect_multiset,
    customer,
    append_to_extract,
    failing_writes_to,
    transaction,
    collect_tuples,
    parse_utc,
    write_extracts,
)
from vaultmere.functions.fraud_rule import FraudRule
from vaultmere.plans.incremental import (
    accounts,
    activity,
    feed_files,
    jobs,
    refresh,
    transactions,
)
from vaultmere.plans.medallion import gold, silver
from vaultmere.plans.medallion.batch import BatchJob
from vaultmere.plans.quality.checks import DQ_RESULTS
from vaultmere.registry import JOBS
from vaultmere.settings import RUN_TIME
from vaultmere.sources.extracts import LoadedSource


def make_feed_lines(lines_by_id):
    """Build feed records from raw lines keyed by line ID. Malformed lines are synthetic."""
    return [
        {
            "line_id": line_id,
            "file_name": "f",
            "received_at": parse_utc("2025-07-02"),
            "raw_line": line,
        }
        for line_id, line in lines_by_id.items()
    ]


@pytest.mark.parametrize(
    ("job", "last_written"),
    [
        ("transaction_feed_ingest", feed_files.MALFORMED),
        ("transactions_upsert", transactions.REJECTED),
        ("monthly_summary_refresh", transactions.REJECTED),
        ("accounts_cdc_merge", accounts.QUARANTINE),
    ],
)
def test_rerun_is_idempotent_after_failure_and_success(
    spark, awkward_source, warehouse, output, job, last_written
):
    with failing_writes_to(last_written):
        JOBS[job](spark, awkward_source, output)
    JOBS[job](spark, awkward_source, output)
    quarantined = collect_multiset(warehouse.read(last_written))

    assert_matches_sql(JOBS[job](spark, awkward_source, output), awkward_source, job)
    assert quarantined and collect_multiset(warehouse.read(last_written)) == quarantined


def test_rerun_recovers_from_failure_between_gold_and_silver_writes(
    spark, warehouse, output, tmp_path
):
    source = write_extracts(
        tmp_path / "source",
        accounts_raw=[account(1, 1), account(2, 1)],
        transactions_raw=[
            transaction(7, 1, at="2025-05-31"),
            transaction(8, 2, at="2025-04-01"),
        ],
    )
    jobs.monthly_summary_refresh(spark, source, output)
    rows_before = collect_multiset(warehouse.read(transactions.TARGET))

    correction = "D|7|2|2025-06-01 00:00:00|5.00|USD||||USA"
    append_to_extract(source, "transaction_feed", make_feed_lines({1: correction}))
    with failing_writes_to(transactions.TARGET):
        jobs.monthly_summary_refresh(spark, source, output)
    assert collect_multiset(warehouse.read(transactions.TARGET)) == rows_before

    summary_df = jobs.monthly_summary_refresh(spark, source, output)
    assert sorted(
        collect_tuples(
            summary_df.select("account_id", "txn_month", "total_amount", "touched")
        )
    ) == [
        (2, parse_utc("2025-04-01"), Decimal("10.00"), False),
        (2, parse_utc("2025-06-01"), Decimal("5.00"), True),
    ]


def test_late_feed_line_does_not_overwrite_newer_record(
    spark, warehouse, output, tmp_path
):
    line_template = "D|7|1|2025-06-01 00:00:00|{}|USD||||USA"
    initial_feed = make_feed_lines({5: line_template.format("5.00")})
    source = write_extracts(tmp_path / "source", transaction_feed=initial_feed)
    jobs.transactions_upsert(spark, source, output)
    late_lines = {
        4: line_template.format("4.00"),
        6: line_template.format("-6.00"),
        7: line_template.format("seven"),
    }
    append_to_extract(source, "transaction_feed", make_feed_lines(late_lines))

    merged_df = jobs.transactions_upsert(spark, source, output)
    assert collect_tuples(merged_df.select("amount", "outcome")) == [
        (Decimal("5.00"), "inserted")
    ]
    rejected_df = warehouse.read(transactions.REJECTED).select("line_id", "reasons")
    assert dict(collect_tuples(rejected_df)) == {
        6: "chk_transactions_amount",
        7: "malformed_line",
    }


def test_refreshed_rollups_match_full_rebuild_after_failure(
    spark, awkward_source, warehouse, output
):
    rows_before = collect_multiset(
        JOBS["silver_accounts"](spark, awkward_source, output)
    )
    with failing_writes_to(accounts.TARGET):
        jobs.customer_360_refresh(spark, awkward_source, output)
    assert collect_multiset(warehouse.read(accounts.TARGET)) == rows_before

    jobs.customer_360_refresh(spark, awkward_source, output)
    assert (
        jobs.customer_360_refresh(spark, awkward_source, output)
        .filter("changed")
        .isEmpty()
    )
    assert_matches_sql(
        accounts.read_merged_accounts(warehouse), awkward_source, "accounts_cdc_merge"
    )
    customers_df, _, transactions_df = silver.read_all(spark, awkward_source)
    rebuilt_df = gold.customer_360(
        customers_df, silver.ACCOUNTS.stored(warehouse), transactions_df
    )
    assert collect_multiset(warehouse.read(gold.CUSTOMER_360)) == collect_multiset(
        rebuilt_df
    )


@pytest.mark.parametrize("broadcast_limit", ["10m", "-1"])
def test_gold_tables_match_full_rebuild_after_each_merge(
    spark, awkward_source, warehouse, output, set_conf, broadcast_limit
):
    set_conf({"spark.sql.autoBroadcastJoinThreshold": broadcast_limit})
    silver.ensure_stored(warehouse, awkward_source, RUN_TIME)
    initial_gold = warehouse.replace_all(gold.build_all(*silver.stored(warehouse)))

    for merge_job in (jobs.transactions_upsert, jobs.accounts_cdc_merge):
        merge_job(spark, awkward_source, output)
        for table, rebuilt_df in gold.build_all(*silver.stored(warehouse)).items():
            refreshed = collect_multiset(warehouse.read(table).drop("touched"))
            assert refreshed == collect_multiset(
                rebuilt_df
            ) and refreshed != collect_multiset(initial_gold[table])


def test_merge_refreshes_independently_built_gold_table(
    spark, awkward_source, warehouse, output
):
    before_df = JOBS["customer_360"](spark, awkward_source, output)
    jobs.accounts_cdc_merge(spark, awkward_source, output)
    changes_df = refresh.rollup_changes(before_df, warehouse.read(gold.CUSTOMER_360))
    assert_matches_sql(changes_df, awkward_source, "customer_360_refresh")


def test_jobs_are_consistent_on_warehouse_with_custom_fraud_thresholds(
    spark, awkward_source, warehouse, output
):
    rule = FraudRule(high_limit=5000, foreign_limit=2000)
    BatchJob(warehouse, awkward_source, fraud_rule=rule).run()
    jobs.medallion_incremental_run(spark, awkward_source, output)

    merged_df = silver.TRANSACTIONS.stored(warehouse).drop("_ingested_at")
    assert max(collect_multiset(merged_df.select("transaction_id")).values()) == 1
    assert collect_multiset(merged_df) == collect_multiset(
        merged_df.withColumns(rule.flags())
    )
    for table, rebuilt_df in gold.build_all(*silver.stored(warehouse)).items():
        assert collect_multiset(
            spark.table(warehouse.sql_name(table))
        ) == collect_multiset(rebuilt_df)

    loaded_source = LoadedSource(awkward_source, output)
    assert collect_multiset(
        JOBS["transactions_deduplicated"](spark, loaded_source).drop("copy_count")
    ) == collect_multiset(merged_df)
    dq_metrics = dict(
        collect_tuples(warehouse.read(DQ_RESULTS).select("check_name", "metric_value"))
    )
    orphan_counts_df = (
        JOBS["orphan_records"](spark, loaded_source)
        .groupBy("child_table")
        .sum("orphan_count")
    )
    assert dict(collect_tuples(orphan_counts_df)) == {
        "accounts": dq_metrics["orphan_accounts_missing_customer"],
        "transactions": dq_metrics["orphan_transactions_missing_account"],
    }


def test_later_owner_change_does_not_rescan_transactions(
    spark, warehouse, output, tmp_path
):
    source = write_extracts(
        tmp_path / "source",
        customers_raw=[customer(1), customer(2)],
        accounts_raw=[account(10, 1)],
        transactions_raw=[transaction(7, 10), transaction(8, 10, at="2025-01-01")],
    )
    silver.ensure_stored(warehouse, source, RUN_TIME)
    jobs.customer_360_refresh(spark, source, output)
    version = warehouse.version(activity.ACCOUNT_MONTHS)
    for file in (tmp_path / "warehouse/silver/transactions").rglob("*.parquet"):
        file.write_bytes(b"made unreadable for the test")

    append_to_extract(
        source,
        "account_changes",
        [account(10, 2, change_id=1, op="U", changed_at=RUN_TIME)],
    )
    rollups_df = jobs.customer_360_refresh(spark, source, output)
    assert dict(
        collect_tuples(rollups_df.select("customer_id", "total_txn_count"))
    ) == {1: 0, 2: 2}
    assert warehouse.version(activity.ACCOUNT_MONTHS) == version
