"""Streaming jobs produce the expected rows regardless of batching, input order or restarts."""

import time
from concurrent.futures import ThreadPoolExecutor
from datetime import timedelta
from pathlib import Path

import pytest

from tests.awkward_data import generate_edge_case_extracts
from tests.helpers import (
    assert_matches_sql,
    append_to_extract,
    failing_writes_to,
    get_expected_rows,
    transaction,
    collect_tuples,
    parse_utc,
    write_extracts,
)
from vaultmere.plans.incremental import accounts
from vaultmere.plans.medallion import gold
from vaultmere.registry import JOBS
from vaultmere.streaming import denials, jobs, sandbox_copies, transactions
from vaultmere.streaming.runner import Schedule


@pytest.mark.parametrize(
    ("job", "streamed", "crash_at"),
    [
        ("stream_silver_transactions", ["transactions_raw"], transactions.REJECTED),
        ("stream_fraud_alerts", ["transactions_raw"], transactions.ALERTS),
        ("stream_monthly_summary", ["transactions_raw"], gold.MONTHLY_SUMMARY),
        ("stream_velocity_windows", ["transactions_raw"], transactions.BURSTS),
        ("stream_account_changes", ["account_changes"], accounts.QUARANTINE),
        ("stream_denied_access", ["audit_log"], denials.BURSTS),
        (
            "stream_pii_copy_alerts",
            ["audit_log", "table_lineage"],
            sandbox_copies.ALERTS,
        ),
    ],
)
def test_stream_recovers_from_crash_with_out_of_order_batches(
    spark, tmp_path, output, job, streamed, crash_at
):
    extracts = generate_edge_case_extracts(seed=2)
    first_batch = {name: extracts[name][::3] for name in streamed}
    source = write_extracts(tmp_path / "source", **extracts | first_batch)

    def run_stream():
        return JOBS[job](spark, source, output, schedule=Schedule(files_per_batch=1))

    run_stream()
    for name in streamed:
        append_to_extract(source, name, extracts[name][1::3])
        append_to_extract(source, name, extracts[name][2::3])
    with failing_writes_to(crash_at):
        run_stream()

    assert get_expected_rows(
        source, job
    ), "the input should give the stream something to find"
    assert_matches_sql(run_stream(), source, job)


def test_late_denial_event_merges_two_bursts(spark, tmp_path, output):
    start = parse_utc("2025-01-31T23:55")

    def make_denial_events(*minutes):
        base_event = {
            "user_identity": {"email": "U@staff.example"},
            "response": {"status_code": 403},
        }
        return [
            base_event
            | {"event_id": minute, "event_time": start + timedelta(minutes=minute)}
            for minute in minutes
        ]

    def run_and_collect_bursts():
        bursts_df = jobs.stream_denied_access(spark, source, output)
        return sorted(collect_tuples(bursts_df.select("burst_start", "denied_count")))

    source = write_extracts(
        tmp_path / "source", audit_log=make_denial_events(*range(5), *range(14, 19))
    )
    assert run_and_collect_bursts() == [(start, 5), (start + timedelta(minutes=14), 5)]
    append_to_extract(source, "audit_log", make_denial_events(9))
    assert run_and_collect_bursts() == [(start, 11)]


def test_late_batch_completes_window_across_month_boundary(spark, tmp_path, output):
    february_transactions = [
        transaction(n, 1, at="2025-02-01T00:04:59") for n in range(4)
    ]
    source = write_extracts(tmp_path / "source", transactions_raw=february_transactions)
    assert jobs.stream_velocity_windows(spark, source, output).isEmpty()

    append_to_extract(
        source, "transactions_raw", [transaction(9, 1, at="2025-01-31T23:55")]
    )
    bursts_df = jobs.stream_velocity_windows(spark, source, output)
    assert collect_tuples(bursts_df.select("window_start", "txn_count")) == [
        (parse_utc("2025-01-31T23:55"), 5)
    ]


def test_stream_with_trigger_interval_processes_new_files_until_stopped(
    spark, tmp_path, output
):
    source = write_extracts(tmp_path / "source", transactions_raw=[transaction(1, 1)])
    schedule = Schedule(every="100 milliseconds")
    with ThreadPoolExecutor() as pool:
        future = pool.submit(
            jobs.stream_silver_transactions, spark, source, output, schedule=schedule
        )
        while not (spark.streams.active or future.done()):
            time.sleep(0.1)
        for query in spark.streams.active:
            try:
                query.processAllAvailable()
                append_to_extract(
                    source, "transactions_raw", [transaction(1, 1), transaction(2, 1)]
                )
                # An in-flight trigger may have listed the directory before the file arrived.
                query.processAllAvailable()
                query.processAllAvailable()
            finally:
                query.stop()
    assert sorted(collect_tuples(future.result().select("transaction_id"))) == [
        (1,),
        (2,),
    ]


def test_stream_can_start_with_empty_source_directory(
    spark, tmp_path, warehouse, output
):
    Path(tmp_path, "transactions_raw.parquet").mkdir()
    assert jobs.stream_silver_transactions(spark, str(tmp_path), output).isEmpty()

    append_to_extract(
        tmp_path, "transactions_raw", [transaction(1, 1), transaction(2, None, "-1.00")]
    )
    assert jobs.stream_silver_transactions(spark, str(tmp_path), output).count() == 1
    rejected_df = warehouse.read(transactions.REJECTED).select(
        "transaction_id", "reasons"
    )
    assert collect_tuples(rejected_df) == [
        (2, "chk_transactions_amount,null_account_id")
    ]
