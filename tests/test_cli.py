"""End-to-end CLI tests, from generating extracts to querying the governed tables."""

from pathlib import Path

import pytest

from tests.helpers import collect_multiset, customer, write_extracts
from vaultmere.cli import main
from vaultmere.registry import JOBS

pytestmark = pytest.mark.usefixtures("spark")


def test_every_job_is_listed_and_documented(capsys):
    assert main(["jobs"]) == 0
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == list(
        JOBS
    )
    readme = Path(__file__).parents[1].joinpath("README.md").read_text(encoding="utf-8")
    assert [name for name in JOBS if f"`{name}`" not in readme] == []


def test_generate_run_and_query(tmp_path, capsys):
    source = str(tmp_path / "source")
    output = str(tmp_path / "output")
    assert main(["generate", source]) == 0
    options = ["--run-time", "2025-07-01", "--foreign-limit", "3000"]
    assert main(["batch", source, output, *options]) == 0
    capsys.readouterr()

    alerts_query = "SELECT count(*), min(ssn) FROM fraud_alerts JOIN customer_360 USING (customer_id)"
    assert main(["query", output, alerts_query, "--groups", "fraud_investigators"]) == 0
    assert "|160     |XXX-XX-" in capsys.readouterr().out

    assert main(["query", output, alerts_query, "--groups", "analysts"]) == 1
    assert (
        "may read customer_360, monthly_transaction_summary." in capsys.readouterr().err
    )

    tags_query = "SELECT count(*) FROM column_tags_report"
    assert main(["query", output, tags_query, "--groups", "data_engineers"]) == 0
    assert "|16 " in capsys.readouterr().out

    assert (
        main(["run", "fraud_rule_reasons", source, "--silver", output, "--rows", "99"])
        == 0
    )
    stdout = capsys.readouterr().out
    assert "High value" in stdout and "Elevated" not in stdout


def test_publish_registers_tables_and_lists_unreferenced_directories(
    spark, small_source, output, capsys
):
    for _ in range(2):
        JOBS["silver_accounts"](spark, small_source, output)
    merged_df = JOBS["accounts_cdc_merge"](spark, small_source, output).drop(
        "last_change_id"
    )
    assert main(["publish", output, "--schema-prefix", "merged"]) == 0
    assert collect_multiset(
        spark.table("merged_silver.accounts").select(merged_df.columns)
    ) == collect_multiset(merged_df)
    assert len(capsys.readouterr().out.splitlines()) == 2


def test_single_job_saves_result(spark, small_source, tmp_path):
    assert (
        main(["run", "audit_recent", small_source, "--save", str(tmp_path / "result")])
        == 0
    )
    assert spark.read.parquet(str(tmp_path / "result")).count() == 100


def test_unsupported_job_option_is_rejected(small_source, capsys):
    assert main(["run", "audit_recent", small_source, "--seed", "1"]) == 1
    assert "audit_recent takes no seed" in capsys.readouterr().err


def test_blocked_load_returns_nonzero_exit_code(tmp_path, output, capsys):
    source = write_extracts(tmp_path / "source", customers_raw=[customer(1, ssn=None)])
    assert main(["batch", source, output, "--run-time", "2025-07-01", "--strict"]) == 1
    assert "customers.null_ssn" in capsys.readouterr().err
