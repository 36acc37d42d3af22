"""Tests for shuffle volume, rewritten rows and task sizes."""

import io
import os
import re
from contextlib import redirect_stdout
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import spark_partition_id

from tests.helpers import (
    account,
    assert_matches_sql,
    collect_multiset,
    customer,
    get_final_plan,
    get_current_plan,
    transaction,
    write_extracts,
)
from vaultmere import session
from vaultmere.operators import dedupe, joins, sieve
from vaultmere.plans.medallion import silver
from vaultmere.registry import JOBS
from vaultmere.settings import RUN_TIME
from vaultmere.sources.table_files import TableFiles

NUM_ROWS = 2_000


@pytest.fixture
def source(spark, tmp_path):
    """Synthetic extracts: id 1 is duplicated, id 2 corrected, and customer 2 due for erasure."""
    feed_metadata = {"line_id": 1, "file_name": "f", "received_at": RUN_TIME}
    return write_extracts(
        tmp_path / "source",
        customers_raw=[customer(1), customer(2)],
        accounts_raw=[account(10, 1), account(20, 2, status="CLOSED")],
        transactions_raw=[
            *(transaction(transaction_id, 10) for transaction_id in range(NUM_ROWS)),
            transaction(1, 10, "4000.00", at="2025-05-01"),
            transaction(-1, 20, at="2025-01-05", channel="POS"),
            transaction(-2, 20, at="2025-01-05", channel="ATM", country="GBR"),
        ],
        transaction_feed=[
            feed_metadata
            | {"raw_line": "D|2|10|2025-07-01 00:00:00|5000.00|USD||||USA"}
        ],
    )


@pytest.fixture
def transaction_writes(monkeypatch):
    """Record the kind and DataFrame of each write to the silver transactions table."""
    writes, original_write = [], TableFiles.write

    def spy_write(files, df, kind, *args):
        if files.table == silver.TRANSACTIONS.table:
            writes.append((kind, df))
        return original_write(files, df, kind, *args)

    monkeypatch.setattr(TableFiles, "write", spy_write)
    return writes


def max_shuffle_rows(df, column):
    """Execute the query and return the row count of its largest shuffle containing the column."""
    df.collect()
    with redirect_stdout(io.StringIO()) as stdout:
        df.explain("formatted")
    plan = stdout.getvalue()
    stages = re.findall(
        r"ShuffleQueryStage \((\d+)\), Statistics\(.*rowCount=([\d.E+]+)", plan
    )
    outputs = dict(re.findall(r"\((\d+)\) ShuffleQueryStage\s+Output (.*)", plan))
    assert stages or not outputs
    return max(
        (
            float(row_count)
            for stage_id, row_count in stages
            if f"{column}#" in outputs[stage_id]
        ),
        default=0,
    )


@pytest.mark.usefixtures("as_if_large")
def test_deduplication_shuffles_only_rows_with_duplicate_ids(spark, source):
    raw_df = silver.TRANSACTIONS.read_raw(spark, source)
    duplicated_df = raw_df.union(raw_df.filter("transaction_id < 5"))
    deduped_df = dedupe.drop_sparse_duplicates(duplicated_df, ["transaction_id"])
    assert 0 < max_shuffle_rows(deduped_df, "amount") < NUM_ROWS / 10
    assert collect_multiset(deduped_df) == collect_multiset(raw_df)


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("words", [1, 2**20])
def test_deduplication_handles_null_keys_and_saturated_bloom_filter(
    spark, monkeypatch, words
):
    monkeypatch.setattr(sieve, "_WORDS", words)
    df = spark.range(500).selectExpr("nullif(id % 400, 7) AS key", "id % 3 AS version")
    expected_df = df.groupBy("key").agg({"version": "max", "*": "count"})
    latest_df = dedupe.latest_per_key_sparse(df, ["key"], ["version"], "copies")
    assert collect_multiset(latest_df) == collect_multiset(
        expected_df.select("key", "max(version)", "count(1)")
    )
    keys_df = df.select("key")
    assert collect_multiset(
        dedupe.drop_sparse_duplicates(keys_df, ["key"])
    ) == collect_multiset(keys_df.distinct())


def test_purge_skips_partitions_without_erased_ids(spark, source, warehouse, output):
    silver.ensure_stored(warehouse, source, RUN_TIME)
    files_before = set(silver.TRANSACTIONS.stored(warehouse).inputFiles())
    JOBS["retention_purge"](spark, source, output)
    purged_df = silver.TRANSACTIONS.stored(warehouse)
    assert files_before & set(purged_df.inputFiles()) == {
        f for f in files_before if "=2025-01-01" not in f
    }
    assert collect_multiset(purged_df.select("account_id")) == {(10,): NUM_ROWS + 1}


def test_tables_use_zstd_and_int64_timestamps_in_default_session(
    spark, source, output, set_conf
):
    conf_key = "spark.sql.parquet.outputTimestampType"
    set_conf({conf_key: "INT96"})
    spark.conf.unset(conf_key)
    file = JOBS["silver_transactions"](spark, source, output).inputFiles()[0]
    timestamp_column = pq.read_metadata(urlparse(file).path).row_group(0).column(2)
    assert (timestamp_column.compression, timestamp_column.physical_type) == (
        "ZSTD",
        "INT64",
    )
    assert spark.conf.get(conf_key, None) is None


@pytest.mark.usefixtures("as_if_large")
def test_single_rewrite_deduplicates_ids_and_applies_feed(
    spark, source, transaction_writes
):
    job = "medallion_incremental_run"
    assert_matches_sql(JOBS[job](spark, source), source, job)
    assert [kind for kind, _ in transaction_writes] == ["replace", "rewrite"]
    assert max_shuffle_rows(transaction_writes[1][1], "amount") < NUM_ROWS / 10


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("words", [1, 2**20])
def test_bloom_filtered_joins_match_regular_joins(spark, monkeypatch, words):
    monkeypatch.setattr(sieve, "_WORDS", words)
    df = spark.range(500).selectExpr("id", "nullif(id % 400, 7) AS key")
    keys_df = spark.range(60).selectExpr("nullif(id % 50, 7) AS key")
    assert collect_multiset(joins.matching_few(df, keys_df, "key")) == collect_multiset(
        df.filter("key < 50")
    )
    assert collect_multiset(joins.without_few(df, keys_df, "key")) == collect_multiset(
        df.filter("key >= 50 OR key IS NULL")
    )


@pytest.mark.parametrize("join", [joins.skew_join, joins.matching, joins.prefiltered])
def test_many_rows_in_small_files_are_not_broadcast(spark, tmp_path, join):
    spark.range(600_000).write.parquet(str(tmp_path / "many"))
    large_df = spark.read.parquet(str(tmp_path / "many"))
    assert "Broadcast" not in get_current_plan(join(spark.range(10**7), large_df, "id"))
    assert "Broadcast" in get_current_plan(
        join(spark.range(10**7), large_df.filter("id < 9"), "id")
    )


def test_partitioned_write_avoids_sort_in_default_session(
    spark, source, set_conf, monkeypatch
):
    conf_key = "spark.sql.maxConcurrentOutputFileWriters"
    writer_limits = []
    original_save = DataFrameWriter.save

    def spy_save(writer, path, partitionBy):
        if partitionBy:
            writer_limits.append(int(spark.conf.get(conf_key)))
        original_save(writer, path, partitionBy=partitionBy)

    set_conf({conf_key: "0"})
    spark.conf.unset(conf_key)
    monkeypatch.setattr(DataFrameWriter, "save", spy_save)
    assert_matches_sql(
        JOBS["silver_transactions"](spark, source), source, "silver_transactions"
    )
    assert writer_limits == [8]
    assert spark.conf.get(conf_key, None) is None


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize(
    "job",
    [
        "fraud_alerts_refresh",
        "monthly_summary_refresh",
        "transactions_upsert",
    ],
)
def test_merge_does_not_shuffle_unchanged_transactions(
    spark, source, transaction_writes, job
):
    assert_matches_sql(JOBS[job](spark, source), source, job)
    (_, loaded_df), (_, merged_df) = transaction_writes
    assert 0 < max_shuffle_rows(loaded_df, "max") < NUM_ROWS / 10
    assert max_shuffle_rows(merged_df, "amount") < NUM_ROWS / 10


@pytest.fixture
def task_bytes(monkeypatch):
    """Record the scan and shuffle partition sizes configured for each write."""
    conf_keys = (
        "spark.sql.files.maxPartitionBytes",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes",
    )
    sizes = set()
    original_init = DataFrameWriter.__init__

    def spy_init(writer, df):
        sizes.add(tuple(map(df.sparkSession.conf.get, conf_keys)))
        original_init(writer, df)

    monkeypatch.setattr(DataFrameWriter, "__init__", spy_init)
    return sizes


@pytest.mark.parametrize("job", ["column_profile", "stream_velocity_windows"])
@pytest.mark.parametrize(
    ("own_size", "used_size"), [("1g", 16 * 2**20), ("2MB", 2 * 2**20)]
)
def test_high_cardinality_aggregations_run_in_small_tasks(
    spark, source, set_conf, task_bytes, job, own_size, used_size
):
    set_conf({"spark.sql.files.maxPartitionBytes": own_size})
    original_conf = spark.conf.getAll
    assert_matches_sql(JOBS[job](spark, source), source, job)
    assert task_bytes == {(str(used_size), str(16 * 2**20))}
    assert spark.conf.getAll == original_conf


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("job", ["country_hops", "transactions_deduplicated"])
def test_latest_record_selection_shuffles_only_duplicate_ids(spark, source, job):
    result_df = JOBS[job](spark, source)
    assert 0 < max_shuffle_rows(result_df, "max") < NUM_ROWS / 10
    assert_matches_sql(result_df, source, job)


def scan_and_shuffle_bytes(spark):
    conf_keys = (
        "spark.sql.files.maxPartitionBytes",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes",
    )
    return tuple(map(spark.conf.get, conf_keys))


@pytest.fixture
def writes_in_large_tasks(monkeypatch):
    """Record the table and kind of each write not using 16 MB scan and shuffle partitions."""
    writes, original_write = set(), TableFiles.write

    def spy_write(files, df, kind, *args):
        if set(scan_and_shuffle_bytes(df.sparkSession)) != {str(16 * 2**20)}:
            writes.add((files.table, kind))
        return original_write(files, df, kind, *args)

    monkeypatch.setattr(TableFiles, "write", spy_write)
    return writes


def test_duplicate_detection_parallelism_scales_with_keys(
    spark, tmp_path, monkeypatch, set_conf
):
    monkeypatch.setattr(session, "_INPUT_BYTES_PER_SHUFFLE_PARTITION", 2**13)
    set_conf({"spark.sql.adaptive.coalescePartitions.enabled": "false"})

    def max_keys_per_task(num_keys):
        path = str(tmp_path / str(num_keys))
        spark.range(2 * num_keys).selectExpr(
            f"xxhash64(id % {num_keys}) AS key"
        ).write.parquet(path)
        files = dedupe.find_duplicate_keys(
            spark.read.parquet(path), ["key"]
        ).inputFiles()
        keys_per_task = [
            pq.read_metadata(urlparse(file).path).num_rows for file in files
        ]
        assert sum(keys_per_task) == num_keys
        return max(keys_per_task)

    assert max_keys_per_task(24_000) < 1.5 * max_keys_per_task(6_000)


def test_shuffle_partitions_use_input_size_not_join_estimate(spark):
    one_gb_df = spark.range(2**27)
    unknown_size_df = spark.createDataFrame(spark.sparkContext.emptyRDD(), "id bigint")
    assert (
        session.estimate_shuffle_partitions(one_gb_df.crossJoin(spark.range(2**26)))
        == 384
    )
    assert session.estimate_shuffle_partitions(one_gb_df, unknown_size_df) == 256


def test_nested_small_tasks_restores_outer_conf(spark):
    original_conf = spark.conf.getAll
    with session.small_tasks(spark.range(1)):
        outer_conf = spark.conf.getAll
        with session.small_tasks(spark.range(2**27), shuffled_bytes=2**20):
            assert scan_and_shuffle_bytes(spark) == (str(16 * 2**20), str(2**20))
        assert spark.conf.getAll == outer_conf
    assert spark.conf.getAll == original_conf


def test_alerts_are_built_and_refreshed_in_small_tasks(
    spark, source, writes_in_large_tasks
):
    job = "fraud_alerts_refresh"
    original_conf = spark.conf.getAll
    assert_matches_sql(JOBS[job](spark, source), source, job)
    assert writes_in_large_tasks == {
        (entity.table, "replace") for entity in silver.ENTITIES
    }
    assert spark.conf.getAll == original_conf


def test_summary_is_built_and_refreshed_in_small_tasks(
    spark, source, writes_in_large_tasks
):
    job = "monthly_summary_refresh"
    loaded_entities = (silver.ACCOUNTS, silver.TRANSACTIONS)
    assert_matches_sql(JOBS[job](spark, source), source, job)
    assert writes_in_large_tasks == {
        (entity.table, "replace") for entity in loaded_entities
    }


@pytest.mark.parametrize(
    "job", ["country_hops", "duplicate_charges", "transaction_velocity"]
)
def test_sort_parallelism_scales_with_input_size(
    spark, awkward_source, monkeypatch, job
):
    files = silver.TRANSACTIONS.read_raw(spark, awkward_source).inputFiles()
    input_bytes = sum(os.path.getsize(urlparse(file).path) for file in files)
    num_tasks = 2 * session.task_count(spark)
    monkeypatch.setattr(
        session, "_INPUT_BYTES_PER_SHUFFLE_PARTITION", input_bytes // num_tasks
    )
    result_df = JOBS[job](spark, awkward_source)
    assert result_df.rdd.getNumPartitions() >= num_tasks
    assert_matches_sql(result_df, awkward_source, job)


def test_partition_estimate_counts_rescanned_files_once(spark, source, monkeypatch):
    monkeypatch.setattr(session, "_INPUT_BYTES_PER_SHUFFLE_PARTITION", 100)
    raw_df = silver.TRANSACTIONS.read_raw(spark, source)
    union_df = raw_df.filter("transaction_id < 9").union(
        raw_df.filter("transaction_id >= 9")
    )
    assert (
        session.estimate_shuffle_partitions(union_df)
        == session.estimate_shuffle_partitions(raw_df)
        > 0
    )


@pytest.mark.usefixtures("as_if_large")
def test_transaction_ids_are_counted_in_small_tasks(spark, source, task_bytes):
    job = "transactions_deduplicated"
    original_conf = spark.conf.getAll
    assert_matches_sql(JOBS[job](spark, source), source, job)
    assert (str(16 * 2**20), str(4 * 2**20)) in task_bytes
    assert spark.conf.getAll == original_conf


@pytest.mark.usefixtures("as_if_large")
def test_feed_is_merged_in_small_tasks(spark, source, writes_in_large_tasks):
    job = "transactions_upsert"
    assert_matches_sql(JOBS[job](spark, source), source, job)
    assert writes_in_large_tasks == {(silver.TRANSACTIONS.table, "replace")}


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize(
    "deduplicated",
    [
        lambda df: dedupe.latest_per_key_sparse(df, ["key"], ["version"], "copies"),
        lambda df: dedupe.drop_sparse_duplicates(df, ["key"]),
    ],
    ids=["latest", "distinct"],
)
def test_deduplication_parallelism_scales_with_duplicate_keys(
    spark, tmp_path, monkeypatch, set_conf, deduplicated
):
    monkeypatch.setattr(session, "_INPUT_BYTES_PER_SHUFFLE_PARTITION", 2**18)
    set_conf({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    # A high open cost makes Spark read each task's output file as its own partition.
    set_conf({"spark.sql.files.openCostInBytes": "1g"})

    def max_keys_per_task(num_keys):
        path = str(tmp_path / str(num_keys))
        unique_df = spark.range(num_keys).selectExpr(
            "xxhash64(id) AS key", "1 AS version"
        )
        unique_df.union(unique_df).write.parquet(path)
        result_df = deduplicated(spark.read.parquet(path))
        keys_per_task = result_df.groupBy(spark_partition_id()).count().collect()
        assert sum(row["count"] for row in keys_per_task) == num_keys
        return max(row["count"] for row in keys_per_task)

    assert max_keys_per_task(450_000) < 1.5 * max_keys_per_task(150_000)


@pytest.mark.usefixtures("as_if_large")
def test_hot_key_duplicates_are_sorted_in_small_tasks(spark, task_bytes):
    df = spark.range(300_000).selectExpr("if(id < 2, id, NULL) AS key", "id AS version")
    original_conf = spark.conf.getAll
    latest_df = dedupe.latest_per_key_sparse(df, ["key"], ["version"], "copies")
    assert (str(16 * 2**20), str(16 * 2**20)) in task_bytes
    assert "Sort" not in get_final_plan(latest_df)
    assert collect_multiset(latest_df) == {
        (0, 0, 1): 1,
        (1, 1, 1): 1,
        (None, 299_999, 299_998): 1,
    }
    assert spark.conf.getAll == original_conf


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("job", ["country_hops", "transactions_deduplicated"])
def test_deduplication_in_small_tasks_matches_sql(
    spark, awkward_source, monkeypatch, job
):
    monkeypatch.setattr(dedupe, "_FEW_REPEATED_ROWS", 0)
    assert_matches_sql(JOBS[job](spark, awkward_source), awkward_source, job)
