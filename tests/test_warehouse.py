"""Tests for warehouse tables and intermediate results: atomic writes, upserts and cleanup."""

from dataclasses import replace
from datetime import date
from pathlib import Path

import pytest
from pyspark.sql.functions import lit

from tests.helpers import failing_writes_to, get_final_plan, collect_tuples, parse_utc
from vaultmere.session import run_concurrently
from vaultmere.sources import table_files
from vaultmere.sources.literals import literal_table
from vaultmere.sources.scratch import iterate, materialize, scratch_scope, shared_folder
from vaultmere.sources.warehouse import Table, Warehouse

NOTES = Table("gold", "notes", "It's a table for the tests.", key=("key",))
EVENTS = Table(
    "silver", "events", "Partitioned by month.", key=("key",), time_column="time"
)


@pytest.fixture
def notes(spark):
    return lambda notes_by_key: literal_table(
        spark, notes_by_key.items(), "key int, note string"
    )


@pytest.fixture
def events(spark):
    def make_events(times_by_key):
        rows = [
            (key, parse_utc(event_time)) for key, event_time in times_by_key.items()
        ]
        return literal_table(spark, rows, "key int, time timestamp")

    return make_events


def collect_key_values(df):
    rows = collect_tuples(df)
    assert len(rows) == len(dict(rows)), "a key is stored twice"
    return dict(rows)


def test_replace_preserves_earlier_snapshot(warehouse, notes):
    snapshot_df = warehouse.replace(NOTES, notes({1: "a"}))
    warehouse.replace(NOTES, notes({2: "b"}))
    assert collect_key_values(snapshot_df) == {1: "a"}
    assert collect_key_values(warehouse.read(NOTES)) == {2: "b"}


@pytest.mark.parametrize(
    "write", [Warehouse.replace, Warehouse.append, Warehouse.upsert]
)
def test_failed_write_is_not_visible_to_readers(warehouse, notes, write):
    warehouse.replace(NOTES, notes({1: "a"}))
    with failing_writes_to(NOTES):
        write(warehouse, NOTES, notes({1: "lost", 2: "lost"}))
    warehouse.append(NOTES, notes({3: "c"}))
    assert collect_key_values(warehouse.read(NOTES)) == {1: "a", 3: "c"}


@pytest.mark.parametrize("max_folders", [2, 32], ids=["compacted", "merged on read"])
def test_upserts_insert_update_and_delete(spark, output, notes, max_folders):
    warehouse = Warehouse(spark, output, max_folders)
    warehouse.replace(NOTES, notes({1: "a", 2: "b", 3: "c", None: "d"}))
    warehouse.upsert(NOTES, notes({1: "A", None: "D", 4: "e"}))
    warehouse.upsert(NOTES, notes({1: None}), replacing=notes({1: "", 2: "", 4: ""}))
    warehouse.upsert(NOTES, notes({4: "back"}))
    assert collect_key_values(warehouse.read(NOTES)) == {
        1: None,
        3: "c",
        None: "D",
        4: "back",
    }


def test_append_preserves_columns_added_by_upsert(warehouse, notes):
    warehouse.replace(NOTES, notes({1: "a"}))
    warehouse.upsert(NOTES, notes({2: "b"}).withColumn("line", lit(7)))
    warehouse.append(NOTES, notes({3: "c"}))
    warehouse.compact(NOTES)
    assert sorted(collect_tuples(warehouse.read(NOTES))) == [
        (1, "a", None),
        (2, "b", 7),
        (3, "c", None),
    ]


def test_labelled_append_is_idempotent(warehouse, notes):
    warehouse.append(NOTES, notes({1: "a"}), "batch0")
    warehouse.append(NOTES, notes({2: "b"}), "batch1")
    assert collect_key_values(
        warehouse.append(NOTES, notes({2: "again"}), "batch1")
    ) == {2: "b"}
    assert collect_key_values(warehouse.read(NOTES)) == {1: "a", 2: "b"}


def test_append_missing_adds_only_new_keys(warehouse, events):
    warehouse.append_missing(EVENTS, events({1: "2025-01-31", 2: "2025-02-01"}))
    warehouse.append_missing(EVENTS, events({2: "2025-02-01", 3: "2025-02-02"}))
    warehouse.append_missing(EVENTS, events({}))
    assert collect_key_values(warehouse.read(EVENTS)).keys() == {1, 2, 3}


def test_reading_months_prunes_partitions(warehouse, events):
    warehouse.replace(EVENTS, events({1: "2025-01-31T23:59", 2: "2025-02-01"}))
    february_df = warehouse.read(EVENTS, periods=[date(2025, 2, 1)])
    assert collect_key_values(february_df).keys() == {2}
    assert all("=2025-02-01" in file for file in february_df.inputFiles())


@pytest.mark.parametrize("period", ["month", "day"])
def test_reading_days_returns_only_requested_days(warehouse, events, period):
    table = replace(EVENTS, period=period)
    days = [
        "2025-01-01T23:59:59.999999",
        "2025-01-02",
        "2025-01-03",
        "2025-01-04",
        "2025-02-01",
    ]
    warehouse.replace(table, events(dict(enumerate(days))))
    df = warehouse.read(table, days=[date(2025, 1, day) for day in (1, 3, 4)])
    assert collect_key_values(df).keys() == {0, 2, 3}
    assert not any(
        "=2025-01-02" in file or "=2025-02" in file for file in df.inputFiles()
    )


def test_upsert_rewrites_only_affected_partitions_without_merge_on_read(
    spark, warehouse, events
):
    initial_events = {
        1: "2025-01-05",
        2: "2025-02-05",
        3: "2025-03-05",
        4: "2025-03-06",
    }
    january_files = {
        f
        for f in warehouse.replace(EVENTS, events(initial_events)).inputFiles()
        if "-01-01" in f
    }
    warehouse.upsert(
        EVENTS, events({2: "2025-03-07"}), replacing=events({3: "2025-03-05"})
    )

    merged_df = warehouse.read(EVENTS)
    expected = {
        1: parse_utc("2025-01-05"),
        2: parse_utc("2025-03-07"),
        4: parse_utc("2025-03-06"),
    }
    assert (
        collect_key_values(merged_df)
        == collect_key_values(spark.table(warehouse.sql_name(EVENTS)))
        == expected
    )
    assert january_files and january_files <= set(merged_df.inputFiles())
    assert "Join" not in get_final_plan(merged_df)


def test_noop_writes_do_not_commit(warehouse, notes, events):
    for table, df in {
        NOTES: notes({1: "a"}),
        EVENTS: events({1: "2025-01-05"}),
    }.items():
        warehouse.replace(table, df)
        version = warehouse.version(table)
        warehouse.upsert(table, df.limit(0))
        warehouse.append_missing(table, df)
        assert warehouse.version(table) == version


def test_partition_fragmented_by_appends_is_compacted(spark, output, events):
    warehouse = Warehouse(spark, output, max_folders=2)
    for key, day in enumerate(["2025-01-05", "2025-02-05", "2025-02-06", "2025-02-07"]):
        warehouse.append(EVENTS, events({key: day}))
    df = warehouse.read(EVENTS)
    assert collect_key_values(df).keys() == {0, 1, 2, 3}
    assert len({file.rpartition("/")[0] for file in df.inputFiles()}) == 2


def test_cleanup_removes_only_folders_from_current_run(warehouse, notes, monkeypatch):
    warehouse.replace(NOTES, notes({1: "from an earlier run"}))
    monkeypatch.setattr(table_files, "_made_in_this_run", set())
    warehouse.replace(NOTES, notes({1: "own"}))
    warehouse.replace(NOTES, notes({1: "current"}))
    previous_run_folder, _ = warehouse.superseded(NOTES)

    warehouse.remove_own_superseded(NOTES)
    assert warehouse.superseded(NOTES) == [previous_run_folder]
    assert collect_key_values(warehouse.read(NOTES)) == {1: "current"}


def test_catalog_is_up_to_date_after_every_write(spark, warehouse, notes, events):
    warehouse.replace(EVENTS, events({}))
    warehouse.replace(NOTES, notes({1: "a", 2: "b"}))
    warehouse.upsert(NOTES, notes({3: "c"}), replacing=notes({2: ""}))

    assert collect_key_values(spark.table(warehouse.sql_name(NOTES))) == {
        1: "a",
        3: "c",
    }
    assert spark.table(warehouse.sql_name(EVENTS)).isEmpty()
    assert (
        spark.catalog.getTable(warehouse.sql_name(NOTES)).description == NOTES.comment
    )


def list_scratch_dirs(spark):
    return set(Path(spark.conf.get("spark.checkpoint.dir")).glob("*scratch*"))


def test_iterate_keeps_only_final_state_in_checkpoint_dir(spark):
    dirs_before = list_scratch_dirs(spark)
    initial_df = spark.range(1).withColumn("go_on", lit(True))
    final_df = iterate(
        initial_df,
        lambda state_df, _: state_df.selectExpr("id + 1 id", "id < 2 go_on"),
        "go_on",
    )
    assert collect_tuples(final_df) == [(3,)]
    assert len(list_scratch_dirs(spark) - dirs_before) == 1


def test_scratch_scope_removes_only_its_own_dirs_across_threads(spark):
    outer_df = materialize(spark.range(1))
    dirs_before = list_scratch_dirs(spark)
    with scratch_scope():
        run_concurrently(spark, [lambda: materialize(outer_df)] * 2)
        assert len(list_scratch_dirs(spark) - dirs_before) == 2
    assert list_scratch_dirs(spark) == dirs_before


def test_cluster_without_checkpoint_dir_raises(spark, monkeypatch):
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(type(spark.conf), "get", lambda *_: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        shared_folder(spark)
