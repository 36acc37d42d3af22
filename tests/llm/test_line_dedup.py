"""Test that duplicate lines are kept only in their first document, regardless of batching."""

from collections import Counter

import pytest

from tests.helpers import collect_multiset, get_final_plan, run_sql, collect_tuples
from tests.llm.corpora import (
    ascii_lower,
    generate_edge_case_corpus,
    create_docs_df,
    doc_id_sort_key,
    with_edge_case_ids,
)
from vaultmere.llm import jobs
from vaultmere.llm.corpus import WHITE_SPACE
from vaultmere.llm.line_dedup import drop_repeated_lines, drop_seen_lines
from vaultmere.llm.line_index import HASH_COLUMNS, LineIndex, Run
from vaultmere.sql_specs import sql_spec


def brute_force_line_dedup(rows):
    first_doc_by_line, results = {}, Counter()
    for doc_id, text in sorted(rows, key=lambda row: doc_id_sort_key(row[0])):
        lines = (text or "").split("\n")
        keys = [ascii_lower(line.strip(WHITE_SPACE)) for line in lines]
        retained_lines = [
            line
            for line, key in zip(lines, keys)
            if len(key) < 10 or first_doc_by_line.setdefault(key, doc_id) == doc_id
        ]
        results[
            doc_id,
            "\n".join(retained_lines),
            len(lines),
            len(lines) - len(retained_lines),
        ] += 1
    return results


def test_removes_duplicate_lines_across_documents(spark):
    rows = [
        (2, "\tShared Line \r\nnine char\nÉTÉ À PARIS\néééééééééé\n"),
        (1, "shared line\nnine char\nshared line\nété à paris\néééééééééé"),
        (3, "SHARED LINE"),
    ]
    assert sorted(
        collect_tuples(
            drop_repeated_lines(create_docs_df(spark, rows), with_counts=True)
        )
    ) == [
        (1, rows[1][1], 5, 0),
        (2, "nine char\nÉTÉ À PARIS\n", 5, 2),
        (3, "", 1, 1),
    ]


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("batches", [1, 5])
def test_matches_brute_force_for_any_batch_count(spark, batches):
    rows = with_edge_case_ids(generate_edge_case_corpus())
    deduped_df = drop_repeated_lines(
        create_docs_df(spark, rows), with_counts=True, batches=batches
    )
    assert collect_multiset(deduped_df) == brute_force_line_dedup(rows)


def test_persisted_index_compacts_runs_and_is_idempotent_on_retry(spark, tmp_path):
    def deduplicate_batch(batch_id):
        index = LineIndex(spark, str(tmp_path), buckets=2, fanout=2)
        text = f"line number {batch_id - 1}\nline number {batch_id}\nin every batch"
        return collect_tuples(
            drop_seen_lines(create_docs_df(spark, [(-batch_id, text)]), index, batch_id)
        )

    # Simulate partial output from a job that failed while writing its run.
    (tmp_path / Run(0, 0, 0).name / "unfinished").mkdir(parents=True)
    assert deduplicate_batch(0) == [
        (0, "line number -1\nline number 0\nin every batch")
    ]
    for batch_id in (1, 2, 3, 4, 2):
        assert deduplicate_batch(batch_id) == [(-batch_id, f"line number {batch_id}")]
    assert LineIndex(spark, str(tmp_path)).runs() == [Run(0, 3, 2), Run(4, 4, 0)]


def test_sort_merge_join_does_not_shuffle_bucketed_run(spark, tmp_path):
    batch_df = spark.range(100).selectExpr(
        "id AS hash_high", "-id AS hash_low", "id AS holder"
    )
    index = LineIndex(spark, str(tmp_path))
    index.add(0, batch_df)
    plan = get_final_plan(
        batch_df.join(index.holders().hint("merge"), HASH_COLUMNS, "left_anti")
    )
    assert (
        "SortMergeJoin" in plan
        and "Bucketed: true" in plan
        and plan.count("Exchange") == 1
    )


def test_line_dedup_job_matches_sql_and_uses_no_python_udfs(spark, sample_source):
    result_df = jobs.line_dedup(spark, sample_source)
    view_ddl = f"CREATE VIEW documents AS FROM '{sample_source}/documents.parquet';"
    expected = run_sql(sample_source, view_ddl + sql_spec("line_dedup")).to_pylist()
    assert collect_multiset(result_df) == Counter(
        tuple(row.values()) for row in expected
    )
    assert "Python" not in get_final_plan(result_df)
