"""Each stage's output feeds the next, and all operators and stages handle edge-case tables."""

from collections import Counter
from random import Random

import pytest
from pyspark.sql.functions import arrays_zip, col, concat, inline, lit

import corpus_pipeline
from tests.helpers import collect_dicts, collect_tuples
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    create_docs_df,
    replace_random_words,
    generate_prose,
)
from vaultmere.llm import jobs
from vaultmere.llm.corpus import read_table
from vaultmere.sources.scratch import materialize

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"
CONFLICTING_COLUMNS = """
    kept n_words size target rate weight n_copies n_lines holder version lines block bucket length
    offset piece spans fingerprint component_id host wrapper _salt _lines_0 _plan_0 _version_0 a.b
""".split()
JOBS = [
    jobs.substring_dedup,
    jobs.source_mix,
    jobs.repetition_verdicts,
    jobs.token_matrices,
    jobs.page_texts,
    jobs.packing_plan,
    jobs.line_dedup,
    jobs.document_fingerprints,
    jobs.personal_data,
    jobs.near_duplicates,
]


def generate_line(seed):
    return generate_prose(Random(seed), 200).replace("\n", " ")


def write_corpus(spark, corpus_dir, rows, extra_columns=()):
    docs = create_docs_df(spark, rows, SCHEMA).withColumns(
        dict.fromkeys(extra_columns, lit("own"))
    )
    docs.coalesce(2).write.parquet(str(corpus_dir / "documents.parquet"))
    url = concat(lit("//"), "source")
    pages = docs.withColumns(
        {"page_id": col("doc_id"), "url": url, "html": col("text")}
    )
    pages.coalesce(2).write.parquet(str(corpus_dir / "pages.parquet"))
    return str(corpus_dir)


@pytest.fixture(scope="module")
def odd_corpus(spark, tmp_path_factory):
    rows = [
        (doc_id, text, None, "a", None) for doc_id, text in enumerate(EDGE_CASE_TEXTS)
    ]
    rows += [(None, generate_line(0), "en", None, -1), (None,) * 5]
    rows += [(50, generate_line(1), "en", "b", 0)] * 2
    return write_corpus(
        spark, tmp_path_factory.mktemp("odd"), rows, CONFLICTING_COLUMNS
    )


@pytest.fixture(scope="module")
def empty_corpus(spark, tmp_path_factory):
    return write_corpus(spark, tmp_path_factory.mktemp("empty"), [])


@pytest.mark.parametrize("job", [*JOBS, corpus_pipeline.run])
def test_empty_corpus_returns_no_rows(spark, empty_corpus, job):
    assert collect_dicts(job(spark, empty_corpus)) == []


@pytest.mark.parametrize("job", JOBS)
def test_jobs_preserve_all_ids_in_edge_case_corpus(spark, odd_corpus, job):
    result = job(spark, odd_corpus)
    if "doc_starts" in result.columns:
        result = result.select(inline(arrays_zip("doc_ids", "doc_starts"))).toDF(
            "id", "start"
        )
    if "start" in result.columns:
        result = result.filter("start = 0")
    expected_ids = Counter(
        row[0] for row in collect_tuples(read_table(spark, odd_corpus))
    )
    assert Counter(row[0] for row in collect_tuples(result)) == expected_ids


def test_stages_preserve_schema_and_passthrough_columns(spark, odd_corpus):
    docs = read_table(spark, odd_corpus)
    schema = docs.dtypes
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = materialize(stage(spark, docs, odd_corpus))
        assert docs.dtypes == schema
    assert {
        row[name] for row in collect_dicts(docs) for name in CONFLICTING_COLUMNS
    } == {"own"}
    assert (
        corpus_pipeline.sequence_packing(spark, docs, odd_corpus).count()
        == docs.count()
    )


def test_each_stage_consumes_previous_stage_output(spark, tmp_path):
    footer = "A footer that two documents share"
    texts = {
        1: f"{generate_line(1)}\n{footer}",
        2: f"{generate_line(2)}\n{footer}",
        3: replace_random_words(Random(0), generate_line(2), 1),
        4: "again and " * 100,
        5: generate_line(5),
        # Filtered out as too short, so it must not cause line dedup to remove document 1's footer.
        0: footer,
    }
    rows = [
        (doc_id, text, "en", "b" if doc_id == 5 else "a", len(text))
        for doc_id, text in texts.items()
    ]
    corpus_dir = write_corpus(spark, tmp_path, rows)
    docs = read_table(spark, corpus_dir)
    stage_outputs = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = materialize(stage(spark, docs, corpus_dir))
        stage_outputs[name] = sorted(
            collect_tuples(docs.select("doc_id", "text", "n_chars"))
        )

    assert [row[0] for row in stage_outputs["quality_rules"]] == [1, 2, 3, 5]
    expected_texts = {1: texts[1], 2: generate_line(2)}
    assert stage_outputs["line_dedup"][:2] == [
        (doc_id, text, len(text)) for doc_id, text in expected_texts.items()
    ]
    assert [row[0] for row in stage_outputs["near_dedup"]] == [1, 2, 5]
    copy_counts = Counter(row[0] for row in stage_outputs["source_mixing"])
    assert copy_counts[5] == 2 and set(copy_counts) <= {1, 2, 5}
    assert (
        Counter(
            row[0] for row in collect_tuples(corpus_pipeline.run(spark, corpus_dir))
        )
        == copy_counts
    )


def test_failed_run_resumes_after_last_completed_stage(spark, tmp_path, monkeypatch):
    corpus_dir = write_corpus(
        spark, tmp_path, [(doc_id, "text", "en", "a", 4) for doc_id in range(4)]
    )
    output_dir = tmp_path / "output"

    def run_with_filters(first_predicate, second_predicate):
        stages = [
            ("first", lambda spark, docs, _: docs.filter(first_predicate)),
            ("second", lambda spark, docs, _: docs.filter(second_predicate)),
        ]
        monkeypatch.setattr(corpus_pipeline, "STAGES", stages)
        return corpus_pipeline.run(spark, corpus_dir, str(output_dir))

    failing_predicate = "assert_true(doc_id < 0, 'stopped on purpose') IS NULL"
    with pytest.raises(Exception, match="stopped on purpose"):
        run_with_filters("doc_id > 0", failing_predicate)
    assert sorted(
        collect_tuples(
            run_with_filters(failing_predicate, "doc_id < 3").select("doc_id")
        )
    ) == [(1,), (2,)]
    completed_attempts = {
        marker.parent.relative_to(output_dir).as_posix()
        for marker in output_dir.rglob("_SUCCESS")
    }
    assert completed_attempts == {"first/attempt-1", "second/attempt-2"}
