"""Repetition metrics computed with rolling hashes match brute-force n-gram counting."""

from collections import Counter
from random import Random

import pytest

from tests.helpers import get_final_plan, collect_dicts, collect_tuples
from tests.llm.corpora import (
    generate_edge_case_corpus,
    create_docs_df,
    generate_prose,
    read_sample_rows,
    with_edge_case_ids,
    split_words,
)
from vaultmere.llm import jobs
from vaultmere.llm.repetition import (
    RepetitionRules,
    drop_repetitive,
    measure_repetition,
)

RULES = RepetitionRules()


def brute_force_repetition_stats(text):
    words = split_words(text)
    word_chars = sum(map(len, words))

    def get_ngrams(n):
        return [tuple(words[i : i + n]) for i in range(len(words) - n + 1)]

    def find_duplicate_indices(items):
        first_index = {}
        return [
            i for i, item in enumerate(items) if first_index.setdefault(item, i) < i
        ]

    def compute_coverage(n):
        covered = {
            i + offset
            for i in find_duplicate_indices(get_ngrams(n))
            for offset in range(n)
        }
        return sum(len(words[i]) for i in covered) / max(word_chars, 1)

    trigram_counts = Counter(get_ngrams(3))
    repeated_indices = {
        i + k
        for i, trigram in enumerate(get_ngrams(3))
        if trigram_counts[trigram] > 1
        for k in range(3)
    }
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    duplicate_lines = [lines[i] for i in find_duplicate_indices(lines)]
    line_coverage = sum(
        len("".join(split_words(line))) for line in duplicate_lines
    ) / max(word_chars, 1)
    coverages = {n: compute_coverage(n) for n in sorted(RULES.max_ngram_coverage)}
    base_failed = len(words) < 50 or 100 * len(repeated_indices) > 50 * len(words)
    return {
        "n_words": len(words),
        "word_chars": word_chars,
        "n_symbols": sum((text or "").count(symbol) for symbol in "#*$%&|<>"),
        "n_dup_lines": len(duplicate_lines),
        "n_repeat_words": len(repeated_indices),
        "base_failed": base_failed,
        "kept": not base_failed
        and line_coverage <= RULES.max_line_coverage
        and all(coverages[n] <= limit for n, limit in RULES.max_ngram_coverage.items()),
        "line_coverage": line_coverage,
        "ngram_coverage": list(coverages.values()),
    }


def test_repetition_metrics_match_brute_force(spark):
    edge_case_texts = [
        "a b c",
        "a b c",
        "a a a a",
        "x\n \nx\n \nx \n<#>",
        "é é\r\né é\r\né é",
    ]
    rows = with_edge_case_ids(
        [*generate_edge_case_corpus(), *enumerate(edge_case_texts, 1_000)]
    )
    result_rows = collect_dicts(measure_repetition(create_docs_df(spark, rows)))
    assert len(result_rows) == len(rows)
    for row in result_rows:
        assert row == {
            "doc_id": row["doc_id"],
            "text": row["text"],
            **brute_force_repetition_stats(row["text"]),
        }


def test_coverage_rules_reject_documents_that_pass_word_count_rules(spark):
    text = generate_prose(Random(2), 100)
    long_words = [letter * 200 for letter in "vwxyz"]
    rows = [
        (1, text),
        (2, "\n".join([text, *[long_words[0]] * 4])),
        (3, " ".join([*long_words, text, *long_words])),
    ]
    docs = create_docs_df(spark, rows)
    assert set(collect_tuples(measure_repetition(docs).select("base_failed"))) == {
        (False,)
    }
    assert collect_tuples(drop_repetitive(docs)) == rows[:1]


def test_rejects_duplicate_passage_or_line_well_below_50_percent_coverage(spark):
    words = [f"w{i:03}" for i in range(155)]
    rows = [
        (1, " ".join([*words, *words[:15]])),
        (2, " ".join([*words, *words[:20]])),
        (3, " ".join([*words, *words[:45]])),
        (4, "\n".join([" ".join(words), *["x" * 240] * 2])),
    ]
    docs = create_docs_df(spark, rows)
    assert set(collect_tuples(measure_repetition(docs).select("base_failed"))) == {
        (False,)
    }
    assert collect_tuples(drop_repetitive(docs)) == rows[:1]


def test_filtering_on_kept_evaluates_udf_once_without_shuffle(spark, small_source):
    plan = get_final_plan(jobs.repetition_verdicts(spark, small_source).filter("kept"))
    assert plan.count("ArrowEvalPython") == 1 and "Exchange" not in plan


def test_keeps_documents_labelled_high_quality(spark, sample_source):
    labels = dict(read_sample_rows(sample_source, "doc_id", "quality", table="labels"))
    result_rows = collect_dicts(
        jobs.repetition_verdicts(spark, sample_source).filter("n_words >= 50")
    )
    kept_flags = [row["kept"] for row in result_rows if labels.get(row["doc_id"]) == 1]
    assert sum(kept_flags) == pytest.approx(len(kept_flags), rel=0.005)
