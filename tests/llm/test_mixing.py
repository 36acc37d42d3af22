"""Source targets follow the weights up to the repetition cap, and copy counts match the targets."""

from collections import Counter

import pytest

from tests.helpers import collect_multiset, collect_dicts, collect_tuples
from tests.llm.corpora import create_docs_df, read_sample_rows, split_words
from vaultmere.llm import jobs
from vaultmere.llm.mixing import (
    cyclic_weights,
    sample_copy_counts,
    mix_sources,
    named_weights,
    plan_mix,
)

SCHEMA = "doc_id bigint, text string, source string"


def corpus(spark, doc_counts):
    """Create a DataFrame with the given number of one-word documents per source."""
    sources = [source for source, count in doc_counts.items() for _ in range(count)]
    return create_docs_df(
        spark,
        [(doc_id, "word", source) for doc_id, source in enumerate(sources)],
        SCHEMA,
    )


def collect_targets(plan):
    return dict(collect_tuples(plan.select("source", "target")))


def test_cyclic_weights_are_assigned_in_code_point_order_with_nulls_last(spark):
    docs = corpus(spark, {"a": 18, None: 18, "Z": 18, "": 18, "é": 18})
    expected = {"": 10, "Z": 20, "a": 30, "é": 10, None: 20}
    assert collect_targets(plan_mix(docs, cyclic_weights([1, 2, 3]))) == pytest.approx(
        expected
    )


def test_excess_budget_is_redistributed_until_no_source_exceeds_its_cap(spark):
    # With a 120-word budget, c is capped at 6 instead of 60. This raises b from 40 to 76, over its cap of 45.
    plan = plan_mix(
        corpus(spark, {"a": 103, "b": 15, "c": 2}), cyclic_weights([1, 2, 3])
    )
    assert collect_targets(plan) == pytest.approx({"a": 69, "b": 45, "c": 6})


def test_empty_or_unweighted_sources_have_zero_target(spark):
    rows = [
        (1, None, "empty"),
        (2, "a b", "unlisted"),
        (3, "c d", None),
        (None, "e f", None),
    ]
    docs = create_docs_df(spark, rows, SCHEMA)
    plan = plan_mix(docs, named_weights({"empty": 1, None: 1}), budget_share=2)
    assert collect_targets(plan) == {"empty": 0, "unlisted": 0, None: 12}
    assert collect_multiset(mix_sources(docs, plan)) == {rows[2]: 3, rows[3]: 3}


@pytest.mark.usefixtures("as_if_large")
def test_copy_counts_use_seeded_stochastic_rounding(spark):
    docs = corpus(spark, {"hot": 8_000, "rare": 2_000})
    plan = plan_mix(docs, named_weights({"hot": 1, "rare": 1}))
    sampled_rows = collect_dicts(sample_copy_counts(docs, plan))
    for source, expected_counts in {"hot": {0, 1}, "rare": {2, 3}}.items():
        copy_counts = [
            row["n_copies"] for row in sampled_rows if row["source"] == source
        ]
        assert set(copy_counts) == expected_counts
        assert sum(copy_counts) == pytest.approx(5_000, rel=0.03)

    mixed_ids = collect_multiset(
        mix_sources(docs.repartition(3), plan).select("doc_id")
    )
    assert mixed_ids == +Counter(
        {(row["doc_id"],): row["n_copies"] for row in sampled_rows}
    )
    reseeded_plan = plan_mix(docs, named_weights({"hot": 1, "rare": 1}), seeds=[99])
    assert mixed_ids != collect_multiset(
        mix_sources(docs, reseeded_plan).select("doc_id")
    )


def test_source_mix_job_meets_targets_on_sample_data(spark, sample_source):
    rows = collect_dicts(jobs.source_mix(spark, sample_source))
    word_counts = {
        doc_id: len(split_words(text))
        for doc_id, text in read_sample_rows(sample_source)
    }
    assert {row["doc_id"]: row["size"] for row in rows} == word_counts
    assert all(
        row["taken"] in {row["size"] * copies for copies in range(4)} for row in rows
    )
    source_stats = {(row["source_size"], row["target"]) for row in rows}
    assert sum(target for _, target in source_stats) == pytest.approx(
        sum(word_counts.values())
    )
    for stats in source_stats:
        sampled_words = sum(
            row["taken"] for row in rows if (row["source_size"], row["target"]) == stats
        )
        assert sampled_words == pytest.approx(stats[1], rel=0.06)
