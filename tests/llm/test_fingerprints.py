"""Test that digests depend only on the text and that their similarity tracks content overlap."""

from collections import Counter
from math import log2
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from tests.helpers import collect_dicts, collect_tuples
from tests.llm.corpora import (
    generate_edge_case_corpus,
    create_docs_df,
    generate_prose,
    read_sample_rows,
    with_edge_case_ids,
)
from vaultmere.llm import jobs
from vaultmere.llm.fingerprints import (
    FILTER_BYTES,
    WINDOW,
    Digester,
    compare_texts,
    entropy_classes,
    digest_similarity,
    with_fingerprints,
)
from vaultmere.llm.texts import TextBatch


def digest(text, digester=Digester()):
    return digester.digests(TextBatch.of(pa.array([text or ""])))[0].as_py()


def test_rolling_entropy_matches_shannon_entropy():
    data = (
        generate_prose(Random(0), 80)
        + "-" * 40
        + "abcdefghijklmnopqrstuvwxyz0123456789"
    ).encode()
    expected = [
        sum(
            n / WINDOW * log2(WINDOW / n)
            for n in Counter(data[start : start + WINDOW]).values()
        )
        for start in range(len(data) - WINDOW + 1)
    ]
    classes = entropy_classes(np.frombuffer(data, np.uint8))
    assert list(classes * log2(WINDOW) / 1000) == pytest.approx(expected, abs=0.01)


def test_digest_is_independent_of_other_rows(spark):
    rows = with_edge_case_ids(generate_edge_case_corpus())
    digests = collect_tuples(with_fingerprints(create_docs_df(spark, rows)))
    assert Counter(digests) == Counter(
        (doc_id, text, digest(text)) for doc_id, text in rows
    )
    for _, text, fingerprint in digests:
        assert len(fingerprint) % FILTER_BYTES == 0 and bool(fingerprint) == bool(text)


@pytest.mark.parametrize("words", [100, 400, 5_000])
def test_similarity_tracks_text_overlap(words):
    rng = Random(words)
    for overlap in (0.0, 0.5, 0.9, 1.0):
        scores = []
        for _ in range(10):
            text = generate_prose(rng, words)
            other = generate_prose(rng, words)
            prefix_len = int(overlap * len(text))
            pair = digest(text), digest(
                text[:prefix_len] + other[: len(text) - prefix_len]
            )
            assert (
                0 <= digest_similarity(*pair) == digest_similarity(*reversed(pair)) <= 1
            )
            scores.append(digest_similarity(*pair))
        assert np.mean(scores) == pytest.approx(overlap, abs=0.08)


def test_detects_excerpt_at_any_offset_in_long_text():
    text = generate_prose(Random(1), 20_000)
    assert len(digest(text)) > 10 * FILTER_BYTES
    for start in (0, len(text) // 2, len(text) - 1_500):
        assert (
            digest_similarity(digest(text[start : start + 1_500]), digest(text)) > 0.45
        )


def test_similarity_is_robust_to_shifted_filter_boundaries():
    text = generate_prose(Random(5), 20_000)
    for offset in (500, 2_000, 3_000):
        assert digest_similarity(digest(text[offset:]), digest(text)) > 0.9


@pytest.mark.parametrize("words", [6, 12, 25])
def test_short_text_matches_edited_version_but_not_unrelated_text(words):
    rng, edited, unrelated = Random(words), [], []
    for _ in range(30):
        text = generate_prose(rng, words)
        other = generate_prose(rng, words)
        half = len(text) // 2
        edited.append(
            digest_similarity(digest(text), digest(text[:-half] + other[:half]))
        )
        unrelated.append(digest_similarity(digest(text), digest(other)))
    assert min(edited) > 0.1 and np.mean(edited) > 0.35 and np.mean(unrelated) < 0.03


def test_detects_short_excerpt_in_long_text():
    text = generate_prose(Random(6), 2_000)
    assert digest_similarity(digest(text[3_000:3_200]), digest(text)) > 0.9


def test_digester_fits_frequencies_to_all_corpus_windows(spark):
    rows = generate_edge_case_corpus()
    digester = Digester.fitted_to(create_docs_df(spark, rows))
    num_windows = sum(
        max(len((text or "").encode()) - WINDOW + 1, 0) for _, text in rows
    )
    assert digester.frequencies.sum() == num_windows
    text = generate_prose(Random(2), 400)
    assert (
        digest_similarity(
            digest(text, digester), digest(f"New start. {text}", digester)
        )
        > 0.9
    )


def test_compares_text_columns_within_each_row(spark):
    text = generate_prose(Random(3), 200)
    rows = [(text, text, generate_prose(Random(4), 200)), (None, "", "x")]
    result_df = compare_texts(
        create_docs_df(spark, rows, "text string, a string, b string"), ["a", "b"]
    )
    for row in collect_dicts(result_df):
        assert (row["near_a"], row["near_b"]) == (1, 0)
        assert (row["fingerprint"], row["b_fingerprint"]) == (
            digest(row["text"]),
            digest(row["b"]),
        )


def test_document_fingerprints_job_on_sample_data(spark, small_source):
    expected = {doc_id: digest(text) for doc_id, text in read_sample_rows(small_source)}
    assert (
        dict(collect_tuples(jobs.document_fingerprints(spark, small_source)))
        == expected
    )
