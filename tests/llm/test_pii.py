"""PII patterns match the reference regexes, and the tagger also detects context-dependent PII.

All names, numbers and addresses in these tests are fictional.
"""

import re
from hashlib import sha256
from itertools import product
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.helpers import collect_dicts, collect_tuples
from tests.llm.corpora import (
    generate_edge_case_corpus,
    create_docs_df,
    generate_prose,
    read_sample_rows,
    with_edge_case_ids,
)
from vaultmere.llm import jobs
from vaultmere.llm.corpus import read_table
from vaultmere.llm.pii import Tagger, detect_pii
from vaultmere.llm.pii_examples import (
    generate_examples_from_lines,
    generate_weak_examples,
)
from vaultmere.llm.pii_patterns import find_pattern_spans
from vaultmere.llm.skip_chain import Graph, Weights, compute_marginals
from vaultmere.llm.texts import TextBatch

REFERENCE_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def is_valid(kind, matched_text):
    digits = [int(digit) for digit in re.findall("[0-9]", matched_text)]
    luhn_digits = "".join(
        str(digit * (1 + i % 2)) for i, digit in enumerate(reversed(digits))
    )
    if kind == "ip":
        return max(map(int, matched_text.split("."))) <= 255
    if kind == "card":
        return 13 <= len(digits) <= 19 and sum(map(int, luhn_digits)) % 10 == 0
    return kind == "email" or 9 <= len(digits) <= 15


def brute_force_pii_spans(text):
    return [
        (kind, *match.span())
        for kind, pattern in REFERENCE_PATTERNS.items()
        for match in re.finditer(pattern, text)
        if is_valid(kind, match[0])
    ]


def generate_lines(seed, count):
    rng = Random(seed)
    return [generate_prose(rng, 30).replace("\n", " ") for _ in range(count)]


def predict_spans(tagger, *texts):
    spans = tagger.spans(TextBatch.of(pa.array(texts))).to_pylist()
    return [
        [(span["kind"], span["start"], span["end"]) for span in row] for row in spans
    ]


def extract_mentions(tagger, text):
    return [
        (kind, text[start:end]) for kind, start, end in predict_spans(tagger, text)[0]
    ]


@pytest.fixture(scope="module")
def tagger(spark):
    return Tagger.fit_in_shards(
        spark, generate_examples_from_lines(generate_lines(0, 3_000), 3_000)
    )


@settings(max_examples=500)
@given(
    st.lists(
        st.sampled_from([*"a@.+- (_é٣01", "4111111111111111", "1.2.3", "256", "a@b.c"])
    )
)
def test_patterns_match_reference_regexes(parts):
    assert find_pattern_spans("".join(parts)) == brute_force_pii_spans("".join(parts))


def test_patterns_handle_very_long_character_runs():
    assert find_pattern_spans(f"{'a' * 10**6} @ {'7' * 10**6}.1.1.1") == []


@pytest.mark.parametrize(("skips", "tolerance"), [([], 0.01), ([(0, 3), (1, 4)], 0.05)])
def test_marginals_approximate_exact_inference(skips, tolerance):
    rng = np.random.default_rng(0)
    weights = Weights(
        *(rng.normal(0, 0.8, shape) for shape in [(6, 3), (3, 3), (3, 3)])
    )
    graph = Graph(
        np.arange(6)[None], np.array([0, 5]), *np.array(skips, int).reshape(-1, 2).T
    )
    exact = np.zeros((3, 6))
    for labels in product(range(3), repeat=6):
        score = weights.emission[range(6), labels].sum()
        score += sum(weights.chain[labels[i], labels[i + 1]] for i in range(4))
        score += sum(weights.skip[labels[src], labels[dst]] for src, dst in skips)
        exact[labels, range(6)] += np.exp(score)
    assert compute_marginals(weights, graph) == pytest.approx(
        exact / exact.sum(axis=0), abs=tolerance
    )


def test_precision_and_recall_on_held_out_examples(tagger):
    examples = generate_examples_from_lines(generate_lines(1, 300), 300, seed=1)
    spans_by_row = predict_spans(tagger, *(example.text for example in examples))
    predicted = {
        (row, kind, end)
        for row, spans in enumerate(spans_by_row)
        for kind, _, end in spans
    }
    expected = {
        (row, kind, end)
        for row, (_, spans) in enumerate(examples)
        for kind, _, end in spans
    }
    assert len(predicted & expected) > 0.95 * len(predicted) and len(
        predicted & expected
    ) > 0.9 * len(expected)


def test_context_cue_propagates_to_distant_mentions_only_via_skip_edges(tagger):
    text = f"we met Dr. Okonwe on the {'way to the ' * 200}report by Okonwe and from Lisbon"
    assert extract_mentions(tagger, text) == [("name", "Okonwe")] * 2
    linear_chain_tagger = Tagger(
        tagger.vocabulary, tagger.weights._replace(skip=0 * tagger.weights.skip)
    )
    assert len(extract_mentions(linear_chain_tagger, text)) < 2
    assert predict_spans(tagger, text, "a report by Okonwe and others")[1] == []


@pytest.mark.parametrize("name", ["Okonwe", "Li", "Wu", "Ng"])
@pytest.mark.parametrize("repeats", [1, 50, 2_000])
def test_context_cue_propagates_to_all_earlier_and_later_mentions(
    tagger, name, repeats
):
    text_without_cue = f"on the way to the report by {name} and from there " * repeats
    text = f"{text_without_cue}we met Dr. {name} {text_without_cue}"
    assert extract_mentions(tagger, text) == [("name", name)] * (2 * repeats + 1)
    assert extract_mentions(tagger, text.replace("Dr. ", "")) == []


@pytest.mark.parametrize("between", [". But ", ", ", " and "])
def test_nearby_mentions_do_not_block_cue_propagation(tagger, between):
    text = f"we met Dr. Okonwe{between}Okonwe was {'on the way to a report by Okonwe and ' * 3}left"
    assert extract_mentions(tagger, text) == [("name", "Okonwe")] * 5


def test_standalone_country_code_is_not_tagged_as_phone(tagger):
    text = "call +44 207 9460123 or +1 212 5550187 for the 44 reports and the 1 that was new"
    assert extract_mentions(tagger, text) == [
        ("phone", "+44 207 9460123"),
        ("phone", "+1 212 5550187"),
    ]


def test_inference_runs_until_convergence():
    weights = Weights(
        np.array([[0.0, 9.0], [0.0, 0.0]]), 12 * np.eye(2), np.zeros((2, 2))
    )
    graph = Graph(np.array([[0, *[1] * 300]]), np.array([0]), *np.zeros((2, 0), int))
    assert compute_marginals(weights, graph)[1].min() > 0.99


@pytest.mark.parametrize(
    "phrase", ["Lisbon ", "Lisbon, ", "a trip to New Lisbon and back, "]
)
def test_repeated_phrase_without_cue_is_not_tagged_as_name(tagger, phrase):
    assert extract_mentions(tagger, phrase * 200) == []


@pytest.mark.parametrize("seed", range(3))
def test_no_false_positive_names_across_training_seeds(spark, sample_source, seed):
    texts = [text or "" for _, text in read_sample_rows(sample_source)]
    tagger = Tagger.fit_in_shards(
        spark, generate_weak_examples(read_table(spark, sample_source), seed=seed)
    )
    assert [
        span
        for row in predict_spans(tagger, *texts)
        for span in row
        if span[0] == "name"
    ] == []


def test_batch_predictions_match_single_text_predictions(tagger):
    texts = [
        "ask Dr. Okonwe.",
        "Lisbon is far, Mr",
        "",
        ". Lisbon",
        "call",
        "212-555-0187",
        "A",
    ]
    assert predict_spans(tagger, *texts) == [
        predict_spans(tagger, text)[0] for text in texts
    ]


def test_phone_label_propagates_across_number_formats(tagger):
    text = "just call 212-555-0187 to ask, it was 212.555.0187 on 2024-05-17 for order 4410098812"
    assert extract_mentions(tagger, text) == [
        ("phone", "212-555-0187"),
        ("phone", "212.555.0187"),
    ]


def test_detect_pii_handles_edge_cases_and_uses_code_point_offsets(spark, tagger):
    pii_text = "😀é +1 (212) 555-0187 语 a@b.example 10.0.0.1"
    rows = with_edge_case_ids([(1_000, pii_text), *generate_edge_case_corpus()])
    result_rows = collect_tuples(detect_pii(create_docs_df(spark, rows), tagger))
    assert len(result_rows) == len(rows)
    for _, text, spans in result_rows:
        pattern_spans = [
            (s["kind"], s["start"], s["end"]) for s in spans if s["by_pattern"]
        ]
        expected = (
            [("email", 23, 34), ("ip", 35, 43), ("phone", 3, 20)]
            if text == pii_text
            else []
        )
        assert pattern_spans == expected


def test_personal_data_job_reports_all_pattern_matches_with_few_false_positives(
    spark, sample_source
):
    texts = dict(read_sample_rows(sample_source))
    docs_with_extra_spans = 0
    for row in collect_dicts(jobs.personal_data(spark, sample_source)):
        spans = brute_force_pii_spans(texts[row["doc_id"]])
        serialized_spans = [":".join(map(str, span)) for span in spans]
        assert (
            row["base_sha256"]
            == sha256(",".join(serialized_spans).encode()).hexdigest()
        )
        assert all(
            row[f"n_{kind}"] == sum(s[0] == kind for s in spans)
            for kind in REFERENCE_PATTERNS
        )
        assert set(serialized_spans) <= set(row["spans"].split(","))
        docs_with_extra_spans += row["spans"] != ",".join(serialized_spans)
    assert docs_with_extra_spans <= 0.005 * len(texts)
