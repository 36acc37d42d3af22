"""The column-wise BWT index matches a naive suffix sort, and dedup matches a sliding-window reference."""

import os
from collections import Counter
from hashlib import sha256
from itertools import groupby, pairwise
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.helpers import collect_multiset, get_final_plan, collect_dicts
from tests.llm.corpora import (
    generate_edge_case_corpus,
    create_docs_df,
    generate_prose,
    doc_id_sort_key,
    read_sample_rows,
    with_edge_case_ids,
)
from vaultmere.llm import jobs
from vaultmere.llm.collection_bwt import (
    BLANK,
    build_index,
    round_files,
    inverse_suffix_array,
)
from vaultmere.llm.substring_dedup import remove_repeated_substrings


def brute_force_substring_dedup(rows, min_length):
    encoded_rows = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    first_doc_by_window = {}
    for doc_id, text in sorted(encoded_rows, key=lambda row: doc_id_sort_key(row[0])):
        for i in range(len(text) - min_length + 1):
            first_doc_by_window.setdefault(
                text[i : i + min_length], doc_id_sort_key(doc_id)
            )
    for doc_id, text in encoded_rows:
        removal_mask = [False] * len(text)
        for i in range(len(text) - min_length + 1):
            if first_doc_by_window[text[i : i + min_length]] < doc_id_sort_key(doc_id):
                removal_mask[i : i + min_length] = [True] * min_length
        runs = groupby(range(len(text)), removal_mask.__getitem__)
        removed_runs = [list(run) for is_removed, run in runs if is_removed]
        kept_bytes = bytes(
            byte for byte, is_removed in zip(text, removal_mask) if not is_removed
        )
        yield doc_id, len(text), kept_bytes, tuple(
            (run[0], run[-1] + 1) for run in removed_runs
        )


def run_substring_dedup(docs, *args, **kwargs):
    return Counter(
        (
            row["doc_id"],
            row["n_bytes"],
            row["kept"],
            tuple((*s.values(),) for s in row["removed"]),
        )
        for row in collect_dicts(remove_repeated_substrings(docs, *args, **kwargs))
    )


@settings(max_examples=60)
@given(st.lists(st.text("ab\0é", max_size=9).map(str.encode), min_size=1, max_size=7))
def test_bwt_index_matches_naive_suffix_sort(tmp_path_factory, strings):
    matrix = np.array(
        [list(string.ljust(18, bytes([BLANK]))) for string in strings], np.uint8
    )
    scratch_dir = tmp_path_factory.mktemp("rounds")
    with round_files(scratch_dir.as_uri()) as files:
        index = build_index(matrix, files)
    assert not list(scratch_dir.iterdir())

    suffixes = sorted(
        (s[i:], row, i) for row, s in enumerate(strings) for i in range(len(s) + 1)
    )
    assert list(index.bwt) == [
        strings[row][i - 1] if i else BLANK for _, row, i in suffixes
    ]
    lcp_lengths = [
        len(os.path.commonprefix([a[0], b[0]])) for a, b in pairwise(suffixes)
    ]
    assert list(index.lcp) == [0, *lcp_lengths]
    ranks = inverse_suffix_array(matrix, index)
    assert all(ranks[row, i] == rank for rank, (s, row, i) in enumerate(suffixes) if s)


@pytest.mark.parametrize(
    ("length", "options"),
    [
        (50, {}),
        (50, {"crowd": 2, "block_bytes": 30_000}),
        (8, {"crowd": 20}),
        (200, {}),
    ],
)
def test_substring_dedup_matches_brute_force(spark, length, options):
    rows = with_edge_case_ids(generate_edge_case_corpus())
    assert run_substring_dedup(
        create_docs_df(spark, rows), length, **options
    ) == Counter(brute_force_substring_dedup(rows, length))


def test_matches_must_reach_min_length_within_one_document(spark):
    text = generate_prose(Random(1), 60).encode("ascii", "ignore").decode()
    rows = [
        (1, text[:49]),
        (2, text[49:98]),
        (3, text[:98]),
        (4, f"<{text[:49]}>"),
        (5, text[:50]),
    ]
    removed_spans = {
        doc_id: spans
        for doc_id, _, _, spans in run_substring_dedup(create_docs_df(spark, rows))
    }
    assert removed_spans == {1: (), 2: (), 3: (), 4: (), 5: ((0, 50),)}


def test_substring_dedup_job_scans_input_once(spark, small_source):
    assert (
        get_final_plan(jobs.substring_dedup(spark, small_source)).count("FileScan") == 1
    )


def test_substring_dedup_job_matches_brute_force_on_sample_data(spark, small_source):
    assert collect_multiset(jobs.substring_dedup(spark, small_source)) == Counter(
        (
            doc_id,
            n_bytes,
            n_bytes - len(kept_bytes),
            len(spans),
            sha256(kept_bytes).hexdigest(),
        )
        for doc_id, n_bytes, kept_bytes, spans in brute_force_substring_dedup(
            read_sample_rows(small_source), 50
        )
    )
