"""Chunking and sequence packing preserve token IDs and meet their packing efficiency bounds."""

import os
from collections import Counter, defaultdict
from itertools import accumulate, pairwise
from math import inf
from pathlib import Path
from random import Random
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.helpers import collect_multiset, collect_dicts
from tests.llm.corpora import (
    generate_edge_case_corpus,
    create_docs_df,
    read_sample_rows,
    with_edge_case_ids,
)
from vaultmere.llm import jobs, tokenizing
from vaultmere.llm.best_fit import best_fit_decreasing
from vaultmere.llm.bin_completion import bin_count_lower_bound, pack_bins
from vaultmere.llm.packing import pack_pieces
from vaultmere.llm.token_matrices import (
    as_matrices,
    pack_token_matrices,
    write_token_matrices,
)


def load_reference_tokenizer(filename, ordinary_specials=False):
    tokenizer = Tokenizer.from_file(str(Path(os.environ["TOKENIZER_DIR"], filename)))
    tokenizer.encode_special_tokens = ordinary_specials
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


REFERENCE_TOKENIZERS = {
    jobs.WORD_VOCABULARY: load_reference_tokenizer("word_bpe_49k.json"),
    jobs.BYTE_VOCABULARY: load_reference_tokenizer(
        "byte_bpe_50k.json", ordinary_specials=True
    ),
}
FRAGMENTS = [*" \n\t.'1sAΣéİ́  \x1c\x85", "  ", "it", "'ll", "<|endoftext|>"]


def optimal_bin_count(lengths, capacity):
    states = {()}
    for length in lengths:
        states = {
            tuple(sorted((*loads[:i], *loads[i + 1 :], load + length)))
            for loads in states
            for i, load in enumerate((*loads, 0))
            if load + length <= capacity
        }
    return min(map(len, states))


def get_bin_loads(bins, lengths, capacity):
    assert sorted(item for items in bins for item in items) == list(range(len(lengths)))
    loads = sorted(sum(lengths[item] for item in items) for items in bins)
    assert all(0 < load <= capacity for load in loads)
    return loads


def count_sequences(packed_rows, capacity=2048):
    sequences = defaultdict(list)
    for row in packed_rows:
        sequences[row["sequence_id"]].append((row["offset"], row["length"]))
    for pieces in sequences.values():
        offsets, lengths = zip(*sorted(pieces))
        assert [*offsets, sum(lengths)] == list(accumulate(lengths, initial=0))
        assert sum(lengths) <= capacity
    return len(sequences)


@pytest.mark.parametrize(
    "vocabulary", REFERENCE_TOKENIZERS, ids=lambda vocabulary: vocabulary.file
)
@settings(max_examples=300)
@given(
    st.lists(st.lists(st.sampled_from(FRAGMENTS)).map("".join), min_size=1, max_size=4)
)
def test_fragment_tokenization_matches_full_text_tokenization(vocabulary, texts):
    batch = pa.record_batch({"doc_id": range(len(texts)), "text": texts})
    (pieces,) = tokenizing.tokenize_batches([batch], vocabulary, 5)
    expected = [
        token
        for text in texts
        for token in (*REFERENCE_TOKENIZERS[vocabulary](text), vocabulary.end_id)
    ]
    assert list(pieces.ids) == expected


def test_tokenization_round_trips_with_long_whitespace_run_and_full_cache(monkeypatch):
    monkeypatch.setattr(tokenizing, "_CACHED_IDS", 100)
    monkeypatch.setattr(
        tokenizing, "_fragment_cache", tokenizing._fragment_cache.__wrapped__
    )
    texts = ["one two", " " * 1_100_000 + "one", "two one three"]
    batch = pa.record_batch({"doc_id": range(3), "text": texts})
    ids = np.concatenate(
        [
            p.ids
            for p in tokenizing.tokenize_batches([batch], jobs.BYTE_VOCABULARY, 2048)
        ]
    )
    decoder = Tokenizer.from_file(
        str(Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    )
    assert decoder.decode(ids.tolist(), False).split("<|endoftext|>") == [*texts, ""]


@given(st.lists(st.integers(1, 20)))
def test_segment_tree_best_fit_matches_linear_scan(lengths):
    loads = []
    for length in sorted(lengths, reverse=True):
        best_load = max((load for load in loads if load + length <= 20), default=0)
        if best_load:
            loads.remove(best_load)
        loads.append(best_load + length)
    assert get_bin_loads(best_fit_decreasing(lengths, 20), lengths, 20) == sorted(loads)


def test_bin_completion_is_optimal_where_best_fit_is_not():
    rng, improved_count = Random(0), 0
    for _ in range(400):
        lengths = [
            rng.randint(rng.choice([1, 6]), rng.choice([14, 30])) for _ in range(9)
        ]
        loads = get_bin_loads(pack_bins(lengths, 30, inf), lengths, 30)
        assert (
            bin_count_lower_bound(lengths, 30)
            <= len(loads)
            == optimal_bin_count(lengths, 30)
        )
        improved_count += len(loads) < len(best_fit_decreasing(lengths, 30))
    assert improved_count >= 5


def test_bounded_search_returns_best_packing_found():
    rng = Random(1)
    lengths = [rng.randint(300, 900) for _ in range(1_500)]
    best_fit = best_fit_decreasing(lengths, 2048)
    assert pack_bins(lengths, 2048, 0) == best_fit
    assert len(get_bin_loads(pack_bins(lengths, 2048, 45_000), lengths, 2048)) < len(
        best_fit
    )


def test_grouped_packing_has_disjoint_sequences_and_is_near_optimal(spark):
    rng = Random(2)
    rows = [(0, 100)] * 1_000 + [
        (doc_id, rng.randint(1, 700)) for doc_id in range(2_000)
    ]
    packed = pack_pieces(
        create_docs_df(spark, rows, "doc_id int, length int"), group_size=500
    )
    assert collect_multiset(packed.select("doc_id", "length")) == Counter(rows)
    assert (
        count_sequences(collect_dicts(packed))
        <= bin_count_lower_bound([length for _, length in rows], 2048) + 6
    )


@pytest.mark.parametrize("corpus", ["awkward", "sample"])
def test_packing_plan_includes_all_document_pieces(spark, small_source, corpus):
    boundary_rows = [(-100, "a " * 2047), (-101, "a " * 2048)]
    edge_case_rows = with_edge_case_ids([*generate_edge_case_corpus(), *boundary_rows])
    rows = edge_case_rows if corpus == "awkward" else read_sample_rows(small_source)
    expected = Counter()
    for doc_id, text in rows:
        ids = np.array([*REFERENCE_TOKENIZERS[jobs.WORD_VOCABULARY](text), 0], "<u4")
        for piece_index, start in enumerate(range(0, len(ids), 2048)):
            piece = ids[start : start + 2048]
            expected[doc_id, piece_index, start, len(piece), crc32(piece)] += 1
    packed_rows = collect_dicts(jobs.plan_packing(create_docs_df(spark, rows)))
    assert Counter(tuple(row.values())[:5] for row in packed_rows) == expected
    assert count_sequences(packed_rows) <= len(
        best_fit_decreasing([row["length"] for row in packed_rows], 2048)
    )


@pytest.mark.parametrize("dtype", ["<u2", "<i4"])
def test_token_matrices_round_trip_through_parquet(spark, tmp_path, dtype):
    rows = [*generate_edge_case_corpus(), (None, "no id")]
    vocabulary = jobs.BYTE_VOCABULARY
    sequences = pack_token_matrices(
        create_docs_df(spark, rows),
        vocabulary,
        length=256,
        dtype=dtype,
        window_tokens=20_000,
    )
    write_token_matrices(sequences, str(tmp_path / "out"))
    table = pq.read_table(tmp_path / "out")
    assert len(set(table["sequence_id"].to_pylist())) == len(table)

    segments = defaultdict(dict)
    for row, ids, positions, bounds in zip(table.to_pylist(), *as_matrices(table)):
        assert len(ids) == 256 and (bounds[0], bounds[-1]) == (0, row["n_tokens"])
        assert (
            set(ids[bounds[-1] :]) <= {vocabulary.end_id}
            and not positions[bounds[-1] :].any()
        )
        for doc_id, doc_offset, (start, end) in zip(
            row["doc_ids"], row["doc_starts"], pairwise(bounds)
        ):
            assert list(positions[start:end]) == list(range(end - start))
            segments[doc_id][doc_offset] = list(ids[start:end])
    for doc_id, text in rows:
        ids = [*REFERENCE_TOKENIZERS[vocabulary](text), vocabulary.end_id]
        assert segments[doc_id] == {
            i: ids[i : i + 256] for i in range(0, len(ids), 256)
        }


def test_raises_when_token_ids_overflow_dtype(spark):
    docs = create_docs_df(spark, [(1, "text")])
    with pytest.raises(Exception, match="does not fit"):
        pack_token_matrices(docs, jobs.BYTE_VOCABULARY, dtype="<i2").collect()


def test_token_matrices_job_has_low_padding_overhead_on_sample_data(
    spark, small_source
):
    token_counts = [
        row["n_tokens"]
        for row in collect_dicts(jobs.token_matrices(spark, small_source))
    ]
    encode = REFERENCE_TOKENIZERS[jobs.BYTE_VOCABULARY]
    assert sum(token_counts) == sum(
        len(encode(text)) + 1 for _, text in read_sample_rows(small_source)
    )
    assert sum(token_counts) > 0.97 * 2048 * len(token_counts)
