"""Near-duplicate groups match a brute-force pairwise comparison, regardless of block size."""

from collections import Counter
from itertools import combinations
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from tests.helpers import collect_multiset, collect_tuples
from tests.llm.corpora import (
    ascii_lower,
    generate_edge_case_corpus,
    create_docs_df,
    replace_random_words,
    generate_prose,
    read_sample_rows,
    with_edge_case_ids,
    split_words,
)
from vaultmere.llm import jobs
from vaultmere.llm.components import connected_components
from vaultmere.llm.minhash import MinHash
from vaultmere.llm.near_dedup import drop_near_duplicates, near_duplicate_groups
from vaultmere.llm.texts import TextBatch


def shingles(text):
    words = split_words(ascii_lower(text))
    return {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, bool(words)))}


def brute_force_components(edges):
    components = {}
    for src, dst in edges:
        merged = components.get(src, {src}) | components.get(dst, {dst})
        components.update(dict.fromkeys(merged, merged))
    return {
        node: min(component)
        for node, component in components.items()
        if node != min(component)
    }


def brute_force_near_dedup(rows, min_percent):
    shingle_sets = [(doc_id, shingles(text)) for doc_id, text in rows]
    candidates = [
        (doc_id, ngrams)
        for doc_id, ngrams in shingle_sets
        if ngrams and doc_id is not None
    ]
    canonical_ids = brute_force_components(
        (left_id, right_id)
        for (left_id, left), (right_id, right) in combinations(candidates, 2)
        if (100 + min_percent) * len(left & right)
        >= min_percent * (len(left) + len(right))
    )
    return Counter(
        (
            doc_id,
            len(ngrams),
            canonical_ids.get(doc_id, doc_id),
            doc_id not in canonical_ids,
        )
        for doc_id, ngrams in shingle_sets
    )


def test_minhash_signatures_approximate_jaccard_similarity():
    rng, minhash, errors = Random(0), MinHash(), []
    for _ in range(200):
        text = generate_prose(rng, 200)
        pair = [text, replace_random_words(rng, text, 4)]
        left_sig, right_sig = minhash.signatures(
            minhash.shingle_sets(TextBatch.of(pa.array(pair)))
        )
        left, right = map(shingles, pair)
        errors.append(
            np.mean(left_sig == right_sig) - len(left & right) / len(left | right)
        )
    assert abs(np.mean(errors)) < 0.006 and np.std(errors) < 0.033


def test_groups_match_brute_force(spark):
    short_rows = [
        (900, "One two"),
        (901, "one\tTWO\n"),
        (902, "one two two"),
        (903, "É"),
        (904, "é"),
    ]
    rows = with_edge_case_ids([*generate_edge_case_corpus(), *short_rows])
    assert collect_multiset(
        near_duplicate_groups(create_docs_df(spark, rows))
    ) == brute_force_near_dedup(rows, 80)


def test_similarity_threshold_is_inclusive(spark):
    words = [f"w{i}" for i in range(300)]
    spans = [(0, 104), (0, 89), (150, 254), (150, 238)]
    docs = create_docs_df(
        spark,
        [
            (doc_id, " ".join(words[start:end]))
            for doc_id, (start, end) in enumerate(spans)
        ],
    )
    groups = near_duplicate_groups(docs, MinHash(min_percent=85)).drop("kept")
    assert sorted(collect_tuples(groups)) == [
        (0, 100, 0),
        (1, 85, 0),
        (2, 100, 2),
        (3, 84, 3),
    ]


@pytest.mark.usefixtures("as_if_large")
def test_skewed_buckets_do_not_miss_duplicates(spark):
    rng = Random(3)
    base_text = generate_prose(rng, 200)
    shared_prefix = generate_prose(rng, 150)
    texts = [
        replace_random_words(rng, base_text, rng.randint(1, 5)) for _ in range(120)
    ]
    texts += [
        f"{shared_prefix} {generate_prose(rng, rng.randint(8, 40))}" for _ in range(60)
    ]
    texts += [replace_random_words(rng, text, 2) for text in rng.sample(texts, 40)]
    rows = list(enumerate(texts))
    groups = near_duplicate_groups(
        create_docs_df(spark, rows), MinHash(min_percent=85), block_size=4
    )
    assert collect_multiset(groups) == brute_force_near_dedup(rows, 85)


def test_connected_components_on_path_star_and_random_graphs(spark):
    rng = Random(4)
    path = rng.sample(range(100), 100)
    edges = [*zip(path, path[1:]), *((999, leaf) for leaf in range(500, 700)), (-1, -1)]
    edges += [(rng.randrange(200, 400), rng.randrange(200, 400)) for _ in range(120)]
    components = connected_components(
        create_docs_df(spark, edges * 2, "one bigint, other bigint")
    )
    assert sorted(collect_tuples(components)) == sorted(
        brute_force_components(edges).items()
    )


def test_drop_near_duplicates_keeps_one_row_per_group(spark):
    text = generate_prose(Random(5), 300)
    rows = [
        (2, text),
        (1, f"{text} more"),
        (1, f"{text} more"),
        (3, None),
        (4, ""),
        (None, text),
    ]
    assert collect_multiset(
        drop_near_duplicates(create_docs_df(spark, rows))
    ) == Counter(rows[2:])


def test_near_duplicates_job_matches_brute_force_on_sample_data(spark, sample_source):
    expected = brute_force_near_dedup(read_sample_rows(sample_source), 85)
    assert collect_multiset(jobs.near_duplicates(spark, sample_source)) == expected
