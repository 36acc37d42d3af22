"""Check signature-based fuzzy matching against a brute-force pairwise comparison."""

import random
from collections import Counter
from itertools import combinations

import pytest

from tests.helpers import collect_tuples
from vaultmere.operators.similarity import find_similar_text_pairs
from vaultmere.sources.literals import literal_table


def edit_distance(a, b):
    previous_row = range(len(b) + 1)
    for i, char_a in enumerate(a, start=1):
        current_row = [i]
        for j, char_b in enumerate(b):
            substitution_cost = previous_row[j] + (char_a != char_b)
            current_row.append(
                min(current_row[j] + 1, previous_row[j + 1] + 1, substitution_cost)
            )
        previous_row = current_row
    return previous_row[-1]


def generate_misspellings():
    """Generate (block, text) rows with up to three random edits per text.

    Text lengths fall on both sides of each threshold where the matching strategy changes.
    """
    rng = random.Random(6)
    alphabet = "abcé😀 "
    rows = []
    for length in (0, 2, 5, 12, 31, 33, 35, 70):
        original = rng.choices(alphabet, k=length)
        for _ in range(30):
            chars = list(original)
            for _ in range(rng.randint(0, 3)):
                pos = rng.randint(0, len(chars))
                chars[pos : pos + rng.randint(0, 1)] = rng.choices(
                    alphabet, k=rng.randint(0, 1)
                )
            rows.append((rng.randint(1, 2), "".join(chars)))
    return rows


@pytest.mark.parametrize("crowded_above", [0, 10_000], ids=["crowded", "sparse"])
def test_finds_each_similar_pair_within_block_exactly_once(spark, crowded_above):
    rows = generate_misspellings()
    candidate_pairs = [
        (block, frozenset([a, b]), edit_distance(a, b))
        for (block, a), (other_block, b) in combinations(set(rows), 2)
        if block == other_block and abs(len(a) - len(b)) <= 2
    ]

    texts_df = literal_table(spark, rows, "block int, name string")
    matches = collect_tuples(
        find_similar_text_pairs(texts_df, ["block"], "name", crowded_above)
    )
    assert Counter(
        (block, frozenset([a, b]), distance) for block, a, b, distance in matches
    ) == Counter(pair for pair in candidate_pairs if pair[2] <= 2)
