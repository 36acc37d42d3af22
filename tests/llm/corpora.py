"""Small test corpora. All texts are synthetic."""

import re
from pathlib import Path
from random import Random

import pyarrow.parquet as pq

from vaultmere.llm.corpus import GREATEST_ID, WORD
from vaultmere.sources.literals import literal_table

_SYLLABLES = "ka lo mi ne su ré ß ña th er ing on 語 zu".split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "\n\n",
    "x",
    "no break line \x00 nul \x1c\x85 İİ ǅ 😀😀",
    "a" * 3_000,
    "ab " * 1_000,
]


def generate_prose(rng, num_words):
    """Generate synthetic words with occasional punctuation, capitalization and line breaks."""
    words = (
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(num_words)
    )
    cased = (word.title() if rng.random() < 0.1 else word for word in words)
    return "".join(
        word + rng.choice([" "] * 20 + [", ", ". ", ".\n"]) for word in cased
    ).strip()


def replace_random_words(rng, text, num_edits):
    """Return the text with up to `num_edits` randomly chosen words replaced."""
    words = text.split(" ")
    for _ in range(num_edits):
        words[rng.randrange(len(words))] = f"edit{rng.randrange(10**6)}"
    return " ".join(words)


def generate_edge_case_corpus(seed=0, size=60):
    """Generate (doc_id, text) rows.

    Includes exact and near duplicates, shared passages, edge-case texts and one very long document.
    """
    rng = Random(seed)
    texts = [generate_prose(rng, rng.randint(3, 300)) for _ in range(size)]
    texts += [
        replace_random_words(rng, rng.choice(texts), rng.randint(0, 6))
        for _ in range(size)
    ]
    texts += [
        f"{generate_prose(rng, 30)}\n{rng.choice(texts)[5:400]}"
        for _ in range(size // 4)
    ]
    texts += [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        generate_prose(rng, 60_000) + texts[0],
    ]
    return list(zip(rng.sample(range(-50, 10 * size), len(texts)), texts))


def with_edge_case_ids(rows):
    """Return the rows plus null-ID rows, a duplicate row and a duplicate ID with different text."""
    return [
        *rows,
        (None, rows[0][1]),
        (None, "nobody " * 20),
        rows[1],
        (rows[2][0], rows[3][1]),
    ]


def create_docs_df(spark, rows, schema="doc_id bigint, text string"):
    return literal_table(spark, rows, schema)


def read_sample_rows(source_dir, *columns, table="documents"):
    """Read the rows of a sample table as tuples."""
    arrow_table = pq.read_table(
        Path(source_dir, f"{table}.parquet"), columns=[*columns] or ["doc_id", "text"]
    )
    return [tuple(row.values()) for row in arrow_table.to_pylist()]


def split_words(text):
    return re.findall(WORD, text or "")


def ascii_lower(text):
    return (text or "").encode().lower().decode()


def doc_id_sort_key(doc_id):
    return GREATEST_ID if doc_id is None else doc_id
