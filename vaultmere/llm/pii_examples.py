"""Generate weakly supervised training examples for the PII tagger from unlabelled text.

Lines sampled from the corpus provide realistic context, and the patterns label what they can in
them. Synthetic names, numbers and addresses are then inserted, once after a cue and again without
one, to train the skip edges. Hard negatives that resemble PII are inserted too. Each line with a
name also gets a counterfactual copy without the cue, in which the same word is labelled non-PII,
so the model does not learn from incidental context around a name.
"""

from collections.abc import Iterator, Sequence
from random import Random
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import explode, lit, octet_length, pmod, split, xxhash64

from vaultmere.llm.corpus import text_of
from vaultmere.llm.pii_patterns import Span, luhn_checksum, find_pattern_spans

# Cue phrases that precede each PII type in English, French, German and Spanish text.
_CUES = {
    "name": (
        *(
            "Mr.",
            "Mrs.",
            "Ms.",
            "Dr.",
            "Prof.",
            "Mr",
            "Mrs",
            "Dear",
            "my name is",
            "Name:",
        ),
        *(
            "Sincerely,",
            "Monsieur",
            "Madame",
            "Mme",
            "Herr",
            "Frau",
            "Señor",
            "Señora",
            "Sra.",
        ),
    ),
    "phone": (
        "phone",
        "Phone:",
        "Tel.",
        "tel:",
        "call",
        "mobile",
        "fax",
        "Telefon",
        "teléfono",
    ),
    "card": ("card", "card number", "Visa", "Mastercard", "carte", "Karte", "tarjeta"),
    "email": ("email", "mail:", ""),
    "ip": ("IP", "host", ""),
}
# Each "#" is a placeholder for a random digit.
_PHONE_FORMATS = (
    "###-###-####",
    "(###) ###-####",
    "###.###.####",
    "0## #######",
    "+## ### #######",
)
_CARD_FORMATS = ("################", "#### #### #### ####", "####-####-####-####")
_HARD_NEGATIVES = (
    *(
        "####-##-##",
        "##.##.####",
        "####",
        "###",
        "##",
        "#.##",
        "version #.#.##",
        "###-####",
    ),
    *("order ##########", "invoice ####-####", "9##.###.9##.#", *_CARD_FORMATS),
)
_PLAIN_WORDS = "the of and a to in is was for on with by at from that it as report said new".split()
_SYLLABLES = (
    "al ber cor dan el fi gon har is jo ka lin mor nu os pe ri sa tor vi".split()
)
_SHORT_WORDS = [consonant + vowel for consonant in "bhklnwxy" for vowel in "aiou"]
_ENDINGS = ("", "", "", "", ",", ".")
# Distribution of the number of extra mentions of a name without its cue.
_REPEATS = (*[0, 0, 1, 1, 2] * 8, 6, 12, 60)


class Example(NamedTuple):
    """A text labelled with all of its PII spans."""

    text: str
    spans: Sequence[Span]


class _Insertion(NamedTuple):
    cue: str
    text: str
    kind: str | None


def generate_weak_examples(
    docs: DataFrame,
    *,
    sample_lines: int = 3_000,
    max_line_chars: int = 400,
    seed: int = 0,
) -> list[Example]:
    """Build examples from `sample_lines` hash-sampled lines of at most `max_line_chars` bytes."""
    # Downsample documents first, or every task would return its own top `sample_lines` rows.
    modulus = max(docs.count() // (2 * sample_lines), 1)
    sampled_docs = docs.filter(pmod(xxhash64(lit(seed), "doc_id"), lit(modulus)) == 0)
    lines = sampled_docs.select("doc_id", explode(split(text_of(), "\n")).alias("line"))
    sampled_rows = (
        lines.filter(octet_length("line").between(1, max_line_chars))
        .select(xxhash64(lit(seed), "doc_id", "line").alias("lot"), "line")
        .orderBy("lot", "line")
        .take(sample_lines)
    )
    return generate_examples_from_lines(
        [row.line for row in sampled_rows], sample_lines, seed
    )


def generate_examples_from_lines(
    lines: Sequence[str], count: int, seed: int = 0
) -> list[Example]:
    """Build examples from `count` lines, padding with filler lines if too few are given."""
    rng = Random(seed)
    fillers = (
        " ".join(rng.choices(_PLAIN_WORDS, k=20)).capitalize() for _ in range(count)
    )
    shuffled = rng.sample([*lines, *fillers][:count], count)
    return [
        example for line in shuffled for example in _generate_line_examples(line, rng)
    ]


def _generate_line_examples(line: str, rng: Random) -> Iterator[Example]:
    if pattern_spans := find_pattern_spans(line):
        yield Example(line, pattern_spans)
        return
    insertions, words = list(_generate_insertions(rng)), line.split(" ")
    words += rng.choices(_PLAIN_WORDS, k=max(2 * len(insertions) - len(words), 3))
    parts = [_Insertion("", word, None) for word in words]
    # Give each insertion its own position and a trailing filler word so that names never merge.
    positions = rng.sample(range(len(words) + 1), len(insertions))
    for pos, insertion in sorted(zip(positions, insertions), reverse=True):
        filler = _Insertion("", rng.choice(words).lower(), None)
        parts[pos:pos] = [insertion, *_generate_repeat_mention(insertion, rng), filler]
    endings = [rng.choice(_ENDINGS) if part.kind else "" for part in parts]
    yield _written(parts, endings)
    if insertions[0].kind == "name":
        negative_parts = [
            _Insertion("", part.text, None) if part.kind else part for part in parts
        ]
        yield _written(negative_parts, endings)


def _generate_repeat_mention(
    insertion: _Insertion, rng: Random
) -> Iterator[_Insertion]:
    """Occasionally repeat a name directly after its cued mention, or one word later."""
    if insertion.kind == "name" and insertion.cue and rng.random() < 0.2:
        if rng.random() < 0.8:
            yield _Insertion("", rng.choice([*_PLAIN_WORDS, *_SYLLABLES]), None)
        yield _Insertion("", insertion.text.split()[-1], insertion.kind)


def _written(parts: Sequence[_Insertion], endings: Sequence[str]) -> Example:
    text, spans = "", []
    for (cue, content, kind), prev_ending, ending in zip(
        parts, ["", *endings], endings
    ):
        text += f"{cue} " if cue else ""
        if kind:
            spans.append(Span(kind, len(text), len(text) + len(content)))
        elif prev_ending == ".":
            content = content.capitalize()
        text += f"{content}{ending} "
    return Example(text, [*spans, *find_pattern_spans(text)])


def _generate_insertions(rng: Random) -> Iterator[_Insertion]:
    def make_word() -> str:
        return "".join(rng.choices(_SYLLABLES, k=rng.randint(2, 4)))

    def make_name() -> str:
        return (rng.choice(_SHORT_WORDS) if rng.random() < 0.1 else make_word()).title()

    def fill_digits(template: str) -> str:
        return "".join(
            rng.choice("0123456789") if char == "#" else char for char in template
        )

    kind = rng.choice(["name", "name", "name", *_CUES])
    cue = rng.choice(_CUES[kind])
    if kind == "name":
        first_name = make_word().title()
        last_name = make_name()
        yield _Insertion(
            cue, rng.choice([last_name, f"{first_name} {last_name}"]), kind
        )
        yield from [_Insertion("", last_name, kind)] * rng.choice(_REPEATS)
    elif kind == "email":
        yield _Insertion(
            cue,
            f"{make_word()}{rng.choice('._éü')}{make_word()}é@{make_word()}.example",
            kind,
        )
        yield _Insertion(
            "", f"{make_word()}.{fill_digits('##')}@{make_word()}.example", kind
        )
    elif kind == "ip":
        yield _Insertion(cue, ".".join(str(rng.randrange(256)) for _ in range(4)), kind)
    else:
        number = fill_digits(
            rng.choice(_PHONE_FORMATS if kind == "phone" else _CARD_FORMATS)
        )
        if kind == "card" and rng.random() < 0.5:
            digits = number.replace(" ", "").replace("-", "")
            number = number[:-1] + str(-luhn_checksum(digits[:-1] + "0") % 10)
        yield _Insertion(cue, number, kind)
        yield from [_Insertion("", number, kind)] * rng.choice([0, 0, 1])
        # A country code on its own is not PII.
        if number.startswith("+"):
            yield _Insertion("", number[1:].split()[0], None)

    distractor = " ".join(make_name() for _ in range(rng.choice([1, 1, 1, 2, 2, 6])))
    yield from [_Insertion("", distractor + rng.choice(_ENDINGS), None)] * rng.choice(
        [1, 1, 3, 9]
    )
    yield _Insertion(
        "", fill_digits(rng.choice(_HARD_NEGATIVES)) + rng.choice(_ENDINGS), None
    )
    yield _Insertion(rng.choice(_CUES[rng.choice(list(_CUES))]), make_word(), None)
