"""Tokenization, feature extraction and skip-edge construction for the PII tagger."""

from typing import NamedTuple

import numpy as np

from vaultmere.llm.arrays import (
    GOLDEN_GAMMA,
    lengths_to_offsets,
    offsets_to_segment_ids,
    ragged_range,
    hash_ranges,
    run_bounds,
)
from vaultmere.llm.pii_patterns import PII_TYPES
from vaultmere.llm.skip_chain import Graph
from vaultmere.llm.texts import TextBatch

# These are part of a token when they have alphanumeric characters on both sides.
_CONNECTORS = b".@-_"

_LOWER, _CAPITALIZED, _UPPER, _INITIAL, _ADDRESS, _MIXED, _NO_TOKEN, _NUMBER = range(8)
# Numeric shapes also encode the digit and dot counts, capped here, and whether there is a dash.
_MOST_DIGITS, _MOST_DOTS = 20, 4
_NUM_SHAPES = _NUMBER + 2 * (_MOST_DIGITS + 1) * (_MOST_DOTS + 1)
_MAX_GAP_BYTES = 4
_MIN_EXAMPLES_PER_PHRASE = 6


def _build_uppercase_lookup() -> np.ndarray:
    """Build a lookup table of uppercase letters, indexed by their first two UTF-8 bytes."""
    is_upper = np.zeros((256, 256), bool)
    for letter in filter(str.isupper, map(chr, range(0x800))):
        is_upper[tuple(letter.encode())] = True
    return is_upper


_IS_UPPERCASE = _build_uppercase_lookup()
# Digits map to "0", letters to "a", and punctuation and whitespace to themselves.
_BYTE_CLASS = np.array(
    [
        (
            ord("a")
            if byte > 127 or chr(byte).isalpha()
            else ord("0") if chr(byte).isdigit() else byte
        )
        for byte in range(256)
    ]
)


class Tokens(NamedTuple):
    """Token byte ranges, with each token's text index (`owners`) and ASCII-lowercased hash."""

    starts: np.ndarray
    ends: np.ndarray
    owners: np.ndarray
    hashes: np.ndarray

    @classmethod
    def of(cls, texts: TextBatch) -> "Tokens":
        """Tokenize texts into alphanumeric runs, including any internal connectors."""
        in_token = _is_alphanumeric(texts.data)
        is_connector = np.any([texts.data == byte for byte in _CONNECTORS], axis=0)
        text_starts = texts.offsets[texts.offsets < len(texts.data)]
        is_connector[text_starts] = is_connector[text_starts - 1] = False
        in_token[1:-1] |= is_connector[1:-1] & in_token[:-2] & in_token[2:]
        starts, ends, offsets = texts.runs(in_token)
        return cls(
            starts,
            ends,
            offsets_to_segment_ids(offsets),
            hash_ranges(texts.lower().data, starts, ends),
        )


def build_vocabulary(tokens: Tokens, num_shards: int = 1) -> np.ndarray:
    """Return the sorted hashes of unigrams and bigrams that meet the minimum document frequency."""
    hashes = np.concatenate([tokens.hashes, _preceding_bigram_hashes(tokens)])
    postings = np.unique(
        np.column_stack([hashes, np.tile(tokens.owners, 2).astype(np.uint64)]), axis=0
    )
    ngrams, doc_freqs = np.unique(postings[:, 0], return_counts=True)
    doc_freqs[ngrams == 0] = 0
    return ngrams[
        doc_freqs >= min(_MIN_EXAMPLES_PER_PHRASE * num_shards, doc_freqs.max())
    ]


def feature_count(vocabulary: np.ndarray) -> int:
    """Return the number of distinct features that `build_graph` can produce."""
    return int(_template_offsets(vocabulary)[-1])


def build_graph(
    texts: TextBatch, tokens: Tokens, pattern_labels: np.ndarray, vocabulary: np.ndarray
) -> Graph:
    """Build the skip-chain graph of token features and skip edges.

    `pattern_labels` holds each token's label from pattern matching, and `vocabulary` comes from
    `build_vocabulary`.
    """
    starts, ends, rows, hashes = tokens
    first_tokens = np.flatnonzero(np.diff(rows, prepend=-1))
    shapes = _token_shapes(texts, tokens)
    gaps = np.minimum(starts - np.roll(ends, 1), _MAX_GAP_BYTES)
    gaps[first_tokens] = 0

    def lookup_ids(ngrams: np.ndarray) -> np.ndarray:
        indices = np.searchsorted(vocabulary, ngrams)
        return np.where(
            vocabulary.take(indices, mode="clip") == ngrams, indices, len(vocabulary)
        )

    def shift(values: np.ndarray, step: int, fill_value: int) -> np.ndarray:
        shifted = np.roll(values, -step)
        shifted[first_tokens - (step > 0)] = fill_value
        return shifted

    def classify_bytes(pos: np.ndarray) -> np.ndarray:
        classes = _BYTE_CLASS.take(texts.data.take(pos, mode="clip"))
        boundary = np.concatenate([first_tokens, first_tokens - 1])
        min_pos = texts.offsets[rows[boundary]]
        max_pos = texts.offsets[rows[boundary] + 1] - 1
        classes[boundary[(pos[boundary] < min_pos) | (pos[boundary] > max_pos)]] = ord(
            "\n"
        )
        return classes

    unigrams = lookup_ids(hashes)
    bigrams = lookup_ids(_preceding_bigram_hashes(tokens))
    oov_id = len(vocabulary)
    prev_shapes = shift(shapes, -1, _NO_TOKEN)
    # Prefer a known bigram over its last word, so that "name is" does not turn "is" into a cue.
    cues = np.where(bigrams != oov_id, bigrams, shift(unigrams, -1, oov_id))
    # The second token of a name or number inherits the first token's cue.
    is_continuation = (prev_shapes != _LOWER) & (shapes != _LOWER) & (gaps == 1)
    features = [
        pattern_labels,
        gaps,
        *(shapes, prev_shapes, shift(shapes, 1, _NO_TOKEN)),
        *map(classify_bytes, (starts - 2, starts - 1, ends, ends + 1)),
        *(unigrams, cues, np.where(is_continuation, np.roll(cues, 1), oov_id)),
    ]
    features = np.array(features) + _template_offsets(vocabulary)[:-1, None]
    return Graph(features, first_tokens, *_build_skip_edges(texts, tokens, shapes))


def _template_offsets(vocabulary: np.ndarray) -> np.ndarray:
    sizes = [
        len(PII_TYPES) + 1,
        _MAX_GAP_BYTES + 1,
        _NUM_SHAPES,
        256,
        len(vocabulary) + 1,
    ]
    return lengths_to_offsets(np.repeat(sizes, [1, 1, 3, 4, 3]))


def _preceding_bigram_hashes(tokens: Tokens) -> np.ndarray:
    """Return the hash of the bigram before each token, or 0 for a text's first two tokens."""
    bigrams = np.zeros_like(tokens.hashes)
    bigrams[2:] = tokens.hashes[:-2] * GOLDEN_GAMMA + tokens.hashes[1:-1]
    bigrams[2:] *= tokens.owners[2:] == tokens.owners[:-2]
    return bigrams


def _is_alphanumeric(data: np.ndarray) -> np.ndarray:
    is_alnum = ((data | 32) - np.uint8(ord("a")) < 26) | _is_digit(data) | (data > 127)
    # Exclude typographic quotes, dashes and spaces: three-byte sequences starting with E2 80.
    punct_starts = np.flatnonzero((data[:-2] == 0xE2) & (data[1:-1] == 0x80))
    is_alnum[punct_starts[:, None] + np.arange(3)] = False
    return is_alnum


def _is_digit(data: np.ndarray) -> np.ndarray:
    return data - np.uint8(ord("0")) < 10


def _token_shapes(texts: TextBatch, tokens: Tokens) -> np.ndarray:
    data = texts.data
    starts = tokens.starts
    ends = tokens.ends

    def count_per_token(indices: np.ndarray, mask: np.ndarray) -> np.ndarray:
        bounds = np.searchsorted(np.flatnonzero(mask), [starts[indices], ends[indices]])
        return bounds[1] - bounds[0]

    shapes = np.full(len(starts), _LOWER)
    capitalized = np.flatnonzero(
        _IS_UPPERCASE[data[starts], data.take(starts + 1, mode="clip")]
    )
    is_initial = ends[capitalized] - starts[capitalized] == 1
    ends_in_upper = _IS_UPPERCASE[data[ends[capitalized] - 1], 0]
    shapes[capitalized] = np.select(
        [is_initial, ends_in_upper], [_INITIAL, _UPPER], _CAPITALIZED
    )

    is_digit = _is_digit(data)
    is_at = data == ord("@")
    non_alpha = np.unique(
        np.searchsorted(ends[:-1], np.flatnonzero(is_digit | is_at), "right")
    )
    digits, at_signs, dots, dashes = (
        count_per_token(non_alpha, mask)
        for mask in (is_digit, is_at, data == ord("."), data == ord("-"))
    )
    count_code = np.minimum(digits, _MOST_DIGITS) * (_MOST_DOTS + 1) + np.minimum(
        dots, _MOST_DOTS
    )
    is_number = digits + dots + dashes == ends[non_alpha] - starts[non_alpha]
    choices = [_ADDRESS, _NUMBER + 2 * count_code + (dashes > 0), _MIXED]
    shapes[non_alpha] = np.select(
        [at_signs > 0, is_number, digits > 0], choices, shapes[non_alpha]
    )
    return shapes


def _build_skip_edges(
    texts: TextBatch, tokens: Tokens, shapes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Link non-`_LOWER` tokens to their first mention in the text, ignoring case and connectors."""
    sizes = tokens.ends - tokens.starts
    mentions = np.flatnonzero(shapes != _LOWER)
    offsets = lengths_to_offsets(sizes[mentions])
    mention_texts = TextBatch(
        texts.data[ragged_range(tokens.starts[mentions], sizes[mentions])], offsets
    )
    is_alnum = _is_alphanumeric(mention_texts.data)
    bounds = lengths_to_offsets(mention_texts.count(is_alnum))
    keys = hash_ranges(mention_texts.lower().data[is_alnum], bounds[:-1], bounds[1:])
    keys += tokens.owners[mentions].astype(np.uint64) * GOLDEN_GAMMA
    order = np.argsort(keys, kind="stable")
    keys, mentions = keys[order], mentions[order]
    bounds = run_bounds(keys)
    first_mentions = np.repeat(mentions[bounds[:-1]], np.diff(bounds))
    is_repeat = mentions != first_mentions
    return first_mentions[is_repeat], mentions[is_repeat]
