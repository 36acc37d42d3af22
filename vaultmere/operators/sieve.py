"""Bloom filter pre-filtering that isolates the few rows needing a shuffle, so the rest avoid it."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    lit,
    pmod,
    shiftright,
    xxhash64,
)

from vaultmere.sources.scratch import materialize

# Caps the row count of the broadcast table, regardless of the number of keys.
_WORDS = 2**20
_BITS_PER_KEY = 3


def sieve(rows: DataFrame, keys: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split `rows` into possible matches and definite non-matches against `keys`.

    The columns of `keys` must have the same names and types in `rows`. Matching is null-safe. The
    keys are aggregated into a Bloom filter, stored as a table of 64-bit words. The false positive
    rate rises as the filter fills, so the caller must still check possible matches exactly.
    """
    word_index, mask = _word_index_and_mask(keys.columns)
    bloom_df = materialize(
        keys.groupBy(word_index.alias("_word")).agg(bit_or(mask).alias("_bits"))
    )
    joined_df = rows.join(broadcast(bloom_df), word_index == col("_word"), "left")
    may_match = col("_bits").bitwiseAND(mask).eqNullSafe(mask)
    return tuple(
        joined_df.filter(cond).drop(*bloom_df.columns)
        for cond in (may_match, ~may_match)
    )


def _word_index_and_mask(key: Sequence[str]) -> tuple[Column, Column]:
    """Return the Bloom filter word index and bitmask for the given key columns."""
    key_hash = xxhash64(*key)
    one = lit(1).cast("bigint")
    positions = (
        shiftright(key_hash, 58 - 6 * i).bitwiseAND(63) for i in range(_BITS_PER_KEY)
    )
    bits = (
        call_function("shiftleft", one, position.cast("int")) for position in positions
    )
    return pmod(key_hash, _WORDS), reduce(lambda acc, bit: acc.bitwiseOR(bit), bits)
