"""HMAC-based tokenization for pseudonymizing identifiers."""

import hashlib

from pyspark.sql import Column
from pyspark.sql.functions import concat, lit, sha2, substring, unhex

# Block size and pad bytes of HMAC-SHA-256 (RFC 2104).
_BLOCK_BYTES = 64
_INNER_PAD = 0x36
_OUTER_PAD = 0x5C

# 128 bits keeps the collision probability across a trillion IDs below one in 10^14.
_TOKEN_CHARACTERS = 32


def tokenize_identifier(identifier: Column, domain: str, secret: str) -> Column:
    """Return the HMAC-SHA-256-128 of `<domain>:<identifier>` as a hex string.

    Domain separation prevents equal IDs of different entity types, such as a customer and an
    account, from sharing a token. Key material is part of the query plan, so event logs need the
    same protection as the secret.
    """
    if not secret:
        raise ValueError("the token secret must not be empty")
    key = secret.encode()
    if len(key) > _BLOCK_BYTES:
        key = hashlib.sha256(key).digest()

    def keyed_hash(pad: int, message: Column) -> Column:
        padded_key = bytes(byte ^ pad for byte in key.ljust(_BLOCK_BYTES, b"\0"))
        return sha2(concat(lit(padded_key), message), 256)

    payload = concat(lit(f"{domain}:"), identifier.cast("string"))
    digest = keyed_hash(
        _OUTER_PAD, unhex(keyed_hash(_INNER_PAD, payload.cast("binary")))
    )
    return substring(digest, 1, _TOKEN_CHARACTERS)
