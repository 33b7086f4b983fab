"""Positional token-hash features.

A token's hash starts at 2147483647 and, for every Unicode code point ``c`` in
order, becomes ``31 * h + c`` wrapped to a signed 32-bit integer.  The empty
token therefore hashes to 2147483647.  A text's feature vector holds the hash
*values* of its first ``width`` space-separated tokens, as doubles, padded on
the right with 0.0 (feature ``i`` is the hash of token ``i``, not a count).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

HASH_START = 2147483647
TWO_31 = 2 ** 31
TWO_32 = 2 ** 32
FEATURE_WIDTH = 30


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def code_points(text) -> Column:
    """The code points of ``text`` as one-character strings (surrogate pairs kept whole)."""
    return F.regexp_extract_all(_col(text), F.lit("(?s)."), 0)


def token_hash(token) -> Column:
    """Wrapping 32-bit hash of one token (``int``)."""
    h = F.aggregate(code_points(token), F.lit(HASH_START).cast("bigint"),
                    lambda acc, ch: F.pmod(acc * 31 + F.ascii(ch) + TWO_31, F.lit(TWO_32)) - TWO_31)
    return h.cast("int")


def space_tokens(text) -> Column:
    """Pieces between single spaces, empty ones included."""
    return F.split(_col(text), " ", -1)


def token_hashes(text) -> Column:
    """``array<int>``: the hash of every space-separated token, in order."""
    return F.transform(space_tokens(text), token_hash)


def hash_features(text, width: int = FEATURE_WIDTH) -> Column:
    """``array<double>`` of exactly ``width`` values: leading token hashes, zero-padded."""
    hashes = F.transform(F.slice(space_tokens(text), 1, width), lambda t: token_hash(t).cast("double"))
    return F.slice(F.concat(hashes, F.array_repeat(F.lit(0.0), width)), 1, width)
