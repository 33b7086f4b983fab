"""Token counts of whole texts, huge ones in overlapping chunks.

A chunk cut at any character starts and ends with a broken word, so chunk
counts cannot simply be added.  Chunks therefore overlap: both encodings of an
overlap are compared, and counting changes over at a boundary they share.  A
boundary between a character that is not white space and ASCII white space, or
between a letter and ASCII punctuation, is proven stable: no token spans it
(pieces with a special token stay whole), and the tokenizer's split pattern
looks at nothing before it.  An overlap without such a boundary is
widened until it has one.
"""

from __future__ import annotations

import re
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, SparkSession, functions as F
from tokenizers import Tokenizer

from quarry.llm.tables import keep

CHUNK_CHARS = 1 << 16
OVERLAP_CHARS = 1 << 10
_MOST_PIECES = 400_000

# A run of letters before an ASCII character that is none, or else all up to the next white space.
_PLAIN_PIECE = re.compile(r"\s*[^\W\d_]+(?=[\t-\r -@\[-`{-~]|$)|\s*\S+|\s+")
# White space to some regex engines only: a piece must not end beside it.
_UNSURE = r"\x1c-\x1f\x85\xa0\u1680\u180e\u2000-\u200b\u2028\u2029\u202f\u205f\u2060\u3000\ufeff"
_ANY_UNSURE = re.compile(f"[{_UNSURE}]")
_CAREFUL_CUT = re.compile(rf"(?<=[^ \t\n\r\x0b\x0c{_UNSURE}])(?=[ \t\n\r\x0b\x0c])")


class TokenCounter:
    """Counts tokens as the ``tokenizers`` library gives them, remembering pieces between white space."""

    def __init__(self, tokenizer_json: str):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._counts: dict[str, int] = {}

    def encode(self, text: str) -> tuple[list[str], list[int]]:
        """The stable pieces of a text and the number of tokens in each."""
        pieces = _CAREFUL_CUT.split(text) if _ANY_UNSURE.search(text) else _PLAIN_PIECE.findall(text)
        if len(self._counts) > _MOST_PIECES:
            self._counts.clear()
        # One by one: the library's batches run on threads of its own, which compete with the other tasks for the cores.
        for new in set(pieces).difference(self._counts):
            self._counts[new] = len(self._tokenizer.encode(new, add_special_tokens=False))
        return pieces, list(map(self._counts.__getitem__, pieces))

    def count(self, text: str, chunk_chars: int = CHUNK_CHARS, overlap_chars: int = OVERLAP_CHARS) -> int:
        """Number of tokens in ``text``; equal to encoding it whole for any chunk and overlap."""
        if len(text) <= chunk_chars:
            return sum(self.encode(text)[1])
        total, start, stop = 0, 0, chunk_chars
        ends, counts = self._chunk(text, start, stop)
        while stop < len(text):
            overlap = overlap_chars
            while True:
                after, until = max(start, stop - overlap), stop + chunk_chars
                next_ends, next_counts = self._chunk(text, after, until)
                # The last end of either chunk is a cut, not a boundary.
                shared = np.intersect1d(ends[:-1], next_ends[:-1])
                if len(shared) or after == start:
                    break
                overlap *= 2
            if len(shared):
                total += int(counts[:np.searchsorted(ends, shared[0], side="right")].sum())
                rest = np.searchsorted(next_ends, shared[0], side="right")
                start, next_ends, next_counts = int(shared[0]), next_ends[rest:], next_counts[rest:]
            # Otherwise one unbroken piece reaches over the whole chunk, and the longer chunk takes its place.
            ends, counts, stop = next_ends, next_counts, until
        return total + int(counts.sum())

    def _chunk(self, text: str, start: int, stop: int) -> tuple[np.ndarray, np.ndarray]:
        pieces, counts = self.encode(text[start:stop])
        return np.fromiter(accumulate(map(len, pieces)), np.int64) + start, np.array(counts, np.int64)


def token_count(text: Column, tokenizer_path: str, chunk_chars: int = CHUNK_CHARS,
                overlap_chars: int = OVERLAP_CHARS) -> Column:
    """Tokens in a text column by the ``tokenizers`` file at ``tokenizer_path``.

    No begin, end or other special tokens are added; special strings inside a
    text count as the library's default treats them.  Null and empty texts
    have 0 tokens.
    """
    config = SparkSession.active().sparkContext.broadcast(Path(tokenizer_path).read_text(encoding="utf-8"))

    @F.arrow_udf("long")
    def tokens(texts: pa.Array) -> pa.Array:
        counter = keep(f"counter {tokenizer_path}", lambda: TokenCounter(config.value))
        return pa.array([counter.count(t.as_py() or "", chunk_chars, overlap_chars) for t in texts], pa.int64())

    return tokens(text)
