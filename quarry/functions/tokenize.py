"""Tokenizers: text column -> array<string> column.

Four splitting rules are in use by the word-count jobs, and they give
different tokens on dirty input:

* ``whitespace``: maximal runs of characters other than ASCII whitespace
  (space, tab, LF, VT, FF, CR).  Never yields an empty token.
* ``space``: cut at every U+0020 and nowhere else; keeps every empty token,
  so ``s`` spaces give ``s + 1`` tokens and ``""`` gives ``[""]``.
* ``delimiters``: maximal runs of characters other than space, double quote,
  comma, parentheses and asterisk.  Never yields an empty token.
* ``regex_split``: cut at runs of ASCII whitespace, then drop trailing empty
  tokens; a leading run gives one leading empty token, ``""`` gives ``[""]``
  and a whitespace-only text gives ``[]``.

NBSP, zero-width space and other non-ASCII characters belong to words in all
modes.  Nothing is case-folded or normalised.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# ASCII whitespace as a Java regex class: space, tab, LF, VT, FF, CR.
ASCII_WS = "[ \\t\\n\\x0B\\f\\r]"
# The same six characters as a plain set, for trimming.
ASCII_WS_CHARS = " \t\n\x0b\x0c\r"
# Delimiters of the ``delimiters`` rule: space, double quote, comma, ( ) and *.
DELIMITERS = '[ ",()*]'

MODES = ("whitespace", "space", "delimiters", "regex_split")


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def whitespace_tokens(text) -> Column:
    """Runs of characters other than ASCII whitespace."""
    return F.array_remove(F.split(_col(text), ASCII_WS + "+", -1), F.lit(""))


def space_tokens(text) -> Column:
    """Pieces between single spaces, empty ones included."""
    return F.split(_col(text), " ", -1)


def delimiter_tokens(text) -> Column:
    """Runs of characters other than the six delimiters."""
    return F.array_remove(F.split(_col(text), DELIMITERS + "+", -1), F.lit(""))


def regex_split_tokens(text) -> Column:
    """Whitespace-run split with a leading empty token kept and trailing ones dropped."""
    t = _col(text)
    stripped = F.rtrim(t, F.lit(ASCII_WS_CHARS))
    return (F.when((stripped == "") & (t != ""), F.array().cast("array<string>"))
            .otherwise(F.split(stripped, ASCII_WS + "+", -1)))


def first_field(text) -> Column:
    """Text before the first tab (the whole text if it has none)."""
    return F.substring_index(_col(text), "\t", 1)


def tokenize(text, mode: str = "whitespace") -> Column:
    """Tokens of ``text`` under one of :data:`MODES`."""
    if mode == "whitespace":
        return whitespace_tokens(text)
    if mode == "space":
        return space_tokens(text)
    if mode == "delimiters":
        return delimiter_tokens(text)
    if mode == "regex_split":
        return regex_split_tokens(text)
    raise ValueError(f"unknown tokenizer mode {mode!r}; expected one of {MODES}")
