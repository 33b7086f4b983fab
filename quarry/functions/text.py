"""String helpers: Unicode strip, strict number checks, field access."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters removed by a Unicode strip: the White_Space property plus the
# information separators U+001C..U+001F, which a Python ``str.strip`` also removes.
UNICODE_WS = "[\\t\\n\\x0B\\f\\r\\x1C-\\x20\\x85\\xA0\\u1680\\u2000-\\u200A\\u2028\\u2029\\u202F\\u205F\\u3000]"
# The same characters as a plain set, for trimming without a regular expression.
UNICODE_WS_CHARS = ("\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f\x20\x85\xa0\u1680"
                    + "".join(chr(c) for c in range(0x2000, 0x200B))
                    + "\u2028\u2029\u202f\u205f\u3000")

# An optionally signed decimal or scientific literal, ASCII digits only.
DECIMAL_LITERAL = "\\A[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?\\z"
# An optionally signed run of ASCII digits.
INTEGER_LITERAL = "\\A[+-]?[0-9]+\\z"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ustrip(text) -> Column:
    """Remove leading and trailing Unicode whitespace (tab, CR, NBSP, U+3000 ...)."""
    return F.trim(_col(text), F.lit(UNICODE_WS_CHARS))


def ascii_blank(text) -> Column:
    """True when the text holds nothing but ASCII whitespace (or nothing)."""
    return _col(text).rlike("\\A[ \\t\\n\\x0B\\f\\r]*\\z")


def to_double_strict(field) -> Column:
    """Number of a decimal/scientific literal after trimming spaces, else null."""
    f = F.trim(_col(field))
    return F.when(f.rlike(DECIMAL_LITERAL), f.try_cast("double"))


def to_bigint_strict(field) -> Column:
    """Value of a signed ASCII-digit run that fits in bigint, else null."""
    f = _col(field)
    return F.when(f.rlike(INTEGER_LITERAL), f.try_cast("bigint"))


def count_char(text, ch: str) -> Column:
    """Occurrences of the single character ``ch`` in ``text``."""
    t = _col(text)
    return F.length(t) - F.length(F.replace(t, F.lit(ch), F.lit("")))
