"""Word counting: tokenize, explode, count, rank, merge partial counts.

All counting is a ``groupBy(...).agg(count)`` so Spark adds a map-side partial
aggregate before the shuffle: a word that makes up a tenth of all tokens
leaves each map task as one row, not as a tenth of the data.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarry.functions.text import ascii_blank, count_char, to_bigint_strict, ustrip
from quarry.functions.tokenize import ASCII_WS, first_field, tokenize

# One whitespace word: a maximal run of characters other than ASCII whitespace.
WORD_RUN = "[^" + ASCII_WS[1:] + "+"


def explode_words(df: DataFrame, text_col: str = "line", mode: str = "whitespace",
                  keep: Sequence[str] = (), word_col: str = "word") -> DataFrame:
    """One row per token of ``text_col`` (plus the ``keep`` columns)."""
    return df.select(*keep, F.explode(tokenize(text_col, mode)).alias(word_col))


def count_words(df: DataFrame, text_col: str = "line", mode: str = "whitespace",
                by: Sequence[str] = (), first_field_only: bool = False) -> DataFrame:
    """``(*by, word, count)``: occurrences of each token, optionally per group.

    ``first_field_only`` reads only the text before each line's first tab, the
    behaviour of loaders that split records at tabs.
    """
    src = df
    if first_field_only:
        src = df.withColumn(text_col, first_field(text_col))
    words = explode_words(src, text_col, mode, keep=by)
    return words.groupBy(*by, "word").agg(F.count(F.lit(1)).alias("count"))


def rank_top(counts: DataFrame, k: int, by: Sequence[str] = (),
             value_col: str = "count", item_col: str = "word") -> DataFrame:
    """The ``k`` largest ``value_col`` per group, ties by ``item_col`` ascending.

    Adds ``rank`` (1..k, no gaps).  With groups, Spark's window-group-limit
    rule keeps only k rows per group on each map task before the shuffle; with
    no groups the plan is a single ``TakeOrderedAndProject``.
    """
    order = [F.col(value_col).desc(), F.col(item_col).asc()]
    if by:
        w = Window.partitionBy(*by).orderBy(*order)
        ranked = counts.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
        return ranked.select(*by, F.col("rank").cast("int"), item_col, value_col)
    top = counts.orderBy(*order).limit(k)
    w = Window.orderBy(*order)  # at most k rows reach this window
    return top.select(F.row_number().over(w).cast("int").alias("rank"), item_col, value_col)


def rank_by(rows: DataFrame, k: int, by: str, *order) -> DataFrame:
    """The first ``k`` rows of each group in ``order``, with their ``rank`` (1..k, no gaps)."""
    rank = F.row_number().over(Window.partitionBy(by).orderBy(*order))
    return rows.withColumn("rank", rank).where(F.col("rank") <= k)


def tokens_per_file(df: DataFrame, text_col: str = "line", file_col: str = "file_path") -> DataFrame:
    """Per file: lines, blank lines, whitespace words and single-space tokens."""
    t = F.col(text_col)
    return df.groupBy(file_col).agg(
        F.count(F.lit(1)).alias("lines"),
        F.count(F.when(ascii_blank(t), True)).alias("blank_lines"),
        F.sum(F.regexp_count(t, F.lit(WORD_RUN))).cast("bigint").alias("words"),
        F.sum(count_char(t, " ") + 1).cast("bigint").alias("space_tokens"),
    )


def distinct_words(df: DataFrame, text_col: str = "line", by: Sequence[str] = ("corpus",),
                   mode: str = "whitespace") -> DataFrame:
    """Exact vocabulary size per group: a distinct pass, then a count."""
    words = explode_words(df, text_col, mode, keep=by).distinct()
    return words.groupBy(*by).agg(F.count(F.lit(1)).alias("distinct_words"))


def approx_distinct_words(df: DataFrame, text_col: str = "line", by: Sequence[str] = ("corpus",),
                          mode: str = "whitespace", rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ vocabulary size per group (relative std. error ``rsd``).

    Each map task ships one fixed-size sketch per group, however many words
    it saw, so the shuffle does not grow with the vocabulary.
    """
    words = explode_words(df, text_col, mode, keep=by)
    return words.groupBy(*by).agg(
        F.approx_count_distinct("word", rsd).cast("bigint").alias("approx_distinct_words"))


# ---------------------------------------------------------------------------
# Partial counts written as ``word<TAB>count`` lines by earlier runs.

def parse_count_lines(df: DataFrame, line_col: str = "line") -> DataFrame:
    """Adds ``word``, ``count`` and ``valid`` for ``word<TAB>count`` lines.

    The line is stripped of Unicode whitespace and split at its first tab;
    the count, itself stripped, must be a signed ASCII-digit run that fits in
    bigint.  Lines without a tab or with any other count are not valid.
    """
    s = ustrip(line_col)
    has_tab = F.instr(s, "\t") > 0
    word = F.substring_index(s, "\t", 1)
    rest = F.substr(s, F.instr(s, "\t") + 1)
    count = to_bigint_strict(ustrip(rest))
    valid = F.coalesce(has_tab & count.isNotNull(), F.lit(False))
    return df.select("*", F.when(valid, word).alias("word"),
                     F.when(valid, count).alias("count"), valid.alias("valid"))


def merge_partial_counts(df: DataFrame, line_col: str = "line") -> DataFrame:
    """``(word, count)`` totals over all valid partial-count lines.

    Sums run in decimal so that large partial counts of mixed sign cannot
    overflow mid-way; the total is returned as bigint.
    """
    parsed = parse_count_lines(df, line_col).where("valid")
    return parsed.groupBy("word").agg(
        F.sum(F.col("count").cast("decimal(20,0)")).cast("bigint").alias("count"))


def partial_count_rejects(df: DataFrame, line_col: str = "line", keep: Sequence[str] = ("shard",)) -> DataFrame:
    """Rows whose line is not a valid ``word<TAB>count`` pair, unchanged."""
    parsed = parse_count_lines(df, line_col)
    return parsed.where(~F.col("valid")).select(*keep, line_col)
