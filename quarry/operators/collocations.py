"""Word pairs that stand side by side far more often than chance."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.functions.tokenize import tokenize
from quarry.operators.wordcount import rank_by
from quarry.session import checkpoint_root


def pair_counts(df: DataFrame, text_col: str, by: str) -> DataFrame:
    """``(by, first_word, second_word, count)`` of words that follow each other in one text."""
    words, followed = F.col("words"), F.greatest(F.size("words") - 1, F.lit(0))
    pairs = F.zip_with(F.slice(words, 1, followed), F.slice(words, 2, followed),
                       lambda first, second: F.struct(first.alias("first_word"), second.alias("second_word")))
    each = df.select(by, tokenize(text_col, "whitespace").alias("words")).select(by, F.explode(pairs).alias("pair"))
    return each.groupBy(by, "pair.first_word", "pair.second_word").agg(F.count(F.lit(1)).alias("count"))


def _scored(some: DataFrame, pairs: DataFrame, by: str) -> DataFrame:
    """``some`` of the ``pairs`` with ``n`` (all pairs of the group) and ``score``, if more frequent than chance."""
    counts = some.join(F.broadcast(pairs.groupBy(by).agg(F.sum("count").alias("n"))), by)  # one row per group
    for name, word in (("f", "first_word"), ("s", "second_word")):
        counts = counts.join(pairs.groupBy(by, word).agg(F.sum("count").alias(name)), [by, word])
    a, n, f, s = (F.col(c) for c in ("count", "n", "f", "s"))
    exact = "decimal(38,0)"
    likely = counts.where(a.cast(exact) * n > f.cast(exact) * s)
    cells = [(a, f, s), (f - a, f, n - s), (s - a, n - f, s), (n - f - s + a, n - f, n - s)]
    gain = sum(F.when(cell > 0, cell * F.log(cell * n.cast("double") / (row.cast("double") * column))).otherwise(0.0)
               for cell, row, column in cells)
    return likely.select(by, "first_word", "second_word", "count", "n", F.round(2 * gain, 3).alias("score")).where("score > 0")


def collocations(df: DataFrame, k: int, text_col: str = "line", by: str = "corpus") -> DataFrame:
    """``(by, rank, first_word, second_word, count, score)``: the ``k`` strongest pairs of each group.

    The score is the log-likelihood ratio of the pair's two-by-two table (this
    first word or another, this second word or another) against independent
    words.  Only pairs that are more frequent than chance count.

    Most pairs occur once, and such a pair scores at most ``2 (ln n + 1)`` among
    ``n`` pairs.  So they are scored only in groups where fewer than ``k``
    repeated pairs score more than that.
    """
    checkpoint_root(df.sparkSession)
    pairs = pair_counts(df, text_col, by).checkpoint()
    order = F.desc("score"), "first_word", "second_word"
    best = rank_by(_scored(pairs.where("count > 1"), pairs, by), k, by, *order).checkpoint()
    settled = best.where((F.col("rank") == k) & (F.col("score") > 2 * (F.log("n") + 1) + 0.01)).select(by)
    single = pairs.where("count = 1").join(F.broadcast(settled), by, "left_anti")
    if not single.isEmpty():
        best = rank_by(best.drop("rank").unionByName(_scored(single, pairs, by)), k, by, *order)
    return best.select(by, "rank", "first_word", "second_word", "count", "score")
