"""Bounded-memory summaries: frequent items with a guaranteed error."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def frequent_items(df: DataFrame, item_col: str, support: float = 0.001,
                   error: float = 0.0001) -> DataFrame:
    """``(item_col, approx_count)`` for every item above ``support`` of all rows.

    Guarantees, with N the number of non-null items: every item with count at
    least ``support``·N is reported, none below ``support``·N/2 is, and each
    ``approx_count`` is within ``error``·N of the true count.  Requires
    ``error <= support / 4``.

    Each task keeps one sketch of fixed size, whatever the number of distinct
    items, and only sketches are shuffled.  Works on streams too, where the
    sketch is the state.
    """
    if not 0 < error <= support / 4:
        raise ValueError("error must be positive and at most support / 4")
    # A sketch of m tracked items overcounts by less than 2.7 / m of all rows.
    tracked, most = math.ceil(4 / error), math.ceil(2 / support)
    item = F.col(item_col).cast("string")
    summary = df.select(item.alias("item")).where("item IS NOT NULL").agg(
        F.expr(f"approx_top_k(item, {most}, {tracked})").alias("top"), F.count(F.lit(1)).alias("total"))
    return (summary.select("total", F.inline("top")).where(F.col("count") >= support * F.col("total"))
            .select(F.col("item").alias(item_col), F.col("count").alias("approx_count")))
