"""Mixing document sources to target weights by systematic sampling.

A source's target says how often each of its documents is expected in the mix.
The documents of a source stand in one line; the running sum of their expected
copies, moved by one random offset, crosses a whole number once per copy taken.
The running sum is exact at any size: documents are counted in many slices of
the line, and each slice starts from the count of those before it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from quarry.llm.tables import stored

WORD = r"[^\x20\x09-\x0D]+"
_FINE_SLICES = 4096


def word_count(text: Column) -> Column:
    """Number of words in a text: runs of anything but ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def _targets(sources: DataFrame, weights: tuple[int, ...], share: float, most: float) -> DataFrame:
    """Add each source's ``target`` to ``sources(source, source_size)``, one row per source.

    Weights repeat over the sources in code-point order, null last.  A target
    stops at ``most`` times its source; what is above is shared again by weight.
    That ends at one level ``target = level * weight`` for all sources below
    their limit: with sources in order of limit over weight, it is the largest
    level that the first source not held by its limit can have.
    """
    in_order = Window.orderBy(F.col("source").asc_nulls_last())
    weight = F.element_at(F.array(*map(F.lit, weights)), ((F.row_number().over(in_order) - 1) % len(weights) + 1).cast("int"))
    by_need = Window.orderBy("need", F.col("source").asc_nulls_last())
    before, after = by_need.rowsBetween(Window.unboundedPreceding, -1), by_need.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.orderBy(F.lit(0)).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    limits = (sources.withColumn("weight", weight)
              .withColumn("need", F.col("source_size") * most / F.col("weight")))
    left = share * F.sum("source_size").over(everything) - most * F.coalesce(F.sum("source_size").over(before), F.lit(0))
    levels = limits.withColumn("level", left / F.sum("weight").over(after))
    level = F.max(F.when(F.col("level") <= F.col("need"), F.col("level"))).over(everything)
    target = F.least(F.col("source_size") * most, F.coalesce(level * F.col("weight"), F.lit(float("inf"))))
    return levels.withColumn("target", target).drop("weight", "need", "level")


def _with_copies(docs: DataFrame, carried: list[Column], id_col: str, text_col: str, source_col: str,
                 weights: tuple[int, ...], share: float, most: float, seed: int) -> DataFrame:
    rows = docs.select(*carried, F.col(id_col).alias("id"), F.col(source_col).alias("source"),
                       word_count(F.col(text_col)).alias("size"))
    # Documents of like size stand together, so the copies taken also fit the target in words.
    rows = (rows.withColumn("size_class", F.length(F.bin("size")))
            .withColumn("fine", F.pmod(F.xxhash64("id", F.lit(seed)), F.lit(_FINE_SLICES)).cast("int")))
    counts = stored(rows.groupBy("source", "size_class", "fine")
                    .agg(F.count("*").alias("n"), F.sum("size").alias("words")), "mix-counts")
    sources = counts.groupBy("source").agg(F.sum("words").alias("source_size"), F.sum("n").alias("n"))
    # As many slices as keep both a slice and the list of slices short.
    slices = F.least(F.ceil(F.sqrt("n") / 4), F.lit(_FINE_SLICES))
    plan = stored(_targets(sources, weights, share, most).select(
        F.col("source").alias("of"), "source_size", "target", slices.alias("slices"),
        F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0).alias("copies"),
        (F.pmod(F.xxhash64("source", F.lit(seed)), F.lit(1 << 30)) / (1 << 30)).alias("offset")), "mix-targets")

    def placed(df: DataFrame) -> DataFrame:
        return (df.join(plan, F.col("source").eqNullSafe(F.col("of"))).drop("of")
                .withColumn("slice", F.floor(F.col("fine") * F.col("slices") / _FINE_SLICES)))

    line = Window.partitionBy("source").orderBy("size_class", "slice").rowsBetween(Window.unboundedPreceding, -1)
    starts = stored(placed(counts).groupBy("source", "size_class", "slice").agg(F.sum("n").alias("n")).select(
        F.col("source").alias("of"), F.col("size_class").alias("of_class"), F.col("slice").alias("of_slice"),
        F.coalesce(F.sum("n").over(line), F.lit(0)).alias("start")), "mix-slices")
    place = F.row_number().over(Window.partitionBy("source", "size_class", "slice").orderBy("size", "id"))
    ranked = placed(rows).withColumn("place", place).join(
        starts, F.col("source").eqNullSafe(F.col("of")) & (F.col("size_class") == F.col("of_class"))
        & (F.col("slice") == F.col("of_slice")))
    crossed = [F.floor((F.col("start") + F.col("place") - back) * F.col("copies") + F.col("offset")) for back in (0, 1)]
    return ranked.withColumn("copies_taken", (crossed[0] - crossed[1]).cast("int"))


def mix_plan(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
             weights: tuple[int, ...] = (5, 2, 1), share: float = 1.5, most: float = 2.0, seed: int = 42) -> DataFrame:
    """How many words of each document the mix takes, repeats counted.

    Returns ``id_col, size, source_size, target, taken``, one row per input row.
    ``share`` is the size of the mix over the size of all documents, ``most``
    the limit of a target over its source.  Null texts have size 0.  Reruns
    take the same documents; rows equal in id and size are interchangeable.
    """
    rows = _with_copies(docs, [], id_col, text_col, source_col, weights, share, most, seed)
    return rows.select(F.col("id").alias(id_col), "size", "source_size", "target",
                       (F.col("size") * F.col("copies_taken")).alias("taken"))


def mix(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
        weights: tuple[int, ...] = (5, 2, 1), share: float = 1.5, most: float = 2.0, seed: int = 42) -> DataFrame:
    """The mixed corpus: each row of ``docs`` as often as :func:`mix_plan` takes it."""
    rows = _with_copies(docs, [F.struct("*").alias("row")], id_col, text_col, source_col, weights, share, most, seed)
    taken = rows.where("copies_taken > 0").select("row", F.explode(F.sequence(F.lit(1), F.col("copies_taken"))))
    return taken.select("row.*")
