"""Sharding by proportional stratified interleaving: every shard holds the same mixture of sources.

Each source's rows are shuffled by a seeded hash and ranked; a row's rank over
the size of its source says how far along its source it stands.  Sorted by that
fraction, the sources are interleaved in proportion to their sizes, so cutting
the line into equal pieces gives shards with the mixture of the whole corpus.

Both rankings are exact but never hold a source or the whole line in one task:
rows are ranked within short slices, and the counts of the slices before give
each slice its start.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F, types as T

from quarry.llm.tables import stored


def _content_hash(docs: DataFrame, seed: int) -> Column:
    """A hash of whole rows, so that only rows equal in every column can tie (maps and variants aside)."""
    hashable = [F.col(f"`{f.name}`") for f in docs.schema
                if not any(kind in f.dataType.simpleString() for kind in ("map<", "variant"))]
    return F.xxhash64(F.lit(seed), *hashable)


def _starts(counts: DataFrame, slice_col: str, *by: str) -> DataFrame:
    """Add ``start``, the number of rows in the slices before each one."""
    before = Window.partitionBy(*by).orderBy(slice_col).rowsBetween(Window.unboundedPreceding, -1)
    return counts.withColumn("start", F.coalesce(F.sum("n").over(before), F.lit(0))).drop("n")


def interleave(docs: DataFrame, shards: int, source_col: str = "source", seed: int = 42) -> DataFrame:
    """``docs`` with the columns ``shard`` (from 0) and ``slot`` (from 0, without gaps in each shard).

    The sizes of shards differ by one row at most, and each shard's share of a
    source by a few rows.  Rows without a source form a source of their own.
    With fewer rows than shards, some shards are empty.  Reruns give the same
    shards; rows equal in every column are interchangeable.  Columns of ``docs``
    called ``shard`` or ``slot`` are replaced.
    """
    columns = [c for c in docs.columns if c.lower() not in ("shard", "slot")]
    docs = docs.select(*[F.col(f"`{c}`") for c in columns])
    total = docs.count()
    slices = math.ceil(math.sqrt(total) / 4) or 1  # keeps both a slice and the list of slices short
    of = F.coalesce(F.concat(F.lit("="), F.col(f"`{source_col}`").cast("string")), F.lit(""))
    rows = docs.select(F.struct("*").alias("row"), of.alias("of"), _content_hash(docs, seed).alias("place"))
    rows = rows.withColumn("slice", F.pmod("place", F.lit(slices)))
    counts = stored(rows.groupBy("of", "slice").agg(F.count("*").alias("n")), "slice-counts")

    # On a line of ``slices`` bands, row r of a source stands at (r * slices + offset) / size.
    # The offset differs by source, so that many small sources do not stand in one place.
    sources = counts.groupBy("of").agg(F.sum("n").alias("size")).withColumn(
        "offset", F.pmod(F.xxhash64("of", F.lit(seed)), F.lit(slices)))
    starts = stored(_starts(counts, "slice", "of").join(sources, "of"), "slice-starts")
    each = sources.withColumn("i", F.explode(F.sequence(F.lit(0), F.least("size", F.lit(slices)) - 1)))
    first = f"(({{}}) * size - offset + {slices - 1}) div {slices}"  # a source's first row in or after a band
    reached = each.select(
        F.expr(f"if(size <= {slices}, (i * {slices} + offset) div size, i)").alias("band"),
        F.expr(f"if(size <= {slices}, 1, {first.format('i + 1')} - {first.format('i')})").alias("n"))
    bands = stored(_starts(reached.groupBy("band").agg(F.sum("n").alias("n")), "band"), "band-starts")

    rank = F.row_number().over(Window.partitionBy("of", "slice").orderBy("place")) - 1
    ranked = rows.join(starts, ["of", "slice"]).withColumn("at", (F.col("start") + rank) * slices + F.col("offset"))
    lined = ranked.select("row", "place", F.expr("at div size").alias("band"), (F.col("at") % F.col("size") / F.col("size")).alias("within"))
    nth = F.row_number().over(Window.partitionBy("band").orderBy("within", "place")) - 1
    placed = lined.join(bands, "band").withColumn("position", F.col("start") + nth)
    shard = placed.withColumn("shard", F.expr(f"position * {shards} div {max(total, 1)}"))
    slot = F.expr(f"position - (shard * {total} + {shards - 1}) div {shards}")
    return shard.select(*[F.col(f"row.`{c}`") for c in columns], F.col("shard").cast("int").alias("shard"), slot.alias("slot"))


def write_shards(docs: DataFrame, path: str, shards: int, source_col: str = "source", seed: int = 42) -> None:
    """Write ``docs`` as Parquet, one folder ``shard=N`` per shard; each file is in the order of ``slot``."""
    placed = interleave(docs, shards, source_col, seed)
    placed.sortWithinPartitions("shard", "slot").write.option("compression", "zstd").partitionBy("shard").parquet(path)


def read_shards(spark: SparkSession, path: str, docs_schema: T.StructType) -> DataFrame:
    """The documents written by :func:`write_shards`, with ``slot`` and ``shard``."""
    fields = [f for f in docs_schema if f.name.lower() not in ("shard", "slot")]
    return spark.read.schema(T.StructType([*fields, T.StructField("slot", T.LongType()), T.StructField("shard", T.IntegerType())])).parquet(path)
