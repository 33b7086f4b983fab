"""Exact deduplication of whole texts, safe for groups that hold a large share of all rows.

Copies are merged three times, always by digest *and* full text: inside each
task (the partial aggregate), then in groups of digest and salt, then across
the salts.  No task ever holds the rows of a large group of copies.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from quarry.llm.tables import stored

SALTS = 16


def _hashed(docs: DataFrame, id_col: str, text_col: str, **more: Column) -> DataFrame:
    text = F.coalesce(F.col(text_col), F.lit(""))
    return docs.select(F.col(id_col).alias("id"), text.alias("text"), F.sha2(text, 256).alias("digest"),
                       (F.spark_partition_id() % SALTS).alias("salt"),
                       *[value.alias(name) for name, value in more.items()])


def copy_classes(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per distinct text: ``digest``, ``keep_id`` (its largest id) and ``group_size``.

    A null text counts as the empty text.  Should two different texts ever
    share a SHA-256 digest, the job fails instead of merging them.
    """
    salted = (_hashed(docs, id_col, text_col).groupBy("digest", "text", "salt")
              .agg(F.max("id").alias("id"), F.count("*").alias("n")))
    merged = (salted.repartition("digest").groupBy("digest", "text")
              .agg(F.max("id").alias("id"), F.sum("n").alias("n")))
    classes = merged.groupBy("digest").agg(F.max("id").alias("keep_id"), F.sum("n").alias("n"),
                                           F.count("*").alias("texts"))
    clash = F.raise_error(F.concat(F.lit("different texts share the digest "), F.col("digest")))
    return classes.select("digest", "keep_id",
                          F.when(F.col("texts") == 1, F.col("n")).otherwise(clash.cast("long")).alias("group_size"))


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every document with the id of the copy that stays.

    Returns ``id_col, keep_id, group_size, kept, text_sha256``, one row per
    input row.  Of rows that repeat both id and text, one is kept.  Rows
    without an id lose to any row with one; a class without ids keeps one row.
    An empty table gives an empty result.
    """
    classes = stored(copy_classes(docs, id_col, text_col), "copy-classes")
    # Counting by id first leaves the join free to split a large group's rows over tasks.
    repeats = _hashed(docs, id_col, text_col).groupBy("id", "digest").agg(F.count("*").cast("int").alias("repeats"))
    each = repeats.join(classes, "digest").select("*", F.explode(F.sequence(F.lit(1), F.col("repeats"))).alias("nth"))
    return each.select(
        F.col("id").alias(id_col), "keep_id", "group_size",
        (F.col("id").eqNullSafe(F.col("keep_id")) & (F.col("nth") == 1)).alias("kept"),
        F.col("digest").alias("text_sha256"))


def drop_exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with one whole row per distinct text: the one with the largest id.

    The other columns travel with the text through the same three merges.  Rows
    equal in id and text but not in other columns are ranked by a hash of those
    columns (maps and variants aside), so a rerun keeps the same row.
    """
    others = [f for f in docs.schema if f.name != text_col]
    hashable = [F.col(f"`{f.name}`") for f in others
                if not any(kind in f.dataType.simpleString() for kind in ("map<", "variant"))]
    row = F.struct(F.col(text_col).isNull().alias("no_text"),
                   F.struct(*[F.col(f"`{f.name}`") for f in others]).alias("others"))
    rank = F.struct(F.col(id_col), F.col(text_col).isNotNull(), F.xxhash64(*hashable))
    best = F.max_by("row", "rank").alias("row"), F.max("rank").alias("rank")
    rows = _hashed(docs, id_col, text_col, row=row, rank=rank)
    merged = rows.groupBy("digest", "text", "salt").agg(*best).groupBy("digest", "text").agg(*best)
    text = F.when(~F.col("row.no_text"), F.col("text"))
    return merged.select(*[text.alias(f.name) if f.name == text_col else F.col(f"row.others.`{f.name}`").alias(f.name)
                           for f in docs.schema])
