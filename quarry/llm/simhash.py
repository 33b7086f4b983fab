"""Near-duplicate documents by SimHash fingerprints and multi-index hashing.

The index has two tables, one for each 32-bit segment of the fingerprints, keyed
by the segment's value.  Of two fingerprints within three bits, one segment
differs in at most one bit.  So looking up the Hamming ball of radius one around
each segment finds every match, and the complete distance then decides.

A segment value that many fingerprints share would compare all of them with each
other.  The fingerprints around such crowded values meet under whole values near
both of them instead, which finds the same matches in entries of bounded size.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window, functions as F

from quarry.llm.components import components
from quarry.llm.tables import release, stored

CROWDED = 100  # fingerprints that may share a segment value before they are matched by whole values
_BYTES_AT_ONCE = 1 << 19
_SPACE = re.compile(rb"[\x20\x09-\x0D]")


def _shingles(text: bytes, width: int) -> Iterator[list[bytes]]:
    """The shingles of a text, in lists of bounded size; the whole text if it has fewer than ``width`` words."""
    words, start, short = [], 0, True
    while start < len(text):
        space = _SPACE.search(text, start + _BYTES_AT_ONCE)
        stop = space.start() if space else len(text)
        words += text[start:stop].split()
        if len(words) >= width:
            yield list(map(b" ".join, zip(*(words[i:] for i in range(width)))))
            words, short = words[len(words) - width + 1:], False
        start = stop
    if short and words:
        yield [b" ".join(words)]


def fingerprint_of(text: str | None, shingle_words: int = 3, seed: int = 42) -> int:
    """The 64-bit SimHash of one text as an unsigned integer; 0 if it has no word.

    A-Z are lower-cased, words are runs of anything but ASCII white space, and
    a bit is set if over half of the shingle hashes (XXH64) have it set.
    """
    total, ones = 0, np.zeros(64, dtype=np.int64)
    for shingles in _shingles((text or "").encode().lower(), shingle_words):
        hashes = np.fromiter((xxhash.xxh64_intdigest(s, seed) for s in shingles), dtype="<u8", count=len(shingles))
        ones += np.unpackbits(hashes.view(np.uint8), bitorder="little").reshape(-1, 64).sum(axis=0, dtype=np.int64)
        total += len(shingles)
    return int(np.packbits(2 * ones > total, bitorder="little").view("<u8")[0])


def fingerprint(text: Column, shingle_words: int = 3, seed: int = 42) -> Column:
    """SimHash of a text column as a signed long; null and wordless texts give 0."""

    @F.arrow_udf("long")
    def simhash(texts: pa.Array) -> pa.Array:
        release()
        values = np.fromiter((fingerprint_of(t.as_py(), shingle_words, seed) for t in texts), dtype=np.uint64,
                             count=len(texts))
        return pa.array(values.view(np.int64))

    return simhash(text)


def _flips(bits: int, most: int) -> Column:
    """An array of all masks that flip up to ``most`` of the lowest ``bits`` bits."""
    masks = (sum(1 << bit for bit in chosen) for n in range(most + 1) for chosen in combinations(range(bits), n))
    return F.lit(np.array([mask - (1 << 64 if mask >> 63 else 0) for mask in masks], dtype=np.int64))


def _segments(value: Column) -> Column:
    """The keys of a fingerprint's two segments; bit 32 tells the segments apart."""
    return F.array(value.bitwiseAND(F.lit(0xFFFFFFFF)), F.shiftrightunsigned(value, 32).bitwiseOR(F.lit(1 << 32)))


def linked_fingerprints(values: DataFrame, max_distance: int = 2, crowded: int = CROWDED) -> DataFrame:
    """Links ``a, b`` that connect all of ``values(value)`` within ``max_distance`` (at most 3) bits.

    ``values`` holds each fingerprint once.  ``crowded`` changes how matches are found, not which.
    """
    if not 0 <= max_distance <= 3:
        raise ValueError("max_distance must be from 0 to 3")
    table = values.select("value", F.explode(_segments(F.col("value"))).alias("key"))
    full = stored(table.groupBy("key").count().where(F.col("count") > crowded).select("key"), "crowded-segments")
    # Of two segments that differ in one bit, the one that has the bit set looks up the other.
    flip = F.col("flip")
    lookups = (table.select("value", "key", F.explode(_flips(32, 1)).alias("flip")).where(F.col("key").bitwiseAND(flip) == flip)
               .select("value", F.col("key").bitwiseXOR(flip).alias("key")))
    # Size estimates leave out that both sides are exploded, so without the hint one may be broadcast whole.
    matches = (lookups.join(full, "key", "left_anti")
               .join(table.join(full, "key", "left_anti").withColumnRenamed("value", "other").hint("merge"), "key"))
    apart = F.bit_count(F.col("value").bitwiseXOR(F.col("other")))
    direct = matches.where((F.col("value") != F.col("other")) & (apart <= max_distance))
    around = lookups.join(full, "key", "left_semi").select("value").distinct()
    return (direct.select("value", "other").union(_met_halfway(around, max_distance))
            .select(F.least("value", "other").alias("a"), F.greatest("value", "other").alias("b")).distinct())


def _met_halfway(values: DataFrame, max_distance: int) -> DataFrame:
    """Links ``value, other`` that connect all of ``values`` within ``max_distance`` bits, by the whole values between them.

    Each fingerprint is entered under every value within half the distance,
    rounded up.  All in an entry are linked to the smallest of those that lie
    within half the distance, rounded down, so no entry compares all pairs.
    """
    entries = values.select("value", F.explode(_flips(64, (max_distance + 1) // 2)).alias("flip"))
    near = F.when(F.bit_count("flip") <= max_distance // 2, F.col("value"))
    entries = entries.select("value", near.alias("near"), F.col("value").bitwiseXOR(F.col("flip")).alias("entry"))
    met = entries.select("value", F.min("near").over(Window.partitionBy("entry")).alias("other"))
    return met.where("value <> other")


def _grouped(docs: DataFrame, id_col: str, text_col: str, shingle_words: int, max_distance: int,
             seed: int) -> tuple[DataFrame, DataFrame]:
    """Documents ``id, value`` and, per fingerprint ``value``, its ``component_id`` and ``first``, the row that stays."""
    rows = stored(docs.select(F.col(id_col).alias("id"), _text_hash(text_col).alias("text_hash"),
                              fingerprint(F.col(text_col), shingle_words, seed).alias("value")), "fingerprints")
    first = F.min(F.struct(F.col("id").isNull().alias("no_id"), "id", "text_hash")).alias("first")
    values = stored(rows.groupBy("value").agg(first), "fingerprint-values")
    roots = components(linked_fingerprints(values, max_distance)).toDF("value", "root")
    rooted = values.join(roots, "value", "left").select("value", "first", F.coalesce("root", "value").alias("root"))
    whole = rooted.groupBy("root").agg(F.min("first").alias("first"))
    groups = rooted.select("value", "root").join(whole, "root")
    return rows, stored(groups.select("value", F.col("first.id").alias("component_id"), "first", "root"), "near-copies")


def _text_hash(text_col: str) -> Column:
    return F.xxhash64(F.coalesce(F.col(text_col), F.lit("")))


def _id_key(id_col: Column) -> Column:
    return F.coalesce(id_col.cast("string"), F.lit("null"))


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 3,
                    max_distance: int = 2, seed: int = 42) -> DataFrame:
    """The group of near copies that each document belongs to.

    Returns ``id_col, fingerprint`` (16 hex digits) and ``component_id``, the
    smallest id reachable over links of at most ``max_distance`` bits.  Texts
    without words share fingerprint zero.  One row per input row, repeated rows
    and rows without an id included; a group in which no row has an id gets null.
    """
    rows, groups = _grouped(docs, id_col, text_col, shingle_words, max_distance, seed)
    return rows.join(groups, "value").select(
        F.col("id").alias(id_col), F.lower(F.lpad(F.hex("value"), 16, "0")).alias("fingerprint"), "component_id")


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 3,
                         max_distance: int = 2, seed: int = 42) -> DataFrame:
    """``docs`` with one row of each group of near copies: the one with the group's smallest id.

    Rows without an id stay only where their whole group has none.
    """
    _, groups = _grouped(docs, id_col, text_col, shingle_words, max_distance, seed)
    stay = groups.groupBy("root").agg(F.min("first").alias("first")).select(
        _id_key(F.col("first.id")).alias("id_key"), F.col("first.text_hash").alias("text_hash"))
    rows = docs.select(F.struct("*").alias("row"), _id_key(F.col(id_col)).alias("id_key"),
                       _text_hash(text_col).alias("text_hash"))
    # A row that repeats both id and text would pass more than once.
    nth = F.row_number().over(Window.partitionBy("id_key", "text_hash").orderBy("text_hash"))
    # The window needs the rows dealt by the same keys, so merging costs no shuffle, and the driver need not hold all of ``stay``.
    return (rows.join(stay.hint("merge"), ["id_key", "text_hash"], "left_semi").withColumn("nth", nth)
            .where("nth = 1").select("row.*"))
