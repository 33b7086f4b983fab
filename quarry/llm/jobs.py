"""The corpus operators applied to whole tables.

Each job takes ``(spark, folder)``, where ``folder`` holds the input tables as
``<name>.parquet``.  Models learn only from documents that are not held out.
Tokenizer files come from the folder that ``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from quarry.llm import (exact_dedup, filter_audit, language_id, mixing, quality, sharding, simhash, token_counts, top_scores,
                        toxicity, vector_codes, warc, word_bpe)
from quarry.llm.tables import held_out, label_sizes, stored, with_labels
from quarry.session import new_work_dir

LONGEST_SEQUENCE = 1024
TOXIC_FROM = 0.3
SHARDS = 40


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _table(spark: SparkSession, folder: str, name: str, *columns: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet").select(*columns)


def warc_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Archive all pages as WARC records, read the archives back and describe each page's payload."""
    pages = _table(spark, folder, "pages", "page_id", "url", "html")
    files = warc.write_archives(pages, new_work_dir(spark, "warc"))
    return warc.page_payloads(warc.read_archives(files), files)


def quality_grades(spark: SparkSession, folder: str) -> DataFrame:
    """Grade every document as training text and say whether to keep it.

    Ratings: 0 for badly written, 1 for well written but toxic, 2 for good.  A
    document is kept if it is more likely than not to reach grade 2.
    """
    docs = _table(spark, folder, "documents", "doc_id", "text")
    rating = F.when(F.col("quality") == 0, 0).when(F.col("toxic") == 1, 1).when(F.col("quality") == 1, 2)
    labels = _table(spark, folder, "labels", "doc_id", rating.alias("rating"))
    labels = labels.where(~held_out() & F.col("rating").isNotNull())
    sizes = label_sizes(labels, "rating")
    shares = dict.fromkeys(sizes, quality.MOST_TEXTS / max(1, sum(sizes.values())))
    rated = with_labels(docs, labels, "rating", shares, quality.SAMPLE)
    model = quality.fit(rated, "rating", grades=3, sizes=sizes)
    graded = docs.select("doc_id", held_out().alias("held_out"), quality.grade(F.col("text"), model).alias("grade"))
    return graded.select("doc_id", "held_out", F.col("grade.expected_grade").alias("expected_grade"),
                         F.col("grade.reaches")[0].alias("reaches_1"), F.col("grade.reaches")[1].alias("reaches_2"),
                         (F.col("grade.reaches")[1] >= 0.5).alias("kept"))


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and byte-level BPE tokens of every document, and whether it exceeds one training sequence."""
    docs = _table(spark, folder, "documents", "doc_id", "text")
    counted = docs.select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
                          token_counts.token_count(F.col("text"), tokenizer_file("byte_bpe_50k.json")).alias("n_tokens"))
    return counted.withColumn("over_limit", F.col("n_tokens") > LONGEST_SEQUENCE)


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, by a lexicon learned from the labelled ones."""
    docs = _table(spark, folder, "documents", "doc_id", "text")
    langs = _table(spark, folder, "documents", "doc_id", "lang").groupBy("doc_id").agg(F.min("lang").alias("lang"))
    labels = _table(spark, folder, "labels", "doc_id", "toxic").where(~held_out() & F.col("toxic").isNotNull())
    labels = labels.join(langs, "doc_id").withColumn("stratum", toxicity.stratum(F.col("toxic"), F.col("lang")))
    sizes = label_sizes(labels, "stratum")
    shares = {name: toxicity.TEXTS_PER_LABEL / n for name, n in sizes.items()}
    lexicon = toxicity.fit(with_labels(docs, labels, "stratum", shares, toxicity.SAMPLE), sizes=sizes)
    scored = docs.select("doc_id", held_out().alias("held_out"), toxicity.toxicity(F.col("text"), lexicon).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= TOXIC_FROM).cast("int"))


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents are exact copies, and which copy stays."""
    return exact_dedup.exact_duplicates(_table(spark, folder, "documents", "doc_id", "text"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document a mix of all sources by target weights takes."""
    return mixing.mix_plan(_table(spark, folder, "documents", "doc_id", "text", "source"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, by models learned from the labelled ones."""
    docs = _table(spark, folder, "documents", "doc_id", "text", "lang")
    model = language_id.fit(docs.where(~held_out()))
    found = docs.select("doc_id", held_out().alias("held_out"), language_id.predict(F.col("text"), model).alias("found"))
    return found.select("doc_id", "held_out", "found.lang_pred", "found.score")


def _digests(coded: Column) -> Column:
    """Token count and SHA-256 digests of a struct ``token_ids, decoded``; ids as little-endian 32-bit integers."""

    @F.arrow_udf("n_tokens long, ids_sha256 string, decoded_sha256 string")
    def digests(parts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for part in parts:
            ids, decoded = part.field("token_ids"), part.field("decoded")
            yield pa.StructArray.from_arrays(
                [pa.array([len(one) for one in ids], pa.int64()),
                 pa.array([_sha256(one.values.to_numpy().astype("<u4").tobytes()) for one in ids], pa.string()),
                 pa.array([_sha256(one.as_py().encode()) for one in decoded], pa.string())],
                ["n_tokens", "ids_sha256", "decoded_sha256"])

    return digests(coded)


def _sha256(data: bytes) -> str:
    return hashlib.sha256(data).hexdigest()


def bpe_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Encode every document to word-level BPE ids, decode them, and return digests of both."""
    docs = _table(spark, folder, "documents", "doc_id", "text")
    coded = word_bpe.encode_and_decode(F.col("text"), tokenizer_file("word_bpe_49k.json"))
    return docs.select("doc_id", _digests(coded).alias("digests")).select("doc_id", "digests.*")


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five vectors of highest inner product for every fiftieth vector."""
    vectors = _table(spark, folder, "embeddings", "vec_id", "embedding")
    return top_scores.top_scores(vectors, vectors.where(F.col("vec_id") % 50 == 0), k=5)


def near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near copies that every document belongs to, by SimHash."""
    return simhash.near_duplicates(_table(spark, folder, "documents", "doc_id", "text"))


def filter_interactions(spark: SparkSession, folder: str) -> DataFrame:
    """What five text filters remove from each source, in every order they can run.

    A document fails A with under 50 words, B if under 65 % of its words are
    different, C if over 5 % of its characters are capitals, D if it holds one of
    ``#$%&*|``, and E if a document with a smaller id has the same text.
    """
    docs = _table(spark, folder, "documents", "doc_id", "text", "source")
    measured = docs.select("doc_id", F.coalesce("source", F.lit("")).alias("part"),
                           F.unhex(F.sha2(F.coalesce("text", F.lit("")), 256)).alias("digest"),
                           filter_audit.text_measures(F.col("text")).alias("of"))
    failures = measured.select("doc_id", "part", "digest", (F.col("of.words") < 50).alias("A"),
                               (100 * F.col("of.different_words") < 65 * F.col("of.words")).alias("B"),
                               (100 * F.col("of.capitals") > 5 * F.col("of.characters")).alias("C"),
                               (F.col("of.symbols") > 0).alias("D"))
    labels = _table(spark, folder, "labels", "doc_id", "quality", "toxic").groupBy("doc_id").agg(
        F.bool_or(F.col("quality") == 1).alias("good"), F.bool_or(F.col("toxic") == 1).alias("toxic"))
    rows = filter_audit.repeats_earlier(stored(failures, "filter-failures"), "E").join(labels, "doc_id", "left")
    return filter_audit.audit_orders(rows, list("ABCDE"), ["good", "toxic"]).drop("filter")


def compressed_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Every vector as a code of one byte per part, with what the code loses."""
    vectors = _table(spark, folder, "embeddings", "vec_id", "embedding", "label")
    coded, books = vector_codes.compress(vectors)
    return vector_codes.label_errors(stored(coded, "vector-codes")).select(
        "vec_id", F.lower(F.hex("code")).alias("code"), "error", "label_error", F.lit(books.sha256()).alias("codebooks_sha256"))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents into shards of the same mixture, and describe where each one lies."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    path = new_work_dir(spark, "shards")
    sharding.write_shards(docs, path, SHARDS)
    text = F.coalesce("text", F.lit(""))
    return sharding.read_shards(spark, path, docs.schema).select(
        "doc_id", (F.octet_length(text) + F.lit(16)).cast("long").alias("size"), F.crc32(text).alias("text_crc32"),
        F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
