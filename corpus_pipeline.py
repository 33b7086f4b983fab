"""From raw documents to tokens: the stages that prepare a training corpus.

Each stage takes ``(spark, docs, folder)`` and returns a table; :func:`run` writes it
as Parquet and gives it to the next one.  All but the last return the columns of
``docs``, so a stage can be left out or run alone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from quarry.llm import exact_dedup, language_id, mixing, simhash, word_bpe
from quarry.llm.jobs import tokenizer_file
from quarry.llm.tables import held_out, stored


def name_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Name the language of the documents that come without one, and drop those without any language.

    Without any labelled document no language is known; then only texts without a letter are dropped.
    """
    model = language_id.fit(docs.where(~held_out()))
    if not model.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    found = language_id.predict(F.col("text"), model)["lang_pred"]
    # Exploding the list of known languages drops a document without running the model a second time.
    known = F.filter(F.array(found), lambda name: name != language_id.UNDETERMINED)
    named = docs.select(F.struct("*").alias("doc"), F.explode(known).alias("found"))
    return named.select(*[F.coalesce("doc.lang", "found").alias(c) if c == "lang" else F.col(f"doc.`{c}`") for c in docs.columns])


def drop_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group with equal text."""
    return exact_dedup.drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return simhash.drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat or leave out documents until the sources stand in their target proportions."""
    return mixing.mix(docs)


def to_tokens(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of each document, and the text they decode to: ``doc_id, lang, source, n_tokens, token_ids, decoded``."""
    coded = word_bpe.encode_and_decode(F.col("text"), tokenizer_file("word_bpe_49k.json"))
    return docs.select("doc_id", "lang", "source", coded.alias("coded")).select(
        "doc_id", "lang", "source", F.size("coded.token_ids").alias("n_tokens"), "coded.token_ids", "coded.decoded")


STAGES = [
    ("language ID", name_languages),
    ("exact dedup", drop_copies),
    ("SimHash near-dedup", drop_near_copies),
    ("source mix", mix_sources),
    ("BPE tokens", to_tokens),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents in ``folder``."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
