"""A synthetic sentence stream and its running word counts (a throughput workload).

A ``rate`` source numbers rows; each row draws a sentence from the pool by a
hash of its number, through a stream-static join against the pool, which may
have any size.  The word count is the same running
count as for the feed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from quarry.functions.tokenize import tokenize
from quarry.sources.tables import read_or_empty
from quarry.streaming.feed_jobs import running_counts, start_running_counts
from quarry.streaming.sources import rate_stream, sampled_sentences, sentence_pool

SENTENCES = T.StructType([T.StructField("value", T.LongType()), T.StructField("timestamp", T.TimestampType()),
                          T.StructField("sentence_id", T.LongType()), T.StructField("text", T.StringType())])


def sentence_stream(spark: SparkSession, pool_path: str, rows_per_second: int | None = 10,
                    rows_per_batch: int | None = None, seed: int = 0) -> DataFrame:
    """Streaming ``(value, timestamp, sentence_id, text)``, one sentence per rate row."""
    pool, n = sentence_pool(spark, pool_path)
    values = rate_stream(spark, rows_per_second=rows_per_second, rows_per_batch=rows_per_batch)
    return sampled_sentences(values, pool, n, seed).select("value", "timestamp", "sentence_id", "text")


def start_sentence_sink(sentences: DataFrame, sink: str, checkpoint: str, trigger: dict) -> StreamingQuery:
    """Append the sampled sentences to a Parquet file sink."""
    w = sentences.writeStream.format("parquet").outputMode("append").option("path", sink)
    return w.option("checkpointLocation", checkpoint).trigger(**trigger).start()


def read_sentences(spark: SparkSession, sink: str) -> DataFrame:
    """Sentences committed to the file sink."""
    return read_or_empty(lambda: spark.read.schema(SENTENCES).parquet(sink), SENTENCES, spark)


def start_sentence_word_count(sentences: DataFrame, sink: str, checkpoint: str, trigger: dict) -> StreamingQuery:
    """Running counts of the words of the sampled sentences (whitespace runs)."""
    words = sentences.select(F.explode(tokenize("text", "regex_split")).alias("word"))
    return start_running_counts(words, sink, checkpoint, trigger)


def sentence_word_counts(spark: SparkSession, sink: str) -> DataFrame:
    """Current running counts of the sentence words."""
    return running_counts(spark, sink)
