"""Streaming jobs over the message feed.

Every job takes a streaming DataFrame of raw feed events, a sink path, a
checkpoint path and a trigger, and returns the running ``StreamingQuery``.
A matching reader turns the sink into the job's current result.  Words are
the ``regex_split`` tokens of status texts (whitespace runs cut the text,
trailing empty tokens are dropped), exactly as in the batch word count, so a
stream's final state equals the batch result over the same events.

State: running counts live in the state store behind a streaming aggregate
and survive restarts through the checkpoint; they grow with the vocabulary
and never expire.  Windowed and deduplicated counts keep no state at all: each
micro-batch adds its own part to a log once, and readers put the parts
together, so late rows always count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from quarry.functions.tokenize import tokenize
from quarry.operators import feed
from quarry.operators.sketches import frequent_items
from quarry.operators.word_svm import score_texts
from quarry.operators.wordcount import rank_by, rank_top
from quarry.sources.published import TablePublisher, read_published, write_once
from quarry.sources.tables import read_or_empty
from quarry.streaming import sinks

FEED_TOKENIZER = "regex_split"
TOP_WORDS_TRIGGER = {"processingTime": "10 seconds"}

WORD_COUNTS = T.StructType([T.StructField("word", T.StringType()), T.StructField("count", T.LongType())])
RANKED_WORDS = T.StructType([T.StructField("rank", T.IntegerType()), T.StructField("word", T.StringType()),
                             T.StructField("count", T.LongType())])
WINDOW_COUNTS = T.StructType([T.StructField("window_start", T.TimestampType()),
                              T.StructField("word", T.StringType()), T.StructField("count", T.LongType())])
HOURLY_WORDS = T.StructType([T.StructField("hour_start", T.TimestampType()),
                             T.StructField("word", T.StringType()), T.StructField("statuses", T.LongType())])
TRENDING_WORDS = T.StructType([T.StructField("hour_start", T.TimestampType()), T.StructField("rank", T.IntegerType()),
                               *HOURLY_WORDS.fields[1:], T.StructField("statuses_before", T.LongType()),
                               T.StructField("score", T.DoubleType())])
DISTINCT_ESTIMATE = T.StructType([T.StructField("approx_distinct_words", T.LongType())])
FREQUENT_WORDS = T.StructType([T.StructField("word", T.StringType()), T.StructField("approx_count", T.LongType())])
DEDUP_CHOICES = T.StructType([T.StructField("status_id", T.LongType()),
                              T.StructField("received_at", T.TimestampType()),
                              T.StructField("event_id", T.LongType()), T.StructField("text", T.StringType())])
SCORED = T.StructType([T.StructField("event_id", T.LongType()), T.StructField("status_id", T.LongType()),
                       T.StructField("score", T.DoubleType()), T.StructField("passed", T.BooleanType())])
RUNNING_COUNTS = sinks.ChangeLog(WORD_COUNTS, sinks.largest("count", "word"))
WINDOW_PARTS = sinks.BatchLog(WINDOW_COUNTS, sinks.summed("count", "window_start", "word"))
INGESTED = T.StructType([T.StructField("event_id", T.LongType()), T.StructField("received_at", T.TimestampType()),
                         T.StructField("status_id", T.LongType()), T.StructField("text", T.StringType()),
                         T.StructField("payload", T.StringType()), T.StructField("output", T.StringType())])


def _run(writer, checkpoint: str, trigger: dict) -> StreamingQuery:
    return writer.option("checkpointLocation", checkpoint).trigger(**trigger).start()


def status_words(events: DataFrame, keep=()) -> DataFrame:
    """One row per word of every status text."""
    st = feed.status_texts(events, keep=("event_id", "received_at"))
    return st.select(*keep, F.explode(tokenize("text", FEED_TOKENIZER)).alias("word"))


def word_counts(words: DataFrame) -> DataFrame:
    """``(word, count)`` occurrences of each word."""
    return words.groupBy("word").agg(F.count(F.lit(1)).alias("count"))


# ---------------------------------------------------------------------------
# Ingest

def start_feed_ingest(events: DataFrame, sink: str, checkpoint: str, trigger: dict) -> StreamingQuery:
    """Append status rows and quarantined payloads to a Parquet file sink.

    The file sink commits each micro-batch through its own log, so a restart
    neither loses nor repeats rows; ``output`` tells statuses from rejects.
    """
    out = feed.statuses_and_rejects(events)
    w = out.writeStream.format("parquet").outputMode("append").partitionBy("output").option("path", sink)
    return _run(w, checkpoint, trigger)


def _ingested(spark: SparkSession, sink: str) -> DataFrame:
    return read_or_empty(lambda: spark.read.schema(INGESTED).parquet(sink), INGESTED, spark)


def ingested_statuses(spark: SparkSession, sink: str) -> DataFrame:
    """Status rows committed to the ingest sink."""
    return _ingested(spark, sink).where(F.col("output") == "status").select(
        "event_id", "received_at", "status_id", "text")


def quarantined_payloads(spark: SparkSession, sink: str) -> DataFrame:
    """Unparseable payloads committed to the ingest sink."""
    return _ingested(spark, sink).where(F.col("output") == "rejects").select("event_id", "received_at", "payload")


# ---------------------------------------------------------------------------
# Class filter

def start_class_filter(events: DataFrame, weights: DataFrame, sink: str, checkpoint: str, trigger: dict) -> StreamingQuery:
    """Score every status with the word weights of a classifier and pass on those above 0.

    Each micro-batch is put in place once, so a batch that runs again after a
    restart repeats nothing.  The partition ``passed=true`` is the filtered feed.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        scored = score_texts(batch, weights).withColumn("passed", F.col("score") > 0)
        write_once(scored, f"{sink}/batch_id={batch_id}", "passed")
    return _run(feed.status_texts(events, keep=("event_id",)).writeStream.foreachBatch(write), checkpoint, trigger)


def scored_statuses(spark: SparkSession, sink: str) -> DataFrame:
    """``(event_id, status_id, score, passed)`` of every status so far."""
    return read_or_empty(lambda: spark.read.schema(SCORED).parquet(sink), SCORED, spark).select(*SCORED.names)


# ---------------------------------------------------------------------------
# Running counts

def start_running_counts(words: DataFrame, sink: str, checkpoint: str, trigger: dict) -> StreamingQuery:
    """Counts since the start; each micro-batch appends the counts it changed."""
    w = word_counts(words).writeStream.outputMode("update").foreachBatch(RUNNING_COUNTS.append_to(sink))
    return _run(w, checkpoint, trigger)


def running_counts(spark: SparkSession, sink: str) -> DataFrame:
    """Current running counts."""
    return RUNNING_COUNTS.current(spark, sink)


def _chosen(statuses: DataFrame) -> DataFrame:
    """Per status id the row with the earliest ``received_at``, then the lowest ``event_id``; all rows without an id."""
    with_id = (statuses.where("status_id IS NOT NULL").groupBy("status_id")
               .agg(F.min(F.struct("received_at", "event_id", "text")).alias("c"))
               .select("status_id", "c.received_at", "c.event_id", "c.text"))
    return with_id.unionByName(statuses.where("status_id IS NULL").select(*with_id.columns))


CHOSEN_STATUSES = sinks.BatchLog(DEDUP_CHOICES, _chosen)


def start_dedup_counts(events: DataFrame, sink: str, checkpoint: str, trigger: dict) -> StreamingQuery:
    """Keep, per status id, the row that counts: the earliest ``received_at``, then lowest ``event_id``.

    Each micro-batch logs its own choice per id, and the earliest one of all
    batches counts: a re-delivery never counts twice and a late-arriving earlier
    copy still wins.  The choice combines map-side before the shuffle, so a
    heavily re-delivered id collapses to one row per task.  Statuses without an
    id count each.  Word counts are taken from the chosen rows when read
    (:func:`dedup_counts`).
    """
    statuses = feed.status_texts(events, keep=("event_id", "received_at"))
    return _run(statuses.writeStream.foreachBatch(CHOSEN_STATUSES.add_to(sink, _chosen)), checkpoint, trigger)


def dedup_counts(spark: SparkSession, sink: str) -> DataFrame:
    """Word counts over the rows chosen by :func:`start_dedup_counts`."""
    chosen = CHOSEN_STATUSES.current(spark, sink)
    return word_counts(chosen.select(F.explode(tokenize("text", FEED_TOKENIZER)).alias("word")))


def start_snapshot(words: DataFrame, sink: str, checkpoint: str, trigger: dict) -> StreamingQuery:
    """Publish the whole table of running counts after every micro-batch, in place of the one before."""
    w = word_counts(words).writeStream.outputMode("complete").foreachBatch(sinks.replace_table(sink))
    return _run(w, checkpoint, trigger)


def snapshot(spark: SparkSession, sink: str) -> DataFrame:
    """The latest published snapshot of running counts."""
    return read_published(spark, sink, WORD_COUNTS)


def start_top_words(words: DataFrame, sink: str, checkpoint: str, k: int = 10,
                    trigger: dict = TOP_WORDS_TRIGGER) -> StreamingQuery:
    """Publish the ``k`` most frequent words after every trigger (10 s by default).

    Counts only grow, so a word outside the previous top ``k`` whose count did
    not change cannot enter it: the new ranking comes from the previous one
    and the batch's changed counts alone, never from the whole vocabulary.
    """
    publisher = TablePublisher(sink)

    def publish(batch: DataFrame, batch_id: int) -> None:
        # A batch that runs again finds its own ranking and, taking maxima, arrives at the same one.
        prev = read_published(batch.sparkSession, sink, RANKED_WORDS)
        cand = batch.select("word", "count").unionByName(prev.select("word", "count")) \
            .groupBy("word").agg(F.max("count").alias("count"))
        publisher.publish(rank_top(cand, k))
    w = word_counts(words).writeStream.outputMode("update").foreachBatch(publish)
    return _run(w, checkpoint, trigger)


def top_words(spark: SparkSession, sink: str) -> DataFrame:
    """The latest published ranking (at most k rows), in rank order."""
    return read_published(spark, sink, RANKED_WORDS).orderBy("rank")


# ---------------------------------------------------------------------------
# Windows of arrival time

def start_window_counts(events: DataFrame, sink: str, checkpoint: str, trigger: dict,
                        window: str = "10 seconds") -> StreamingQuery:
    """Word counts per tumbling window of ``received_at``; late rows join their own window."""
    def counts(words: DataFrame) -> DataFrame:
        return (words.groupBy(F.window("received_at", window).start.alias("window_start"), "word")
                .agg(F.count(F.lit(1)).alias("count")))
    words = status_words(events, keep=("received_at",))
    return _run(words.writeStream.foreachBatch(WINDOW_PARTS.add_to(sink, counts)), checkpoint, trigger)


def window_counts(spark: SparkSession, sink: str) -> DataFrame:
    """Current counts per window and word."""
    return WINDOW_PARTS.current(spark, sink)


def window_top_words(spark: SparkSession, sink: str, k: int = 10) -> DataFrame:
    """The ``k`` most frequent words of every window."""
    return rank_top(window_counts(spark, sink), k, by=["window_start"])


# ---------------------------------------------------------------------------
# Trending words

def _hourly(statuses: DataFrame) -> DataFrame:
    """How many statuses of each hour (UTC) hold a word."""
    hour = F.timestamp_seconds(F.floor(F.unix_seconds("received_at") / 3600) * 3600)
    words = statuses.select(hour.alias("hour_start"), F.explode(F.array_distinct(tokenize("text", "whitespace"))).alias("word"))
    return words.groupBy("hour_start", "word").agg(F.count(F.lit(1)).alias("statuses"))


HOURLY_PARTS = sinks.BatchLog(HOURLY_WORDS, sinks.summed("statuses", "word", "hour_start", together=True))


def _trending(hourly: DataFrame, k: int) -> DataFrame:
    """Per hour the ``k`` words that rise most above their use in the 24 hours before."""
    day_before = F.expr("sum(statuses) OVER (PARTITION BY word ORDER BY hour_start "
                        "RANGE BETWEEN INTERVAL 24 HOURS PRECEDING AND INTERVAL 1 HOUR PRECEDING)")
    before = F.coalesce(day_before, F.lit(0)).alias("statuses_before")
    score = F.round(F.col("statuses") / (1 + F.col("statuses_before") / 24), 6)
    rising = hourly.select("*", before).withColumn("score", score).where("score > 1")
    return rank_by(rising, k, "hour_start", F.desc("score"), "word").select(
        "hour_start", F.col("rank").cast("int").alias("rank"), "word", "statuses", "statuses_before", "score")


def start_trending_words(events: DataFrame, sink: str, checkpoint: str, trigger: dict, k: int = 10) -> StreamingQuery:
    """Publish each hour's trending words after every micro-batch.

    A batch changes the rankings of its own hours and, as their past, of the 24
    hours after each; only those are ranked again, so late statuses correct what
    was published.  The state holds the ids of events, so re-deliveries are
    dropped; hourly counts are a log.
    """
    publisher = TablePublisher(f"{sink}/ranking")
    add = HOURLY_PARTS.add_to(f"{sink}/hours", _hourly)

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        # A batch that runs again is in the log already, but must be read, or its event ids do not get into the state.
        hourly = HOURLY_PARTS.added(spark, f"{sink}/hours", batch_id) if add(batch, batch_id) else _hourly(batch)
        next_day = F.sequence("hour_start", F.col("hour_start") + F.expr("INTERVAL 24 HOURS"), F.expr("INTERVAL 1 HOUR"))
        changed = hourly.select("hour_start").distinct().select(F.explode(next_day).alias("hour_start")).distinct().persist()
        try:
            first, last = changed.agg(F.min("hour_start"), F.max("hour_start")).first()
            if first is None:
                return
            known = HOURLY_PARTS.current(spark, f"{sink}/hours")
            near = known.where(F.col("hour_start").between(F.lit(first) - F.expr("INTERVAL 24 HOURS"), F.lit(last)))
            ranked = _trending(near, k).join(changed, "hour_start", "left_semi")
            kept = trending_words(spark, sink).join(changed, "hour_start", "left_anti")
            publisher.publish(kept.unionByName(ranked))
        finally:
            changed.unpersist()

    statuses = feed.status_texts(events).drop("status_id").dropDuplicates(["event_id"])
    return _run(statuses.writeStream.foreachBatch(write), checkpoint, trigger)


def trending_words(spark: SparkSession, sink: str) -> DataFrame:
    """The latest published rankings of all hours."""
    return read_published(spark, f"{sink}/ranking", TRENDING_WORDS)


# ---------------------------------------------------------------------------
# Sketches

def start_distinct_estimate(words: DataFrame, sink: str, checkpoint: str, trigger: dict,
                            rsd: float = 0.01) -> StreamingQuery:
    """HyperLogLog++ estimate of the distinct words so far (sketch in checkpointed state)."""
    est = words.agg(F.approx_count_distinct("word", rsd).cast("bigint").alias("approx_distinct_words"))
    w = est.writeStream.outputMode("complete").foreachBatch(sinks.replace_table(sink))
    return _run(w, checkpoint, trigger)


def distinct_estimate(spark: SparkSession, sink: str) -> DataFrame:
    """The latest distinct-word estimate."""
    return read_published(spark, sink, DISTINCT_ESTIMATE)


def start_frequent_words(words: DataFrame, sink: str, checkpoint: str, trigger: dict,
                         support: float = 0.001, error: float = 0.0001) -> StreamingQuery:
    """Publish the words above ``support`` of all words so far after every micro-batch.

    The summary they come from is a sketch in checkpointed aggregation state;
    its guarantees are those of :func:`quarry.operators.sketches.frequent_items`.
    """
    found = frequent_items(words, "word", support, error)
    w = found.writeStream.outputMode("complete").foreachBatch(sinks.replace_table(sink))
    return _run(w, checkpoint, trigger)


def frequent_words(spark: SparkSession, sink: str) -> DataFrame:
    """The latest published frequent words with their estimated counts."""
    return read_published(spark, sink, FREQUENT_WORDS)
