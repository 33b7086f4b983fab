"""Batch jobs over the raw message feed ``feed_events(event_id, received_at, payload)``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators import feed, mentions
from quarry.operators.word_regression import fit_word_regression
from quarry.operators.wordcount import count_words
from quarry.session import checkpoint_root, new_work_dir
from quarry.sources.tables import read_table
from quarry.streaming.feed_jobs import ingested_statuses

# Feed words: whitespace runs cut the text, trailing empty tokens are dropped.
FEED_TOKENIZER = "regex_split"


def feed_ingest_job(events: DataFrame, output_path: str) -> DataFrame:
    """Write status texts to ``output_path`` as ``output=status`` and unparseable payloads as ``output=rejects``.

    Returns the written ``(event_id, received_at, status_id, text)``.  The layout
    is that of the ingest stream, so its readers work on both.
    """
    feed.statuses_and_rejects(events).write.partitionBy("output").parquet(output_path)
    return ingested_statuses(events.sparkSession, output_path)


def feed_status_texts(spark: SparkSession, folder: str) -> DataFrame:
    """``(event_id, received_at, status_id, text)`` of every status row; unparseable payloads are set aside."""
    return feed_ingest_job(read_table(spark, folder, "feed_events"), new_work_dir(spark, "feed_status_texts"))


def feed_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Rows with a present payload that is not one complete JSON object."""
    return feed.rejects(read_table(spark, folder, "feed_events"))


def feed_message_kinds(spark: SparkSession, folder: str) -> DataFrame:
    """Rows per message kind."""
    return feed.message_kinds(read_table(spark, folder, "feed_events"))


def feed_statuses_per_user(spark: SparkSession, folder: str) -> DataFrame:
    """``(user_id, screen_name, statuses)``: status rows per author."""
    return feed.statuses_per_user(read_table(spark, folder, "feed_events"))


def feed_deleted_statuses(spark: SparkSession, folder: str) -> DataFrame:
    """``(event_id, received_at, status_id, deleted_at)`` of statuses whose id any deletion notice names."""
    return feed.deleted_statuses(read_table(spark, folder, "feed_events"))


def mention_rank(spark: SparkSession, folder: str) -> DataFrame:
    """``(account, mentioned_by, score)``: accounts by influence, after ten steps over the mentions in status texts."""
    return mentions.influence(mentions.mention_links(read_table(spark, folder, "feed_events")))


def feed_word_count_batch(spark: SparkSession, folder: str) -> DataFrame:
    """Word counts over the texts of all status rows (re-deliveries included)."""
    statuses = feed.status_texts(read_table(spark, folder, "feed_events"), keep=())
    return count_words(statuses.select("text"), "text", FEED_TOKENIZER)


def repost_forecast_job(spark: SparkSession, events: DataFrame, output_path: str) -> DataFrame:
    """Learn from statuses that report reposts, write all word weights, and forecast the other statuses.

    ``events`` may hold re-deliveries, which count once.
    """
    checkpoint_root(spark)
    statuses = feed.parse_payloads(events.dropDuplicates(["event_id"]), extra={"reposts": ("$.repost_count", "bigint")}) \
        .where(F.col("kind") == "status").select("event_id", "status_id", "text", "reposts").checkpoint()
    model = fit_word_regression(statuses.where("reposts IS NOT NULL"), "reposts")
    others = statuses.where("reposts IS NULL").drop("reposts")
    weights = model.table() if model else spark.createDataFrame([], "word string, weight double")
    weights.write.parquet(output_path)
    return model.forecast(others) if model else others.drop("text").withColumn("forecast", F.lit(None).cast("double"))


def repost_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """``(event_id, status_id, forecast)`` of every status that reports no reposts."""
    return repost_forecast_job(spark, read_table(spark, folder, "feed_events"), new_work_dir(spark, "repost_weights"))


# ---------------------------------------------------------------------------
# The same results in SQL (DuckDB dialect).

_UWS = (r"[\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}"
        r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]")
_WS = r"[ \t\n\x0B\f\r]"

FEED_KINDS_SQL = f"""
SELECT *,
  CASE WHEN payload IS NULL OR regexp_replace(payload, '^{_UWS}+|{_UWS}+$', '', 'g') = '' THEN 'keep_alive'
       WHEN NOT json_valid(payload) OR json_type(payload) <> 'OBJECT' THEN 'malformed'
       WHEN json_extract(payload, '$.delete') IS NOT NULL THEN 'delete'
       WHEN json_extract(payload, '$.limit') IS NOT NULL THEN 'limit'
       WHEN json_type(payload, '$.text') = 'VARCHAR' THEN 'status'
       WHEN json_extract(payload, '$.text') IS NOT NULL THEN 'status_without_text'
       ELSE 'other' END AS kind
FROM feed_events"""

FEED_STATUS_TEXTS_SQL = f"""
SELECT event_id, received_at,
       CASE WHEN json_type(payload, '$.id') IN ('BIGINT', 'UBIGINT')
            THEN TRY_CAST(json_extract(payload, '$.id') AS BIGINT) END AS status_id,
       json_extract_string(payload, '$.text') AS text
FROM ({FEED_KINDS_SQL}) WHERE kind = 'status'"""

FEED_REJECTS_SQL = f"SELECT event_id, received_at, payload FROM ({FEED_KINDS_SQL}) WHERE kind = 'malformed'"

FEED_MESSAGE_KINDS_SQL = f"SELECT kind, CAST(count(*) AS BIGINT) AS rows FROM ({FEED_KINDS_SQL}) GROUP BY kind"

FEED_TOKENS_SQL = f"""
CASE WHEN text = '' THEN ['']
     WHEN regexp_full_match(text, '{_WS}*') THEN CAST([] AS VARCHAR[])
     ELSE regexp_split_to_array(regexp_replace(text, '{_WS}+$', ''), '{_WS}+') END"""

FEED_WORD_COUNT_BATCH_SQL = f"""
SELECT word, CAST(count(*) AS BIGINT) AS count
FROM (SELECT unnest({FEED_TOKENS_SQL}) AS word FROM ({FEED_STATUS_TEXTS_SQL})) GROUP BY word"""

FEED_STATUSES_PER_USER_SQL = f"""
SELECT user_id, arg_max(screen_name, (received_at, event_id)) AS screen_name, CAST(count(*) AS BIGINT) AS statuses
FROM (SELECT event_id, received_at,
             CASE WHEN json_type(payload, '$.user.id') IN ('BIGINT', 'UBIGINT')
                  THEN TRY_CAST(json_extract(payload, '$.user.id') AS BIGINT) END AS user_id,
             CASE WHEN json_type(payload, '$.user.screen_name') = 'VARCHAR'
                  THEN json_extract_string(payload, '$.user.screen_name') END AS screen_name
      FROM ({FEED_KINDS_SQL}) WHERE kind = 'status')
WHERE user_id IS NOT NULL GROUP BY user_id"""

FEED_DELETED_STATUSES_SQL = f"""
WITH k AS ({FEED_KINDS_SQL}),
notices AS (
  SELECT TRY_CAST(json_extract(payload, '$.delete.status.id') AS BIGINT) AS deleted_id, min(received_at) AS deleted_at
  FROM k WHERE kind = 'delete' AND json_type(payload, '$.delete.status.id') IN ('BIGINT', 'UBIGINT')
  GROUP BY 1)
SELECT s.event_id, s.received_at, s.status_id, n.deleted_at
FROM ({FEED_STATUS_TEXTS_SQL}) s JOIN notices n ON s.status_id = n.deleted_id"""


def _next_scores_sql(step: int) -> str:
    return f"""
s{step} AS MATERIALIZED (
  SELECT account, mentions, 0.15 / n + 0.85 * (coalesce(received, 0) + silent / n) AS score
  FROM (SELECT account, mentions FROM s{step - 1})
  LEFT JOIN (SELECT l.account, sum(score / mentions) AS received
             FROM links l JOIN s{step - 1} s ON l.author = s.account GROUP BY l.account) USING (account),
  (SELECT count(*) AS n, coalesce(sum(score) FILTER (WHERE mentions = 0), 0) AS silent FROM s{step - 1}))"""


MENTION_RANK_SQL = f"""
WITH named AS (
  SELECT translate(json_extract_string(payload, '$.user.screen_name'),
                   'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS author,
         json_extract_string(payload, '$.text') AS text
  FROM ({FEED_KINDS_SQL}) WHERE kind = 'status' AND json_type(payload, '$.user.screen_name') = 'VARCHAR'),
links AS MATERIALIZED (
  SELECT DISTINCT author, account
  FROM (SELECT author, lower(unnest(regexp_extract_all(text, '@([A-Za-z0-9_]+)', 1))) AS account FROM named WHERE author <> '')
  WHERE author <> account),
accounts AS (SELECT author AS account FROM links UNION SELECT account FROM links),
s0 AS MATERIALIZED (
  SELECT account, (SELECT count(*) FROM links WHERE author = a.account) AS mentions,
         1.0::DOUBLE / count(*) OVER () AS score FROM accounts a),
{",".join(map(_next_scores_sql, range(1, 11)))}
SELECT account, (SELECT count(*) FROM links l WHERE l.account = s10.account) AS mentioned_by, score FROM s10"""
