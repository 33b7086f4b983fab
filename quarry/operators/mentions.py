"""Who mentions whom in the message feed, and the influence that follows from it."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.operators.feed import parse_payloads
from quarry.session import checkpoint_root

MENTION = "@([A-Za-z0-9_]+)"


def mention_links(events: DataFrame) -> DataFrame:
    """Distinct ``(author, account)`` links from a status author to every other account the text mentions.

    Account names ignore ASCII case.  Statuses without a screen name link nobody.
    """
    statuses = parse_payloads(events, extra={"screen_name": ("$.user.screen_name", "string")}) \
        .where((F.col("kind") == "status") & (F.col("screen_name") != ""))
    links = statuses.select(F.translate("screen_name", ascii_uppercase, ascii_lowercase).alias("author"),
                            F.explode(F.regexp_extract_all("text", F.lit(MENTION), 1)).alias("account"))
    return links.select("author", F.lower("account").alias("account")).where("author <> account").distinct()


def influence(links: DataFrame, steps: int = 10, damping: float = 0.85) -> DataFrame:
    """``(account, mentioned_by, score)``: accounts mentioned by influential accounts score high.

    ``links(author, account)`` are distinct.  Scores start equal and sum to 1.
    In each step an account passes its score on in equal parts to the accounts
    it mentions; the scores of accounts that mention nobody are spread over all.
    Each step is one join and one aggregate that combines map-side, so an
    account mentioned by very many others is no burden to one task.
    """
    checkpoint_root(links.sparkSession)
    links = links.checkpoint()
    mentioned = links.groupBy("account").agg(F.count(F.lit(1)).alias("mentioned_by"))
    mentions = links.groupBy(F.col("author").alias("account")).agg(F.count(F.lit(1)).alias("mentions"))
    accounts = mentioned.join(mentions, "account", "full").na.fill(0).checkpoint()
    n = max(1, accounts.count())
    scores = accounts.withColumn("score", F.lit(1.0 / n))
    for _ in range(steps):
        silent = scores.where("mentions = 0").agg(F.sum("score")).first()[0] or 0.0
        parts = scores.where("mentions > 0").select(F.col("account").alias("author"),
                                                    (F.col("score") / F.col("mentions")).alias("part"))
        received = links.join(parts, "author").groupBy("account").agg(F.sum("part").alias("received"))
        score = (1 - damping) / n + damping * (F.coalesce("received", F.lit(0.0)) + silent / n)
        scores = accounts.join(received, "account", "left").select(*accounts.columns, score.alias("score")).checkpoint()
    return scores.select("account", "mentioned_by", "score")
