"""Raw message-feed payloads: validity, message kind, status id and text.

A payload is *absent* when null or empty after stripping whitespace.  It is
*parsed* only if the whole text is one JSON object.  Spark's JSON parser
stops after the first value, so the payload is parsed inside a wrapper,
``[<payload>, "<end marker>"]``, the marker being the payload's own hash: the wrapper parses to exactly two elements
ending in the marker only when the payload is one complete JSON value;
trailing text, truncated text and a second value all break it.

Kinds, first match wins: ``keep_alive`` (absent), ``malformed``, ``delete``
(top-level ``delete`` key), ``limit``, ``status`` (top-level ``text`` is a
JSON string), ``status_without_text`` (``text`` present but not a string),
``other``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.functions.text import UNICODE_WS
from quarry.session import checkpoint_root

KINDS = ("keep_alive", "malformed", "delete", "limit", "status", "status_without_text", "other")
_INTEGER_TYPES = ("BIGINT", "INT", "SMALLINT", "TINYINT")


_FIELDS = "struct<delete: variant, limit: variant, text: variant, id: variant>"


def parse_payloads(df: DataFrame, payload_col: str = "payload",
                   extra: dict[str, tuple[str, str]] | None = None) -> DataFrame:
    """Adds ``kind``, ``status_id`` (bigint) and ``text`` (for statuses) to every row.

    ``extra`` maps output names to ``(JSON path, SQL type)`` pairs read from the
    payload object of any kind, e.g. ``{"user_id": ("$.user.id", "bigint")}``;
    a missing or mistyped value gives null.

    The payload is parsed once; the four top-level fields the rules need are
    taken in one cast of the object to a struct of variants (absent keys give
    SQL NULL, a JSON ``null`` gives a variant null, a non-object gives NULL).
    """
    # A repeated key does not make an object invalid; the setting is needed in any session.
    df.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    p = F.col(payload_col)
    marker = F.md5(p)
    wrapped = F.concat(F.lit("["), p, F.lit(',"'), marker, F.lit('"]'))
    # "Nothing but whitespace" fails at the first character of a real payload,
    # so this test costs almost nothing per message.
    blank = p.rlike(f"\\A{UNICODE_WS}*\\z")
    staged = df.select("*", blank.alias("_blank"), F.try_parse_json(wrapped).alias("_w"))
    staged = staged.select(
        "*",
        ((F.expr("try_variant_get(_w, '$[1]', 'string')") == marker)
         & F.expr("variant_get(_w, '$[2]') IS NULL")).alias("_whole"),
        F.expr(f"try_variant_get(_w, '$[0]', '{_FIELDS}')").alias("_o"))
    text_type = F.expr("schema_of_variant(_o.text)")
    kind = (F.when(p.isNull() | F.col("_blank"), "keep_alive")
            .when(F.col("_w").isNull() | ~F.coalesce(F.col("_whole"), F.lit(False)) | F.col("_o").isNull(),
                  "malformed")
            .when(F.col("_o.delete").isNotNull(), "delete")
            .when(F.col("_o.limit").isNotNull(), "limit")
            .when(text_type == "STRING", "status")
            .when(F.col("_o.text").isNotNull(), "status_without_text")
            .otherwise("other"))
    out = staged.select("*", kind.alias("kind"))
    is_status = F.col("kind") == "status"
    status_id = F.when(F.expr("schema_of_variant(_o.id)").isin(*_INTEGER_TYPES),
                       F.expr("try_variant_get(_o.id, '$', 'bigint')"))
    out = out.select("*", F.when(is_status, status_id).alias("status_id"),
                     F.when(is_status, F.expr("variant_get(_o.text, '$', 'string')")).alias("text"),
                     *[F.when(F.col("_whole"), _typed(path, typ)).alias(name)
                       for name, (path, typ) in (extra or {}).items()])
    return out.drop("_w", "_blank", "_whole", "_o")


def _typed(path: str, typ: str) -> Column:
    """The value at ``path`` of the payload, null if its JSON type is not ``typ``."""
    value = F.expr(f"try_variant_get(_w, '$[0]{path[1:]}', '{typ}')")
    kinds = _INTEGER_TYPES if typ == "bigint" else (typ.upper(),)
    return F.when(F.expr(f"schema_of_variant(try_variant_get(_w, '$[0]{path[1:]}', 'variant'))").isin(*kinds), value)


def status_texts(df: DataFrame, payload_col: str = "payload",
                 keep=("event_id", "received_at")) -> DataFrame:
    """``(*keep, status_id, text)`` of every status row; repeats kept."""
    return parse_payloads(df, payload_col).where(F.col("kind") == "status").select(*keep, "status_id", "text")


def rejects(df: DataFrame, payload_col: str = "payload", keep=("event_id", "received_at")) -> DataFrame:
    """Rows whose payload is present but not one complete JSON object."""
    return parse_payloads(df, payload_col).where(F.col("kind") == "malformed").select(*keep, payload_col)


def statuses_and_rejects(df: DataFrame) -> DataFrame:
    """Status rows and malformed payloads in one pass; ``output`` is ``status`` or ``rejects``."""
    malformed = F.col("kind") == "malformed"
    return parse_payloads(df).where(malformed | (F.col("kind") == "status")).select(
        "event_id", "received_at", "status_id", "text", F.when(malformed, F.col("payload")).alias("payload"),
        F.when(malformed, "rejects").otherwise("status").alias("output"))


def message_kinds(df: DataFrame, payload_col: str = "payload") -> DataFrame:
    """``(kind, rows)``: rows per message kind."""
    return parse_payloads(df, payload_col).groupBy("kind").agg(F.count(F.lit(1)).alias("rows"))


def statuses_per_user(df: DataFrame, payload_col: str = "payload") -> DataFrame:
    """Statuses per author id, with the screen name of the author's latest status.

    One author may post a large share of all statuses; the count and the
    latest-name pick are both map-side partial aggregates.
    """
    parsed = parse_payloads(df, payload_col, {"user_id": ("$.user.id", "bigint"),
                                              "screen_name": ("$.user.screen_name", "string")})
    st = parsed.where((F.col("kind") == "status") & F.col("user_id").isNotNull())
    return st.groupBy("user_id").agg(
        F.max_by("screen_name", F.struct("received_at", "event_id")).alias("screen_name"),
        F.count(F.lit(1)).alias("statuses"))


def deleted_statuses(df: DataFrame, payload_col: str = "payload") -> DataFrame:
    """Status rows whose id a deletion notice names, with the first notice's arrival.

    Payloads are parsed once, into a checkpoint of their ids.  Notices are first
    reduced to one row per deleted id; the join with the statuses is a plain
    equi-join, so adaptive execution broadcasts the notice side only when its
    measured size allows and otherwise shuffles both.
    """
    checkpoint_root(df.sparkSession)
    parsed = parse_payloads(df, payload_col, {"deleted_id": ("$.delete.status.id", "bigint")}) \
        .where(F.col("kind").isin("delete", "status")) \
        .select("event_id", "received_at", "kind", "status_id", "deleted_id").checkpoint()
    notices = (parsed.where((F.col("kind") == "delete") & F.col("deleted_id").isNotNull())
               .groupBy("deleted_id").agg(F.min("received_at").alias("deleted_at")))
    st = parsed.where((F.col("kind") == "status") & F.col("status_id").isNotNull()) \
        .select("event_id", "received_at", "status_id")
    return st.join(notices, st["status_id"] == notices["deleted_id"]).select(
        "event_id", "received_at", "status_id", "deleted_at")
