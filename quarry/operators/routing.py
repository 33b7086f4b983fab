"""Routing of ``label index:value index:value ...`` records by label.

A line is cut at every single space.  Its first token is the label; only the
exact labels ``1`` and ``0`` are routed, anything else (``+1``, ``1.0``, ``""``)
is dropped.  For a routed row ``x`` and ``y`` are the second colon-separated
pieces of tokens 2 and 3, kept as text; a routed row whose token 2 or 3 is
missing or has no colon is rejected.  ``get`` returns null for a missing
element, so a malformed row is classified, never a failed task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LABELS = ("1", "0")


def parse_records(df: DataFrame, line_col: str = "line", strict: bool = False) -> DataFrame:
    """Adds ``label``, ``x``, ``y`` and ``route`` (``1``, ``0``, ``dropped`` or ``rejected``).

    With ``strict``, a row that would be rejected fails the job instead.
    """
    tokens = F.split(F.col(line_col), " ", -1)
    label = F.get(tokens, 0)
    x = F.get(F.split(F.get(tokens, 1), ":", -1), 1)
    y = F.get(F.split(F.get(tokens, 2), ":", -1), 1)
    malformed = F.raise_error(F.concat(F.lit("malformed record: "), F.col(line_col))) if strict else F.lit("rejected")
    route = (F.when(~F.coalesce(label.isin(*LABELS), F.lit(False)), "dropped")
             .when(x.isNull() | y.isNull(), malformed)
             .otherwise(label))
    return df.select("*", label.alias("label"), x.alias("x"), y.alias("y"), route.alias("route"))


def routed(parsed: DataFrame, keep: Sequence[str] = ("line_id",)) -> DataFrame:
    """Well-formed rows with label 1 or 0 and their two values."""
    return parsed.where(F.col("route").isin(*LABELS)).select(*keep, "label", "x", "y")


def rejected(parsed: DataFrame, keep: Sequence[str] = ("line_id",), line_col: str = "line") -> DataFrame:
    """Rows with an accepted label but missing or colon-less feature tokens."""
    return parsed.where(F.col("route") == "rejected").select(*keep, "label", line_col)


def route_summary(parsed: DataFrame, by: str = "file_path") -> DataFrame:
    """Per group: rows routed to 1 and 0, dropped and rejected."""
    def n(route):
        return F.count(F.when(F.col("route") == route, True)).alias(
            {"1": "ones", "0": "zeros"}.get(route, route))
    return parsed.groupBy(by).agg(n("1"), n("0"), n("dropped"), n("rejected"))


def write_routes(parsed: DataFrame, path: str, line_col: str = "line") -> None:
    """Write every routed and rejected row in one pass.

    ``<path>/route=1`` and ``<path>/route=0`` hold ``x<TAB>y`` lines;
    ``<path>/route=rejected`` holds the rejected lines unchanged.
    """
    value = F.when(F.col("route") == "rejected", F.col(line_col)).otherwise(
        F.concat(F.col("x"), F.lit("\t"), F.col("y")))
    (parsed.where(F.col("route") != "dropped").select(value.alias("value"), "route")
     .write.partitionBy("route").option("lineSep", "\n").text(path))
