"""Numbers for the lines of text files that do not depend on how files are split into tasks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.operators.running import running_total
from quarry.session import checkpoint_root


def line_place() -> Column:
    """Where a line read by Spark's text reader comes from; select it straight from the reader."""
    return F.struct(F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("block"),
                    F.monotonically_increasing_id().alias("row"))


def number_lines(rows: DataFrame, name: str = "line_no", place: str = "place") -> DataFrame:
    """Replace ``place`` by ``name``: the line's number over all files, in order of their paths, from 0.

    A task reads the lines of a file block in order, so a line's distance from
    its block's first one, and the number of lines in the blocks before, give
    its number.  ``rows`` are checkpointed once, as another scan may cut other
    blocks: drop the columns that are not needed before.
    """
    checkpoint_root(rows.sparkSession)
    placed = rows.withColumn("_block", F.struct(f"{place}.file", f"{place}.block")).checkpoint()
    blocks = placed.groupBy("_block").agg(F.min(f"{place}.row").alias("_first"), F.count("*").alias("_lines"))
    starts = running_total(blocks, "_block", "_lines", "_before").drop("_lines")
    number = F.col("_before") + F.col(f"{place}.row") - F.col("_first")
    return placed.join(starts, "_block").withColumn(name, number).drop("_block", "_first", "_before", place)
