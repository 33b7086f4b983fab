"""Sinks for streaming results that survive restarts without loss or duplicates.

Three layouts:

* **Change log** (for ``update`` mode): every micro-batch adds its changed rows.
  Running counts never decrease, so the current value of a key is the largest
  one (and a choice that only moves to an earlier row is the smallest); a batch
  that runs again writes the same values and changes nothing.  From time to
  time the log is folded into one base table, so that reading it costs the
  number of keys and not the number of batches.
* **Batch log** (for streams without state): every micro-batch adds what its own
  rows amount to, once under its batch id; readers put the parts together.
* **Published table** (for results replaced as a whole: snapshots, rankings,
  estimates): see :mod:`quarry.sources.published`.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.sources.published import (TablePublisher, delete_folder, folder_names, published_note, read_published,
                                      retired_tables, table_history, write_once)
from quarry.sources.tables import read_or_empty

BATCHES_PER_FOLD = 50


@dataclass(frozen=True)
class ChangeLog:
    """Rows of ``schema`` of which ``fold`` keeps the current one per key.

    Folding a table that holds some rows twice, or rows folded before, gives
    the same result.
    """

    schema: T.StructType
    fold: Callable[[DataFrame], DataFrame]

    def changes(self, spark: SparkSession, path: str) -> DataFrame:
        """The changed rows of recent batches, with ``batch_id``."""
        full = T.StructType(self.schema.fields + [T.StructField("batch_id", T.LongType())])
        reader = spark.read.schema(full).option("recursiveFileLookup", "true")
        return read_or_empty(lambda: reader.parquet(f"{path}/changes"), full, spark)

    def current(self, spark: SparkSession, path: str) -> DataFrame:
        """The current row of every key."""
        base = read_published(spark, f"{path}/base", self.schema)
        return self.fold(base.unionByName(self.changes(spark, path).drop("batch_id")))

    def append_to(self, path: str, batches_per_fold: int = BATCHES_PER_FOLD) -> Callable[[DataFrame, int], None]:
        """``foreachBatch`` callback that adds each batch's rows to the log at ``path``.

        Folded batches are deleted one fold later, for readers that still use
        the base before, and only if this callback wrote them: a restart leaves
        up to twice ``batches_per_fold`` small folders behind.
        """
        publisher = TablePublisher(f"{path}/base")
        recent: list[str] = []
        folded: list[str] = []

        def write(batch: DataFrame, batch_id: int) -> None:
            folder = f"{path}/changes/batch-{batch_id}-{uuid.uuid4().hex}"
            batch.withColumn("batch_id", F.lit(batch_id).cast("bigint")).write.parquet(folder)
            recent.append(folder)
            if len(recent) == batches_per_fold:
                publisher.publish(self.current(batch.sparkSession, path))
                for old in folded:
                    delete_folder(batch.sparkSession, old)
                folded[:] = recent
                recent.clear()

        return write


@dataclass(frozen=True)
class BatchLog:
    """What each micro-batch amounts to, as rows of ``schema`` that ``fold`` puts together.

    Each batch is in the log exactly once, also after it ran again, so ``fold``
    may add.  Folding rows folded before must give the same as folding all at once.
    """

    schema: T.StructType
    fold: Callable[[DataFrame], DataFrame]

    def current(self, spark: SparkSession, path: str) -> DataFrame:
        """The result of all batches so far."""
        return self._upto(spark, path, None)

    def added(self, spark: SparkSession, path: str, batch_id: int) -> DataFrame:
        """What one batch, the latest or a recent one, has added to the log."""
        return spark.read.schema(self.schema).parquet(f"{path}/batches/batch_id={batch_id}")

    def _upto(self, spark: SparkSession, path: str, last: int | None) -> DataFrame:
        # The base names the last batch it holds: whatever else a reader lists, no batch counts twice.
        note = published_note(spark, f"{path}/base")
        base = read_published(spark, f"{path}/base", self.schema)
        full = T.StructType(self.schema.fields + [T.StructField("batch_id", T.LongType())])
        later = read_or_empty(lambda: spark.read.schema(full).parquet(f"{path}/batches"), full, spark)
        if note:
            later = later.where(F.col("batch_id") > int(note))
        if last is not None:
            later = later.where(F.col("batch_id") <= last)
        return self.fold(base.unionByName(later.drop("batch_id")))

    def add_to(self, path: str, of: Callable[[DataFrame], DataFrame],
               batches_per_fold: int = BATCHES_PER_FOLD) -> Callable[[DataFrame, int], bool]:
        """``foreachBatch`` callback that adds ``of(batch)`` to the log at ``path``; says whether it was not there yet.

        Every ``batches_per_fold`` batches, the log is folded into its base table.
        Folded batches are deleted one fold later, for readers that still use
        the base before, and only if this callback wrote them.
        """
        publisher = TablePublisher(f"{path}/base")
        recent: list[str] = []
        folded: list[str] = []

        def write(batch: DataFrame, batch_id: int) -> bool:
            spark, folder = batch.sparkSession, f"{path}/batches/batch_id={batch_id}"
            if new := write_once(of(batch), folder):
                recent.append(folder)
            note = published_note(spark, f"{path}/base")
            if (batch_id + 1) % batches_per_fold == 0 and (note is None or int(note) < batch_id):
                publisher.publish(self._upto(spark, path, batch_id), str(batch_id))
                for old in folded:
                    delete_folder(spark, old)
                folded[:] = recent
                recent.clear()
            return new

        return write

    def retired(self, spark: SparkSession, path: str) -> list[str]:
        """Folders that no reader needs any more, for a clean-up job to delete after runs that were stopped."""
        before = table_history(spark, f"{path}/base")[-2:-1]
        folded = int(before[0].split("-")[1]) if before else -1
        batches = [name for name in folder_names(spark, f"{path}/batches")
                   if name.startswith("batch_id=") and int(name.split("=")[1]) <= folded]
        return retired_tables(spark, f"{path}/base") + [f"{path}/batches/{name}" for name in batches]


def summed(value: str, *keys: str, together: bool = False) -> Callable[[DataFrame], DataFrame]:
    """Fold for partial totals.

    ``together`` leaves all totals of the first key in one task, in the order of
    ``keys``, so that a window over that key need not move or sort them again.
    """
    def joined(rows: DataFrame) -> DataFrame:
        parts = Window.partitionBy(*keys).orderBy(value)
        total = F.sum(value).over(parts.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
        totals = rows.repartition(keys[0]).select(*keys, total.alias(value), F.row_number().over(parts).alias("part"))
        return totals.where("part = 1").drop("part")
    return joined if together else lambda rows: rows.groupBy(*keys).agg(F.sum(value).alias(value))


def largest(value: str, *keys: str) -> Callable[[DataFrame], DataFrame]:
    """Fold for values that never decrease."""
    return lambda rows: rows.groupBy(*keys).agg(F.max(value).alias(value))


def replace_table(path: str):
    """``foreachBatch`` callback replacing the published table by each batch's rows."""
    publisher = TablePublisher(path)
    return lambda batch, batch_id: publisher.publish(batch)
