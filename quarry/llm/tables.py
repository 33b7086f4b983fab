"""Helpers shared by the corpus operators: intermediate tables and per-worker state."""

from __future__ import annotations

from collections.abc import Callable

from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, functions as F

from quarry.session import new_work_dir

_kept: dict[str, tuple[int, object]] = {}


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new folder under the session's checkpoint folder and read it back.

    This cuts the lineage, so a lost executor costs one read, and it gives the
    planner the table's true size, by which it decides whether to broadcast it.
    """
    path = new_work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def keep(key: str, build: Callable):
    """The value of ``build()``, made once per Python worker for each ``key``.

    Workers outlive their stage, so what earlier stages kept is dropped first.
    """
    release()
    if key not in _kept:
        _kept[key] = _stage(), build()
    return _kept[key][1]


def release() -> None:
    """Drop what this Python worker kept for other stages."""
    for key in [key for key, (stage, _) in _kept.items() if stage != _stage()]:
        _kept.pop(key)


def _stage() -> int:
    context = TaskContext.get()
    return context.stageId() if context else -1


def held_out(id_col: str = "doc_id") -> Column:
    """True for the quarter of the ids that no model may learn from (CRC-32 of the id's digits)."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string")) % 4 == 2, F.lit(False))


def in_sample(id_: Column, name: str, share: Column | float) -> Column:
    """True for a repeatable ``share`` of the ids; ``name`` tells samples apart."""
    return F.pmod(F.xxhash64(id_, F.lit(name)), F.lit(1 << 30)) < share * F.lit(1 << 30)


def with_labels(docs: DataFrame, labels: DataFrame, label_col: str, shares: dict, name: str,
                id_col: str = "doc_id") -> DataFrame:
    """The documents of a sample of ``labels``, with their label.

    ``shares`` gives the share of rows to take of each label.  The sample is
    drawn from the narrow table of labels first, so whole texts are not shuffled.
    """
    if not shares:
        return docs.join(labels.limit(0), id_col)
    share = F.create_map(*[F.lit(x) for label, part in shares.items() for x in (label, float(part))])[F.col(label_col)]
    return docs.join(stored(labels.where(in_sample(F.col(id_col), name, share)), "sampled-labels"), id_col)


def label_sizes(labels: DataFrame, label_col: str) -> dict:
    """Number of rows of each label that is not null."""
    return {r[0]: r[1] for r in labels.where(F.col(label_col).isNotNull()).groupBy(label_col).count().collect()}
