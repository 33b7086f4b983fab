"""Compression of vectors to one byte per part, with codebooks fitted by ball k-means.

A vector is cut into equal parts, and each part is replaced by the number of the
nearest entry in the codebook of its position.  Each entry's parts form a ball
around it.  An entry can take over a part only if it lies no further from the
ball's centre than twice the part's own distance, so a ball's radius tells which
entries are its neighbours, parts in its stable core keep their entry without
any comparison, and the rings further out are compared with one neighbour more
each.  All numbers are whole, so the result is exact and does not depend on how
rows are spread over tasks.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from quarry.llm.tables import stored

LABEL_SALTS = 16
_LARGEST = 1 << 26  # up to here, squared distances and entry numbers fit one 64-bit integer
_PAIRS_AT_ONCE = 1 << 20


@dataclass(frozen=True)
class Codebooks:
    """The entries of every part position: whole numbers of shape ``(parts, entries, width of a part)``."""

    entries: np.ndarray

    def sha256(self) -> str:
        """Digest of all numbers in order, as decimals joined by commas."""
        return hashlib.sha256(",".join(map(str, self.entries.ravel().tolist())).encode()).hexdigest()


def _candidates(distances: np.ndarray, entry_of: np.ndarray, gaps: np.ndarray) -> np.ndarray:
    """How many entries, counted from each part's own entry outwards, may be nearest to it.

    ``distances`` are the squared distances to the own entries ``entry_of``;
    ``gaps`` holds for every entry the sorted squared distances to all entries.
    """
    counts = np.empty(len(distances), np.int64)
    by_entry = np.argsort(entry_of, kind="stable")
    starts = np.searchsorted(entry_of[by_entry], np.arange(len(gaps) + 1))
    for entry, gap in enumerate(gaps):
        ball = by_entry[starts[entry]:starts[entry + 1]]
        if len(ball):
            neighbours = gap[:np.searchsorted(gap, 4 * distances[ball].max(), side="right")]
            counts[ball] = np.searchsorted(neighbours, 4 * distances[ball], side="right")
    return counts


def nearest_entries(points: np.ndarray, entries: np.ndarray, entry_of: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """The nearest entry of every point and its squared distance; ties go to the lower entry.

    ``entry_of`` names an entry near each point, whose ball limits the search;
    any entry gives the right result.  Without it, all entries are compared.
    """
    if entry_of is None:
        order = np.arange(len(entries))[None, :]
        entry_of, counts = np.zeros(len(points), np.int64), np.full(len(points), len(entries))
    else:
        gaps = ((entries[:, None] - entries[None]) ** 2).sum(2)
        order = np.argsort(gaps, axis=1, kind="stable")
        own = ((points - entries[entry_of]) ** 2).sum(1)
        counts = _candidates(own, entry_of, np.take_along_axis(gaps, order, 1))
        core = counts == 1
        if core.any():
            found, best = entry_of.astype(np.int64), own
            found[~core], best[~core] = _compare(points[~core], entries, order, entry_of[~core], counts[~core])
            return found, best
    return _compare(points, entries, order, entry_of, counts)


def _compare(points, entries, order, entry_of, counts) -> tuple[np.ndarray, np.ndarray]:
    """The nearest among the first ``counts`` entries in the ``order`` of each point's own entry."""
    found, best = np.empty(len(points), np.int64), np.empty(len(points), np.int64)
    rows = max(1, _PAIRS_AT_ONCE // (len(entries) * entries.shape[1]))
    for start in range(0, len(points), rows):
        part, some = slice(start, start + rows), counts[start:start + rows]
        first = np.cumsum(some) - some
        point = np.repeat(np.arange(len(some)), some)
        entry = order[entry_of[part][point], np.arange(len(point)) - first[point]]
        distances = ((points[part][point] - entries[entry]) ** 2).sum(1)
        best[part], found[part] = np.divmod(np.minimum.reduceat(distances * len(entries) + entry, first), len(entries))
    return found, best


def _assigned(batch: pa.RecordBatch, books: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Vectors of a batch cut into parts, their entries and squared distances, each ``(rows, parts, ...)``."""
    parts, _, width = books.shape
    points = batch.column("whole").flatten().to_numpy().astype(np.int64).reshape(-1, parts, width)
    before = None
    if "code" in batch.schema.names:
        before = np.frombuffer(b"".join(batch.column("code").to_pylist()), np.uint8).reshape(-1, parts)
    nearest = [nearest_entries(points[:, p], books[p], None if before is None else before[:, p]) for p in range(parts)]
    return points, np.stack([found for found, _ in nearest], 1), np.stack([best for _, best in nearest], 1)


def _coded(rows: DataFrame, books: np.ndarray, keep: list[str]) -> DataFrame:
    """The columns ``keep`` of all rows with their ``code`` and ``error`` under ``books``."""

    def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                _, found, best = _assigned(batch, books)
                yield pa.RecordBatch.from_arrays(
                    [*[batch.column(name) for name in keep], pa.array([row.tobytes() for row in found.astype(np.uint8)], pa.binary()),
                     pa.array(best.sum(1))], [*keep, "code", "error"])

    kept = ", ".join(f"{name} {rows.schema[name].dataType.simpleString()}" for name in keep)
    return rows.mapInArrow(code, f"{kept}, code binary, error long")


def _moved(rows: DataFrame, books: np.ndarray) -> np.ndarray:
    """Each entry replaced by the mean of its parts, rounded down; an entry without parts stays.

    Every task sends one row per number of the codebooks at most.
    """
    parts, size, width = books.shape

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros((parts * size, width + 1), np.int64)
        for batch in batches:
            if batch.num_rows:
                points, found, _ = _assigned(batch, books)
                cells = (found + np.arange(parts) * size).ravel()
                np.add.at(totals, cells, np.concatenate([points, np.ones((*found.shape, 1), np.int64)], 2).reshape(-1, width + 1))
        place = np.flatnonzero(totals)
        yield pa.RecordBatch.from_pydict({"place": pa.array(place), "total": pa.array(totals.ravel()[place])})

    totals = np.zeros(parts * size * (width + 1), np.int64)
    for place, total in rows.mapInArrow(sums, "place long, total long").groupBy("place").agg(F.sum("total")).collect():
        totals[place] = total
    totals = totals.reshape(parts, size, width + 1)
    counts = totals[..., -1:]
    return np.where(counts > 0, totals[..., :-1] // np.maximum(counts, 1), books)


def compress(vectors: DataFrame, parts: int = 16, entries: int = 64, rounds: int = 2, scale: int = 256,
             id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label") -> tuple[DataFrame, Codebooks]:
    """Codes for all ``vectors``, and the codebooks that turn codes back into vectors.

    Components become ``floor(scale * x)``.  Each codebook starts as the parts of
    the ``entries`` (at most 256) vectors with the smallest ids and moves to the
    means of its parts ``rounds`` times.  The table has the columns ``id_col,
    label_col, code`` (one byte per part) and ``error``, the squared distance
    between a vector and what its code stands for.

    Vectors that are null or hold null or non-finite components take no part; if
    none is left, the table is empty.  Fewer vectors than entries make smaller
    codebooks, and repeated rows each get their code.  All vectors must have one
    width, a multiple of ``parts``, and components below 2^26 after scaling.
    """
    value = F.col(vector_col).cast("array<double>")
    finite = F.coalesce(F.forall(value, lambda x: F.abs(x) < float("inf")), F.lit(False))
    fits = F.forall(value, lambda x: F.abs(x * scale) < _LARGEST)
    whole = F.when(fits, F.transform(value, lambda x: F.floor(x * scale).cast("int"))) \
        .otherwise(F.raise_error(F.lit("a component is too large to compress")).cast("array<int>"))
    rows = vectors.where(finite).select(F.col(id_col).alias("id"), F.col(label_col).alias("label"), whole.alias("whole"))

    widths = [r[0] for r in rows.select(F.size("whole").alias("width")).distinct().limit(2).collect()]
    if len(widths) > 1 or any(width == 0 or width % parts for width in widths):
        raise ValueError(f"vectors must have one width, a multiple of {parts}")
    first = rows.orderBy(F.col("id").asc_nulls_last(), "whole").limit(entries).collect()
    width = widths[0] // parts if widths else 1
    books = np.array([r["whole"] for r in first], np.int64).reshape(-1, parts, width).transpose(1, 0, 2)
    if first:
        # The entries of the first round are near in all later ones, so vectors are written only once.
        rows = stored(_coded(rows, books, ["id", "label", "whole"]).drop("error"), "coded-vectors")
        for _ in range(rounds):
            books = _moved(rows, books)
    coded = _coded(rows, books, ["id", "label"])
    return coded.select(F.col("id").alias(id_col), F.col("label").alias(label_col), "code", "error"), Codebooks(books)


def restore(code: bytes, books: Codebooks) -> np.ndarray:
    """The whole-numbered vector that a code stands for."""
    return np.concatenate([books.entries[part, entry] for part, entry in enumerate(code)])


def label_errors(coded: DataFrame, label_col: str = "label", error_col: str = "error") -> DataFrame:
    """Add ``label_error``, the total error of all rows with the same label; rows without a label count together.

    Each total is joined under several salts, so a label that holds much of the
    table is spread over tasks.
    """
    salt = F.explode(F.sequence(F.lit(0), F.lit(LABEL_SALTS - 1)))
    totals = coded.groupBy(F.col(label_col).alias("of")).agg(F.sum(error_col).alias("label_error")).withColumn("of_salt", salt)
    salted = coded.withColumn("salt", F.pmod(F.xxhash64("code", error_col), F.lit(LABEL_SALTS)).cast("int"))
    same = F.col(label_col).eqNullSafe(F.col("of")) & (F.col("salt") == F.col("of_salt"))
    return salted.join(totals, same).drop("of", "of_salt", "salt")
