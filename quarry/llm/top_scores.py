"""Exact top-k search by inner product through distributed histogram selection.

Every query is scored against every vector, in blocks.  The vectors stay where
they are; as many queries as fit a fixed number of bytes go to all of them, then
the next ones do.  The k-th best score of each query is not sorted for but
located: histograms of all its scores, summed over the cluster, tell which bin
holds it, and the next round divides that bin.  When a bin is one score wide,
one last pass keeps the scores that reach it.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from contextlib import contextmanager
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from quarry.llm.tables import stored

VECTORS_PER_BLOCK = 4096
QUERIES_PER_BLOCK = 1024
QUERY_BYTES_AT_ONCE = 32 << 20  # queries that every executor holds at a time
BINS = 1024
_BATCH = "spark.sql.execution.arrow.maxRecordsPerBatch"
_EXACT_IN_DOUBLE = 1 << 53


@contextmanager
def _few_rows_at_once(spark: SparkSession, rows: int):
    """Blocks are large rows, so only a few may travel to Python together."""
    before = spark.conf.get(_BATCH)
    spark.conf.set(_BATCH, str(rows))
    try:
        yield
    finally:
        spark.conf.set(_BATCH, before)


def _whole_numbers(vectors: DataFrame, id_col: str, vector_col: str, scale: int) -> DataFrame:
    """``id, width, whole``: vectors of finite numbers as ``floor(scale * x)``."""
    value = F.col(vector_col).cast("array<double>")
    finite = F.forall(value, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    return (vectors.where(F.col(id_col).isNotNull() & F.coalesce(finite, F.lit(False)))
            .select(F.col(id_col).alias("id"), F.size(vector_col).alias("width"),
                    F.transform(value, lambda x: F.floor(x * scale)).alias("whole")))


def _packed(rows: DataFrame, size: int, kind: str, more: list[str]) -> DataFrame:
    """Blocks of up to ``size`` vectors of one width, as packed numbers: ``whole`` of type ``kind``, the others as longs."""
    columns = ["id", "whole", *more]

    def pack(batches):
        for batch in batches:
            widths = batch.column("width").to_numpy()
            for width in np.unique(widths):
                chosen = batch.filter(pa.array(widths == width))
                for start in range(0, chosen.num_rows, size):
                    part = chosen.slice(start, size)
                    packed = {c: part.column(c).to_numpy().astype(np.int64) for c in ["id", *more]}
                    packed["whole"] = part.column("whole").flatten().to_numpy(zero_copy_only=False).astype(kind)
                    yield pa.RecordBatch.from_pydict({"width": pa.array([width], pa.int32()),
                                                      **{c: pa.array([packed[c].tobytes()], pa.binary()) for c in columns}})

    return rows.select("width", *columns).mapInArrow(pack, "width int, " + ", ".join(f"{c} binary" for c in columns))


def _scores(row: dict, kind: str, exact: bool) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Query ids, vector ids and the score of each pair in a pair of blocks."""
    ids, others = np.frombuffer(row["id"], np.int64), np.frombuffer(row["other_id"], np.int64)
    wide = np.float64 if exact else np.int64
    left = np.frombuffer(row["whole"], kind).reshape(len(ids), -1).astype(wide)
    right = np.frombuffer(row["other_whole"], kind).reshape(len(others), -1).astype(wide)
    return ids, others, (left @ right.T).astype(np.int64)


def top_scores(vectors: DataFrame, queries: DataFrame, k: int = 5, id_col: str = "vec_id",
               vector_col: str = "embedding", scale: int = 256) -> DataFrame:
    """The ``k`` vectors with the highest inner product for each row of ``queries``.

    Both tables have the columns ``id_col`` (long) and ``vector_col``; the
    products are of ``floor(scale * x)``, as whole numbers.  Returns
    ``query_id, rank, id_col, score``; ties go to the smaller id.  A query does
    not meet rows with its own id, nor vectors of another width; a query with
    fewer partners gets them all.  Rows without id and vectors that are null or
    hold null or non-finite numbers take no part.
    """
    spark = vectors.sparkSession
    found = stored(_whole_numbers(vectors, id_col, vector_col, scale), "whole-vectors")
    asked = stored(_whole_numbers(queries, id_col, vector_col, scale).dropDuplicates(["id"]), "whole-queries")
    norm = F.sqrt(F.aggregate("whole", F.lit(0.0), lambda total, x: total + x.cast("double") ** 2))
    longest, widest = zip(*(df.agg(F.coalesce(F.max(norm), F.lit(0.0)), F.coalesce(F.max("width"), F.lit(0))).first()
                            for df in (found, asked)))
    reach = math.ceil(longest[0] * longest[1]) + 1  # no product exceeds that of the lengths
    exact, reach = reach < _EXACT_IN_DOUBLE, min(reach, (1 << 62) - 1)
    kind = next((kind for kind in ("int16", "int32") if max(longest) + 1 < np.iinfo(kind).max), "int64")

    slots = int(spark.conf.get("spark.sql.shuffle.partitions"))
    blocks = stored(_packed(found.repartition(slots, "id"), VECTORS_PER_BLOCK, kind, []).select(
        "width", F.col("id").alias("other_id"), F.col("whole").alias("other_whole")), "vector-blocks")
    query_blocks = max(1, -(-asked.count() // QUERIES_PER_BLOCK))
    block_bytes = QUERIES_PER_BLOCK * max(1, widest[1]) * np.dtype(kind).itemsize
    blocks_at_once = max(1, QUERY_BYTES_AT_ONCE // block_bytes)

    def meet(state: DataFrame, compare: Callable, schema: str, name: str) -> DataFrame:
        """The rows that ``compare`` makes of each block of queries with each block of vectors."""
        turn = F.floor(F.spark_partition_id() / blocks_at_once)
        left = stored(_packed(state.repartition(query_blocks, F.xxhash64("id")), QUERIES_PER_BLOCK, kind, ["low", "missing"])
                      .withColumn("turn", turn), "query-blocks")
        with _few_rows_at_once(spark, 4):
            return reduce(DataFrame.union, [
                stored(blocks.join(F.broadcast(left.where(F.col("turn") == now)), "width").mapInArrow(compare, schema), name)
                for now in range(-(-query_blocks // blocks_at_once))])

    span = 2 * reach + 1  # the scores from ``low`` on among which the k-th best is
    state = asked.select("id", "width", "whole", F.lit(-reach).cast("long").alias("low"), F.lit(k).cast("long").alias("missing"))
    while span > 1:
        width = -(-span // BINS)

        def histogram(batches, width=width, span=span):
            for batch in batches:
                for row in batch.to_pylist():
                    ids, others, scores = _scores(row, kind, exact)
                    low = np.frombuffer(row["low"], np.int64)[:, None]
                    scores -= low
                    bins = np.where((scores >= 0) & (scores < span) & (ids[:, None] != others[None, :]), scores // width, -1)
                    # A block's own k best scores decide which of its bins can matter.
                    best = np.partition(bins, max(0, bins.shape[1] - k), axis=1)[:, -k:]
                    query, place = np.nonzero(best >= 0)
                    keys, n = np.unique(query * BINS + best[query, place], return_counts=True)
                    yield pa.RecordBatch.from_pydict({"id": pa.array(ids[keys // BINS]), "bin": pa.array(keys % BINS, pa.int64()),
                                                      "n": pa.array(n, pa.int64())})

        from_top = Window.partitionBy("id").orderBy(F.desc("bin"))
        counts = meet(state, histogram, "id long, bin long, n long", "score-counts").groupBy("id", "bin").agg(F.sum("n").alias("n"))
        reached = (counts.withColumn("above", F.sum("n").over(from_top) - F.col("n")).join(state.select("id", "missing"), "id")
                   .where((F.col("above") < F.col("missing")) & (F.col("above") + F.col("n") >= F.col("missing")))
                   .select("id", "bin", "above"))
        state = stored(state.join(reached, "id", "left").select(
            "id", "width", "whole", (F.col("low") + F.coalesce("bin", F.lit(0)) * width).alias("low"),
            (F.col("missing") - F.coalesce("above", F.lit(0))).alias("missing")), "kth-scores")
        span = width

    def best(batches):
        for batch in batches:
            for row in batch.to_pylist():
                ids, others, scores = _scores(row, kind, exact)
                order = np.argsort(others, kind="stable")  # of equal scores, smaller ids come first
                others, scores = others[order], scores[:, order]
                keep_ = (scores >= np.frombuffer(row["low"], np.int64)[:, None]) & (ids[:, None] != others[None, :])
                query, place = np.nonzero(keep_)
                score = scores[query, place]
                ranked = np.lexsort((place, -score, query))
                query, place, score = query[ranked], place[ranked], score[ranked]
                first = np.flatnonzero(np.append(True, query[1:] != query[:-1])) if len(query) else query
                nth = np.arange(len(query)) - np.repeat(first, np.diff(np.append(first, len(query))))
                few = nth < k
                yield pa.RecordBatch.from_pydict({"query_id": pa.array(ids[query[few]]), "other": pa.array(others[place[few]]),
                                                  "score": pa.array(score[few])})

    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "other"))
    kept = meet(state, best, "query_id long, other long, score long", "best-scores")
    return kept.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", F.col("other").alias(id_col), "score")
