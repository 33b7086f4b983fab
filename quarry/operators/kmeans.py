"""K-means (Lloyd's algorithm) from caller-supplied seed centroids.

Points stay where they are: each step evaluates one expression per point that
finds its nearest centroid (the centroids and, if there are many, a search tree
over them are constants of the expression, so there is no join and no shuffle of
points), then a
``groupBy(cluster_id)`` whose map-side partial aggregate sends at most k rows
per task.  Only the k new centroids reach the driver, once per step.

Rules: the nearest centroid by Euclidean distance wins, ties go to the lowest
``cluster_id`` (so identical seeds merge into the lower id); a centroid that
gets no points vanishes, so k can shrink; there is no convergence test.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

import numpy as np
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.operators.centroid_index import build_index
from quarry.session import spread
from quarry.sources.published import read_file, replace_file

CENTROID_SCHEMA = T.StructType([
    T.StructField("cluster_id", T.LongType()),
    T.StructField("cx", T.DoubleType()),
    T.StructField("cy", T.DoubleType()),
    T.StructField("points", T.LongType()),
])
PUBLISHED_FILE = "centroids.json"


@dataclass(frozen=True)
class Centroid:
    cluster_id: int
    cx: float
    cy: float
    points: int | None = None


def _constant(values, sql_type: str) -> str:
    """``values`` as one SQL expression, which the optimizer evaluates once however long it is."""
    return f"from_json('{json.dumps(values)}', '{sql_type}')"


def nearest(centroids: Sequence[Centroid], x: str = "x", y: str = "y") -> Column:
    """``struct(distance, cluster_id, d2)`` of the nearest centroid (lowest id on ties).

    The expression is built as SQL text: one parse per step instead of
    hundreds of driver-side column calls.
    """
    if not centroids:
        raise ValueError("k-means needs at least one centroid")
    # Of centroids in one place, the lowest id wins always.
    places = {(c.cx, c.cy): c.cluster_id for c in sorted(centroids, key=lambda c: c.cluster_id, reverse=True)}
    cs = _constant([{"id": int(i), "cx": float(cx), "cy": float(cy)} for (cx, cy), i in places.items()],
                   "array<struct<id: bigint, cx: double, cy: double>>")
    index = build_index(np.array(list(places), dtype=float))
    if index:
        cuts = _constant(index.cuts, "array<double>")
        leaves = _constant([*index.leaves, list(range(len(places)))], "array<array<int>>")
        walk = (f"aggregate(sequence(1, {index.levels}), 0, (node, level) -> "
                f"2 * node + if(if(level % 2 = 1, {x}, {y}) < {cuts}[node], 1, 2)) - {len(index.cuts)}")
        low_x, low_y, high_x, high_y = (f"{v!r}D" for v in index.area)
        covered = f"{x} BETWEEN {low_x} AND {high_x} AND {y} BETWEEN {low_y} AND {high_y}"
        cs = f"transform({leaves}[if({covered}, {walk}, {len(index.leaves)})], i -> {cs}[i])"
    d2 = f"(({x} - c.cx) * ({x} - c.cx) + ({y} - c.cy) * ({y} - c.cy))"
    return F.expr(f"array_min(transform({cs}, "
                  f"c -> named_struct('distance', sqrt({d2}), 'cluster_id', c.id, 'd2', {d2})))")


def valid_points(points: DataFrame) -> DataFrame:
    """Points with both coordinates present."""
    return points.where(F.col("x").isNotNull() & F.col("y").isNotNull())


def assign(points: DataFrame, centroids: Sequence[Centroid], keep: Sequence[str] = ("point_id",)) -> DataFrame:
    """``(*keep, cluster_id, distance)`` of each point's nearest centroid."""
    a = nearest(centroids)
    return points.select(*keep, a["cluster_id"].alias("cluster_id"), a["distance"].alias("distance"))


def step_stats(points: DataFrame, centroids: Sequence[Centroid]) -> tuple[list[Centroid], float]:
    """One Lloyd step: the new centroids and the cost of the given ones."""
    a = nearest(centroids)
    rows = (points.select(a.alias("a"), "x", "y")
            .groupBy(F.col("a.cluster_id").alias("cluster_id"))
            .agg(F.count(F.lit(1)).alias("points"), F.avg("x").alias("cx"), F.avg("y").alias("cy"),
                 F.sum("a.d2").alias("cost"))
            .collect())
    new = sorted((Centroid(r["cluster_id"], r["cx"], r["cy"], r["points"]) for r in rows),
                 key=lambda c: c.cluster_id)
    return new, float(sum(r["cost"] for r in rows))


def cost_of(points: DataFrame, centroids: Sequence[Centroid]) -> float:
    """Sum over points of the squared distance to the nearest centroid."""
    a = nearest(centroids)
    v = points.select(a["d2"].alias("d2")).agg(F.sum("d2")).first()[0]
    return float(v or 0.0)


# ---------------------------------------------------------------------------
# Publishing centroids after each step

def publish(spark: SparkSession, out: str, step: int, centroids: Sequence[Centroid]) -> None:
    """Replace the centroid table at ``out`` by a step's centroids.

    Centroids are the model and live on the driver, so they are written as one
    small file of JSON lines, without a Spark job.  Its first line names the step.
    """
    lines = [{"step": step}] + [
        {"cluster_id": c.cluster_id, "cx": float(c.cx), "cy": float(c.cy), "points": c.points} for c in centroids]
    replace_file(spark, f"{out}/{PUBLISHED_FILE}", "".join(json.dumps(line) + "\n" for line in lines))


def latest_published(spark: SparkSession, out: str) -> tuple[int, list[Centroid]]:
    """The published step and its centroids (``(0, [])`` if none)."""
    text = read_file(spark, f"{out}/{PUBLISHED_FILE}")
    if text is None:
        return 0, []
    first, *rows = map(json.loads, text.splitlines())
    return first["step"], [Centroid(**row) for row in rows]


def published_centroids(spark: SparkSession, out: str) -> DataFrame:
    """The published centroids as ``(cluster_id, cx, cy, points)``."""
    rows = [(c.cluster_id, c.cx, c.cy, c.points) for c in latest_published(spark, out)[1]]
    return spark.createDataFrame(rows, CENTROID_SCHEMA)


# ---------------------------------------------------------------------------
# Fitting

@dataclass
class FitResult:
    centroids: list[Centroid]
    steps_done: int
    history: list[tuple[int, int, float]]  # (step t, centroids in C_t, cost of C_t)


def fit(points: DataFrame, seeds: Sequence[Centroid], steps: int = 10, *,
        publish_to: Callable[[int, list[Centroid]], None] | None = None,
        start_step: int = 0, stop_after: int | None = None, final_cost: bool = False) -> FitResult:
    """Run Lloyd steps ``start_step + 1 .. steps`` from ``seeds``.

    ``points`` must hold valid ``x``/``y``; they are spread over all cores and
    persisted for the loop.
    ``publish_to(step, centroids)`` is called after every step.  ``stop_after``
    ends the loop early at that step (used to stop and resume a run).
    """
    if not seeds and not start_step:
        raise ValueError("k-means needs at least one seed centroid")
    cached = spread(points.select("x", "y")).persist(StorageLevel.MEMORY_AND_DISK)
    # Publications run on one background thread, in step order, while the next
    # step computes; the fit returns only after every publication finished.
    publisher = ThreadPoolExecutor(max_workers=1) if publish_to is not None else None
    published = []
    try:
        cents = list(seeds)
        history = []
        last = start_step
        end = steps if stop_after is None else min(steps, stop_after)
        for t in range(start_step + 1, end + 1):
            new, cost = step_stats(cached, cents) if cents else ([], 0.0)
            history.append((t - 1, len(cents), cost))
            cents = new
            last = t
            if publisher is not None:
                published.append(publisher.submit(publish_to, t, list(cents)))
        if final_cost and cents:
            history.append((last, len(cents), cost_of(cached, cents)))
        for f in published:
            f.result()
        return FitResult(cents, last, history)
    finally:
        if publisher is not None:
            publisher.shutdown(wait=True)
        cached.unpersist()


def random_points(spark: SparkSession, n: int, seed: int = 0, num_partitions: int | None = None,
                  low: float = -100.0, high: float = 100.0) -> DataFrame:
    """``n`` points uniform on the square, two decimals, repeatable for a seed.

    Each coordinate is a hash of ``(seed, axis, id)``, so the points do not
    depend on how the id range is partitioned.
    """
    steps = int(round((high - low) * 100)) + 1
    ids = spark.range(0, n, numPartitions=num_partitions)

    def coord(axis):
        h = F.xxhash64(F.lit(seed), F.lit(axis), F.col("id"))
        return (F.pmod(h, F.lit(steps)) + F.lit(int(round(low * 100)))) / 100.0
    return ids.select(F.col("id").alias("point_id"), coord(0).alias("x"), coord(1).alias("y"))
