"""How many clusters do 2-D points form? Fits of several sizes without given seeds, and how well each separates the points.

Good seeds need many attempts.  They are made on the driver, on a summary of the
points of fixed size; the fits then move to the means of all points.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.operators.kmeans import Centroid, nearest

CELLS_PER_AXIS = 64
ATTEMPTS = 20


def summary(points: DataFrame) -> tuple[np.ndarray, np.ndarray, int]:
    """Places with the number of points at each, and how many different points there are.

    If there are more different points than cells in the grid, the points of a
    cell are summed up in their mean.
    """
    distinct = points.groupBy("x", "y").agg(F.count(F.lit(1)).alias("n"))
    total, *box = distinct.agg(F.count("*"), F.min("x"), F.min("y"), F.max("x"), F.max("y")).first()
    if total > CELLS_PER_AXIS ** 2:
        cell = [F.floor((F.col(c) - low) / ((high - low) or 1.0) * (CELLS_PER_AXIS - 1)).alias(f"cell_{c}")
                for c, low, high in zip("xy", box[:2], box[2:])]
        mean = [F.round(F.sum(F.col(c) * F.col("n")) / F.sum("n"), 6).alias(c) for c in "xy"]
        distinct = distinct.groupBy(*cell).agg(*mean, F.sum("n").alias("n"))
    rows = np.array(sorted((r["x"], r["y"], r["n"]) for r in distinct.select("x", "y", "n").collect())).reshape(-1, 3)
    return rows[:, :2], rows[:, 2], total


def _distances(places: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return ((places[:, None] - centroids[None]) ** 2).sum(2)


def _settled(places: np.ndarray, weights: np.ndarray, centroids: np.ndarray) -> tuple[float, np.ndarray]:
    """Move ``centroids`` to the means of their places until the cost stops falling."""
    before = np.inf
    while True:
        distances = _distances(places, centroids)
        of, cost = distances.argmin(1), float((distances.min(1) * weights).sum())
        if cost >= before * (1 - 1e-6):
            return cost, centroids
        before = cost
        size = np.bincount(of, weights, len(centroids))
        sums = np.stack([np.bincount(of, weights * places[:, i], len(centroids)) for i in (0, 1)], 1)
        centroids = np.where(size[:, None] > 0, sums / np.maximum(size, 1)[:, None], centroids)


def seeds_by_size(places: np.ndarray, weights: np.ndarray, sizes: range) -> dict[int, np.ndarray]:
    """Centroids for each number of clusters: the best of many attempts.

    Half of the attempts start from places drawn far apart, half from the best
    centroids of one cluster less and one more place.
    """
    rng, best, found = np.random.default_rng(0), np.zeros((0, 2)), {}
    for k in range(1, sizes.stop):
        attempts = []
        for attempt in range(ATTEMPTS):
            centroids = best if attempt % 2 else np.zeros((0, 2))
            while len(centroids) < k:
                odds = weights * (_distances(places, centroids).min(1) if len(centroids) else 1.0)
                odds = odds if odds.sum() else weights
                centroids = np.concatenate([centroids, places[rng.choice(len(places), 1, p=odds / odds.sum())]])
            attempts.append(_settled(places, weights, centroids))
        best = min(attempts, key=lambda attempt: attempt[0])[1]
        if k in sizes:
            found[k] = best
    return found


def _fits(points: DataFrame, centroids: dict[int, list[Centroid]]) -> DataFrame:
    """Each point's cluster and squared distance under the centroids of every size ``k``."""
    each = [F.struct(F.lit(k).alias("k"), found["cluster_id"].alias("cluster_id"), found["d2"].alias("d2"))
            for k, found in ((k, nearest(some)) for k, some in centroids.items())]
    return points.select("x", "y", F.explode(F.array(*each)).alias("of")).select("x", "y", "of.*")


def _clusters(points: DataFrame, centroids: dict[int, list[Centroid]]) -> list:
    """Size, mean, spread around the mean and cost of every cluster of every fit, in one pass."""
    return (_fits(points, centroids).groupBy("k", "cluster_id")
            .agg(F.count(F.lit(1)).alias("n"), F.avg("x").alias("x"), F.avg("y").alias("y"),
                 (F.var_pop("x") + F.var_pop("y")).alias("spread"), F.sum("d2").alias("cost"))
            .orderBy("k", "cluster_id").collect())


def _silhouette(clusters: list) -> Column:
    """Silhouette of a point of ``cluster_id``, by mean squared distances to the points of ``clusters``."""
    def away(c) -> Column:
        return (F.col("x") - c["x"]) ** 2 + (F.col("y") - c["y"]) ** 2 + c["spread"]

    own, other = F.lit(None).cast("double"), []
    for c in clusters:
        here = F.col("cluster_id") == c["cluster_id"]
        # The mean over the other points of the cluster leaves out the point itself.
        own = F.when(here, away(c) * (c["n"] / (c["n"] - 1)) if c["n"] > 1 else F.lit(None)).otherwise(own)
        other.append(F.when(~here, away(c)))
    nearest_other = F.array_min(F.array(*other))
    return F.coalesce((nearest_other - own) / F.nullif(F.greatest(own, nearest_other), F.lit(0.0)), F.lit(0.0))


def compare_sizes(points: DataFrame, sizes: range, steps: int = 3) -> tuple[list[tuple[int, float, float]], dict[int, list[Centroid]]]:
    """``(k, cost, silhouette)`` for every size up to the number of different points, and the centroids.

    ``cost`` is the sum of squared distances to the centroids.  ``points`` is
    read about ``steps + 3`` times.
    """
    places, weights, different = summary(points)
    sizes = range(sizes.start, min(sizes.stop, different + 1))
    if not sizes:
        return [], {}
    fits = {k: [Centroid(i, *map(float, c)) for i, c in enumerate(found)]
            for k, found in seeds_by_size(places, weights, sizes).items()}
    for _ in range(steps):
        clusters = _clusters(points, fits)
        fits = {k: [Centroid(c["cluster_id"], c["x"], c["y"], c["n"]) for c in clusters if c["k"] == k] for k in sizes}
    clusters = _clusters(points, fits)
    value = F.lit(None).cast("double")
    for k in sizes:
        value = F.when(F.col("k") == k, _silhouette([c for c in clusters if c["k"] == k])).otherwise(value)
    means = dict(_fits(points, fits).select("k", value.alias("s")).groupBy("k").agg(F.avg("s")).collect())
    return [(k, float(sum(c["cost"] for c in clusters if c["k"] == k)), means[k]) for k in sizes], fits
