import numpy as np
import pytest

from quarry.operators import kmeans as km
from quarry.operators.centroid_index import build_index


def made_up_centroids(kind: str, k: int) -> np.ndarray:
    rng = np.random.default_rng(k)
    if kind == "uniform":
        return rng.uniform(-100, 100, (k, 2)).round(2)
    if kind == "line":
        return np.stack([rng.uniform(-100, 100, k), np.full(k, 3.0)], 1)
    spread = rng.choice([0.01, 1, 10], (k, 1))
    return (rng.uniform(-90, 90, (6, 2))[rng.integers(0, 6, k)] + rng.normal(size=(k, 2)) * spread).round(1)


@pytest.mark.parametrize("kind, k", [("uniform", 20000), ("groups", 5000), ("line", 500), ("uniform", 17)])
def test_search_equals_comparing_all(spark, kind, k):
    xy = made_up_centroids(kind, k)
    points = km.random_points(spark, 400, seed=1).selectExpr("point_id", "IF(point_id % 9 = 0, x * 5000, x) AS x", "y")
    # Points halfway between two centroids are ties.
    halves = spark.createDataFrame([(1000 + i, *map(float, (xy[i] + xy[i + 1]) / 2)) for i in range(16)], points.schema)
    points = points.unionByName(halves)
    found = km.assign(points, [km.Centroid(i, *map(float, c)) for i, c in enumerate(xy)]).collect()
    at = {r["point_id"]: (r["x"], r["y"]) for r in points.collect()}
    for r in found:
        distances = np.sqrt(((np.array(at[r["point_id"]]) - xy) ** 2).sum(1))
        assert (r["cluster_id"], r["distance"]) == (distances.argmin(), distances.min())


def test_leaves_stay_short_as_centroids_grow():
    for k in (1000, 16000):
        leaves = build_index(made_up_centroids("uniform", k)).leaves
        assert np.mean([len(leaf) for leaf in leaves]) < 20


def test_no_index_for_few_or_equal_or_infinite_centroids():
    assert build_index(np.zeros((5, 2))) is None and build_index(np.zeros((50, 2))) is None
    assert build_index(np.array([[np.inf, 0.0]] + [[i, i] for i in range(40)], float)) is None
