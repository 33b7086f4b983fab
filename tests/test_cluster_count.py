from itertools import product

import numpy as np
import pytest

from quarry.operators.cluster_count import compare_sizes, seeds_by_size
from quarry.plans import clustering as cl
from quarry.session import new_work_dir
from tests.conftest import sf_dir


def frame(spark, xy):
    return spark.createDataFrame([tuple(map(float, p)) for p in xy], "x double, y double")


def silhouette(xy, of):
    """The definition, point by point."""
    distances, found = ((xy[:, None] - xy[None]) ** 2).sum(2), []
    for i in range(len(xy)):
        mine = (of == of[i]) & (np.arange(len(xy)) != i)
        if not mine.any():
            found.append(0.0)
            continue
        a, b = distances[i, mine].mean(), min(distances[i, of == c].mean() for c in set(of) - {of[i]})
        found.append((b - a) / max(a, b))
    return np.mean(found)


def test_silhouette_equals_its_definition(spark):
    rng = np.random.default_rng(4)
    xy = np.concatenate([rng.normal(c, 1.5, (40, 2)).round(2) for c in ((0, 0), (20, 5), (3, 30))] + [np.array([[90.0, 90.0]])])
    found, fits = compare_sizes(frame(spark, np.concatenate([xy, xy[:9]])), range(2, 7))
    xy = np.concatenate([xy, xy[:9]])
    for k, cost, value in found:
        centroids = np.array([(c.cx, c.cy) for c in fits[k]])
        distances = ((xy[:, None] - centroids[None]) ** 2).sum(2)
        assert np.isclose(cost, distances.min(1).sum()) and np.isclose(value, silhouette(xy, distances.argmin(1)))
    assert max(found, key=lambda row: row[2])[0] == 4


@pytest.mark.parametrize("seed", range(3))
def test_cost_is_near_the_lowest_possible(seed):
    xy = np.random.default_rng(seed).uniform(0, 10, (9, 2))
    found = seeds_by_size(xy, np.ones(9), range(2, 5))
    for k, centroids in found.items():
        lowest = min(sum(((xy[np.array(of) == c] - xy[np.array(of) == c].mean(0)) ** 2).sum() for c in set(of))
                     for of in product(range(k), repeat=9))
        assert ((xy[:, None] - centroids[None]) ** 2).sum(2).min(1).sum() <= 1.05 * lowest + 1e-9


def test_no_more_clusters_than_different_points(spark):
    got = cl.cluster_count_job(frame(spark, [(0, 0), (0, 0), (5, 5), (9, 0)]), new_work_dir(spark, "few")).collect()
    assert [(r["k"], r["best"]) for r in got] == [(2, False), (3, True)] or [(r["k"], r["best"]) for r in got] == [(2, True), (3, False)]
    assert got[1]["cost"] == 0
    assert cl.cluster_count_job(frame(spark, [(1, 1)]), new_work_dir(spark, "one")).collect() == []


def test_job_is_repeatable(spark):
    first, again = (cl.cluster_count_choice(spark, sf_dir("0.01")).collect() for _ in range(2))
    assert [r["k"] for r in first] == list(range(2, 13)) and sum(r["best"] for r in first) == 1
    assert [(r["k"], round(r["cost"], 4), r["best"]) for r in first] == [(r["k"], round(r["cost"], 4), r["best"]) for r in again]
    assert all(a["cost"] > b["cost"] for a, b in zip(first, first[1:]))
