import math

import pytest
from pyspark.sql import functions as F

from quarry.operators import kmeans as km
from quarry.plans import clustering as cl
from quarry.session import new_work_dir
from tests.compare import assert_same_rows, rows_of_spark
from tests.conftest import odd_dir, sf_dir

CASES = [
    (cl.kmeans_assignments, cl.KMEANS_ASSIGNMENTS_SQL),
    (cl.nearest_centroid, cl.NEAREST_CENTROID_SQL),
    (cl.kmeans_step, cl.KMEANS_STEP_SQL),
    (cl.kmeans_fit, cl.KMEANS_FIT_SQL),
    (cl.kmeans_resume, cl.KMEANS_FIT_SQL),
    (cl.kmeans_cluster_sizes, cl.KMEANS_CLUSTER_SIZES_SQL),
    (cl.kmeans_cost_per_step, cl.KMEANS_COST_PER_STEP_SQL),
]


@pytest.mark.parametrize("plan,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql_on_sf001(spark, duck, plan, sql):
    assert_same_rows(plan(spark, sf_dir("0.01")), duck, sql, digits=5)


@pytest.mark.parametrize("plan,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql_on_odd_rows(spark, duck_odd, plan, sql):
    assert_same_rows(plan(spark, odd_dir()), duck_odd, sql, digits=5)


def _toy(spark):
    pts = spark.createDataFrame([(i, float(x), float(y)) for i, (x, y) in
                                 enumerate([(0, 0), (0, 2), (10, 0), (10, 2), (5, 1)])], "point_id long, x double, y double")
    seeds = [km.Centroid(0, 0, 1), km.Centroid(1, 10, 1), km.Centroid(2, 99, 99), km.Centroid(3, 0, 1)]
    return pts, seeds


def test_toy_step_ties_and_vanishing(spark):
    pts, seeds = _toy(spark)
    new, _ = km.step_stats(pts, seeds)
    assert [(c.cluster_id, round(c.cx, 9), c.cy, c.points) for c in new] == [(0, round(5 / 3, 9), 1.0, 3), (1, 10.0, 1.0, 2)]
    again, _ = km.step_stats(pts, new)
    assert [(c.cluster_id, round(c.cx, 9), c.cy) for c in again] == [(0, round(5 / 3, 9), 1.0), (1, 10.0, 1.0)]
    a = {r["point_id"]: (r["cluster_id"], r["distance"]) for r in km.assign(pts, seeds).collect()}
    assert a[4] == (0, 5.0)


@pytest.mark.parametrize("k", [1, 12, 65, 3000])
def test_nearest_equals_brute_force_for_any_number_of_seeds(spark, k):
    pts = km.random_points(spark, 300, seed=3)
    seeds = [km.Centroid(i, (i * 37) % 2003 / 10 - 100.0, (i * 53) % 1999 / 10 - 100.0) for i in range(k)]
    found = {r["point_id"]: r["cluster_id"] for r in km.assign(pts, seeds).collect()}
    for p in pts.collect():
        assert found[p["point_id"]] == min(
            (math.sqrt((p["x"] - c.cx) * (p["x"] - c.cx) + (p["y"] - c.cy) * (p["y"] - c.cy)), c.cluster_id) for c in seeds)[1]


def _fit(spark, folder, points, out, **options):
    lines = spark.createDataFrame([(i, f"{x}\t{y}") for i, (x, y) in enumerate(points)], "point_id long, line string")
    lines.write.mode("overwrite").parquet(f"{folder}/points")
    seeds = spark.createDataFrame([(0, 0.0, 0.0), (1, 10.0, 10.0)], "cluster_id long, cx double, cy double")
    seeds.write.mode("overwrite").parquet(f"{folder}/seeds")
    return rows_of_spark(cl.kmeans_fit_job(spark, f"{folder}/points", f"{folder}/seeds", out, steps=2, **options))


def test_second_fit_replaces_the_first(spark, tmp_path):
    out = str(tmp_path / "out")
    assert list(_fit(spark, tmp_path / "a", [(1, 1), (9, 9)], out)) == [(0, 1.0, 1.0, 1), (1, 9.0, 9.0, 1)]
    assert list(_fit(spark, tmp_path / "b", [(2, 2)], out)) == [(0, 2.0, 2.0, 1)]


def test_fit_without_a_valid_point_gives_no_centroids(spark, tmp_path):
    assert not _fit(spark, tmp_path, [("x", 1)], str(tmp_path / "out"))


def test_cost_never_rises(spark):
    rows = cl.kmeans_cost_per_step(spark, sf_dir("0.01")).orderBy("step").collect()
    assert [r["step"] for r in rows] == list(range(11))
    costs = [r["cost"] for r in rows]
    assert all(b <= a + 1e-6 * max(1.0, a) for a, b in zip(costs, costs[1:]))


@pytest.mark.parametrize("s", [0, 1, 5, 9])
def test_resume_after_any_step_equals_full_fit(spark, s):
    folder = sf_dir("0.01")
    full = rows_of_spark(cl.kmeans_fit(spark, folder), 9)
    out = new_work_dir(spark, "resume-test")
    pts, seeds = f"{folder}/point_lines.parquet", f"{folder}/start_centroids.parquet"
    if s:
        cl.kmeans_fit_job(spark, pts, seeds, out, stop_after=s)
        assert km.latest_published(spark, out)[0] == s
    assert rows_of_spark(cl.kmeans_fit_job(spark, pts, seeds, out, resume=True), 9) == full


def test_random_points_are_repeatable_and_in_range(spark):
    a = km.random_points(spark, 5000, seed=1, num_partitions=3)
    b = km.random_points(spark, 5000, seed=1, num_partitions=7)
    assert rows_of_spark(a) == rows_of_spark(b)
    s = a.agg(F.min("x"), F.max("x"), F.min("y"), F.max("y"), F.countDistinct("x")).first()
    assert -100 <= s[0] < -95 and 95 < s[1] <= 100 and -100 <= s[2] and s[3] <= 100 and s[4] > 4000
    assert (a.where(F.round("x", 2) != F.col("x")).count()) == 0


def test_random_points_fit_runs(spark):
    out = cl.kmeans_random_points(spark, sf_dir("0.001")).collect()
    assert 1 <= len(out) <= 8


def test_single_seed_moves_to_the_mean_of_all_points(spark):
    pts, _ = _toy(spark)
    res = km.fit(pts, [km.Centroid(5, -50.0, 80.0)], steps=3)
    assert [(c.cluster_id, c.cx, c.cy, c.points) for c in res.centroids] == [(5, 5.0, 1.0, 5)]


def test_empty_seed_set_is_rejected(spark):
    pts, _ = _toy(spark)
    with pytest.raises(ValueError):
        km.fit(pts, [], steps=1)


def test_record_clusters_are_those_of_each_label(spark):
    records = [(0, "f", line) for line in
               ["1 1:0 2:0", "1 1:2 2:0", "0 1:9 2:9", "1 1:1e999 2:0", "1 1:a 2:0", "1 1:3", "2 1:5 2:5", "0 1:9 2:9"]]
    base = new_work_dir(spark, "record-clusters")
    spark.createDataFrame(records, "line_id long, file_path string, line string").write.parquet(f"{base}/records")
    spark.createDataFrame([(0, 0.0, 0.0), (1, 8.0, 8.0)], "cluster_id long, cx double, cy double") \
        .write.parquet(f"{base}/seeds")
    found = cl.record_clusters_job(spark, f"{base}/records", f"{base}/seeds", f"{base}/routes").collect()
    assert sorted(map(tuple, found)) == [("0", 1, 9.0, 9.0, 2), ("1", 0, 1.0, 0.0, 2)]
    with pytest.raises(Exception, match="malformed record: 1 1:3"):
        cl.record_clusters_job(spark, f"{base}/records", f"{base}/seeds", f"{base}/strict", strict=True)
