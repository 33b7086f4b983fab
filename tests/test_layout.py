"""Results do not depend on how the input is partitioned."""

from quarry.operators import kmeans as km
from quarry.operators.wordcount import count_words, rank_top, tokens_per_file
from quarry.plans.clustering import read_points, read_seeds
from tests.compare import rows_of_spark
from tests.conftest import sf_dir


def _lines(spark):
    return spark.read.parquet(f"{sf_dir('0.01')}/corpus_lines.parquet")


def test_counts_and_rankings_ignore_partitioning(spark):
    a, b = _lines(spark).repartition(3), _lines(spark).repartition(17, "line")
    for f in (lambda d: count_words(d.select("line")),
              lambda d: rank_top(count_words(d.select("corpus", "line"), by=["corpus"]), 10, by=["corpus"]),
              lambda d: tokens_per_file(d.select("file_path", "line"))):
        assert rows_of_spark(f(a)) == rows_of_spark(f(b))


def test_kmeans_ignores_partitioning_within_float_tolerance(spark):
    folder = sf_dir("0.01")
    pts = read_points(spark, f"{folder}/point_lines.parquet")
    seeds = read_seeds(spark, f"{folder}/start_centroids.parquet")
    one = km.fit(pts.repartition(2), seeds, 10).centroids
    two = km.fit(pts.repartition(13), seeds, 10).centroids
    assert [c.cluster_id for c in one] == [c.cluster_id for c in two]
    assert [c.points for c in one] == [c.points for c in two]
    for c, d in zip(one, two):
        assert abs(c.cx - d.cx) < 1e-9 and abs(c.cy - d.cy) < 1e-9
