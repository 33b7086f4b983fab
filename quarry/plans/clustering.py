"""K-means jobs over ``point_lines`` (``x<TAB>y`` text) and ``start_centroids``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.functions.text import to_double_strict
from quarry.operators import kmeans as km, routing
from quarry.operators.cluster_count import compare_sizes
from quarry.plans.etl import TYPED_POINTS_SQL, route_records_job, scan_points
from quarry.session import new_work_dir, spread
from quarry.sources.files import read_lines, write_tsv
from quarry.sources.tables import POINT_LINES, START_CENTROIDS, table_path

STEPS = 10

COST_SCHEMA = T.StructType([T.StructField("step", T.IntegerType()),
                            T.StructField("centroids", T.LongType()),
                            T.StructField("cost", T.DoubleType())])


def read_points(spark: SparkSession, path: str, input_format: str = "parquet") -> DataFrame:
    """Valid points from a point-lines table, or ``x<TAB>y`` text files (``input_format="text"``)."""
    if input_format == "text":
        return km.valid_points(scan_points(read_lines(spark, path), keep=()))
    return km.valid_points(scan_points(spark.read.schema(POINT_LINES).parquet(path)))


def read_seeds(spark: SparkSession, path: str, input_format: str = "parquet") -> list[km.Centroid]:
    """All seed centroids; like the fitted ones, they are the model and live on the driver.

    Parquet input is a ``(cluster_id, cx, cy)`` table.  Text input holds
    ``cx<TAB>cy`` lines; valid lines get ids 0, 1, ... in file-path and line
    order, so the first of two identical seeds keeps the lower id.
    """
    if input_format == "text":
        lines = read_lines(spark, path, with_file="file_path")
        p = scan_points(lines, keep=("file_path",))
        rows = p.collect()
        order = sorted(range(len(rows)), key=lambda i: (rows[i]["file_path"], i))
        valid = [rows[i] for i in order if rows[i]["x"] is not None and rows[i]["y"] is not None]
        rows = [{"cluster_id": i, "cx": r["x"], "cy": r["y"]} for i, r in enumerate(valid)]
    else:
        rows = spark.read.schema(START_CENTROIDS).parquet(path).collect()
    if not rows:
        raise ValueError("no seed centroids")
    return [km.Centroid(r["cluster_id"], r["cx"], r["cy"]) for r in rows]


def _centroid_frame(spark: SparkSession, cents) -> DataFrame:
    return spark.createDataFrame([(c.cluster_id, float(c.cx), float(c.cy), c.points) for c in cents],
                                 km.CENTROID_SCHEMA)


def nearest_centroid(spark: SparkSession, folder: str) -> DataFrame:
    """``(point_id, cluster_id, distance)`` of every valid point's nearest seed."""
    points = read_points(spark, table_path(folder, "point_lines"))
    return km.assign(points, read_seeds(spark, table_path(folder, "start_centroids")))


def kmeans_step_job(spark: SparkSession, points_path: str, seeds_path: str, output_path: str,
                    input_format: str = "parquet") -> DataFrame:
    """One step from the seeds; publishes the new centroids as ``cx<TAB>cy`` lines."""
    points = read_points(spark, points_path, input_format)
    new, _ = km.step_stats(points, read_seeds(spark, seeds_path, input_format))
    result = _centroid_frame(spark, new)
    write_tsv(result.coalesce(1), output_path, ["cx", "cy"])
    return result


def kmeans_step(spark: SparkSession, folder: str) -> DataFrame:
    """``(cluster_id, cx, cy, points)`` after one step from the seeds."""
    return kmeans_step_job(spark, table_path(folder, "point_lines"), table_path(folder, "start_centroids"),
                           new_work_dir(spark, "kmeans_step"))


def kmeans_fit_job(spark: SparkSession, points_path: str, seeds_path: str, output_path: str,
                   steps: int = STEPS, stop_after: int | None = None, input_format: str = "parquet",
                   resume: bool = False) -> DataFrame:
    """Run (or resume) a ``steps``-step fit, publishing centroids after every step.

    A new fit replaces what readers find at ``output_path``.  With ``resume``, the
    run continues after the step published there.  Returns the centroids of the
    last published step.
    """
    done, cents = km.latest_published(spark, output_path) if resume else (0, [])
    if done < steps and (stop_after is None or done < stop_after):
        seeds = cents if done > 0 else read_seeds(spark, seeds_path, input_format)
        km.fit(read_points(spark, points_path, input_format), seeds, steps, start_step=done, stop_after=stop_after,
               publish_to=lambda t, c: km.publish(spark, output_path, t, c))
    return km.published_centroids(spark, output_path)


def kmeans_fit(spark: SparkSession, folder: str) -> DataFrame:
    """Centroids after exactly ten steps from the seeds, with step-10 sizes."""
    return kmeans_fit_job(spark, table_path(folder, "point_lines"), table_path(folder, "start_centroids"),
                          new_work_dir(spark, "kmeans_fit"))


def record_clusters_job(spark: SparkSession, records_path: str, seeds_path: str, output_path: str,
                        steps: int = STEPS, input_format: str = "parquet", strict: bool = False) -> DataFrame:
    """Route records by label into ``output_path`` and cluster the points of each label.

    A record whose values are not both finite numbers gives no point.
    """
    routed = routing.routed(route_records_job(spark, records_path, output_path, input_format, strict), keep=())
    points = km.valid_points(routed.select("label", to_double_strict("x").alias("x"), to_double_strict("y").alias("y")))
    points = points.where(F.abs("x") < float("inf")).where(F.abs("y") < float("inf"))
    seeds = read_seeds(spark, seeds_path)
    found = [(label, c.cluster_id, c.cx, c.cy, c.points) for label in routing.LABELS
             for c in km.fit(points.where(F.col("label") == label), seeds, steps).centroids]
    return spark.createDataFrame(found, T.StructType([T.StructField("label", T.StringType()), *km.CENTROID_SCHEMA]))


def routed_record_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """``(label, cluster_id, cx, cy, points)``: the clusters of each record label after ten steps."""
    return record_clusters_job(spark, table_path(folder, "record_lines"), table_path(folder, "start_centroids"),
                               new_work_dir(spark, "record_clusters"))


def kmeans_resume(spark: SparkSession, folder: str, stopped_after: int = 4) -> DataFrame:
    """A fit stopped after ``stopped_after`` steps, restarted and finished."""
    out = new_work_dir(spark, "kmeans_resume")
    pts, seeds = table_path(folder, "point_lines"), table_path(folder, "start_centroids")
    kmeans_fit_job(spark, pts, seeds, out, stop_after=stopped_after)
    return kmeans_fit_job(spark, pts, seeds, out, resume=True)


def kmeans_cluster_sizes(spark: SparkSession, folder: str) -> DataFrame:
    """Per final centroid: assigned points, SSE and the largest distance."""
    points = read_points(spark, table_path(folder, "point_lines"))
    res = km.fit(points, read_seeds(spark, table_path(folder, "start_centroids")), STEPS)
    stats = (km.assign(points, res.centroids, keep=()).groupBy("cluster_id")
             .agg(F.count(F.lit(1)).alias("points"), F.sum(F.col("distance") * F.col("distance")).alias("sse0"),
                  F.max("distance").alias("max_distance")))
    cents = _centroid_frame(spark, res.centroids).select("cluster_id")
    return (cents.join(stats, "cluster_id", "left")
            .select("cluster_id", F.coalesce("points", F.lit(0)).cast("bigint").alias("points"),
                    F.coalesce("sse0", F.lit(0.0)).alias("sse"), "max_distance"))


def kmeans_assignments(spark: SparkSession, folder: str) -> DataFrame:
    """``(point_id, cluster_id, distance)`` of every valid point to its final centroid."""
    points = read_points(spark, table_path(folder, "point_lines"))
    res = km.fit(points, read_seeds(spark, table_path(folder, "start_centroids")), STEPS)
    return km.assign(points, res.centroids)


def kmeans_cost_per_step(spark: SparkSession, folder: str) -> DataFrame:
    """``(step, centroids, cost)`` for the seeds (step 0) and after each of ten steps."""
    points = read_points(spark, table_path(folder, "point_lines"))
    res = km.fit(points, read_seeds(spark, table_path(folder, "start_centroids")), STEPS, final_cost=True)
    return spark.createDataFrame([(t, k, c) for t, k, c in res.history], COST_SCHEMA)


def cluster_count_job(points: DataFrame, output_path: str, sizes: range = range(2, 13)) -> DataFrame:
    """Compare fits of all ``sizes`` and write the centroids of each as ``(k, cluster_id, cx, cy, points)``."""
    spark = points.sparkSession
    kept = spread(points.select("x", "y")).persist()
    try:
        found, fits = compare_sizes(kept, sizes)
    finally:
        kept.unpersist()
    rows = [(k, c.cluster_id, c.cx, c.cy, c.points) for k, some in fits.items() for c in some]
    spark.createDataFrame(rows, T.StructType([T.StructField("k", T.IntegerType()), *km.CENTROID_SCHEMA])).write.parquet(output_path)
    best = max(found, key=lambda row: (row[2], -row[0]), default=None)
    return spark.createDataFrame([(*row, row == best) for row in found], "k int, cost double, silhouette double, best boolean")


def cluster_count_choice(spark: SparkSession, folder: str) -> DataFrame:
    """Two to twelve clusters without given seeds: their cost, their silhouette, and which number is best."""
    return cluster_count_job(read_points(spark, table_path(folder, "point_lines")), new_work_dir(spark, "cluster_count"))


def kmeans_random_points(spark: SparkSession, folder: str, seed: int = 7) -> DataFrame:
    """Fit ten steps from the seeds on generated points.

    As many points as ``point_lines`` has rows are drawn uniformly on
    [-100, 100]² with two decimals; the output is the final centroids.
    """
    n = spark.read.schema(POINT_LINES).parquet(table_path(folder, "point_lines")).count()
    points = km.random_points(spark, n, seed)
    res = km.fit(points, read_seeds(spark, table_path(folder, "start_centroids")), STEPS)
    return _centroid_frame(spark, res.centroids)


# ---------------------------------------------------------------------------
# The same results in SQL (DuckDB dialect): every step unrolled as CTEs.

def _unrolled_kmeans_sql(steps: int, select: str) -> str:
    d2 = "((p.x - c.cx) * (p.x - c.cx) + (p.y - c.cy) * (p.y - c.cy))"
    ctes = [f"pts AS (SELECT * FROM ({TYPED_POINTS_SQL}) WHERE x IS NOT NULL AND y IS NOT NULL)",
            "c0 AS (SELECT cluster_id, cx, cy FROM start_centroids)"]
    for t in range(1, steps + 2):
        ctes.append(
            f"a{t} AS (SELECT p.point_id, any_value(p.x) AS x, any_value(p.y) AS y, "
            f"arg_min(c.cluster_id, struct_pack(d := sqrt({d2}), id := c.cluster_id)) AS cid, "
            f"min(struct_pack(d := sqrt({d2}), id := c.cluster_id, d2 := {d2})) AS best "
            f"FROM pts p CROSS JOIN c{t - 1} c GROUP BY p.point_id)")
        ctes.append(f"c{t} AS (SELECT cid AS cluster_id, avg(x) AS cx, avg(y) AS cy, "
                    f"CAST(count(*) AS BIGINT) AS points FROM a{t} GROUP BY cid)")
    return "WITH " + ",\n".join(ctes) + "\n" + select


NEAREST_CENTROID_SQL = _unrolled_kmeans_sql(0, "SELECT point_id, cid AS cluster_id, best.d AS distance FROM a1")
KMEANS_STEP_SQL = _unrolled_kmeans_sql(0, "SELECT cluster_id, cx, cy, points FROM c1")
KMEANS_FIT_SQL = _unrolled_kmeans_sql(STEPS - 1, f"SELECT cluster_id, cx, cy, points FROM c{STEPS}")
KMEANS_CLUSTER_SIZES_SQL = _unrolled_kmeans_sql(STEPS, f"""
SELECT c.cluster_id, CAST(count(a.point_id) AS BIGINT) AS points,
       coalesce(sum(a.best.d * a.best.d), 0.0) AS sse, max(a.best.d) AS max_distance
FROM c{STEPS} c LEFT JOIN a{STEPS + 1} a ON a.cid = c.cluster_id GROUP BY c.cluster_id""")
KMEANS_ASSIGNMENTS_SQL = _unrolled_kmeans_sql(
    STEPS, f"SELECT point_id, cid AS cluster_id, best.d AS distance FROM a{STEPS + 1}")
KMEANS_COST_PER_STEP_SQL = _unrolled_kmeans_sql(STEPS, " UNION ALL ".join(
    f"SELECT {t} AS step, (SELECT CAST(count(*) AS BIGINT) FROM c{t}) AS centroids, "
    f"(SELECT sum(best.d2) FROM a{t + 1}) AS cost" for t in range(STEPS + 1)))
