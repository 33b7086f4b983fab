from quarry import session
from quarry.session import checkpoint_root, new_work_dir


def test_work_dirs_are_fresh_and_under_checkpoint_root(spark):
    root = checkpoint_root(spark)
    a, b = new_work_dir(spark, "job"), new_work_dir(spark, "job")
    assert a != b
    assert a.startswith(root + "/quarry/job-") and b.startswith(root + "/quarry/job-")


def test_large_texts_are_dealt_over_more_tasks(spark, monkeypatch):
    """However few tasks scan the files, no task gets much more than its share of the text."""
    rows = spark.range(0, 3000, 1, 1).selectExpr("id", "repeat('x', 10) AS text")
    assert session.in_small_parts(rows, "text", "id").rdd.getNumPartitions() == 1
    monkeypatch.setattr(session, "TEXT_PER_TASK", 1500)
    sizes = session.in_small_parts(rows, "text", "id").rdd.mapPartitions(lambda part: [sum(len(r.text) for r in part)]).collect()
    assert len(sizes) == 20 and sum(sizes) == 30000 and max(sizes) < 2250
