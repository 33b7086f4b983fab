import hashlib

import numpy as np
import pytest

from quarry.llm import jobs, vector_codes

SCHEMA = "vec_id long, embedding array<float>, label int"


def brute_force(rows, parts, entries, rounds):
    """Plain k-means per part position: every part against every entry."""
    rows = sorted(rows)
    cut = np.array([[int(np.floor(256 * float(np.float32(x)))) for x in v] for _, v, _ in rows]).reshape(len(rows), parts, -1)
    books = cut[:entries].transpose(1, 0, 2).copy()
    for left in range(rounds, -1, -1):
        distances = ((cut[:, :, None] - books[None]) ** 2).sum(3)
        code, error = distances.argmin(2), distances.min(2).sum(1)
        for part in range(parts if left else 0):
            for entry in range(books.shape[1]):
                mine = cut[code[:, part] == entry, part]
                if len(mine):
                    books[part, entry] = mine.sum(0) // len(mine)
    return {row[0]: (bytes(c.astype(np.uint8)), int(e)) for row, c, e in zip(rows, code, error)}, books


def some_vectors(n, width, seed=1):
    rng = np.random.default_rng(seed)
    centres = rng.normal(size=(12, width))
    return [(i * 3, (centres[i % 12] + rng.normal(scale=0.1 * (i % 4), size=width)).astype(np.float32).tolist(), i % 5 or None)
            for i in range(n)]


@pytest.mark.parametrize("entries, rounds", [(64, 2), (16, 5), (3, 0)])
def test_equals_brute_force(spark, entries, rounds):
    rows = some_vectors(600, 16)
    want, books = brute_force(rows, 4, entries, rounds)
    coded, got = vector_codes.compress(spark.createDataFrame(rows, SCHEMA).repartition(5), 4, entries, rounds)
    assert (got.entries == books).all()
    assert {r["vec_id"]: (bytes(r["code"]), r["error"]) for r in coded.collect()} == want


def test_ball_search_equals_full_search():
    rng = np.random.default_rng(3)
    points, entries = rng.integers(-20, 20, (4000, 2)), rng.integers(-20, 20, (40, 2))
    entries[7] = entries[3]  # equal entries: the lower one wins
    found, best = vector_codes.nearest_entries(points, entries)
    distances = ((points[:, None] - entries[None]) ** 2).sum(2)
    assert (found == distances.argmin(1)).all() and (best == distances.min(1)).all()
    for guess in (found, np.full(len(points), 7), rng.integers(0, 40, len(points))):
        again = vector_codes.nearest_entries(points, entries, guess)
        assert (again[0] == found).all() and (again[1] == best).all()


def test_odd_vectors(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(5, [0.5, -0.001], None), (1, [0.0, 0.0], None), (1, [0.0, 0.0], 2), (2, None, 2), (3, [nan, 0.0], 2),
            (4, [None, 0.0], 2), (6, [0.0, -inf], 2)]
    coded, books = vector_codes.compress(spark.createDataFrame(rows, SCHEMA), parts=2, rounds=1)
    assert sorted((r["vec_id"], bytes(r["code"]), r["error"]) for r in coded.collect()) == [
        (1, b"\0\0", 0), (1, b"\0\0", 0), (5, b"\2\2", 0)]
    assert books.entries[1].tolist() == [[0], [0], [-1]]
    assert vector_codes.restore(b"\2\2", books).tolist() == [128, -1]


def test_width_must_divide(spark):
    with pytest.raises(ValueError):
        vector_codes.compress(spark.createDataFrame([(1, [0.0] * 3, 1)], SCHEMA), parts=2)


def test_job(spark, tmp_path):
    rows = some_vectors(300, 64) + [(1001, None, 1)]
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{tmp_path}/embeddings.parquet")
    want, books = brute_force(rows[:-1], 16, 64, 2)
    labels = {row[0]: row[2] for row in rows}
    totals = {}
    for vec_id, (_, error) in want.items():
        totals[labels[vec_id]] = totals.get(labels[vec_id], 0) + error
    digest = hashlib.sha256(",".join(str(x) for x in books.ravel()).encode()).hexdigest()
    got = jobs.compressed_vectors(spark, str(tmp_path)).collect()
    assert {tuple(r) for r in got} == {(i, code.hex(), error, totals[labels[i]], digest) for i, (code, error) in want.items()}
    assert len(got) == 300


def test_job_without_vectors(spark, tmp_path):
    spark.createDataFrame([(1, None, 1)], SCHEMA).write.parquet(f"{tmp_path}/embeddings.parquet")
    assert jobs.compressed_vectors(spark, str(tmp_path)).collect() == []
