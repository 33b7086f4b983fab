import numpy as np
from pyspark.sql import functions as F

from quarry.llm import quality


def log_likelihood(model, values, grades):
    bounds = np.hstack([np.ones((len(values), 1)), model.reaches(values), np.zeros((len(values), 1))])
    row = np.arange(len(values))
    return np.log(bounds[row, grades] - bounds[row, grades + 1])


def test_gradient_equals_numerical_one():
    rng, step = np.random.default_rng(1), 1e-6
    values, grades = rng.normal(size=30), rng.integers(0, 4, 30)
    model = quality.QualityModel(np.zeros(1), np.array([-1.0, 0.3, 1.1]))
    slope, by_threshold = quality._gradient(model, values, grades)
    change = log_likelihood(model, values + step, grades) - log_likelihood(model, values - step, grades)
    assert np.allclose(slope, change / (2 * step), atol=1e-5)
    for k in range(3):
        up, down = (quality.QualityModel(model.weights, model.thresholds + side * step * (np.arange(3) == k)) for side in (1, -1))
        change = log_likelihood(up, values, grades) - log_likelihood(down, values, grades)
        assert np.isclose(by_threshold[k], change.sum() / (2 * step), atol=1e-4)


def test_features_do_not_depend_on_how_texts_are_cut(monkeypatch):
    text = "a b b c. " * 10
    whole = quality.features(text, quality._Buckets())
    monkeypatch.setattr(quality, "_CHARS_AT_ONCE", 9)
    pieces = quality.features(text, quality._Buckets())
    assert all(np.allclose(a, b) for a, b in zip(whole, pieces)) and np.isclose(np.linalg.norm(whole[1]), 1)


def test_three_grades_in_their_order(spark):
    # Made-up texts: one word among thirty tells the middle grade from the highest.
    rng = np.random.default_rng(2)
    rows = []
    for n in range(600):
        grade = n % 3
        words = [f"w{i}" for i in rng.integers(0, 200, 30)] if grade else ["zz"] * 30
        rows.append((n, " ".join(words + ["grumpf"] * (grade == 1)), grade))
    df = spark.createDataFrame([*rows, (None, None, 1), (9000, "w1", None), (9001, "w1", 7)], "doc_id long, text string, grade int")
    model = quality.fit(df.where("doc_id < 450 or doc_id is null or doc_id >= 9000"), "grade")
    assert len(model.thresholds) == 2 and model.thresholds[0] <= model.thresholds[1]
    found = df.where("doc_id between 450 and 599").select("grade", quality.grade(F.col("text"), model).alias("g")).collect()
    assert all(r["g"]["reaches"][0] >= r["g"]["reaches"][1] for r in found)
    assert np.mean([round(r["g"]["expected_grade"]) == r["grade"] for r in found]) > 0.9


def test_no_ratings(spark):
    none = spark.createDataFrame([], "doc_id long, text string, grade int")
    model = quality.fit(none, "grade")
    blank = spark.createDataFrame([(None,), ("",), ("a",)], "text string").select(quality.grade(F.col("text"), model)["expected_grade"])
    assert len({r[0] for r in blank.collect()}) == 1
