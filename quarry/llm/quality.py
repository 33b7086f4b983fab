"""Ordinal regression of text quality on graded ratings (cumulative-link model).

All grades share one set of weights on hashed text features, whose counts enter as
logarithms scaled to unit length, so a few telling words show in a long text too.
Ordered thresholds cut the resulting line into grades.  The model gives each text an expected
grade and the probability of reaching a grade, by which a corpus is selected.
"""

from __future__ import annotations

import re
import uuid
import zlib
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from quarry.llm.tables import in_sample, keep, label_sizes, stored

_FEATURE = re.compile(r"\w+|[^\w\s]+")
MOST_TEXTS = 20_000
SAMPLE = "quality"  # the name under which texts are drawn
_BUCKETS = 1 << 15
_CHARS_AT_ONCE = 1_000_000
_MOST_WORDS = 400_000
_TASKS = 16  # that share the sample; each returns one row of sums per step
_SUMS = "sums binary"
_REPEAT = 0  # the bucket that counts words equal to the one before


@dataclass(frozen=True)
class QualityModel:
    """Feature weights and the ``thresholds`` between grades; ``P(grade >= k) = 1 / (1 + exp(threshold[k-1] - weight))``."""

    weights: np.ndarray
    thresholds: np.ndarray

    def reaches(self, values: np.ndarray) -> np.ndarray:
        """Probability of reaching each grade above the lowest (columns) for each value on the line (rows)."""
        return 1 / (1 + np.exp(np.clip(self.thresholds[None, :] - values[:, None], -500, 500)))


class _Buckets(dict):
    """Feature hashes, remembered per word."""

    def __missing__(self, word: str) -> int:
        if len(self) >= _MOST_WORDS:
            self.clear()
        self[word] = bucket = zlib.crc32(word.encode()) % _BUCKETS
        return bucket


def features(text: str, buckets: _Buckets) -> tuple[np.ndarray, np.ndarray]:
    """The hash buckets that a text fills, in order, and the value of each.

    Words and runs of punctuation count, and one more bucket counts the words said twice running.
    """
    counts = np.zeros(_BUCKETS, np.int64) if len(text) > _CHARS_AT_ONCE else None
    for start in range(0, len(text), _CHARS_AT_ONCE):
        found = _FEATURE.findall(text[start:start + _CHARS_AT_ONCE])
        here = np.fromiter(map(buckets.__getitem__, found), np.int32, len(found))
        here = np.append(here, np.full(np.count_nonzero(here[1:] == here[:-1]), _REPEAT, np.int32))
        if counts is not None:
            counts += np.bincount(here, minlength=_BUCKETS)
    if not text:
        return np.zeros(0, np.int32), np.zeros(0)
    filled, times = np.unique(here, return_counts=True) if counts is None else (np.flatnonzero(counts), counts[counts > 0])
    values = np.log1p(times)
    return filled.astype(np.int32), values / max(1e-9, float(np.sqrt(values @ values)))


def _gradient(model: QualityModel, values: np.ndarray, grades: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Slope of the log likelihood along the line, per text, and along each threshold."""
    reached = model.reaches(values)
    bounds = np.concatenate([np.ones((len(values), 1)), reached, np.zeros((len(values), 1))], axis=1)
    slopes = bounds * (1 - bounds)
    row = np.arange(len(values))
    likelihood = np.maximum(bounds[row, grades] - bounds[row, grades + 1], 1e-9)
    upper, lower = slopes[row, grades] / likelihood, slopes[row, grades + 1] / likelihood
    by_threshold = np.zeros((len(values), bounds.shape[1]))
    by_threshold[row, grades] -= upper
    by_threshold[row, grades + 1] += lower
    return upper - lower, by_threshold[:, 1:-1].sum(axis=0)


def _flat(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All features of a batch in one row: the number of their text, their bucket and their value."""
    lists = batch.column("buckets")
    text = np.repeat(np.arange(batch.num_rows), np.diff(lists.offsets.to_numpy()))
    return text, lists.flatten().to_numpy(), batch.column("filled").flatten().to_numpy()


def fit(docs: DataFrame, grade_col: str, text_col: str = "text", id_col: str = "doc_id", grades: int = 3,
        most_texts: int = MOST_TEXTS, steps: int = 40, sizes: dict | None = None) -> QualityModel:
    """Fit the model to texts rated ``0 .. grades - 1``; other ratings and null are left out.

    It is fitted on a repeatable sample of about ``most_texts`` rated rows, as a
    Spark job per step: tasks sum gradients, and one row of sums per task comes
    back.  Without any rated row all weights are zero.  ``sizes`` tells how many
    texts have each rating, if ``docs`` holds only a sample of them.
    """
    rated = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"),
                        F.col(grade_col).cast("int").alias("grade")).where(F.col("grade").between(0, grades - 1))
    sizes = label_sizes(rated, "grade") if sizes is None else sizes
    total = sum(sizes.values())
    # Thresholds start where the shares of the grades put them.
    above = np.array([sum(n for g, n in sizes.items() if g >= k) + 0.5 for k in range(1, grades)])
    model = QualityModel(np.zeros(_BUCKETS), np.log(total + 1 - above) - np.log(above))
    if not total:
        return model

    def hashed(batches):
        buckets = _Buckets()
        for batch in batches:
            found = [features(t.as_py(), buckets) for t in batch.column("text")]
            yield pa.RecordBatch.from_pydict({
                "grade": batch.column("grade"),
                "buckets": pa.array([f[0] for f in found], pa.list_(pa.int32())),
                "filled": pa.array([f[1] for f in found], pa.list_(pa.float64()))})

    sample = rated.where(in_sample(F.col("id"), SAMPLE, most_texts / total))
    sample = stored(sample.select("grade", "text").mapInArrow(hashed, "grade int, buckets array<int>, filled array<double>")
                    .repartition(_TASKS), "rated-features")

    total_used = max(1, sample.count())

    def gradients(batches):
        sums = np.zeros(_BUCKETS + grades - 1)
        for batch in batches:
            text, flat, filled = _flat(batch)
            values = np.bincount(text, model.weights[flat] * filled, batch.num_rows)
            slope, by_threshold = _gradient(model, values, batch.column("grade").to_numpy())
            sums[:_BUCKETS] += np.bincount(flat, slope[text] * filled, _BUCKETS)
            sums[_BUCKETS:] += by_threshold
        yield pa.RecordBatch.from_pydict({"sums": pa.array([sums.tobytes()], pa.binary())})

    def totals(batches):
        sums = np.zeros(_BUCKETS)
        for batch in batches:
            _, flat, filled = _flat(batch)
            sums += np.bincount(flat, filled, _BUCKETS)
        yield pa.RecordBatch.from_pydict({"sums": pa.array([sums.tobytes()], pa.binary())})

    # Steps are as long as the curvature allows, which follows from the mean text.
    mean = sum(np.frombuffer(r["sums"]) for r in sample.mapInArrow(totals, _SUMS).collect()) / total_used
    pace = np.append(np.full(_BUCKETS, 16 / max(1e-3, float(mean @ mean))), np.full(grades - 1, 0.5))
    speed = np.zeros(_BUCKETS + grades - 1)
    for _ in range(steps):  # gradient ascent with momentum on the whole sample; rare features move little
        gradient = sum(np.frombuffer(r["sums"]) for r in sample.mapInArrow(gradients, _SUMS).collect()) / total_used
        speed = 0.9 * speed + pace * gradient
        model = QualityModel(model.weights + speed[:_BUCKETS], np.sort(model.thresholds + speed[_BUCKETS:]))
    return model


def grade(text: Column, model: QualityModel) -> Column:
    """A struct ``expected_grade, reaches``: the mean grade, and the probability of each grade above the lowest or better.

    Null and empty texts lie at the origin of the line, where the thresholds alone decide.
    """
    fitted = SparkSession.active().sparkContext.broadcast(model)
    key = f"quality {uuid.uuid4()}"

    @F.arrow_udf("expected_grade double, reaches array<double>")
    def grades(texts: pa.Array) -> pa.Array:
        buckets = keep(key, _Buckets)
        found = [features(t.as_py() or "", buckets) for t in texts]
        values = np.array([fitted.value.weights[filled] @ size for filled, size in found])
        reached = fitted.value.reaches(values)
        return pa.StructArray.from_arrays([pa.array(reached.sum(axis=1)), pa.array(list(reached), pa.list_(pa.float64()))],
                                          ["expected_grade", "reaches"])

    return grades(text)
